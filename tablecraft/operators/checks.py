"""Data quality checks as DataFrame transforms. Most return the failing rows, so an empty result is a pass."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    explode,
    expr,
    lag,
    lit,
    when,
)

from tablecraft.errors import SchemaError
from tablecraft.functions.comparison import (
    comparable_columns_sql,
    comparable_sql,
    contains_map_type,
)
from tablecraft.functions.sqltext import (
    Names,
    all_not_null_sql,
    normalize_names,
    quote,
    quote_all,
    time_literal,
)
from tablecraft.operators.keys import prepare_skew_join_lookup
from tablecraft.session import resolve_run_time


def find_failing_rows(
    rows: DataFrame, checks: Mapping[str, Column | str], label_column: str
) -> DataFrame:
    """Return each row once per failed check, with the check name in ``label_column``.

    ``checks`` maps each check name to its failure condition. All checks are evaluated in one scan.
    """
    conditions = {name: as_condition(condition) for name, condition in checks.items()}
    failed = explode(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
    return (
        rows.filter(reduce(or_, conditions.values()))
        .select(failed.alias(label_column), "*")
        .dropna(subset=label_column)
    )


def not_null(rows: DataFrame, columns: Names) -> DataFrame:
    """Return each row once per null value in ``columns``, with the null column's name in ``column_name``."""
    return find_failing_rows(
        rows,
        {name: f"{quote(name)} IS NULL" for name in normalize_names(columns)},
        "column_name",
    )


def unique(rows: DataFrame, key: Names) -> DataFrame:
    """Return duplicate keys with their counts in ``n_rows``. Keys containing a null are ignored."""
    counts_df = (
        rows.filter(all_not_null_sql(key))
        .groupBy(*quote_all(key))
        .agg(_row_count_expr())
    )
    return counts_df.filter("n_rows > 1")


def is_not_accepted(column: str, accepted: Collection) -> Column:
    """Return a condition that is true for non-null values that are not in ``accepted``."""
    value = col(quote(column))
    return value.isNotNull() & ~value.isin(
        [item for item in accepted if item is not None]
    )


def accepted_values(rows: DataFrame, accepted: Mapping[str, Collection]) -> DataFrame:
    """Return values outside each column's accepted list: ``column_name``, ``bad_value`` (a string) and ``n_rows``."""
    bad = {
        name: when(
            is_not_accepted(name, accepted[name]), expr(f"string({quote(name)})")
        )
        for name in accepted
    }
    return (
        rows.select(*(value.alias(name) for name, value in bad.items()))
        .unpivot([], None, "column_name", "bad_value")
        .filter("bad_value IS NOT NULL")
        .groupBy("column_name", "bad_value")
        .agg(_row_count_expr())
    )


def relationships(
    child_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    parent_key: str | None = None,
) -> DataFrame:
    """Return the child rows whose non-null ``foreign_key`` has no match in the parent's ``parent_key``."""
    parent_keys_df, join_condition = _prepare_parent_join(
        foreign_key, parent_df, parent_key
    )
    return child_df.filter(all_not_null_sql(foreign_key)).join(
        parent_keys_df, join_condition, "left_anti"
    )


def flag_orphans(
    child_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    flag_column: str,
    parent_key: str | None = None,
) -> DataFrame:
    """Add a boolean ``flag_column`` that is true for child rows whose non-null ``foreign_key`` has no parent."""
    parent_keys_df, join_condition = _prepare_parent_join(
        foreign_key, parent_df, parent_key
    )
    is_orphan_sql = f"{quote(foreign_key)} IS NOT NULL AND _parent_key IS NULL AS {quote(flag_column)}"
    return child_df.join(parent_keys_df, join_condition, "left").selectExpr(
        *quote_all(child_df.columns), is_orphan_sql
    )


def add_failure_reason(
    rows: DataFrame, checks: Mapping[str, Column | str]
) -> DataFrame:
    """Add ``reason``: the name of the first check whose failure condition is true, or null if all pass."""
    reasons = (
        when(as_condition(condition), lit(name)) for name, condition in checks.items()
    )
    return rows.withColumn("reason", coalesce(*reasons))


def differences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare two DataFrames as multisets and return the rows whose ``n_left`` and ``n_right`` counts differ.

    Columns are matched by name. Both directions of the diff are computed in one pre-aggregated shuffle.
    """
    if set(map(str.lower, left.columns)) != set(map(str.lower, right.columns)):
        raise SchemaError(
            f"cannot compare the columns {left.columns} with {right.columns}"
        )
    union_df = left.selectExpr("*", "true AS _left").unionByName(
        right.selectExpr("*", "false AS _left")
    )
    map_fields = [
        field for field in union_df.schema if contains_map_type(field.dataType)
    ]
    non_map_columns = [
        name
        for name in left.columns
        if name not in {field.name for field in map_fields}
    ]
    comparable_maps = (
        expr(comparable_sql(quote(field.name), field.dataType)) for field in map_fields
    )
    return (
        union_df.groupBy(*quote_all(non_map_columns), *comparable_maps)
        .agg(
            expr("count_if(_left) AS n_left"),
            expr("count_if(NOT _left) AS n_right"),
            *(any_value(quote(field.name)).alias(field.name) for field in map_fields),
        )
        .filter("n_left != n_right")
        .select(*quote_all(left.columns), "n_left", "n_right")
    )


def row_count(rows: DataFrame, expected: int, where: str = "true") -> DataFrame:
    """Count the rows matching ``where``, and return one row with ``n_rows``, ``expected_rows`` and ``passed``."""
    count_df = rows.filter(where).agg(_row_count_expr())
    return _add_passed_flag(
        count_df.selectExpr("*", f"bigint({int(expected)}) AS expected_rows")
    )


def compare_restated_row_counts(
    rows: DataFrame, by: Names, delivery_column: str
) -> DataFrame:
    """Compare each ``by`` group's row count with its count in the most recent earlier delivery that contained it.

    The window runs over aggregated counts, so each group has only one row per delivery.
    """
    delivery_window = Window.partitionBy(*quote_all(by)).orderBy(quote(delivery_column))
    return _add_passed_flag(
        rows.groupBy(*quote_all(by), quote(delivery_column))
        .agg(_row_count_expr())
        .withColumn("expected_rows", lag("n_rows").over(delivery_window))
        .filter("expected_rows IS NOT NULL")
    )


def find_key_violations(
    rows: DataFrame, key: Names, compare_columns: Names, by: Names = ()
) -> DataFrame:
    """Return the null and duplicate keys within each ``by`` group, which would corrupt an SCD history.

    ``n_variants`` counts a key's distinct values in ``compare_columns``. ``problem`` is ``null_key``,
    ``conflict`` if the duplicates have different values, or ``repeat`` if they match.
    """
    group_columns = [*quote_all(by), *quote_all(key)]
    variant_sql = comparable_columns_sql(
        rows.schema[name] for name in normalize_names(compare_columns)
    )
    problem_sql = f"""CASE
        WHEN NOT ({all_not_null_sql(key)}) THEN 'null_key'
        WHEN n_variants > 1 THEN 'conflict'
        WHEN n_rows > 1 THEN 'repeat'
    END"""
    return (
        rows.groupBy(*group_columns)
        .agg(
            _row_count_expr(),
            expr(f"count(DISTINCT struct({variant_sql})) AS n_variants"),
        )
        .selectExpr(*group_columns, f"{problem_sql} AS problem", "n_rows", "n_variants")
        .filter("problem IS NOT NULL")
    )


def source_freshness(
    sources_df: DataFrame,
    rows: DataFrame,
    key: Names,
    loaded_at: str,
    *,
    warn_after: timedelta,
    error_after: timedelta,
    now: datetime | None = None,
) -> DataFrame:
    """Return each source with its ``last_loaded_at`` and a ``status`` of ``pass``, ``warn`` or ``error``.

    A source that has never been loaded gets the status ``error``.
    """
    now = resolve_run_time(now)
    time_type = rows.schema[loaded_at].dataType.simpleString()
    latest_df = rows.groupBy(*quote_all(key)).agg(
        F.max(quote(loaded_at)).alias("last_loaded_at")
    )
    status_sql = f"""CASE
        WHEN last_loaded_at >= {time_literal(now - warn_after, time_type)} THEN 'pass'
        WHEN last_loaded_at >= {time_literal(now - error_after, time_type)} THEN 'warn'
        ELSE 'error'
    END"""
    return sources_df.join(latest_df, list(normalize_names(key)), "left").selectExpr(
        "*", f"{status_sql} AS status"
    )


def as_condition(condition: Column | str) -> Column:
    """Convert a SQL string to a Column, or return a Column unchanged."""
    return expr(condition) if isinstance(condition, str) else condition


def _row_count_expr() -> Column:
    return expr("count(*) AS n_rows")


def _add_passed_flag(counts_df: DataFrame) -> DataFrame:
    return counts_df.selectExpr("*", "n_rows = expected_rows AS passed")


def _prepare_parent_join(
    foreign_key: str, parent_df: DataFrame, parent_key: str | None
) -> tuple[DataFrame, Column]:
    """Return the distinct parent keys and the join condition. Spark chooses the join strategy by size."""
    parent_keys_df = parent_df.selectExpr(
        f"{quote(parent_key or foreign_key)} AS _parent_key"
    ).distinct()
    return prepare_skew_join_lookup(parent_keys_df), expr(
        f"{quote(foreign_key)} = _parent_key"
    )
