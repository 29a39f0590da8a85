"""Single-pass approximate statistics for documenting tables and choosing their keys and layout.

Each task summarises its rows in a fixed-size sketch. The sketches are merged in two stages, per
task group and then globally, so that no task receives one from every partition of a large table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit

from tablecraft.errors import ConfigError
from tablecraft.functions.comparison import comparable_sql
from tablecraft.functions.datatypes import type_name
from tablecraft.functions.sqltext import (
    Names,
    normalize_names,
    quote,
    quote_all,
    text_literal,
)
from tablecraft.functions.temporal import from_ordinal_sql, to_ordinal_sql

_TASK_GROUPS = 256
# 2**14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# This KLL sketch size keeps the rank error within 0.02% of the row count, at 99% confidence.
_QUANTILE_SKETCH_SIZE = 16384
# Tracking this many items per possible heavy hitter keeps the count error within a tenth of the threshold.
_TRACKED_ITEMS_PER_HEAVY_HITTER = 40
_MIN_BIGINT = -(1 << 63)


def profile_columns(df: DataFrame, columns: Names, by: str) -> DataFrame:
    """Compute ``n_rows``, ``n_nulls`` and ``approx_distinct`` per ``by`` value and ``column_name``.

    Rows flagged ``is_total`` cover the whole table and are merged from the same sketches.
    """
    sketch_exprs = ["count(*) AS n_rows"]
    merge_exprs = ["coalesce(sum(n_rows), 0) AS n_rows"]
    stack_args = []
    for index, name in enumerate(normalize_names(columns)):
        nulls_col = f"_nulls{index}"
        sketch_col = f"_seen{index}"
        hash_sql = f"xxhash64({comparable_sql(quote(name), df.schema[name].dataType)})"
        sketch_exprs += [
            f"count_if({quote(name)} IS NULL) AS {nulls_col}",
            f"hll_sketch_agg(if({quote(name)} IS NULL, NULL, {hash_sql}), {_DISTINCT_SKETCH_BITS}) AS {sketch_col}",
        ]
        merge_exprs += [
            f"coalesce(sum({nulls_col}), 0) AS {nulls_col}",
            f"hll_union_agg({sketch_col}) AS {sketch_col}",
        ]
        stack_args.append(
            f"{text_literal(name)}, n_rows, {nulls_col}, hll_sketch_estimate({sketch_col})"
        )
    partial_df = df.groupBy(quote(by), _task_group()).agg(*map(expr, sketch_exprs))
    grouped_df = partial_df.groupBy(quote(by)).agg(*map(expr, merge_exprs))
    total_df = grouped_df.selectExpr("NULL", *merge_exprs, "true")
    unpivot_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, n_rows, n_nulls, approx_distinct)"
    return (
        grouped_df.selectExpr("*", "false AS is_total")
        .union(total_df)
        .selectExpr(quote(by), unpivot_expr, "is_total")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Names, min_share: float = 0.01
) -> DataFrame:
    """Return frequent values that could cause key skew, as ``column_name``, ``key_value`` and ``approx_rows``.

    Every value, including null, that accounts for at least ``min_share`` of the rows is reported.
    Values below half that threshold are never reported. The columns must have a common type.
    """
    if not 0.0001 <= min_share <= 1:
        raise ConfigError("the share must lie between 0.0001 and 1")
    names = normalize_names(columns)
    top_k = int(2 / min_share)
    max_tracked = int(_TRACKED_ITEMS_PER_HEAVY_HITTER / min_share)
    stack_args = ", ".join(
        f"{text_literal(name)}, approx_top_k_estimate({quote(name)}, {top_k})"
        for name in names
    )
    common_type = df.select(array(*quote_all(names))).schema[0].dataType.elementType
    return (
        df.selectExpr(
            *(f"CAST({name} AS {type_name(common_type)})" for name in quote_all(names))
        )
        .groupBy(_task_group())
        .agg(
            expr("count(*) AS _rows"),
            *(
                expr(f"approx_top_k_accumulate({c}, {max_tracked}) AS {c}")
                for c in quote_all(names)
            ),
        )
        # Group by a constant: a global aggregate emits a row for empty input, which fails the sketch merge.
        .groupBy(lit("all"))
        .agg(
            expr("sum(_rows) AS _rows"),
            *(
                expr(f"approx_top_k_combine({c}, {max_tracked}) AS {c}")
                for c in quote_all(names)
            ),
        )
        .selectExpr(
            "_rows", f"stack({len(names)}, {stack_args}) AS (column_name, _top)"
        )
        .selectExpr("_rows", "column_name", "inline(_top) AS (key_value, approx_rows)")
        .filter(f"approx_rows >= {0.75 * min_share} * _rows")
        .drop("_rows")
    )


def compute_range_bounds(df: DataFrame, column: str, num_ranges: int) -> DataFrame:
    """Compute bounds that split an integer, date or timestamp column into ranges of similar row count.

    Returns a 1-based ``bound_no`` and an ``upper_bound`` that is one of the column's values. The
    result is empty if the column has no non-null values.
    """
    data_type = df.schema[column].dataType
    bounds_df = _approx_quantiles(
        df, to_ordinal_sql(quote(column), data_type), num_ranges
    )
    return bounds_df.selectExpr("posexplode(bounds) AS (place, bound)").selectExpr(
        "place + 1 AS bound_no",
        f"{from_ordinal_sql('bound', data_type)} AS upper_bound",
    )


def with_range_number(
    df: DataFrame, column: str, num_ranges: int, output_column: str
) -> DataFrame:
    """Add each row's 0-based range number, splitting ``column`` into ranges of similar row count.

    Equal values fall in the same range, and null is treated as the lowest value.
    """
    ordinal = f"coalesce({to_ordinal_sql(quote(column), df.schema[column].dataType)}, {_MIN_BIGINT}L)"
    bounds = {
        bound
        for row in _approx_quantiles(df, ordinal, num_ranges).collect()
        for bound in row.bounds
    }
    range_number_sql = " + ".join(
        ["0", *(f"int(_ordinal > {bound}L)" for bound in sorted(bounds))]
    )
    return df.selectExpr("*", f"{ordinal} AS _ordinal").selectExpr(
        *quote_all(df.columns), f"{range_number_sql} AS {quote(output_column)}"
    )


def _approx_quantiles(df: DataFrame, value_sql: str, num_ranges: int) -> DataFrame:
    if num_ranges < 2:
        raise ConfigError("there must be at least two ranges")
    ranks = ", ".join(f"{index / num_ranges}D" for index in range(1, num_ranges))
    return (
        df.selectExpr(f"{value_sql} AS value")
        .filter("value IS NOT NULL")
        .groupBy(_task_group())
        .agg(expr(f"kll_sketch_agg_bigint(value, {_QUANTILE_SKETCH_SIZE}) AS sketch"))
        .agg(expr(f"kll_merge_agg_bigint(sketch, {_QUANTILE_SKETCH_SIZE}) AS sketch"))
        .filter("kll_sketch_get_n_bigint(sketch) > 0")
        .selectExpr(f"kll_sketch_get_quantile_bigint(sketch, array({ranks})) AS bounds")
    )


def _task_group() -> Column:
    return expr(f"spark_partition_id() % {_TASK_GROUPS} AS _task_group")
