"""Query, audit and transform SCD Type 2 history tables.

These functions do not assume a consistent history. Versions may overlap, leave gaps or have a null
``valid_from``, and a key may have several open versions. Rows with the same ``scd_id`` are duplicates
and count once. A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), and is
never valid if ``valid_from`` is null. Within a key, versions are ordered by ``valid_from`` and then
``scd_id``, and the last one takes precedence when several apply.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lead, max_by, min_by, struct

from tablecraft.functions.comparison import is_distinct_from_sql
from tablecraft.functions.hashing import version_id_sql
from tablecraft.functions.sqltext import (
    Names,
    all_not_null_sql,
    normalize_names,
    column_list,
    quote,
    quote_all,
    text_literal,
    time_literal,
)
from tablecraft.operators.keys import latest_per_key, drop_duplicate_rows
from tablecraft.operators.ordering import KeyOrder

VERSION_ORDER = ("valid_from", "scd_id")
HAS_DURATION_SQL = (
    "valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to > valid_from)"
)


def get_current_versions(history_df: DataFrame, key: Names) -> DataFrame:
    """Return the latest open version of each key, with the number of open versions in ``n_open``."""
    non_key_columns = [
        name for name in history_df.columns if name not in normalize_names(key)
    ]
    latest = max_by(struct(*quote_all(non_key_columns)), struct(*VERSION_ORDER))
    return (
        drop_duplicate_rows(history_df.filter("valid_to IS NULL"))
        .groupBy(*quote_all(key))
        .agg(latest.alias("_latest"), count("*").alias("n_open"))
        .select(*quote_all(key), "_latest.*", "n_open")
    )


def as_of(
    history_df: DataFrame, key: Names, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return a point-in-time snapshot for each of ``timestamps``, identified by the ``as_of`` column."""
    time_type = history_df.schema["valid_from"].dataType.simpleString()
    literals = [
        time_literal(timestamp, time_type) for timestamp in sorted(set(timestamps))
    ]
    valid_df = (
        history_df.filter(
            f"valid_from <= {literals[-1]} AND (valid_to IS NULL OR valid_to > {literals[0]})"
        )
        .selectExpr(f"explode(array({', '.join(literals)})) AS as_of", "*")
        .filter("valid_from <= as_of AND (valid_to IS NULL OR valid_to > as_of)")
    )
    return latest_per_key(valid_df, [*normalize_names(key), "as_of"], VERSION_ORDER)


def compute_daily_totals(
    history_df: DataFrame,
    by: Names,
    sums: Mapping[str, str],
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Return the count (``n_versions``) and column sums of the versions valid at each midnight, per group.

    ``sums`` maps each output name to the column to sum, treating null as 0. To avoid exploding a
    version into one row per day, it emits a positive delta on its first day and a negative delta
    after its last. A running total over at most one row per day and group then yields the series.
    """
    group_columns = quote_all(by)
    start_sql = f"DATE '{first_day}'"
    stop_sql = f"date_add(DATE '{last_day}', 1)"

    def ceil_to_day_sql(column: str) -> str:
        return f"date_add(date({column}), int({column} > date({column})))"

    deltas_df = (
        drop_duplicate_rows(history_df.filter(HAS_DURATION_SQL))
        .selectExpr(
            *group_columns,
            *(
                f"coalesce({quote(column)}, 0) AS {quote(name)}"
                for name, column in sums.items()
            ),
            f"greatest({ceil_to_day_sql('valid_from')}, {start_sql}) AS _enters",
            f"least({ceil_to_day_sql('valid_to')}, {stop_sql}) AS _leaves",
        )
        .filter("_enters < _leaves")
        .selectExpr("*", "stack(2, _enters, 1L, _leaves, -1L) AS (_day, _sign)")
        .groupBy(*group_columns, "_day")
        .agg(
            F.sum("_sign").alias("n_versions"),
            *(expr(f"sum(_sign * {name}) AS {name}") for name in quote_all(sums)),
        )
    )
    day_window = Window.partitionBy(*group_columns).orderBy("_day")
    measures = ["n_versions", *sums]
    return (
        deltas_df.select(
            *group_columns,
            "_day",
            lead("_day").over(day_window).alias("_next_step"),
            *(F.sum(quote(name)).over(day_window).alias(name) for name in measures),
        )
        .filter("n_versions > 0")
        .selectExpr(
            "explode(sequence(_day, date_sub(_next_step, 1))) AS as_of_day",
            *group_columns,
            *quote_all(measures),
        )
    )


def find_integrity_issues(history_df: DataFrame, key: Names) -> DataFrame:
    """Return one row per version and ``issue``, or no rows if the history is consistent.

    The issues are ``no_start``, ``not_positive`` (ends at or before its start), ``unclosed`` (open
    although a later version exists), ``overlap`` and ``gap`` (with the next version), and ``bad_id``.
    """
    history_df = history_df.select(*quote_all(key), "scd_id", "valid_from", "valid_to")
    key_order = KeyOrder.plan(history_df, key, VERSION_ORDER)
    with_next_df = key_order.following(
        drop_duplicate_rows(history_df), "_next", "valid_from"
    )
    next_start_sql = "if(valid_from IS NULL, NULL, _next.valid_from)"
    issue_conditions = {
        "no_start": "valid_from IS NULL",
        "not_positive": "valid_to <= valid_from",
        "unclosed": f"valid_to IS NULL AND {next_start_sql} IS NOT NULL",
        "overlap": f"valid_to > {next_start_sql}",
        "gap": f"valid_to < {next_start_sql}",
        "bad_id": f"scd_id != {version_id_sql(history_df, quote_all(key), 'valid_from')}",
    }
    issues_sql = ", ".join(
        f"if({condition}, '{issue}', NULL)"
        for issue, condition in issue_conditions.items()
    )
    issues_df = with_next_df.selectExpr(
        "scd_id", f"explode(array({issues_sql})) AS issue", *quote_all(key)
    )
    return issues_df.filter("issue IS NOT NULL")


def get_column_changes(history_df: DataFrame, key: Names, columns: Names) -> DataFrame:
    """Return an audit log with one row per version and column that changed from the previous version.

    The output has ``scd_id``, ``column_name``, the key, ``changed_at``, and the old and new values as strings.
    """
    versions_df = history_df.filter("valid_from IS NOT NULL")
    versions_df = versions_df.select(
        *quote_all(key), *VERSION_ORDER, *quote_all(columns)
    )
    key_order = KeyOrder.plan(versions_df, key, VERSION_ORDER)
    changes_sql = ", ".join(
        f"{_column_changed_sql(versions_df, name)}, {text_literal(name)},"
        f" string(_before.{quote(name)}), string({quote(name)})"
        for name in normalize_names(columns)
    )
    return (
        key_order.previous(drop_duplicate_rows(versions_df), "_before", columns)
        .filter("_before IS NOT NULL")
        .selectExpr(
            "scd_id",
            *quote_all(key),
            "valid_from AS changed_at",
            f"stack({len(normalize_names(columns))}, {changes_sql}) AS (_changed, column_name, old_value, new_value)",
        )
        .filter("_changed")
        .select(
            "scd_id",
            "column_name",
            *quote_all(key),
            "changed_at",
            "old_value",
            "new_value",
        )
    )


def compact_history(
    history_df: DataFrame, key: Names, tracked_columns: Names
) -> DataFrame:
    """Merge each chain of contiguous versions that have the same values in ``tracked_columns``.

    The merged row takes ``valid_to`` from the last version and all other columns from the first.
    ``n_versions`` counts the merged versions. Gaps, overlaps and open versions end a chain.
    """
    key_order = KeyOrder.plan(history_df, key, VERSION_ORDER)
    compare_columns = ["valid_from", "valid_to", *normalize_names(tracked_columns)]
    continues_chain_sql = " AND ".join(
        [
            "_before.valid_from IS NOT NULL AND _before.valid_to = valid_from",
            *(
                f"NOT ({_column_changed_sql(history_df, name)})"
                for name in normalize_names(tracked_columns)
            ),
        ]
    )
    with_previous_df = key_order.previous(
        drop_duplicate_rows(history_df), "_before", compare_columns
    )
    chained_df = key_order.carry_forward(
        with_previous_df, _chain=f"if({continues_chain_sql}, NULL, scd_id)"
    )
    first_version_columns = [
        name
        for name in history_df.columns
        if name not in (*normalize_names(key), "valid_to")
    ]
    sort_key = struct(*VERSION_ORDER)
    return (
        chained_df.groupBy(*quote_all(key), "_chain")
        .agg(
            min_by(struct(*quote_all(first_version_columns)), sort_key).alias("_first"),
            max_by("valid_to", sort_key).alias("valid_to"),
            count("*").alias("n_versions"),
        )
        .select(*quote_all(key), "_first.*", "valid_to", "n_versions")
        .select(*quote_all(history_df.columns), "n_versions")
    )


def backfill_history(
    states_df: DataFrame, key: Names, effective_at: str, tie_break: Names
) -> DataFrame:
    """Build a full history from past states, each valid from ``effective_at`` until the key's next state.

    States with the same key and timestamp are deduplicated, keeping the greatest by ``tie_break``. States
    with a null key or timestamp are dropped. The result can be stored as the target of later snapshot runs.
    """
    version_key = [*normalize_names(key), effective_at]
    key_order = KeyOrder.plan(
        states_df.filter(all_not_null_sql(version_key)), key, effective_at
    )
    return key_order.following(
        latest_per_key(states_df, version_key, tie_break), "_next", effective_at
    ).selectExpr(
        *quote_all(states_df.columns),
        f"{quote(effective_at)} AS scd_updated_at",
        f"{quote(effective_at)} AS valid_from",
        f"_next.{quote(effective_at)} AS valid_to",
        f"{version_id_sql(states_df, quote_all(key), quote(effective_at))} AS scd_id",
    )


def find_missed_changes(
    extracts_df: DataFrame,
    key: Names,
    extracted_at: str,
    updated_at: str,
    columns: Names,
) -> DataFrame:
    """Return rows that changed between extracts without ``updated_at`` advancing.

    A timestamp-based snapshot would miss these changes. ``extracts_df`` has one row per key and extract, so
    each window partition is bounded by the number of extracts. The output has the key, ``extracted_at``, a
    ``reason`` (``null_time``, ``same_time`` or ``earlier_time``) and the comma-separated ``changed_columns``.
    """
    current_time = quote(updated_at)
    previous_time = f"_before.{quote(updated_at)}"
    previous_row_sql = (
        f"lag(struct({column_list([updated_at, *normalize_names(columns)])})) "
        f"OVER (PARTITION BY {column_list(key)} ORDER BY {quote(extracted_at)})"
    )
    changed_columns_sql = ", ".join(
        f"if({_column_changed_sql(extracts_df, name)}, {text_literal(name)}, NULL)"
        for name in normalize_names(columns)
    )
    reason_sql = f"""CASE
        WHEN {current_time} IS NULL OR {previous_time} IS NULL THEN 'null_time'
        WHEN {current_time} = {previous_time} THEN 'same_time'
        WHEN {current_time} < {previous_time} THEN 'earlier_time'
    END"""
    return (
        extracts_df.selectExpr("*", f"{previous_row_sql} AS _before")
        .filter("_before IS NOT NULL")
        .selectExpr(
            *quote_all(key),
            quote(extracted_at),
            f"{reason_sql} AS reason",
            f"concat_ws(',', {changed_columns_sql}) AS changed_columns",
        )
        .filter("reason IS NOT NULL AND changed_columns != ''")
    )


def _column_changed_sql(df: DataFrame, name: str) -> str:
    return is_distinct_from_sql(
        quote(name), f"_before.{quote(name)}", df.schema[name].dataType
    )
