"""Point-in-time join: match each fact to the version of its key that was valid at the fact's time.

Joining on the key and filtering by time would produce a cross product of facts and versions per
key. Instead, facts and version starts are sorted into one timeline per key, and each fact takes
the latest version that started at or before it. If that version has expired, an older overlapping
one may still be valid; fallback markers on the timeline cover that case. A well-formed history needs none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablecraft.functions.comparison import comparable_columns_sql
from tablecraft.functions.sqltext import (
    Names,
    all_not_null_sql,
    normalize_names,
    column_list,
    quote,
    quote_all,
)
from tablecraft.functions.temporal import MICROS_PER_SECOND, to_ordinal_sql
from tablecraft.operators.history import HAS_DURATION_SQL
from tablecraft.operators.keys import prepare_skew_join_lookup, drop_duplicate_rows
from tablecraft.operators.ordering import KeyOrder
from tablecraft.session import checkpoint_rows, checkpoint_with_metrics

# Times are microseconds since the Unix epoch. An open version ends at the maximum bigint.
_MAX_TIME = (1 << 63) - 1
_TIMELINE_ORDER = ("_at", "_is_fact", "_version_id", "_spread")


def point_in_time_join(
    facts_df: DataFrame,
    history_df: DataFrame,
    key: Names,
    time_column: str,
    columns: Names,
    *,
    distinct: bool = False,
) -> DataFrame:
    """Add to each fact the ``columns`` of the version valid at ``time_column``, or nulls if there is none.

    If several versions are valid, the one with the latest start is used, with ties broken by highest id.
    Each fact row is returned exactly once, unless ``distinct`` is set to drop duplicate facts.
    """
    key_cols = quote_all(key)
    time_type = history_df.schema["valid_from"].dataType
    versions_df = history_df.filter(
        f"{all_not_null_sql(key)} AND {HAS_DURATION_SQL}"
    ).selectExpr(
        *key_cols,
        f"{to_ordinal_sql('valid_from', time_type)} AS _at",
        "false AS _is_fact",
        "scd_id AS _version_id",
        f"struct(coalesce({to_ordinal_sql('valid_to', time_type)}, {_MAX_TIME}) AS ends,"
        f" struct({column_list(columns)}) AS values) AS _started",
    )
    fact_time = to_ordinal_sql(
        f"CAST({quote(time_column)} AS {time_type.simpleString()})", time_type
    )

    def build_timeline(df: DataFrame, markers_df: DataFrame) -> DataFrame:
        # Salt with a row hash so that facts sharing a key and time (e.g. null) can also be split into slices.
        salt_expr = f"xxhash64({comparable_columns_sql(facts_df.schema)}) AS _spread"
        events_df = df.selectExpr(
            *key_cols,
            f"{fact_time} AS _at",
            "true AS _is_fact",
            salt_expr,
            "struct(*) AS _fact",
        )
        return events_df.unionByName(markers_df, allowMissingColumns=True)

    key_order = KeyOrder.plan(
        build_timeline(facts_df, versions_df), key, _TIMELINE_ORDER
    )
    markers_df, fill_exprs = drop_duplicate_rows(versions_df), {"_newest": "_started"}
    if (
        fallbacks_df := _build_fallback_markers(versions_df, normalize_names(key))
    ) is not None:
        markers_df = markers_df.unionByName(fallbacks_df, allowMissingColumns=True)
        fill_exprs["_older"] = "_fallback"
    when_clauses = " ".join(
        f"WHEN {name}.ends > _at THEN {name}.values" for name in fill_exprs
    )
    return (
        key_order.carry_forward(
            build_timeline(
                drop_duplicate_rows(facts_df) if distinct else facts_df, markers_df
            ),
            **fill_exprs,
        )
        .filter("_is_fact")
        .selectExpr("_fact", f"CASE {when_clauses} END AS _valid")
        .select("_fact.*", "_valid.*")
    )


def _build_fallback_markers(
    versions_df: DataFrame, key: tuple[str, ...]
) -> DataFrame | None:
    """Build markers for the highest-priority version that ends after its successor, or ``None`` if none does.

    Only such a version can match after a newer one has expired, and only in the interval from its
    successor's end to its own. The highest-priority version can change only at an interval endpoint.
    """
    version_order = ("_at", "_version_id")
    with_next_df = KeyOrder.plan(versions_df, key, version_order).following(
        drop_duplicate_rows(versions_df), "_next", "_started"
    )
    intervals_df, metrics = checkpoint_with_metrics(
        with_next_df.filter("_started.ends > _next._started.ends")
        .orderBy(*version_order)
        .selectExpr(
            *quote_all(key),
            "_next._started.ends AS _from",
            f"nullif(_started.ends, {_MAX_TIME}) AS _to",
            "monotonically_increasing_id() AS _priority",
            "_started AS _fallback",
        ),
        first="min(_from)",
        last="max(coalesce(_to, _from))",
        fractions=f"bool_or(_from % {MICROS_PER_SECOND} != 0 OR _to % {MICROS_PER_SECOND} != 0)",
    )
    if metrics["first"] is None:
        return None
    # Use offsets from the first interval, in the coarsest lossless unit, to reduce the number of bits.
    origin = metrics["first"]
    unit = 1 if metrics["fractions"] else MICROS_PER_SECOND
    num_bits = ((metrics["last"] - origin) // unit).bit_length()
    scaled_intervals_df = intervals_df.selectExpr(
        *quote_all(key),
        f"(_from - {origin}) DIV {unit} AS _from",
        f"coalesce((_to - {origin}) DIV {unit}, {1 << num_bits}) AS _to",
        "_priority",
    )
    return checkpoint_rows(
        _max_priority_at_endpoints(scaled_intervals_df, key, num_bits)
        .join(intervals_df.select("_priority", "_fallback"), "_priority")
        .selectExpr(
            *quote_all(key),
            f"_point * {unit} + {origin} AS _at",
            "false AS _is_fact",
            "_fallback",
        )
    )


def _max_priority_at_endpoints(
    intervals_df: DataFrame, key: tuple[str, ...], num_bits: int
) -> DataFrame:
    """Return the maximum ``_priority`` of the intervals covering each interval endpoint, ``_point``.

    Intervals are half-open, ``[_from, _to)``, and lie between 0 and ``2**num_bits``. To avoid a pairwise
    join, each is decomposed into aligned power-of-two (dyadic) blocks, at most two per size, and each
    block keeps its maximum priority. A point falls in exactly one block of each size.
    """
    key_cols = quote_all(key)
    per_size_df = intervals_df.selectExpr(
        "*", f"explode(sequence(0, {num_bits})) AS _size"
    )
    # Only the first and last blocks inside an interval can have a parent block that extends outside it.
    edge_blocks = (
        "array(if(_first & 1 = 1, _first, NULL), if(_last & 1 = 0, _last, NULL))"
    )
    block_priority_df = (
        per_size_df.selectExpr(
            "*",
            "-shiftright(-_from, _size) AS _first",
            "shiftright(_to, _size) - 1 AS _last",
        )
        .filter("_first <= _last")
        .selectExpr("*", f"explode({edge_blocks}) AS _block")
        .filter("_block IS NOT NULL")
        .groupBy(*key_cols, "_size", "_block")
        .agg(expr("max(_priority) AS _priority"))
    )
    return (
        intervals_df.selectExpr(*key_cols, "explode(array(_from, _to)) AS _point")
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {num_bits})) AS _size")
        .selectExpr("*", "shiftright(_point, _size) AS _block")
        .join(prepare_skew_join_lookup(block_priority_df), [*key, "_size", "_block"])
        .groupBy(*key_cols, "_point")
        .agg(expr("max(_priority) AS _priority"))
    )
