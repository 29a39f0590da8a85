"""Skew-tolerant window functions: lag, lead and forward fill within a key.

A window partitioned by key sends all of a key's rows to one task. This module samples the data to
find skewed keys and the split points that divide their ordered rows into slices. Windows then run
per slice, and the boundary value that each slice needs from the preceding or following slices is
joined from a table with one row per slice. Sampling only affects work distribution, never the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tablecraft.functions.sqltext import (
    Names,
    normalize_names,
    column_list,
    evaluate_once_sql,
    quote,
    quote_all,
)
from tablecraft.session import checkpoint_with_metrics

MIN_SLICE_ROWS_SETTING = "spark.tablecraft.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 100_000
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class KeyOrder:
    """The sort order within each key, and the split points for skewed keys.

    ``cuts`` holds a sorted array of up to ``max_cuts`` split points per skewed key, or is ``None`` if
    no key is skewed. It totals only a few points per shuffle partition, so it can be broadcast.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    max_cuts: int = 0

    @classmethod
    def plan(cls, rows: DataFrame, key: Names, order: Names) -> KeyOrder:
        """Compute split points for ``rows``. They also suit any data with a similar distribution."""
        unsliced = cls(normalize_names(key), normalize_names(order))
        conf = rows.sparkSession.conf
        num_slices = _SLICES_PER_TASK * int(conf.get("spark.sql.shuffle.partitions"))
        min_slice_rows = int(
            conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS))
        )
        row_count = rows.count()
        rows_per_slice = max(min_slice_rows, row_count / num_slices)
        if row_count < 2 * rows_per_slice:
            return unsliced
        rank_sql = (
            f"row_number() OVER (PARTITION BY {column_list(key)} ORDER BY _point)"
        )
        split_points_df, metrics = checkpoint_with_metrics(
            rows.selectExpr(*quote_all(key), f"{unsliced._point} AS _point")
            .sample(min(1.0, _SAMPLES_PER_SLICE / rows_per_slice), seed=0)
            .selectExpr("*", f"{rank_sql} AS _rank")
            .filter(f"_rank % {min(_SAMPLES_PER_SLICE, int(rows_per_slice))} = 0")
            .groupBy(*quote_all(key))
            .agg(expr("sort_array(collect_set(_point)) AS _cuts")),
            most="max(size(_cuts))",
        )
        return (
            cls(unsliced.key, unsliced.order, split_points_df, metrics["most"])
            if metrics["most"]
            else unsliced
        )

    def previous(self, rows: DataFrame, name: str, columns: Names) -> DataFrame:
        """Add a struct ``name`` with the previous row's ``columns``, or null for a key's first row."""
        return self._look(rows, {name: f"struct({column_list(columns)})"}, "lag")

    def following(self, rows: DataFrame, name: str, columns: Names) -> DataFrame:
        """Add a struct ``name`` with the next row's ``columns``, or null for a key's last row."""
        return self._look(rows, {name: f"struct({column_list(columns)})"}, "lead")

    def carry_forward(self, rows: DataFrame, /, **expressions: str) -> DataFrame:
        """Forward fill: add each named expression's last non-null value up to and including the current row."""
        return self._look(rows, expressions, "last")

    @property
    def _point(self) -> str:
        return f"struct({column_list(self.order)})"

    def _look(
        self, rows: DataFrame, expressions: dict[str, str], function: str
    ) -> DataFrame:
        """Apply a window function per slice, then fill nulls with boundary values from other slices."""
        partition_cols = self.key if self.cuts is None else (*self.key, "_slice")
        window = f"PARTITION BY {column_list(partition_cols)} ORDER BY {column_list(self.order)}"
        over = (
            f"IGNORE NULLS OVER ({window} ROWS UNBOUNDED PRECEDING)"
            if function == "last"
            else f"OVER ({window})"
        )
        window_exprs = [
            f"{function}({sql}) {over} AS {name}" for name, sql in expressions.items()
        ]
        if self.cuts is None:
            return rows.selectExpr("*", *window_exprs)
        with_splits_df = _left_join_null_safe(rows, self.cuts, self.key)
        skewed_df = self._slice(with_splits_df.filter("_cuts IS NOT NULL"))
        boundary_df = self._handed_over(
            skewed_df, expressions, backward=function != "lead"
        )
        fill_exprs = (
            f"coalesce({name}, {name}_handed) AS {name}" for name in expressions
        )
        windowed_df = self._slice(with_splits_df).selectExpr("*", *window_exprs)
        return _left_join_null_safe(
            windowed_df, boundary_df, partition_cols
        ).selectExpr(*quote_all(rows.columns), *fill_exprs)

    def _slice(self, rows: DataFrame) -> DataFrame:
        """Replace ``_cuts`` with ``_slice``, the number of split points at or before the row."""
        rows = rows.selectExpr("*", "0 AS _slice")
        # Unroll the binary search so that it stays within Spark codegen.
        for power in reversed(range(self.max_cuts.bit_length())):
            step = 1 << power
            reached_split = f"get(_cuts, _slice + {step - 1}) <= {self._point}"
            rows = rows.withColumn(
                "_slice",
                expr(evaluate_once_sql(f"_slice + if({reached_split}, {step}, 0)")),
            )
        return rows.drop("_cuts")

    def _handed_over(
        self, sliced_df: DataFrame, expressions: dict[str, str], *, backward: bool
    ) -> DataFrame:
        """Return each slice's nearest non-null value from all earlier (if ``backward``) or all later slices."""
        agg_function, direction = ("max_by", "ASC") if backward else ("min_by", "DESC")
        boundary_aggs = (
            expr(
                f"{agg_function}({sql}, if({sql} IS NULL, NULL, {self._point})) AS {name}"
            )
            for name, sql in expressions.items()
        )
        window = (
            f"PARTITION BY {column_list(self.key)} ORDER BY _slice {direction} "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        group_cols = [*quote_all(self.key), "_slice"]
        carry_exprs = (
            f"last({name}, true) OVER ({window}) AS {name}_handed"
            for name in expressions
        )
        has_value = " OR ".join(f"{sql} IS NOT NULL" for sql in expressions.values())
        boundary_df = (
            sliced_df.filter(has_value).groupBy(*group_cols).agg(*boundary_aggs)
        )
        all_slices_df = self.cuts.selectExpr(
            *quote_all(self.key), "explode(sequence(0, size(_cuts))) AS _slice"
        )
        return _left_join_null_safe(
            all_slices_df, boundary_df, (*self.key, "_slice")
        ).selectExpr(*group_cols, *carry_exprs)


def _left_join_null_safe(
    rows: DataFrame, lookup_df: DataFrame, join_keys: tuple[str, ...]
) -> DataFrame:
    """Left-join a broadcast lookup table on null-safe keys. Its size is bounded by the number of split points."""
    aliases = {name: f"_match{index}" for index, name in enumerate(join_keys)}
    join_condition = " AND ".join(
        f"{quote(name)} <=> {alias}" for name, alias in aliases.items()
    )
    broadcast_df = broadcast(lookup_df.withColumnsRenamed(aliases))
    return rows.join(broadcast_df, expr(join_condition), "left").drop(*aliases.values())
