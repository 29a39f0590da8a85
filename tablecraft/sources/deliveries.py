"""Split a feed that contains multiple deliveries into separate batches for loading."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import TimestampType

from tablecraft.functions.sqltext import quote, value_literal


@dataclass(frozen=True)
class Delivery:
    """One batch, extract or revision, with its 1-based sequence number, identifying value and rows."""

    number: int
    value: Any
    rows: DataFrame


def split_deliveries(
    feed_df: DataFrame, column: str, rising_id: str | None = None
) -> list[Delivery]:
    """Return one delivery per distinct value of ``column``, in ascending order with nulls first.

    Only one row per delivery is collected to the driver, and each delivery is a filter on the feed.
    An empty feed yields one empty delivery so that the target table is still created.

    Spark cannot skip Parquet row groups using a ``timestamp_ntz`` predicate. If an integer column increases
    from one delivery to the next, pass it as ``rising_id`` to skip row groups by its range instead.
    """
    id_expr = quote(rising_id) if rising_id else "bigint(NULL)"
    id_range_expr = (
        f"if(count({id_expr}) = count(*), struct(min({id_expr}), max({id_expr})), NULL)"
    )
    id_ranges_df = feed_df.groupBy(quote(column)).agg(expr(id_range_expr))
    data_type = id_ranges_df.schema[0].dataType
    id_ranges = dict(id_ranges_df.collect()) or {None: None}
    deliveries = []
    for number, value in enumerate(
        sorted(id_ranges, key=lambda value: (value is not None, value)), start=1
    ):
        delivery_df = feed_df.filter(
            f"{quote(column)} <=> {value_literal(value, data_type)}"
        )
        if bounds := id_ranges[value]:
            delivery_df = delivery_df.filter(
                f"{id_expr} BETWEEN {bounds[0]} AND {bounds[1]}"
            )
        is_timestamp_ltz = value is not None and isinstance(data_type, TimestampType)
        deliveries.append(
            Delivery(
                number,
                value.astimezone(UTC) if is_timestamp_ltz else value,
                delivery_df,
            )
        )
    return deliveries
