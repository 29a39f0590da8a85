"""Deduplication and key uniqueness checks that tolerate heavily skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablecraft.errors import InvalidKeyError
from tablecraft.functions.comparison import comparable_columns_sql, contains_map_type
from tablecraft.functions.sqltext import (
    Names,
    all_not_null_sql,
    normalize_names,
    column_list,
    quote,
    quote_all,
)


def latest_per_key(df: DataFrame, key: Names, order_by: Names) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key. Rows with a null in the key are dropped.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    key = normalize_names(key)
    key_names = {name.lower() for name in key}
    non_key_columns = [name for name in df.columns if name.lower() not in key_names]
    latest_sql = f"max_by(struct({column_list(non_key_columns)}), struct({column_list(order_by)})) AS _latest"
    return (
        df.filter(all_not_null_sql(key))
        .groupBy(*quote_all(key))
        .agg(expr(latest_sql))
        .selectExpr(
            *(
                f"_latest.{quote(c)}" if c in non_key_columns else quote(c)
                for c in df.columns
            )
        )
    )


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return the distinct rows, even if the schema contains map types."""
    if not contains_map_type(df.schema):
        return df.distinct()
    keyed_df = df.selectExpr(
        "*", f"struct({comparable_columns_sql(df.schema)}) AS _identity"
    )
    return keyed_df.dropDuplicates(["_identity"]).drop("_identity")


def require_unique_keys(df: DataFrame, key: Names, dataset_name: str) -> None:
    """Raise :class:`InvalidKeyError` if any key is duplicated or contains a null."""
    key = normalize_names(key)
    [(invalid_count, example_key)] = (
        df.groupBy(*quote_all(key))
        .agg(expr("count(*) AS _rows"))
        .filter(f"_rows > 1 OR NOT ({all_not_null_sql(key)})")
        .selectExpr("count(*)", f"min(string(struct({column_list(key)})))")
        .collect()
    )
    if invalid_count:
        raise InvalidKeyError(
            f"{dataset_name} has {invalid_count} null or repeated keys, such as {example_key}"
        )


def prepare_skew_join_lookup(df: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame before joining it to a table with a potentially skewed join key.

    Adaptive query execution splits a skewed join only if both sides are shuffled for that join. An
    aggregate on the join key would reuse its existing partitioning, so the rebalance hint discards it.
    """
    return df.hint("rebalance")
