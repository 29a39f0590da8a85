"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    min_by,
    pmod,
    sort_array,
    xxhash64,
)

from tablecraft.errors import ConfigError
from tablecraft.functions.sqltext import quote
from tablecraft.llm.arrays import CHUNK_BYTES, iter_chunks, release_memory
from tablecraft.session import settings, make_unique_name, make_work_path

MAX_BROADCAST_ROWS = 500_000
SMALL_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": CHUNK_BYTES * 7 // 8
}


def column(name: str) -> Column:
    """Reference a column by its exact name, quoting any special characters."""
    return col(quote(name))


def to_valid_utf8(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(column(name).cast("string"))


def text_or_empty(name: str) -> Column:
    """Apply :func:`to_valid_utf8` and replace nulls with an empty string."""
    return coalesce(to_valid_utf8(name), lit(""))


def row_key(id_column: str, content: Column) -> Column:
    """Build a key that distinguishes rows with null or duplicate ids by content hash. It sorts by id, nulls last."""
    row_id = column(id_column)
    return F.struct(
        row_id.isNull().alias("unnamed"),
        row_id.alias("id"),
        xxhash64(content).alias("content"),
    )


def apply_in_chunks(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    max_chunk_size: int = CHUNK_BYTES,
) -> Column:
    """Apply an Arrow array function to a string or array column in chunks of bounded size."""

    def apply(batch: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(chunk) for chunk in iter_chunks(batch, max_chunk_size)]
        )
        release_memory()
        return results

    # Mark the UDF nondeterministic so the optimizer does not inline it into a downstream filter and run it twice.
    return arrow_udf(apply, return_type).asNondeterministic()(values)


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to one chunk, instead of up to 64 MB, for the rest of the session.

    The JVM and the Python worker each hold several copies of a batch and its results, so this saves a few hundred
    megabytes per executor. Results are unaffected.
    """
    for name, value in SMALL_ARROW_BATCH_CONF.items():
        spark.conf.set(name, value)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any existing columns with the same names."""
    temp_col = make_unique_name("_fields")
    df = df.withColumn(temp_col, struct)
    field_names = df.schema[temp_col].dataType.names
    return df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage and read it back, so that it survives executor loss.

    Upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = make_work_path(spark, label)
    with settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    ):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if its row count is small. Otherwise joins shuffle."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def sample_per_label(
    examples: DataFrame, sample_size: int, max_labels: int
) -> dict[str, list[str]]:
    """Sample up to ``sample_size`` distinct entries of ``value`` for each non-null ``label``.

    Values are hashed into ``sample_size`` buckets, and each bucket keeps the value with the smallest hash. This is
    a plain aggregation: each task shuffles one row per bucket, and the sample is unaffected by duplicates or
    partitioning.
    """
    value_hash = xxhash64("value")
    samples = (
        examples.filter("label IS NOT NULL AND value IS NOT NULL")
        .groupBy("label", pmod(value_hash, lit(sample_size)))
        .agg(min_by("value", value_hash).alias("value"))
        .groupBy("label")
        .agg(sort_array(collect_list("value")))
        .orderBy("label")
        .take(max_labels + 1)
    )
    if len(samples) > max_labels:
        raise ConfigError(f"the examples have more than {max_labels} labels")
    return dict(samples)
