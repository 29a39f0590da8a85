"""Helpers for reading a landing directory as a stream and writing the stream to a sink."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablecraft.session import make_work_path
from tablecraft.streaming.sinks import Sink


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in a directory. By default, each micro-batch reads all new files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start(
    stream_df: DataFrame,
    sink: Sink,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from ``checkpoint_path``, which must be on shared storage.

    The query polls for new files every ``trigger_interval``. If no interval is given, it processes
    all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(sink).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.trigger(**trigger).start()


def run_available_now(stream_df: DataFrame, sink: Sink, checkpoint_path: str) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    start(stream_df, sink, checkpoint_path).awaitTermination()
    # The stream writes through its own session, so this session's file listing may be stale.
    if sink.target.exists():
        sink.target.spark.catalog.refreshTable(str(sink.target))


def replay(
    batches: Iterable[DataFrame],
    schema: str,
    sink: Sink,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Replay static DataFrames through a stream and its sink, for example to backfill the target table.

    Each batch is appended to a new landing directory shared by the whole replay. The stream then
    resumes, processes the batch as a single micro-batch and stops.
    """
    spark = sink.target.spark
    work_dir = make_work_path(spark, "replay")
    parsed_schema = StructType.fromDDL(schema)
    for batch_df in batches:
        batch_df.select(*parsed_schema.names).to(parsed_schema).write.mode(
            "append"
        ).parquet(f"{work_dir}/landing")
        stream_df = read_file_stream(spark, f"{work_dir}/landing", parsed_schema)
        run_available_now(
            transform(stream_df) if transform else stream_df,
            sink,
            f"{work_dir}/checkpoint",
        )
