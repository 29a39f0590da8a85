"""Spark session helpers: scoped configuration, the shared work directory, caching and the run timestamp."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tablecraft.errors import ConfigError


def local_session(
    cores: int | str = "*",
    extra: Mapping[str, str] | None = None,
    task_attempts: int | None = None,
) -> SparkSession:
    """Start a local-mode session for development. On a cluster, create your own session instead."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        **(extra or {}),
    }
    master = f"local[{cores},{task_attempts}]" if task_attempts else f"local[{cores}]"
    return (
        SparkSession.builder.master(master)
        .appName("tablecraft")
        .config(map=config)
        .getOrCreate()
    )


@contextmanager
def settings(
    spark: SparkSession, values: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_values = {}
    try:
        for key, value in values.items():
            previous_value = spark.conf.get(key, None)
            spark.conf.set(key, value)
            previous_values[key] = previous_value
        yield
    finally:
        for key, previous_value in previous_values.items():
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ConfigError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tablecraft-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_unique_name(prefix: str) -> str:
    """Return a name that starts with ``prefix`` and is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def make_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/tablecraft/{make_unique_name(prefix)}"


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint like :func:`checkpoint_rows` and compute the named SQL aggregates in the same pass."""
    observation = Observation()
    metric_exprs = (expr(f"{sql} AS `{name}`") for name, sql in metrics.items())
    return checkpoint_rows(rows.observe(observation, *metric_exprs)), observation.get


@contextmanager
def reused(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. An already cached DataFrame is left unchanged."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    # Let AQE coalesce the cached partitions, which would otherwise be written as many small files.
    aqe_conf = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    with settings(rows.sparkSession, aqe_conf):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a small report (one row per table, test or node) without running a Spark job."""
    schema = StructType.fromDDL(schema_ddl)
    rows = list(rows)
    column_values = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(column_values), schema)


def resolve_run_time(now: datetime | None = None) -> datetime:
    """Return the run timestamp as a naive UTC datetime: ``now`` if given, otherwise the current time."""
    now = now or datetime.now(UTC)
    return now.astimezone(UTC).replace(tzinfo=None) if now.tzinfo else now
