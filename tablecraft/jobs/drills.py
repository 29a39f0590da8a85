"""Recovery drills that inject crashes into loads and then restart them.

Run them against a new catalog or file system to verify that crash recovery works as expected.
"""

from __future__ import annotations

from contextlib import suppress
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.jobs.inputs import load_member_deliveries
from tablecraft.jobs.snapshots import MEMBER_TIMESTAMP_SNAPSHOT, VALIDITY_COLUMNS
from tablecraft.operators.batches import append_batches
from tablecraft.operators.snapshots import PARTITION_BY_CLOSED_ON_SPEC, run_snapshot
from tablecraft.sources.parquet import read_input
from tablecraft.tables.publishing import StepCallback
from tablecraft.tables.relation import Schema


class SimulatedCrash(BaseException):
    """Simulates a killed process. Extends ``BaseException`` to bypass ``except Exception`` cleanup handlers."""


def crash_at_step(step: str, occurrence: int = 1) -> StepCallback:
    """Return a progress callback that raises ``SimulatedCrash`` after the given occurrence of ``step``."""
    occurrence_counter = count(1)

    def on_step(completed_step: str) -> None:
        if completed_step == step and next(occurrence_counter) == occurrence:
            raise SimulatedCrash(step)

    return on_step


def snapshot_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build member history, recovering from crashes after staging in run 2 and before cleanup in run 3."""
    target = Schema.scratch(spark, "drills")["member_history"]
    crash_callbacks = {2: crash_at_step("staged"), 3: crash_at_step("merged")}
    for delivery in load_member_deliveries(
        spark, data_dir, "tier", "balance", "updated_at"
    ):
        if crash_callback := crash_callbacks.get(delivery.number):
            with suppress(SimulatedCrash):
                run_snapshot(
                    delivery.rows,
                    target,
                    MEMBER_TIMESTAMP_SNAPSHOT,
                    PARTITION_BY_CLOSED_ON_SPEC,
                    now=delivery.value,
                    on_step=crash_callback,
                )
        run_snapshot(
            delivery.rows,
            target,
            MEMBER_TIMESTAMP_SNAPSHOT,
            PARTITION_BY_CLOSED_ON_SPEC,
            now=delivery.value,
        )
    return target.read().select("member_id", "tier", "balance", *VALIDITY_COLUMNS)


def incremental_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and total amounts per batch and organisation after an append load crashes twice.

    The load crashes before batch 2 is published, and again before batch 3 is marked complete.
    """
    usage_df = read_input(spark, data_dir, "usage_batches").select(
        "row_id", "org_id", "amount", "batch_no"
    )
    target = Schema.scratch(spark, "drills")["usage_log"]
    # The first restart resumes from batch 2, so its second "published" step is batch 3.
    for crash_callback in (crash_at_step("staged", 2), crash_at_step("published", 2)):
        with suppress(SimulatedCrash):
            append_batches(usage_df, target, "batch_no", on_step=crash_callback)
    append_batches(usage_df, target, "batch_no")
    by_batch_and_org = target.read().groupBy("batch_no", "org_id")
    return by_batch_and_org.agg(
        F.count("*").alias("n_rows"), F.sum("amount").alias("total_amount")
    )
