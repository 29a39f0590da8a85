"""Per-partition and per-batch metadata for a table, stored in a small sidecar table.

Table properties would work for a few entries, but they are stored as a single catalog record that is
read in full on every lookup and rewritten on every update.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablecraft.session import create_report_df
from tablecraft.tables.partitions import Partition
from tablecraft.tables.relation import Relation

LEDGER_TABLE = "__tc_ledger"

_LEDGER_SCHEMA = (
    "table_id string, event string, subject array<string>, happened_at timestamp_ntz"
)


@dataclass(frozen=True)
class Ledger:
    """Event log for ``table_id``. Entries from an earlier table of the same name have a different ID and are ignored."""

    relation: Relation
    table_id: str | None

    def record(self, event: str, subjects: Iterable[Partition], now: datetime) -> None:
        """Append one entry per subject for the given event."""
        if entries := [
            (self.table_id, event, list(subject), now) for subject in subjects
        ]:
            spark = self.relation.spark
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.relation} ({_LEDGER_SCHEMA}) USING parquet"
            )
            create_report_df(spark, entries, _LEDGER_SCHEMA).coalesce(
                1
            ).write.insertInto(str(self.relation))

    def latest(self, event: str) -> dict[Partition, datetime]:
        """Return the latest timestamp of the given event for each subject."""
        if not self.relation.exists():
            return {}
        entries_df = (
            self.latest_entries()
            .filter(col("event") == event)
            .select("subject", "happened_at")
        )
        return {
            tuple(subject): happened_at for subject, happened_at in entries_df.collect()
        }

    def latest_entries(self) -> DataFrame:
        """Return the latest entry per event and subject, refreshing first to pick up writes from other sessions."""
        self.relation.spark.catalog.refreshTable(str(self.relation))
        entries_df = self.relation.read().filter(col("table_id") == self.table_id)
        return entries_df.groupBy("table_id", "event", "subject").agg(
            F.max("happened_at").alias("happened_at")
        )
