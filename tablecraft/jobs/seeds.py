"""Jobs that load the archived CSV datasets: tariffs, contacts and depots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, split

from tablecraft.jobs.inputs import NIGHTLY_RUN_TIME, ensure_string_column
from tablecraft.jobs.snapshots import VALIDITY_COLUMNS
from tablecraft.operators.keys import latest_per_key
from tablecraft.operators.seeds import (
    BadValue,
    Seed,
    infer_types,
    load_records,
    load_seed,
)
from tablecraft.operators.snapshots import PARTITION_BY_CLOSED_ON_SPEC, run_snapshot
from tablecraft.operators.versioning import Snapshot, SourceKeys
from tablecraft.session import checkpoint_rows, make_work_path
from tablecraft.sources.csv_files import write_records
from tablecraft.sources.deliveries import split_deliveries
from tablecraft.sources.parquet import read_input
from tablecraft.tables.relation import Schema

# Column types that downstream consumers expect for each dataset.
TARIFF_TYPES = {
    "code": "bigint",
    "title": "string",
    "price": "double",
    "seats": "bigint",
    "active": "boolean",
    "starts_on": "date",
    "opens_at": "string",
    "changed_at": "datetime",
}
CONTACT_TYPES = {
    "id": "bigint",
    "name": "string",
    "some_date": "datetime",
    "last_initial": "string",
}
DEPOT_TYPES = {
    "depot_no": "bigint",
    "town": "string",
    "docks": "bigint",
    "capacity": "bigint",
    "barcode": "bigint",
    "staffed": "string",
    "built_in": "string",
    "opened_on": "date",
    "audited_at": "string",
    "remark": "string",
}
CONTACTS_SEED = Seed(CONTACT_TYPES, BadValue.NULL)


def seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tariff CSV files, inferring column types from all values.

    If invalid values make the inferred schema differ from the expected one, the table keeps the inferred
    schema. A second table is then loaded and returned, with the expected types and those values set to null.
    """
    csv_dir = _write_tariff_csvs(spark, data_dir)
    schema = Schema.scratch(spark, "seeds")
    if load_seed(csv_dir, schema["tariffs"]).column_types == TARIFF_TYPES:
        return schema["tariffs"].read()
    load_seed(
        csv_dir, schema["tariffs_in_usual_types"], Seed(TARIFF_TYPES, BadValue.NULL)
    )
    return schema["tariffs_in_usual_types"].read()


def seed_cast_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load manually maintained depots, casting padded numbers, exponents, 0/1 flags and dates to declared types."""
    column_types = {
        "depot_no": "bigint",
        "town": "string",
        "docks": "double",
        "capacity": "double",
        "staffed": "boolean",
        "audited_at": "datetime",
    }
    csv_dir = write_dataset_csvs(
        read_input(spark, data_dir, "csv_records"), "depots", 1, list(DEPOT_TYPES)
    )
    target = Schema.scratch(spark, "seeds")["depots"]
    load_seed(csv_dir, target, Seed(column_types, loose=True))
    return target.read().select(*column_types)


def load_tickets(spark: SparkSession, path: str) -> DataFrame:
    """Load the help desk export, a single large CSV file with multiline ticket bodies, in parallel."""
    column_types = {
        "ticket_id": "bigint",
        "opened_at": "datetime",
        "subject": "string",
        "body": "string",
    }
    target = Schema.scratch(spark, "seeds")["tickets"]
    load_seed(
        path, target, Seed(column_types, bare_returns=True), names=list(column_types)
    )
    return target.read()


def seed_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tariffs with explicit column types to preserve leading zeros in codes and exact prices."""
    column_types = {
        "code": "string",
        "title": "string",
        "price": "decimal(10,2)",
        "seats": "int",
    }
    target = Schema.scratch(spark, "seeds")["tariffs"]
    load_seed(_write_tariff_csvs(spark, data_dir), target, Seed(column_types))
    return target.read().select(*column_types)


def seed_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts table after each of four loads: revisions 1, 2, 2 again, and 3 as a full refresh."""
    archive_df = read_input(spark, data_dir, "csv_records")
    csv_dirs = {
        revision: write_contact_csvs(archive_df, revision) for revision in (1, 2, 3)
    }
    target = Schema.scratch(spark, "seeds")["contacts"]
    state_dfs = []
    for load_no, revision in enumerate((1, 2, 2, 3), start=1):
        load_seed(csv_dirs[revision], target, CONTACTS_SEED, full_refresh=revision == 3)
        state_df = ensure_string_column(target.read(), "last_initial").selectExpr(
            f"{load_no} AS load_no", "*"
        )
        state_dfs.append(checkpoint_rows(state_df))
    return reduce(DataFrame.union, state_dfs)


def seed_to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build contact history by loading one revision per nightly run and snapshotting it on ``some_date``.

    Each revision is deduplicated by id, keeping the last record in file order.
    """
    archive_df = read_input(spark, data_dir, "csv_records").filter(
        "dataset = 'contacts'"
    )
    schema = Schema.scratch(spark, "seeds")
    contacts_table = schema["contacts"]
    history_table = schema["contact_history"]
    snapshot = Snapshot("id", updated_at="some_date", source_keys=SourceKeys.UNIQUE)
    for revision in split_deliveries(archive_df, "revision"):
        csv_dir = write_contact_csvs(archive_df, revision.value or 0, in_order=True)
        load_seed(
            csv_dir,
            contacts_table,
            CONTACTS_SEED,
            full_refresh=True,
            position_column="position",
        )
        latest_df = latest_per_key(contacts_table.read(), "id", "position").drop(
            "position"
        )
        run_snapshot(
            latest_df,
            history_table,
            snapshot,
            PARTITION_BY_CLOSED_ON_SPEC,
            now=NIGHTLY_RUN_TIME + timedelta(days=revision.number),
        )
    return ensure_string_column(history_table.read(), "last_initial").select(
        "id", "name", "last_initial", *VALIDITY_COLUMNS
    )


def seed_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every archived dataset and revision."""
    archive_df = read_input(spark, data_dir, "csv_records")
    dataset_key = ("dataset", "revision")
    headers_df = archive_df.filter("record_no = 0").groupBy(*dataset_key)
    headers_df = headers_df.agg(
        split(min_by("csv_text", "record_id"), ",").alias("names")
    )
    return infer_types(headers_df, archive_df.filter("record_no != 0"), dataset_key)


def seed_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually maintained depots and return the quarantined records with their rejection reasons."""
    records_df = _filter_data_records(
        read_input(spark, data_dir, "csv_records"), "depots", 1
    )
    id_columns = ("record_id", "file_id", "record_no")
    schema = Schema.scratch(spark, "seeds")
    load_records(
        records_df.select(*id_columns, "csv_text"),
        list(DEPOT_TYPES),
        schema["depots"],
        Seed(DEPOT_TYPES),
        quarantine=schema["rejected_depots"],
    )
    return (
        schema["rejected_depots"]
        .read()
        .select(*id_columns, "reason", "column_name", "csv_text")
    )


def write_contact_csvs(
    archive_df: DataFrame, revision: int, *, in_order: bool = False
) -> str:
    """Write a contacts revision as CSV files and return the directory. Revision 3 added ``last_initial``."""
    column_names = list(CONTACT_TYPES) if revision >= 3 else list(CONTACT_TYPES)[:-1]
    return write_dataset_csvs(
        archive_df, "contacts", revision, column_names, in_order=in_order
    )


def write_dataset_csvs(
    archive_df: DataFrame,
    dataset: str,
    revision: int,
    column_names: Sequence[str],
    *,
    in_order: bool = False,
) -> str:
    """Write an archived dataset revision as CSV files with the given header and return the new directory."""
    csv_dir = make_work_path(archive_df.sparkSession, "csv")
    write_records(
        _filter_data_records(archive_df, dataset, revision),
        ",".join(column_names),
        csv_dir,
        "record_id" if in_order else None,
    )
    return csv_dir


def _write_tariff_csvs(spark: SparkSession, data_dir: str) -> str:
    return write_dataset_csvs(
        read_input(spark, data_dir, "csv_records"), "tariffs", 1, list(TARIFF_TYPES)
    )


def _filter_data_records(
    archive_df: DataFrame, dataset: str, revision: int
) -> DataFrame:
    return archive_df.filter(col("dataset") == dataset).filter(
        f"revision = {revision} AND record_no != 0"
    )
