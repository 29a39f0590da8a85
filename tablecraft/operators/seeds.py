"""Load CSV seed files into typed tables. Every record is either loaded or rejected."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.errors import ConfigError, RejectedRecordsError, SeedError
from tablecraft.functions.datatypes import canonical_type
from tablecraft.functions.sqltext import (
    Names,
    normalize_names,
    evaluate_once_sql,
    quote,
    quote_all,
    text_literal,
)
from tablecraft.operators.models import build_table
from tablecraft.session import reused
from tablecraft.sources.csv_fields import (
    INFERRED_TYPES,
    convert_sql,
    parse_fields_sql,
    inferred_type_sql,
    parse_sql,
)
from tablecraft.sources.csv_files import assemble_records, read_record_fragments
from tablecraft.tables.definition import EMPTY_SPEC, TableSpec
from tablecraft.tables.docs import persist_metadata
from tablecraft.tables.publishing import open_table, rebuild, replace_rows
from tablecraft.tables.relation import Relation
from tablecraft.tables.table import Table

log = logging.getLogger(__name__)


class BadValue(StrEnum):
    """How to handle a field that cannot be parsed as its column's type.

    ``REJECT`` rejects the record, ``NULL`` stores null for the field, and ``FAIL`` aborts the load.
    ``FAIL`` also aborts on a record with malformed quoting or the wrong number of fields.
    """

    REJECT = "reject"
    NULL = "null"
    FAIL = "fail"


@dataclass(frozen=True)
class Seed:
    """CSV parsing options. Types are inferred for columns not listed in ``column_types``.

    Attributes:
        loose: Parse declared types leniently, also accepting padded numbers, signs, exponents, booleans such
            as ``yes`` and ``0``, and timestamps with a space separator.
        bare_returns: Treat a carriage return in an unquoted field as text, which RFC 4180 forbids.
    """

    column_types: Mapping[str, str] = field(default_factory=dict)
    on_bad_value: BadValue | str = BadValue.REJECT
    loose: bool = False
    bare_returns: bool = False

    def __post_init__(self) -> None:
        if self.on_bad_value not in list(BadValue):
            raise ConfigError(f"on_bad_value must be one of {', '.join(BadValue)}")

    def declared_type(self, name: str) -> str | None:
        return next(
            (
                data_type
                for column, data_type in self.column_types.items()
                if column.lower() == name.lower()
            ),
            None,
        )

    def value_sql(self, index: int, name: str, data_type: str) -> str:
        """Return SQL that parses the field at ``index`` as ``data_type``, yielding null if it is invalid."""
        parse = convert_sql if self.loose and self.declared_type(name) else parse_sql
        return parse(f"fields[{index}]", data_type)


DEFAULT_SEED = Seed()


@dataclass(frozen=True)
class SeedReport:
    """The result of a seed load."""

    loaded: int
    rejected: int
    column_types: Mapping[str, str]
    full_refresh: bool

    @property
    def status(self) -> str:
        return f"{'CREATE' if self.full_refresh else 'INSERT'} {self.loaded}"


def load_seed(
    path: str,
    target: Relation,
    seed: Seed = DEFAULT_SEED,
    spec: TableSpec = EMPTY_SPEC,
    *,
    full_refresh: bool = False,
    quarantine: Relation | None = None,
    drop_rejected: bool = True,
    names: Sequence[str] | None = None,
    position_column: str | None = None,
    now: datetime | None = None,
) -> SeedReport:
    """Load a CSV file, or a directory of files with identical headers, using :func:`load_records`.

    If ``names`` is given, each file's header is skipped without being parsed. ``position_column`` adds a
    struct of each record's file and record number, which sorts in file order.
    """
    with reused(read_record_fragments(target.spark, path)) as fragments_df:
        records_df = assemble_records(fragments_df)
        return load_records(
            records_df.filter("record_no > 0"),
            names or _read_common_header(records_df, path),
            target,
            seed,
            spec,
            full_refresh=full_refresh,
            quarantine=quarantine,
            drop_rejected=drop_rejected,
            extra_columns=(
                {position_column: "struct(file, record_no)"}
                if position_column
                else None
            ),
            now=now,
        )


def load_records(
    records_df: DataFrame,
    names: Sequence[str],
    target: Relation,
    seed: Seed = DEFAULT_SEED,
    spec: TableSpec = EMPTY_SPEC,
    *,
    full_refresh: bool = False,
    quarantine: Relation | None = None,
    drop_rejected: bool = True,
    extra_columns: Mapping[str, str] | None = None,
    now: datetime | None = None,
) -> SeedReport:
    """Parse the data records in ``csv_text`` into the columns ``names`` and overwrite ``target`` with them.

    A rerun replaces the rows but keeps the table's schema, and fails if values no longer fit a previously
    inferred type. A full refresh rebuilds the schema. Rejected records overwrite ``quarantine``, with all
    columns of ``records_df``, a ``reason`` (``quoting``, ``field_count`` or ``value``) and, for a bad value,
    the first invalid ``column_name``. Without a quarantine table they are only counted, or fail the load
    if ``drop_rejected`` is false. ``extra_columns`` are SQL expressions over ``records_df`` to store as
    additional columns.
    """
    extra_columns = extra_columns or {}
    table = open_table(target)
    existing_table = None if full_refresh else table
    if existing_table:
        _require_same_columns(existing_table, [*names, *extra_columns])
    types = _get_known_types(names, seed, existing_table)
    declared_types = {
        name: data_type for name, data_type in types.items() if seed.declared_type(name)
    }
    validated_df = validate_records(
        records_df,
        names,
        {} if seed.on_bad_value == BadValue.NULL else declared_types,
        seed,
    )
    loaded_count, rejected_count, inferred_types = _count_records_and_infer_types(
        validated_df, names, types
    )
    if rejected_count and (
        seed.on_bad_value == BadValue.FAIL or not (quarantine or drop_rejected)
    ):
        truncated_df = validated_df.drop("fields").withColumn(
            "csv_text", F.expr("left(csv_text, 200)")
        )
        example = truncated_df.filter("reason IS NOT NULL").first()
        raise RejectedRecordsError(
            f"{rejected_count} records for {target} are invalid, such as {example}",
            rejected_count,
        )
    _require_values_fit_stored_types(
        validated_df,
        names,
        {name: types[name] for name in types.keys() - declared_types.keys()},
        target,
    )

    types = {name: types.get(name) or inferred_types[name] for name in names}
    value_exprs = {
        name: seed.value_sql(index, name, types[name])
        for index, name in enumerate(names)
    }
    valid_df = validated_df.filter("reason IS NULL").selectExpr(
        *(
            f"{expr} AS {quote(name)}"
            for name, expr in {**value_exprs, **extra_columns}.items()
        )
    )
    if quarantine:
        build_table(
            validated_df.filter("reason IS NOT NULL").drop("fields"),
            quarantine,
            now=now,
        )
    if existing_table:
        replace_rows(persist_metadata(existing_table, spec), valid_df, now)
    else:
        typed_spec = replace(spec, column_types={**types, **spec.column_types})
        rebuild(valid_df, target, typed_spec.define(valid_df), now)
    report = SeedReport(loaded_count, rejected_count, types, full_refresh)
    log.info("seed %s: %s, %d rejected", target, report.status, rejected_count)
    return report


def validate_records(
    records_df: DataFrame,
    names: Sequence[str],
    types: Mapping[str, str],
    seed: Seed = DEFAULT_SEED,
) -> DataFrame:
    """Add each record's parsed ``fields``, plus the rejection ``reason`` and ``column_name`` if it is invalid."""
    mismatch_sql = _first_type_mismatch_sql(names, types, seed)
    reason_sql = f"""CASE
        WHEN fields IS NULL THEN 'quoting'
        WHEN size(fields) != {len(names)} THEN 'field_count'
        WHEN column_name IS NOT NULL THEN 'value'
    END"""
    return (
        _parse_fields(records_df, seed.bare_returns)
        .selectExpr(
            "*", f"if(size(fields) = {len(names)}, {mismatch_sql}, NULL) AS column_name"
        )
        .selectExpr("*", f"{reason_sql} AS reason")
    )


def infer_types(
    headers_df: DataFrame, records_df: DataFrame, dataset_key: Names
) -> DataFrame:
    """Infer the column types of any number of datasets in a single pass over all their values.

    ``headers_df`` holds a ``names`` array per ``dataset_key``, and ``records_df`` holds the data as
    ``csv_text``. Returns ``column_index``, ``column_name``, ``inferred_type`` and ``n_values``, the count
    of non-empty values. Records are aggregated by field count before being joined to the headers,
    so the join processes only a few rows per dataset regardless of its size.
    """
    group_cols = [*quote_all(dataset_key), "n_fields", "column_index"]
    columns_df = headers_df.selectExpr(
        *quote_all(dataset_key),
        "size(names) AS n_fields",
        "posexplode(names) AS (column_index, column_name)",
    )
    inferred_df = (
        _parse_fields(records_df)
        .selectExpr(
            *quote_all(dataset_key),
            "size(fields) AS n_fields",
            "posexplode(fields) AS (column_index, field)",
        )
        .groupBy(*group_cols)
        .agg(
            F.expr(f"{inferred_type_sql('field')} AS type"),
            F.expr("count(field) AS n_values"),
        )
    )
    return columns_df.join(
        inferred_df, [*normalize_names(dataset_key), "n_fields", "column_index"], "left"
    ).selectExpr(
        *quote_all(dataset_key),
        "column_index",
        "column_name",
        f"coalesce(type, '{INFERRED_TYPES[0]}') AS inferred_type",
        "coalesce(n_values, 0) AS n_values",
    )


def _parse_fields(records_df: DataFrame, allow_bare_cr: bool = False) -> DataFrame:
    return records_df.selectExpr(
        "*",
        f"{evaluate_once_sql(parse_fields_sql('csv_text', allow_bare_cr))} AS fields",
    )


def _first_type_mismatch_sql(
    names: Sequence[str], types: Mapping[str, str], seed: Seed
) -> str:
    """Return SQL for the name of the first field that fails to parse as its type, or null if none does."""
    mismatch_exprs = [
        f"if(fields[{index}] IS NOT NULL AND {seed.value_sql(index, name, types[name])} IS NULL,"
        f" {text_literal(name)}, NULL)"
        for index, name in enumerate(names)
        if types.get(name, "string") != "string"
    ]
    return f"coalesce({', '.join([*mismatch_exprs, 'string(NULL)'])})"


def _require_values_fit_stored_types(
    validated_df: DataFrame,
    names: Sequence[str],
    stored_types: Mapping[str, str],
    target: Relation,
) -> None:
    """Raise ``SeedError`` if any value does not fit the type inferred by an earlier load."""
    if set(stored_types.values()) <= {"string"}:
        return
    mismatch_sql = _first_type_mismatch_sql(names, stored_types, DEFAULT_SEED)
    [(mismatched_cols,)] = (
        validated_df.filter("reason IS NULL")
        .selectExpr(f"sort_array(collect_set({mismatch_sql}))")
        .collect()
    )
    if mismatched_cols:
        raise SeedError(
            f"the values of {mismatched_cols} have outgrown their types in {target}; load it with a full refresh"
        )


def _read_common_header(records_df: DataFrame, path: str) -> list[str]:
    headers_df = records_df.filter("record_no = 0").selectExpr(
        f"coalesce({parse_fields_sql('csv_text')}, array(NULL)) AS names"
    )
    [(names, other_names)] = headers_df.selectExpr("min(names)", "max(names)").collect()
    if names is None:
        raise SeedError(f"{path} holds no header")
    if names != other_names:
        raise SeedError(
            f"the files in {path} have different headers: {names} and {other_names}"
        )
    if None in names or len({name.lower() for name in names}) < len(names):
        raise SeedError(
            f"the header of {path} has an unreadable, empty or repeated name: {names}"
        )
    return names


def _require_same_columns(table: Table, names: Sequence[str]) -> None:
    if set(map(str.lower, names)) != set(map(str.lower, table.definition.names)):
        raise SeedError(
            f"{table.relation} has the columns {table.definition.names}, not {names}; "
            "load it with a full refresh to change them"
        )


def _get_known_types(
    names: Sequence[str], seed: Seed, table: Table | None
) -> dict[str, str]:
    """Return the types that need no inference: those of ``table`` if given, otherwise the declared ones."""
    types = (
        {name: table.definition.column(name).data_type for name in names}
        if table
        else {}
    )
    for name in names:
        if (declared_type := seed.declared_type(name)) is None:
            # The catalog does not record that an inferred timestamp was parsed in the strict datetime format.
            if types.get(name) == canonical_type("datetime"):
                types[name] = "datetime"
            continue
        storage_type = canonical_type(declared_type)
        if (
            types.setdefault(name, storage_type) == storage_type
            and declared_type.lower() == "datetime"
        ):
            types[name] = "datetime"
    return types


def _count_records_and_infer_types(
    validated_df: DataFrame, names: Sequence[str], known_types: Mapping[str, str]
) -> tuple[int, int, dict[str, str]]:
    """Count the accepted and rejected records and infer the unknown column types in a single pass."""
    untyped_fields = {
        name: f"fields[{index}]"
        for index, name in enumerate(names)
        if name not in known_types
    }
    # Every accepted record yields at least one value, at position 0. A rejected record yields a null position.
    values_sql = f"if(reason IS NULL, array({', '.join(untyped_fields.values()) or 'string(NULL)'}), NULL)"
    profile = (
        validated_df.selectExpr(f"posexplode_outer({values_sql}) AS (place, field)")
        .groupBy("place")
        .agg(F.expr("count(*)"), F.expr(inferred_type_sql("field")))
        .collect()
    )
    counts = {index: count for index, count, _ in profile}
    types_by_index = {index: data_type for index, _, data_type in profile}
    inferred_types = {
        name: types_by_index.get(index, INFERRED_TYPES[0])
        for index, name in enumerate(untyped_fields)
    }
    return counts.get(0, 0), counts.get(None, 0), inferred_types
