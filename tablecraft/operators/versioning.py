"""SCD Type 2 transforms: build initial versions, compute change sets, and apply them.

A history table contains the source columns plus four metadata columns. ``scd_id`` identifies a
version, ``valid_from`` and ``scd_updated_at`` hold its start time, and ``valid_to`` holds its
exclusive end time, which is null while the version is open.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, TimestampType

from tablecraft.errors import ConfigError, SchemaError
from tablecraft.functions.comparison import is_distinct_from_sql
from tablecraft.functions.hashing import version_id_sql
from tablecraft.functions.sqltext import (
    Names,
    normalize_names,
    quote,
    quote_all,
    time_literal,
)
from tablecraft.operators.keys import (
    latest_per_key,
    prepare_skew_join_lookup,
    require_unique_keys,
)
from tablecraft.session import resolve_run_time

HISTORY_COLUMNS = ("scd_updated_at", "valid_from", "valid_to", "scd_id")
CHANGE_TYPE = "change_type"
ALL_COLUMNS = "*"


class SourceKeys(StrEnum):
    """How a snapshot handles key uniqueness in its source.

    ``VALIDATE`` rejects null or duplicate keys before the history is modified. ``UNIQUE`` skips
    that validation, for sources that are unique by construction. ``ANY`` accepts the source as is,
    so the first run opens one version per source row.
    """

    VALIDATE = "validate"
    UNIQUE = "unique"
    ANY = "any"


@dataclass(frozen=True)
class Snapshot:
    """Key and change detection configuration for an SCD Type 2 snapshot.

    Attributes:
        key: One or more column names or SQL expressions.
        updated_at: The source's last-modified column. Without ``check``, a row has changed if this
            is strictly later than the ``valid_from`` of its open version.
        check: Columns to compare with the open version to detect changes; ``ALL_COLUMNS`` compares
            every source column. The new version starts at ``updated_at`` if that is set and has
            advanced, otherwise at the run time.
        close_deleted: Close the open versions of keys missing from the source, as of the run time.
        source_keys: See :class:`SourceKeys`.
        trust_updated_at: With ``check``, always use ``updated_at`` as the change time, even if it is null or has
            not advanced. A null timestamp closes no version, and a key never gets two versions with the same start.
    """

    key: Names
    updated_at: str | None = None
    check: Names = ()
    close_deleted: bool = False
    source_keys: SourceKeys | str = SourceKeys.VALIDATE
    trust_updated_at: bool = False

    def __post_init__(self) -> None:
        if not self.key or not (self.updated_at or self.check):
            raise ConfigError(
                "a snapshot needs a key, and either updated_at or columns to check"
            )
        if self.source_keys not in list(SourceKeys):
            raise ConfigError(f"source_keys must be one of {', '.join(SourceKeys)}")
        if self.trust_updated_at and not (self.check and self.updated_at):
            raise ConfigError(
                "trust_updated_at needs both updated_at and columns to check"
            )

    @property
    def keeps_one_open(self) -> bool:
        """Whether every run leaves at most one open version per key, later than all its other versions."""
        return self.source_keys != SourceKeys.ANY and not self.trust_updated_at

    def key_sql(self, df: DataFrame) -> list[str]:
        """Return the key as SQL expressions over the source or history DataFrame."""
        return [
            quote(part) if part in df.columns else part
            for part in normalize_names(self.key)
        ]

    def checked_fields(self, source_df: DataFrame) -> list[StructField]:
        """Return the source fields used for change detection."""
        if ALL_COLUMNS in normalize_names(self.check):
            return source_df.schema.fields
        if missing := [
            name
            for name in normalize_names(self.check)
            if not _find_field(source_df, name)
        ]:
            raise SchemaError(f"the snapshot checks {missing}, which its source lacks")
        return [_find_field(source_df, name) for name in normalize_names(self.check)]

    def validate_columns(self, source_df: DataFrame) -> None:
        """Raise if the source uses reserved column names or lacks a ``check`` column. Reads no data."""
        reserved = {*HISTORY_COLUMNS, CHANGE_TYPE}
        if conflicts := [
            name for name in source_df.columns if name.lower() in reserved
        ]:
            raise SchemaError(
                f"a snapshot's source cannot have columns named {conflicts}"
            )
        self.checked_fields(source_df)

    def validate_keys(self, source_df: DataFrame) -> None:
        """In ``VALIDATE`` mode, raise if the source (or its initial versions) has null or duplicate keys."""
        if self.source_keys == SourceKeys.VALIDATE:
            keys_df = source_df.selectExpr(*_aliased_key_exprs(self, source_df))
            require_unique_keys(keys_df, keys_df.columns, "the snapshot's source")


def build_initial_versions(
    source_df: DataFrame, snapshot: Snapshot, now: datetime | None = None
) -> DataFrame:
    """Build the initial history, with one open version per source row."""
    timestamp_type = _resolve_timestamp_type(source_df, snapshot.updated_at)
    start_sql = _valid_from_sql(
        snapshot, timestamp_type, time_literal(resolve_run_time(now), timestamp_type)
    )
    staged_df = source_df.selectExpr("*", f"{start_sql} AS _start")
    return staged_df.selectExpr(
        *quote_all(source_df.columns),
        *_open_version_exprs(staged_df, snapshot, timestamp_type),
    )


def compute_change_set(
    source_df: DataFrame,
    history_df: DataFrame,
    snapshot: Snapshot,
    now: datetime | None = None,
    *,
    one_open_per_key: bool = False,
) -> DataFrame:
    """Return the changes to apply: ``change_type``, the source columns and the four history columns.

    An ``insert`` is a new version for a new or changed key. An ``update`` identifies an outdated open
    version by ``scd_id`` and closes it at ``valid_to``. A ``delete`` does the same for a key that is
    missing from the source, and has null source columns.

    Only open versions are read, pruned to the key, the ID and the compared columns.
    ``one_open_per_key`` enables a cheaper query plan without affecting the result.
    """
    timestamp_type = _resolve_timestamp_type(history_df, "valid_from")
    now_sql = time_literal(resolve_run_time(now), timestamp_type)
    start_sql = _valid_from_sql(snapshot, timestamp_type, now_sql)
    stored_exprs, is_changed_sql = _build_change_detection(
        source_df, history_df, snapshot
    )
    incoming_df = source_df.selectExpr(
        "*",
        *_aliased_key_exprs(snapshot, source_df),
        f"{start_sql} AS _start",
        "true AS _here",
    )
    open_df = history_df.filter("valid_to IS NULL").selectExpr(
        *_aliased_key_exprs(snapshot, history_df),
        "scd_id AS _open_id",
        "valid_from AS _open_from",
        *stored_exprs,
    )
    joined_df = _join_open_versions_to_source(
        open_df, incoming_df, snapshot, one_open_per_key
    )
    if snapshot.check and snapshot.updated_at and not snapshot.trust_updated_at:
        adjusted_start_sql = f"if(_start <= _open_from, {now_sql}, _start) AS _start"
        joined_df = joined_df.selectExpr("* EXCEPT (_start)", adjusted_start_sql)
    change_types_sql = f"""CASE
        WHEN _here IS NULL THEN array('delete')
        WHEN _open_id IS NULL THEN array('insert')
        WHEN {is_changed_sql} THEN array('update', 'insert')
    END"""
    change_time_sql = f"if(_here, _start, {now_sql})"
    return (
        joined_df.selectExpr("*", f"explode({change_types_sql}) AS _type")
        .selectExpr(
            f"_type AS {CHANGE_TYPE}",
            *quote_all(source_df.columns),
            f"{change_time_sql} AS scd_updated_at",
            f"{change_time_sql} AS valid_from",
            f"if(_type = 'insert', NULL, {change_time_sql}) AS valid_to",
            f"if(_type = 'insert', {_scd_id_sql(joined_df, snapshot)}, _open_id) AS scd_id",
        )
        .dropDuplicates(["scd_id", CHANGE_TYPE])
    )


def get_versions_to_close(changes_df: DataFrame) -> DataFrame:
    """Return ``scd_id`` and ``_closed_at`` for each version that the change set closes."""
    return changes_df.filter(f"{CHANGE_TYPE} != 'insert'").selectExpr(
        "scd_id", "valid_to AS _closed_at"
    )


def close_versions(history_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Set ``valid_to`` on the versions that the change set closes. Already closed versions skip the join."""
    open_df = history_df.filter("valid_to IS NULL").join(
        get_versions_to_close(changes_df), "scd_id", "left"
    )
    open_df = open_df.drop("valid_to").withColumnRenamed("_closed_at", "valid_to")
    return history_df.filter("valid_to IS NOT NULL").unionByName(open_df)


def get_new_versions(
    history_df: DataFrame, changes_df: DataFrame, *, ids_are_new: bool = False
) -> DataFrame:
    """Return the change set's inserts whose ``scd_id`` is not already in the history, open or closed.

    Set ``ids_are_new`` to skip reading the history when all IDs are known to be new.
    """
    inserts_df = changes_df.filter(f"{CHANGE_TYPE} = 'insert'").drop(CHANGE_TYPE)
    if ids_are_new:
        return inserts_df
    # Semi join first to avoid shuffling the history's IDs when the change set is small.
    existing_ids_df = history_df.select("scd_id").join(
        inserts_df.select("scd_id"), "scd_id", "left_semi"
    )
    return inserts_df.join(existing_ids_df.distinct(), "scd_id", "left_anti")


def apply_changes(history_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply a change set to the history. Columns missing from either side are filled with nulls."""
    new_versions_df = get_new_versions(history_df, changes_df)
    return close_versions(history_df, changes_df).unionByName(
        new_versions_df, allowMissingColumns=True
    )


def _join_open_versions_to_source(
    open_df: DataFrame,
    incoming_df: DataFrame,
    snapshot: Snapshot,
    one_open_per_key: bool,
) -> DataFrame:
    """Join open versions to source rows by key, keeping new keys and, with ``close_deleted``, deleted keys."""
    join_keys = _key_aliases(snapshot)
    if one_open_per_key and snapshot.source_keys != SourceKeys.ANY:
        return incoming_df.join(
            open_df, join_keys, "full" if snapshot.close_deleted else "left"
        )
    # Spark cannot split skewed partitions on the nullable side of an outer join, and a malformed history may have
    # any number of versions per key. So deduplicate them for the anti join and put them on the left of the other join.
    new_rows_df = incoming_df.join(
        prepare_skew_join_lookup(open_df.select(*join_keys).distinct()),
        join_keys,
        "left_anti",
    )
    if snapshot.source_keys == SourceKeys.ANY:
        # Versions still present in the source stay open. The rest are compared with the latest row for their key.
        source_ids_df = incoming_df.selectExpr(
            f"{_scd_id_sql(incoming_df, snapshot)} AS _open_id"
        ).distinct()
        open_df = open_df.join(
            prepare_skew_join_lookup(source_ids_df), "_open_id", "left_anti"
        )
        incoming_df = prepare_skew_join_lookup(
            latest_per_key(incoming_df, join_keys, "_start")
        )
    matched_df = open_df.join(
        incoming_df, join_keys, "left" if snapshot.close_deleted else "inner"
    )
    return matched_df.unionByName(new_rows_df, allowMissingColumns=True)


def _key_aliases(snapshot: Snapshot) -> list[str]:
    return [f"_key{i}" for i in range(len(normalize_names(snapshot.key)))]


def _aliased_key_exprs(snapshot: Snapshot, df: DataFrame) -> list[str]:
    expr_alias_pairs = zip(snapshot.key_sql(df), _key_aliases(snapshot), strict=True)
    return [f"{expr} AS {alias}" for expr, alias in expr_alias_pairs]


def _find_field(df: DataFrame, name: str | None) -> StructField | None:
    return next((f for f in df.schema if name and f.name.lower() == name.lower()), None)


def _resolve_timestamp_type(df: DataFrame, column: str | None) -> str:
    """Return ``timestamp`` if the column is a ``TimestampType``, otherwise ``timestamp_ntz``."""
    field = _find_field(df, column)
    return (
        "timestamp"
        if field and isinstance(field.dataType, TimestampType)
        else "timestamp_ntz"
    )


def _valid_from_sql(snapshot: Snapshot, timestamp_type: str, now_sql: str) -> str:
    if not snapshot.updated_at:
        return now_sql
    start_sql = f"CAST({quote(snapshot.updated_at)} AS {timestamp_type})"
    return (
        f"coalesce({start_sql}, {now_sql})"
        if snapshot.check and not snapshot.trust_updated_at
        else start_sql
    )


def _scd_id_sql(df: DataFrame, snapshot: Snapshot) -> str:
    """Build the ``scd_id`` expression. Without ``check``, it hashes the source's ``updated_at`` without casting."""
    timestamp_col = "_start" if snapshot.check else quote(snapshot.updated_at)
    return version_id_sql(df, snapshot.key_sql(df), timestamp_col)


def _open_version_exprs(
    df: DataFrame, snapshot: Snapshot, timestamp_type: str
) -> list[str]:
    return [
        "_start AS scd_updated_at",
        "_start AS valid_from",
        f"CAST(NULL AS {timestamp_type}) AS valid_to",
        f"{_scd_id_sql(df, snapshot)} AS scd_id",
    ]


def _build_change_detection(
    source_df: DataFrame, history_df: DataFrame, snapshot: Snapshot
) -> tuple[list[str], str]:
    """Return the expressions to select from open versions and the SQL condition that detects a change."""
    if not snapshot.check:
        return [], "_start > _open_from"
    stored_exprs, conditions = [], []
    for i, field in enumerate(snapshot.checked_fields(source_df)):
        name = quote(field.name)
        if _find_field(history_df, field.name):
            stored_exprs.append(f"{name} AS _stored{i}")
            conditions.append(is_distinct_from_sql(name, f"_stored{i}", field.dataType))
        else:
            conditions.append(f"{name} IS NOT NULL")
    if snapshot.trust_updated_at:
        return stored_exprs, " OR ".join(conditions)
    # Only a later start time can supersede the open version, so replaying a run is safe.
    return (
        stored_exprs,
        f"({' OR '.join(conditions)}) AND (_start > _open_from) IS NOT FALSE",
    )
