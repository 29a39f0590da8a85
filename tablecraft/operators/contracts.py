"""Model contracts: the schema that a model guarantees to downstream consumers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tablecraft.errors import SchemaError
from tablecraft.functions.datatypes import canonical_type, field_type_name
from tablecraft.functions.sqltext import Names, normalize_names, quote_all
from tablecraft.tables.definition import TableSpec


@dataclass(frozen=True)
class ContractViolation:
    """A column-level contract violation: ``missing``, ``extra``, ``mistyped`` or ``null_values``."""

    problem: str
    column: str
    detail: str = ""

    def __str__(self) -> str:
        return f"{self.column}: {self.problem} {self.detail}".rstrip()


class ContractError(SchemaError):
    """Raised when a model violates its contract."""

    def __init__(self, violations: Sequence[ContractViolation]) -> None:
        super().__init__(
            "the model breaks its contract: " + "; ".join(map(str, violations))
        )
        self.violations = tuple(violations)


@dataclass(frozen=True)
class Contract:
    """A model's expected column names and types, in storage order, and its not-null constraints."""

    columns: Mapping[str, str]
    not_null: Names = ()

    def check_columns(self, df: DataFrame) -> None:
        """Validate column names and types, ignoring column order, without running the query."""
        actual_fields = {field.name.lower(): field for field in df.schema}
        violations = []
        for name, declared_type in self.columns.items():
            field = actual_fields.pop(name.lower(), None)
            if field is None:
                violations.append(ContractViolation("missing", name))
            elif not _type_matches(
                actual_type := field_type_name(field), canonical_type(declared_type)
            ):
                violations.append(
                    ContractViolation(
                        "mistyped", name, f"({actual_type}, not {declared_type})"
                    )
                )
        violations += [
            ContractViolation("extra", field.name) for field in actual_fields.values()
        ]
        if violations:
            raise ContractError(violations)

    def check_values(self, df: DataFrame) -> None:
        """Validate all not-null constraints in one pass. Parquet tables do not enforce them."""
        names = normalize_names(self.not_null)
        if not names:
            return
        [null_counts] = df.selectExpr(
            *(f"count_if({c} IS NULL)" for c in quote_all(names))
        ).collect()
        failures = [
            (name, count)
            for name, count in zip(names, null_counts, strict=True)
            if count
        ]
        if failures:
            raise ContractError(
                [
                    ContractViolation("null_values", c, f"({n} rows)")
                    for c, n in failures
                ]
            )

    def shape(self, df: DataFrame, spec: TableSpec) -> tuple[DataFrame, TableSpec]:
        """Validate the schema, then return ``df`` in the declared column order and ``spec`` with the declared types."""
        self.check_columns(df)
        typed_spec = replace(spec, column_types={**spec.column_types, **self.columns})
        return df.select(*quote_all(self.columns)), typed_spec


def _type_matches(actual_type: str, declared_type: str) -> bool:
    # A query cannot return varchar, so a string is accepted and the length is enforced on write.
    is_string_for_varchar = actual_type == "string" and declared_type.startswith(
        "varchar"
    )
    return is_string_for_varchar or actual_type.lower() == declared_type.lower()
