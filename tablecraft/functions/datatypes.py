"""Type name normalization and type widening rules."""

from __future__ import annotations

import re

from pyspark.errors import PySparkException
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from tablecraft.errors import ConfigError
from tablecraft.functions.sqltext import quote, text_literal

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
MAX_DECIMAL_PRECISION = 38

# Spark reports varchar(n) columns as strings and stores the declared type under this metadata key.
_CHAR_VARCHAR_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"
_VARCHAR_PATTERN = r"\Avarchar\(([0-9]+)\)\z"
_DECIMAL_PATTERN = r"\Adecimal\(([0-9]{1,9}),([0-9]{1,9})\)\z"


def type_name(data_type: DataType) -> str:
    """Return the DDL string for a type, ignoring nullability."""
    if isinstance(data_type, ArrayType):
        return f"array<{type_name(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"map<{type_name(data_type.keyType)},{type_name(data_type.valueType)}>"
    if isinstance(data_type, StructType):
        fields = (
            f"{_quote_field_name(field.name)}:{type_name(field.dataType)}"
            for field in data_type
        )
        return f"struct<{','.join(fields)}>"
    return data_type.simpleString()


def field_type_name(field: StructField) -> str:
    """Return a column's type name, preserving any ``varchar`` length."""
    return field.metadata.get(_CHAR_VARCHAR_METADATA_KEY) or type_name(field.dataType)


def is_string_type(name: str) -> bool:
    """Return whether a canonical type name is ``string``, ``varchar`` or ``char``."""
    return name.startswith(("string", "varchar", "char"))


def canonical_type(declared_type: str) -> str:
    """Normalize a declared type to its catalog name. ``datetime`` is an alias for ``timestamp_ntz``."""
    if re.search(r"(?i)\bdecimal\b(?!\s*(:|\(\s*\d+\s*,))", declared_type):
        raise ConfigError(
            f"{declared_type!r} needs a precision and a scale, or it would drop fractions"
        )
    try:
        ddl = re.sub(r"(?i)\bdatetime\b(?!\s*:)", "timestamp_ntz", declared_type)
        return type_name(DataType.fromDDL(ddl))
    except PySparkException as error:
        raise ConfigError(f"{declared_type!r} is not a column type") from error


def common_type_sql(left: str, right: str) -> str:
    """Return SQL for the narrowest lossless common type of two types, or null if there is none.

    ``left`` and ``right`` are SQL expressions that evaluate to lowercase type names without spaces.
    Only integers, varchars and decimals are widened, each within its own type family.
    """
    integer_digits = f"greatest({_precision_sql(left)} - {_scale_sql(left)}, {_precision_sql(right)} - {_scale_sql(right)})"
    scale = f"greatest({_scale_sql(left)}, {_scale_sql(right)})"
    return f"""CASE
        WHEN {left} = {right} THEN {left}
        WHEN {_integer_rank_sql(left)} >= {_integer_rank_sql(right)} THEN {left}
        WHEN {_integer_rank_sql(left)} < {_integer_rank_sql(right)} THEN {right}
        WHEN {_string_length_sql(left)} >= {_string_length_sql(right)} THEN {left}
        WHEN {_string_length_sql(left)} < {_string_length_sql(right)} THEN {right}
        WHEN {_scale_sql(left)} IS NOT NULL AND {_scale_sql(right)} IS NOT NULL
            AND {integer_digits} + {scale} <= {MAX_DECIMAL_PRECISION}
            THEN concat('decimal(', {integer_digits} + {scale}, ',', {scale}, ')')
    END"""


def _quote_field_name(name: str) -> str:
    return name if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name) else quote(name)


def _integer_rank_sql(type_expr: str) -> str:
    when_clauses = " ".join(
        f"WHEN '{integer_type}' THEN {rank}"
        for rank, integer_type in enumerate(INTEGER_TYPES)
    )
    return f"CASE {type_expr} {when_clauses} END"


def _string_length_sql(type_expr: str) -> str:
    length = f"try_cast(regexp_extract({type_expr}, {text_literal(_VARCHAR_PATTERN)}) AS double)"
    return f"if({type_expr} = 'string', double('Infinity'), {length})"


def _precision_sql(type_expr: str) -> str:
    return f"try_cast(regexp_extract({type_expr}, {text_literal(_DECIMAL_PATTERN)}, 1) AS bigint)"


def _scale_sql(type_expr: str) -> str:
    return f"try_cast(regexp_extract({type_expr}, {text_literal(_DECIMAL_PATTERN)}, 2) AS bigint)"
