"""Spark SQL expressions for splitting CSV records into fields and parsing them into typed values.

Spark's CSV reader accepts malformed quoting, and its casts accept ``1`` as a boolean and ``2020``
as a date. Seeds need strict validation of every record and value, so the formats are defined here.
"""

from __future__ import annotations

import re

from tablecraft.functions.datatypes import INTEGER_TYPES, canonical_type, is_string_type
from tablecraft.functions.sqltext import text_literal

# RFC 4180 quoting. The quantifiers are possessive, so matching takes linear time and constant
# stack space regardless of field length.
QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_RECORD_PATTERN = r'[^"\r\n]*+'

# Strict formats for typed values.
_INTEGER_PATTERN = r"-?[0-9]++(?:\.0++)?"
_NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"
_BOOLEAN_PATTERN = r"(?i:true|false)"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DATETIME_PATTERN = rf"{_DATE_PATTERN}(?:T{_TIME_PATTERN})?"

# Lenient formats, matched case-insensitively and ignoring leading and trailing spaces.
_LENIENT_INTEGER_PATTERN = r"[+-]?[0-9]++"
_LENIENT_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:E[+-]?[0-9]++)?"
_LENIENT_BOOLEAN_PATTERN = r"(?:TRUE|T|YES|Y|1|FALSE|F|NO|N|0)"
_LENIENT_DATETIME_PATTERN = (
    rf"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}(?:\.[0-9]{{1,6}})?)?"
)

# Candidate types for inference, in order of precedence. A column that matches none falls back to string.
INFERRED_TYPES = ("bigint", "double", "boolean", "date", "datetime")
_TYPE_WIDENING = {"bigint": "double", "date": "datetime"}


def full_match_sql(text: str, pattern: str) -> str:
    """Return a SQL predicate that is true when the entire text matches the pattern."""
    return f"({text} RLIKE " + text_literal(rf"\A{pattern}\z") + ")"


def has_valid_quoting_sql(record: str, bare_returns: bool = False) -> str:
    """Return a SQL predicate that checks RFC 4180 quoting. ``bare_returns`` also allows a CR outside quotes."""
    field_pattern = _field_pattern(bare_returns)
    return full_match_sql(record, rf"{field_pattern}(?:,{field_pattern})*+")


def parse_fields_sql(record: str, bare_returns: bool = False) -> str:
    """Return SQL that splits a record into unquoted, untrimmed fields, with empty fields as null.

    The expression evaluates to null if the record has malformed quoting.
    """
    raw_fields = f"regexp_extract_all(concat(',', {record}), {text_literal(f',({_field_pattern(bare_returns)})')}, 1)"
    unquoted_field = """replace(substr(_field, 2, length(_field) - 2), '""', '"')"""
    field_value = f"""CASE
        WHEN _field IN ('', '""') THEN NULL
        WHEN startswith(_field, '"') THEN {unquoted_field}
        ELSE _field
    END"""
    return f"""CASE
        WHEN {full_match_sql(record, _UNQUOTED_RECORD_PATTERN)}
            THEN transform(split({record}, ','), _field -> if(_field = '', NULL, _field))
        WHEN {has_valid_quoting_sql(record, bare_returns)} THEN transform({raw_fields}, _field -> {field_value})
    END"""


def parse_sql(field: str, data_type: str) -> str:
    """Return SQL that parses a field as ``data_type``, yielding null if it does not match the type's format.

    ``data_type`` is a canonical type name, or ``datetime`` for a strict ISO date-time. Types with
    no format defined here fall back to Spark's ``try_cast``.
    """
    if data_type == "string":
        return field
    if length_match := re.fullmatch(r"(?:var)?char\((\d+)\)", data_type):
        return f"if(length({field}) <= {length_match[1]}, {field}, NULL)"
    if data_type in INTEGER_TYPES:
        integer_part = f"substring_index({field}, '.', 1)"
        return f"if({full_match_sql(field, _INTEGER_PATTERN)}, try_cast({integer_part} AS {data_type}), NULL)"
    if data_type == "datetime":
        return f"if({full_match_sql(field, _DATETIME_PATTERN)}, try_cast({field} AS timestamp_ntz), NULL)"
    cast = f"try_cast({field} AS {data_type})"
    if data_type.startswith(("double", "float", "decimal")):
        return f"if({full_match_sql(field, _NUMBER_PATTERN)}, {cast}, NULL)"
    pattern = {"boolean": _BOOLEAN_PATTERN, "date": _DATE_PATTERN}.get(data_type)
    return f"if({full_match_sql(field, pattern)}, {cast}, NULL)" if pattern else cast


def convert_sql(field: str, data_type: str) -> str:
    """Return SQL like :func:`parse_sql`, but leniently accept padding, signs, exponents and yes/no booleans."""
    if is_string_type(data_type):
        return parse_sql(field, data_type)
    cast = f"try_cast(upper(trim({field})) AS {canonical_type(data_type)})"
    if data_type in ("double", "float"):
        cast = f"if(abs({cast}) < double('inf'), {cast}, NULL)"
    if data_type in INTEGER_TYPES:
        pattern = _LENIENT_INTEGER_PATTERN
    elif data_type.startswith(("double", "float", "decimal")):
        pattern = _LENIENT_NUMBER_PATTERN
    else:
        pattern = {
            "boolean": _LENIENT_BOOLEAN_PATTERN,
            "date": _DATE_PATTERN,
            "datetime": _LENIENT_DATETIME_PATTERN,
        }.get(data_type)
    return (
        f"if({full_match_sql(field, f'(?i) *+{pattern} *+')}, {cast}, NULL)"
        if pattern
        else parse_sql(field, data_type)
    )


def inferred_type_sql(field: str) -> str:
    """Return a SQL aggregate that selects the first of :data:`INFERRED_TYPES` matching every non-null value.

    Each value is mapped to a bitmask of its compatible types, which allows partial aggregation
    before the shuffle.
    """
    mask_cases = " ".join(
        f"WHEN {parse_sql(field, name)} IS NOT NULL THEN {_bits(name, _TYPE_WIDENING.get(name))}"
        for name in INFERRED_TYPES
    )
    column_mask = f"bit_and(CASE WHEN {field} IS NULL THEN {_bits(*INFERRED_TYPES)} {mask_cases} ELSE 0 END)"
    type_cases = " ".join(
        f"WHEN {column_mask} & {_bits(name)} != 0 THEN '{name}'"
        for name in INFERRED_TYPES
    )
    return f"CASE {type_cases} ELSE 'string' END"


def _field_pattern(bare_returns: bool) -> str:
    unquoted_char = r'[^",\n]' if bare_returns else r'[^",\r\n]'
    return rf'(?:"{QUOTED_TEXT_PATTERN}"|{unquoted_char}*+)'


def _bits(*type_names: str | None) -> int:
    return sum(
        1 << index for index, name in enumerate(INFERRED_TYPES) if name in type_names
    )
