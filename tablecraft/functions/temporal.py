"""Calendar arithmetic by warehouse unit names, and time conversions that no zone setting moves."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import extract, lit, timestamp_add
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from tablecraft.errors import ConfigError

# The unit names that models may use, with the calendar field that each stands for.
CALENDAR_UNITS = {
    "yyyy": "YEAR",
    "year": "YEAR",
    "mm": "MONTH",
    "mon": "MONTH",
    "month": "MONTH",
    "dd": "DAY",
    "day": "DAY",
    "hh": "HOUR",
    "hour": "HOUR",
    "mi": "MINUTE",
    "ss": "SECOND",
}
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 24 * 60 * 60 * MICROS_PER_SECOND

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def shift_time(
    time: Column | str, number: int | Column = 1, unit: str = "hour"
) -> Column:
    """Move a time by a number of units. A day that the new month lacks becomes its last day."""
    return timestamp_add(_calendar_field(unit), lit(number), time)


def date_part(time: Column | str, unit: str) -> Column:
    """One calendar field of a time as an integer, for example to derive a partition value."""
    return extract(lit(_calendar_field(unit)), time).cast("int")


def to_timestamp_ntz_sql(value: str, data_type: DataType) -> str:
    """An instant as its UTC wall-clock time. Values of other types are left as they are."""
    if isinstance(data_type, TimestampType):
        return from_ordinal_sql(f"unix_micros({value})", TimestampNTZType())
    return value


def to_ordinal_sql(value: str, data_type: DataType) -> str:
    """An integer, date or time as a bigint in the same order: days or microseconds since 1970."""
    if isinstance(data_type, TimestampNTZType):
        return f"timestampdiff(MICROSECOND, {_EPOCH}, {value})"
    if isinstance(data_type, TimestampType):
        return f"unix_micros({value})"
    if isinstance(data_type, DateType):
        return f"bigint(unix_date({value}))"
    if isinstance(data_type, IntegralType):
        return f"bigint({value})"
    raise ConfigError(
        f"expected an integer, a date or a time, not {data_type.simpleString()}"
    )


def from_ordinal_sql(ordinal: str, data_type: DataType) -> str:
    """The inverse of :func:`ordinal_sql`."""
    if isinstance(data_type, TimestampNTZType):
        return f"timestampadd(MICROSECOND, {ordinal}, {_EPOCH})"
    if isinstance(data_type, TimestampType):
        return f"timestamp_micros({ordinal})"
    if isinstance(data_type, DateType):
        return f"date_from_unix_date({ordinal})"
    return f"CAST({ordinal} AS {data_type.simpleString()})"


def _calendar_field(unit: str) -> str:
    if unit.lower() not in CALENDAR_UNITS:
        raise ConfigError(
            f"unknown unit {unit!r}; use one of {', '.join(CALENDAR_UNITS)}"
        )
    return CALENDAR_UNITS[unit.lower()]
