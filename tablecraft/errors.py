"""Exceptions raised by tablecraft."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class TablecraftError(Exception):
    """Base class for all tablecraft errors."""


class ConfigError(TablecraftError, ValueError):
    """A model, table or project has an invalid configuration."""


class MissingRelationError(TablecraftError):
    """A required table, view or input does not exist."""


class RelationKindError(TablecraftError):
    """The operation requires a table, but the relation is a view."""


class SchemaError(TablecraftError):
    """The data does not match the table schema, and the schema cannot be evolved to accept it."""


class InvalidKeyError(TablecraftError):
    """A unique key contains null or duplicate values."""


class BuildError(TablecraftError):
    """A node failed in a build that was required to succeed."""


class NonDeterministicQueryError(TablecraftError):
    """A query returned different rows when it was recomputed."""


class LateArrivingDataError(TablecraftError):
    """Rows arrived for an extract that the history table has already advanced past."""


class SeedError(TablecraftError):
    """Seed CSV files cannot be loaded as configured."""


class RejectedRecordsError(SeedError):
    """A load was aborted because it would have rejected ``count`` records."""

    def __init__(self, message: str, count: int):
        super().__init__(message)
        self.count = count


# Errors from failed queries or library validation, as opposed to Python bugs or interrupts.
QUERY_ERRORS = (PySparkException, Py4JJavaError, TablecraftError)
