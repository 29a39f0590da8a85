"""Parquet sources that are read by path rather than through the catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablecraft.errors import MissingRelationError
from tablecraft.functions.sqltext import quote


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet file or directory. Like a relation, it can be read, or referenced in SQL with ``str()``."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise MissingRelationError(f"{self.path} does not exist") from error
            raise

    def __str__(self) -> str:
        return f"parquet.{quote(self.path)}"


def get_input_source(spark: SparkSession, folder: str, name: str) -> ParquetSource:
    """Return the source for ``<name>.parquet`` in ``folder``."""
    return ParquetSource(spark, f"{folder}/{name}.parquet")


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a named input. A missing input fails fast, before anything is written."""
    return get_input_source(spark, folder, name).read()
