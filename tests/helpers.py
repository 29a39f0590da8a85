"""Helpers for building test data and comparing results with expected rows or DuckDB output."""

from __future__ import annotations

import math
import os
import tempfile
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from functools import cache
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from tablecraft import Relation, Schema
from tablecraft.session import local_session


@cache
def session() -> SparkSession:
    """Return the shared test session, tuned for compile time because the tests run thousands of tiny queries."""
    test_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="warehouse-"),
    }
    spark = local_session(extra=test_conf, task_attempts=2)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def data_dir(name: str) -> str:
    """Return the path to a generated warehouse dataset, such as ``sf0.001``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet dataset in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def make_df(schema_ddl: str, *rows: Sequence) -> DataFrame:
    """Create a small DataFrame in the test session from a DDL schema string and rows."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return session().createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def day(day_of_month: int) -> datetime:
    """Return midnight on the given day of January 2024."""
    return datetime(2024, 1, day_of_month)


def collect_sorted(source: DataFrame | Relation, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted for deterministic comparison."""
    df = source.read() if isinstance(source, Relation) else source
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows, including those with nested values, with nulls first."""
    return sorted(map(tuple, rows), key=_sort_key)


def list_relation_names(schema: Schema) -> list[str]:
    return [relation.name for relation in schema.relations()]


def list_data_files(relation: Relation, substring: str = "") -> set[str]:
    return {path for path in relation.read().inputFiles() if substring in path}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once ``df`` has been collected, this is the final adaptive plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``result_df`` has the same schema and rows as ``sql`` run in DuckDB over ``folder``."""
    expected = connect_duckdb(folder).sql(sql).to_arrow_table()
    expected_dtypes = [
        (f.name, from_arrow_type(f.type, True).simpleString()) for f in expected.schema
    ]
    assert result_df.dtypes == expected_dtypes
    actual_rows = _arrow_to_sorted_rows(result_df.toArrow())
    expected_rows = _arrow_to_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _arrow_to_sorted_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def _values_match(actual: object, expected: object) -> bool:
    """Compare floats with a tolerance, since sums depend on addition order. Compare other values exactly."""
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected


def _sort_key(value: object) -> tuple:
    if isinstance(value, dict):
        value = sorted(value.items())
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (0,) if value is None else (1, value)
