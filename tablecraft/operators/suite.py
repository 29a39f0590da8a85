"""Declarative data quality checks and functions to run them as a suite."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from tablecraft.errors import QUERY_ERRORS
from tablecraft.functions.sqltext import (
    Names,
    all_not_null_sql,
    quote,
    quote_all,
    text_literal,
)
from tablecraft.operators import checks
from tablecraft.operators.models import build_table
from tablecraft.session import create_report_df
from tablecraft.tables.relation import Relation

log = logging.getLogger(__name__)


class Check(ABC):
    """A data quality check on one model. It passes if it finds no failures."""

    @abstractmethod
    def failures(self, df: DataFrame) -> DataFrame:
        """Return one row per failure."""

    def failure_count(self, df: DataFrame) -> DataFrame:
        """Return a single row with the failure count in ``n_failures``."""
        return self.failures(df).selectExpr("count(*) AS n_failures")


class RowCheck(Check):
    """A check that evaluates each row independently. All row checks share one scan of the model."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a condition that is true for failing rows."""

    def failures(self, df: DataFrame) -> DataFrame:
        return df.filter(self.fails())


class ValueCheck(Check):
    """A check based on row counts per value. All value checks share one aggregation over the model."""

    min_rows = 1

    @abstractmethod
    def value(self) -> Column:
        """Return the expression to group by, which is null for rows that cannot fail."""

    def tally(self, counts_df: DataFrame, value_col: str) -> DataFrame:
        """Replace ``value_col`` with the failure count for each value, given its ``n_rows``."""
        return counts_df.withColumn(value_col, col(value_col).isNotNull().cast("long"))


@dataclass(frozen=True)
class FailsWhen(RowCheck):
    """Report a failure for each row that matches the condition."""

    condition: Column | str

    def fails(self) -> Column:
        return checks.as_condition(self.condition)


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Report a failure for each row where the column is null."""

    column: str

    def fails(self) -> Column:
        return isnull(quote(self.column))


@dataclass(frozen=True)
class Unique(ValueCheck):
    """Report a failure for each non-null key that occurs more than once."""

    key: Names
    min_rows = 2

    def failures(self, df: DataFrame) -> DataFrame:
        return checks.unique(df, self.key)

    def value(self) -> Column:
        first_col, *other_cols = quote_all(self.key)
        return (
            when(expr(all_not_null_sql(self.key)), struct(first_col, *other_cols))
            if other_cols
            else col(first_col)
        )


@dataclass(frozen=True)
class AcceptedValues(ValueCheck):
    """Report a failure for each distinct non-null value that is not in ``values``."""

    column: str
    values: Collection

    def failures(self, df: DataFrame) -> DataFrame:
        return checks.accepted_values(df, {self.column: self.values})

    def value(self) -> Column:
        return when(
            checks.is_not_accepted(self.column, self.values),
            col(quote(self.column)).cast("string"),
        )


@dataclass(frozen=True)
class Relationship(ValueCheck):
    """Check referential integrity: a row fails if its non-null ``column`` is not in the parent's ``field``."""

    column: str
    parent: DataFrame
    field: str | None = None

    def failures(self, df: DataFrame) -> DataFrame:
        return checks.relationships(df, self.column, self.parent, self.field)

    def value(self) -> Column:
        return col(quote(self.column))

    def tally(self, counts_df: DataFrame, value_col: str) -> DataFrame:
        flagged_df = checks.flag_orphans(
            counts_df, value_col, self.parent, "is_orphan", self.field or self.column
        )
        return flagged_df.withColumn(value_col, expr("if(is_orphan, n_rows, 0)")).drop(
            "is_orphan"
        )


@dataclass(frozen=True)
class Equals(Check):
    """Report a failure for each distinct row whose count differs between the two DataFrames."""

    other: DataFrame

    def failures(self, df: DataFrame) -> DataFrame:
        return checks.differences(df, self.other)


@dataclass(frozen=True)
class RowCount(Check):
    """Report one failure if the number of rows matching ``where`` differs from ``expected``."""

    expected: int
    where: str = "true"

    def failures(self, df: DataFrame) -> DataFrame:
        return checks.row_count(df, self.expected, self.where).filter("NOT passed")


@dataclass(frozen=True)
class Singular(Check):
    """A custom check: each row that ``query`` returns for the model is a failure."""

    query: Callable[[DataFrame], DataFrame]

    def failures(self, df: DataFrame) -> DataFrame:
        return self.query(df)


@dataclass(frozen=True)
class CheckResult:
    """The result of a check. ``status`` is ``pass``, ``fail``, or ``error`` if it could not be run."""

    test_name: str
    n_failures: int | None
    status: str


@dataclass(frozen=True)
class SuiteReport:
    """The results of a suite's checks, in declaration order."""

    verdicts: Sequence[CheckResult]

    @property
    def passed(self) -> bool:
        return all(result.status == "pass" for result in self.verdicts)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = "test_name string, n_failures bigint, status string"
        return create_report_df(spark, map(astuple, self.verdicts), schema)


def run_checks(df: DataFrame, suite: Mapping[str, Check]) -> SuiteReport:
    """Run named checks on a model in a single Spark query, collecting only the failure counts.

    An error in one check does not block the others. If the combined query raises, the checks are
    rerun individually to isolate the error.
    """
    try:
        failure_counts = _count_failures(df, suite)
    except QUERY_ERRORS:
        failure_counts = {}
        for name, check in suite.items():
            try:
                failure_counts |= _count_failures(df, {name: check})
            except QUERY_ERRORS as error:
                log.error("test %s could not be run: %s", name, error)
    return _build_report(suite, failure_counts)


def store_failures(
    df: DataFrame, suite: Mapping[str, Check], target: Relation
) -> SuiteReport:
    """Run named checks and write their failing rows to one table, labeled by ``test_name``."""
    row_conditions = {
        name: check.fails()
        for name, check in suite.items()
        if isinstance(check, RowCheck)
    }
    failure_dfs = (
        [checks.find_failing_rows(df, row_conditions, "test_name")]
        if row_conditions
        else []
    )
    failure_dfs += [
        check.failures(df).selectExpr(f"{text_literal(name)} AS test_name", "*")
        for name, check in suite.items()
        if name not in row_conditions
    ]
    build_table(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), failure_dfs),
        target,
    )
    failure_counts = dict(target.read().groupBy("test_name").count().collect())
    return _build_report(suite, dict.fromkeys(suite, 0) | failure_counts)


def _count_failures(df: DataFrame, suite: Mapping[str, Check]) -> dict[str, int]:
    row_checks = {
        name: check for name, check in suite.items() if isinstance(check, RowCheck)
    }
    value_checks = {
        name: check for name, check in suite.items() if isinstance(check, ValueCheck)
    }
    count_dfs = [
        check.failure_count(df).selectExpr(
            f"{text_literal(name)} AS test_name", "n_failures"
        )
        for name, check in suite.items()
        if name not in row_checks and name not in value_checks
    ]
    if value_checks:
        count_dfs.append(_count_value_check_failures(df, value_checks))
    if row_checks:
        agg_exprs = (
            count_if(check.fails()).alias(name) for name, check in row_checks.items()
        )
        count_dfs.append(
            df.agg(*agg_exprs).unpivot([], None, "test_name", "n_failures")
        )
    return dict(reduce(DataFrame.union, count_dfs).collect()) if count_dfs else {}


def _count_value_check_failures(
    df: DataFrame, suite: Mapping[str, ValueCheck]
) -> DataFrame:
    """Compute ``n_failures`` using one grouping set per check, in which the other checks' values are null."""
    checks_by_col = {f"value{i}": check for i, check in enumerate(suite.values())}
    candidate_filters = (
        col(value_col).isNotNull() & (col("n_rows") >= check.min_rows)
        for value_col, check in checks_by_col.items()
    )
    counts_df = (
        df.select(
            *(
                check.value().alias(value_col)
                for value_col, check in checks_by_col.items()
            )
        )
        .groupingSets([[value_col] for value_col in checks_by_col], *checks_by_col)
        .agg(F.count("*").alias("n_rows"))
        .filter(reduce(or_, candidate_filters))
    )
    for value_col, check in checks_by_col.items():
        counts_df = check.tally(counts_df, value_col)
    agg_exprs = (
        coalesce(F.sum(value_col), lit(0)).alias(name)
        for value_col, name in zip(checks_by_col, suite, strict=True)
    )
    return counts_df.agg(*agg_exprs).unpivot([], None, "test_name", "n_failures")


def _build_report(
    suite: Mapping[str, Check], failure_counts: Mapping[str, int]
) -> SuiteReport:
    results = []
    for name in suite:
        count = failure_counts.get(name)
        results.append(
            CheckResult(name, count, {None: "error", 0: "pass"}.get(count, "fail"))
        )
        log.info("test %s: %s failures, %s", *astuple(results[-1]))
    report = SuiteReport(tuple(results))
    log.info("the suite %s", "passed" if report.passed else "failed")
    return report
