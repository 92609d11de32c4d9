"""Declarative data tests: not_null, unique and accepted_values.

All tests on a table share a single scan. Null values fail not_null and pass the other two tests.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.joins import broadcast_if_small, union_all


@dataclass(frozen=True, eq=False)
class DataTest:
    """A data quality test on one column. The factory functions below return lists that can be combined with ``+``."""

    column: str
    kind: str
    accepted: DataFrame | None = None

    def finding(self, condition: str = "true") -> Column:
        """Return a ``(column_name, test, failing_value)`` struct where the SQL ``condition`` holds, otherwise null."""
        fields = f"'{self.column}' AS column_name, '{self.kind}' AS test, string(`{self.column}`) AS failing_value"
        return F.expr(f"CASE WHEN {condition} THEN struct({fields}) END")

    @property
    def applies(self) -> str:
        """The SQL predicate that selects the rows that can fail this test."""
        return (
            f"`{self.column}` IS NULL"
            if self.kind == "not_null"
            else f"`{self.column}` IS NOT NULL"
        )


def not_null(*columns: str) -> list[DataTest]:
    """Create a not-null test for each of ``columns``. Empty strings pass."""
    return [DataTest(column, "not_null") for column in columns]


def unique(*columns: str) -> list[DataTest]:
    """Create a uniqueness test for each of ``columns``."""
    return [DataTest(column, "unique") for column in columns]


def accepted_values(column: str, accepted_df: DataFrame) -> list[DataTest]:
    """Create a test that ``column`` contains only values from the same column of ``accepted_df``."""
    return [DataTest(column, "accepted_values", accepted_df.select(column).distinct())]


def find_failing_values(
    df: DataFrame, tests: Sequence[DataTest], **aggregations: Column
) -> DataFrame:
    """Return ``(column_name, test, failing_value, records)`` and any extra ``aggregations`` per failing value."""
    keys = ["column_name", "test", "failing_value"]
    counts_df = (
        _explode_findings(df, [test.finding(test.applies) for test in tests])
        .groupBy(keys)
        .agg(
            F.count("*").alias("records"),
            *[column.alias(name) for name, column in aggregations.items()],
        )
        .filter("test != 'unique' OR records > 1")
    )
    accepted_dfs = [
        _explode_findings(test.accepted, [test.finding()])
        for test in tests
        if test.accepted is not None
    ]
    return (
        counts_df.join(union_all(accepted_dfs), keys, "left_anti")
        if accepted_dfs
        else counts_df
    )


def find_failing_rows(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Return each row once per row-level test that it fails, with ``column_name`` and ``test`` added.

    Uniqueness is a property of a value rather than a row; use :func:`find_failing_values` to find duplicates.
    """
    joined_df, failures = df, []
    for i, test in enumerate(tests):
        if test.kind == "not_null":
            failures.append(test.finding(test.applies))
        elif test.kind == "accepted_values":
            match_col = f"_accepted_{i}"
            accepted_df = broadcast_if_small(test.accepted.toDF(match_col))
            joined_df = joined_df.join(
                accepted_df, F.col(test.column) == F.col(match_col), "left"
            )
            failures.append(test.finding(f"{test.applies} AND {match_col} IS NULL"))
    return _explode_findings(joined_df, failures).select(
        *df.columns, "column_name", "test"
    )


def outcomes(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Return ``(column_name, test, failures, passed)`` for each test.

    ``failures`` counts rows for not_null and distinct values for the other tests.
    """
    failures_df = find_failing_values(df, tests).selectExpr(
        "column_name", "test", "if(test = 'not_null', records, 1) failures"
    )
    tests_df = df.sparkSession.sql(
        "VALUES " + ", ".join(f"('{test.column}', '{test.kind}', 0)" for test in tests)
    )
    totals_df = (
        failures_df.union(tests_df)
        .groupBy("column_name", "test")
        .agg(F.sum("failures").alias("failures"))
    )
    return totals_df.withColumn("passed", F.col("failures") == 0)


def _explode_findings(df: DataFrame, findings: list[Column]) -> DataFrame:
    exploded_df = df.withColumn("_finding", F.explode(F.array(*findings)))
    return (
        exploded_df.filter(F.isnotnull("_finding"))
        .select("*", "_finding.*")
        .drop("_finding")
    )
