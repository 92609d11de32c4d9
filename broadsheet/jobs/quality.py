"""Data quality tests for the warehouse models and Silver."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.jobs.models import STAGING
from broadsheet.operators import data_tests
from broadsheet.operators.data_tests import DataTest, accepted_values, not_null, unique
from broadsheet.operators.joins import union_all
from broadsheet.sources.lake import Lake
from broadsheet.sources.table import retry_on_conflict

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityReport:
    """Data test results: ``outcomes`` has one row per test, and ``passed`` is true if all tests passed."""

    outcomes: DataFrame
    passed: bool


def build_model_tests(sources: DataFrame) -> dict[str, list[DataTest]]:
    """Return the data tests for each model. ``sources`` lists the accepted source names."""
    return {
        STAGING: _build_article_tests("article_id", sources),
        "mart_articles_by_source": unique("source")
        + not_null("source", "article_count"),
        "mart_articles_by_category": not_null("category", "article_count"),
        "mart_daily_volume": not_null("published_date", "article_count"),
        "mart_top_authors": not_null("author", "article_count"),
    }


@retry_on_conflict
def run_model_tests(
    lake: Lake, models: Mapping[str, DataFrame], sources: DataFrame
) -> QualityReport:
    """Run all tests without stopping on failure and write the results to the ``data_test_results`` table."""
    results = union_all(
        data_tests.outcomes(models[model], tests).select(
            F.lit(model).alias("model"), "*"
        )
        for model, tests in build_model_tests(sources).items()
    )
    stored_results = lake.table("data_test_results").replace(results).read()
    failed_tests = stored_results.filter(~F.col("passed")).collect()
    for row in failed_tests:
        log.warning(
            "%s fails on %s.%s: %d failures.",
            row.test,
            row.model,
            row.column_name,
            row.failures,
        )
    return QualityReport(stored_results, passed=not failed_tests)


def find_failing_articles(staged: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the staged articles that fail a test, with one row per article and failed test."""
    failing_rows = data_tests.find_failing_rows(
        staged, build_model_tests(sources)[STAGING]
    )
    return failing_rows.select("article_id", "column_name", "test", "source", "url")


def find_failing_silver_values(silver: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the Silver values that fail the staging tests, each with the first file that contains it."""
    return data_tests.find_failing_values(
        silver,
        _build_article_tests("id", sources),
        first_object_key=F.min("object_key"),
    )


def _build_article_tests(id_column: str, sources: DataFrame) -> list[DataTest]:
    return (
        unique(id_column)
        + not_null(id_column, "title", "source", "content")
        + accepted_values("source", sources)
    )
