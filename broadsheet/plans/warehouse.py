"""Warehouse plans: the staging model, the marts, their data tests and the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.jobs import load, models, quality, serve
from broadsheet.operators.joins import union_all
from broadsheet.reports import cards, layers
from broadsheet.sources.database import Database
from broadsheet.sources.lake import Lake
from broadsheet.sources.snapshot import Snapshot

# Maps mart-specific columns to a common schema for the union. A mart's first column is its key.
_MART_COLUMN_RENAMES = {
    "active_sources": "source_count",
    "sources_written_for": "source_count",
    "latest_article_date": "last_article_date",
}


def stg_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Stage Gold articles: rename columns, trim values, fill defaults and filter out stub articles."""
    return models.create_staging_view(_read_gold(spark, folder))


def mart_articles_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Count articles per source, with the latest ingestion time and the publication time range."""
    return _build_mart(spark, folder, "mart_articles_by_source")


def mart_articles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Count articles and distinct sources per category."""
    return _build_mart(spark, folder, "mart_articles_by_category")


def mart_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count articles and active sources per publication day."""
    return _build_mart(spark, folder, "mart_daily_volume")


def mart_top_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top twenty authors by article count."""
    return _build_mart(spark, folder, "mart_top_authors")


def warehouse_models_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build staging and the four marts, and return the union of the marts."""
    built_models = models.build_models(
        Lake.sandbox(Snapshot(spark, folder), "articles_gold")
    )
    latest_at = F.expr(
        "if(model = 'mart_top_authors', last_article_date, last_ingested_at)"
    )
    return _union_marts(built_models).select(
        "model",
        "group_value",
        "article_count",
        "source_count",
        latest_at.alias("latest_at"),
    )


def marts_publish_to_database(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Publish the marts, load Silver into Gold, republish, and return the union of the marts from the database.

    Defaults to an embedded database.
    """
    database = database or Database.embedded(spark)
    lake = Lake.sandbox(Snapshot(spark, folder), "articles_gold", "silver_articles")
    serve.deliver_marts(lake, database)
    load.load_with_quarantine(lake)
    return _union_marts(serve.deliver_marts(lake, database))


def warehouse_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Build the models and run their fifteen data tests."""
    snapshot = Snapshot(spark, folder)
    lake = Lake.sandbox(snapshot, "articles_gold")
    return quality.run_model_tests(
        lake, models.build_models(lake), snapshot.table("feed_sources")
    ).outcomes


def data_test_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged articles that fail a data test."""
    return quality.find_failing_articles(
        models.stage_articles(_read_gold(spark, folder)),
        Snapshot(spark, folder).table("feed_sources"),
    )


def daily_volume_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily mart, load Silver into Gold, and incrementally refresh only the days with new articles."""
    lake = Lake.sandbox(Snapshot(spark, folder), "silver_articles", "articles_gold")
    models.refresh_daily_volume(lake)
    load.load_with_quarantine(lake)
    return models.refresh_daily_volume(lake)


def staging_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per source, the rows that staging drops and those given a fallback publication time."""
    return layers.staging_drops(_read_gold(spark, folder))


def card_total_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Count the articles in Gold."""
    return cards.total_articles(_read_gold(spark, folder))


def card_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Count Gold articles per raw category value."""
    return cards.count_by_category(_read_gold(spark, folder))


def card_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's count and share of Gold articles."""
    return cards.count_by_source(_read_gold(spark, folder))


def card_top_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent raw author values in Gold."""
    return cards.top_authors(_read_gold(spark, folder))


def card_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count Gold articles per day, using their stored date."""
    return cards.daily_volume(_read_gold(spark, folder))


def card_latest_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twenty most recently loaded articles."""
    return cards.latest_articles(_read_gold(spark, folder))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all six dashboard cards from the same Gold snapshot."""
    return cards.dashboard(_read_gold(spark, folder))


def card_mart_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Find count mismatches between the cards, which read Gold, and the marts, which read staging."""
    return cards.find_mart_mismatches(_read_gold(spark, folder))


def _read_gold(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).table("articles_gold")


def _build_mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return models.build_mart(
        Lake.sandbox(Snapshot(spark, folder)), name, stg_articles(spark, folder)
    )


def _union_marts(marts: dict[str, DataFrame]) -> DataFrame:
    combined = union_all(
        marts[name]
        .withColumnsRenamed(_MART_COLUMN_RENAMES)
        .withColumns(
            {
                "model": F.lit(name),
                "group_value": F.col(marts[name].columns[0]).cast("string"),
            }
        )
        for name in models.MARTS
    )
    time_cols = ["last_ingested_at", "first_article_date", "last_article_date"]
    return combined.select(
        "model", "group_value", "article_count", "source_count", *time_cols
    )
