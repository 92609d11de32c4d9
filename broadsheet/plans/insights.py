"""Gold analytics beyond the marts: duplicates, timeliness, volume, approximate aggregates and topics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from broadsheet.jobs.models import stage_articles
from broadsheet.reports import layers, repeats, sketches, subjects, timeliness, volume
from broadsheet.sources.lake import Lake
from broadsheet.sources.snapshot import Snapshot

log = logging.getLogger(__name__)


def field_fallback_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count fallback values for title, author and category per source and month."""
    return layers.fallback_counts(_read_gold(spark, folder))


def gold_dedup_by_url(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate re-scraped articles, keeping the latest record per source and URL."""
    return repeats.get_latest_articles(_read_gold(spark, folder))


def rescrape_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much re-scraped duplicates inflate each source's article count."""
    return repeats.duplicate_stats_by_source(_staged(spark, folder))


def headline_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's headline history across scrapes."""
    return repeats.headline_history(_read_gold(spark, folder))


def story_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group Gold rows into stories across re-scrapes, edited headlines and reprints."""
    return repeats.story_groups(_read_gold(spark, folder))


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each configured source is stale, and its longest gap in activity."""
    return timeliness.source_freshness(
        _read_gold(spark, folder), Snapshot(spark, folder).table("feed_sources")
    )


def ingest_lag_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact percentiles of publication-to-ingestion lag per source."""
    return timeliness.lag_by_source(_read_gold(spark, folder))


def volume_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Count articles and authors for every combination of source, category and month."""
    return volume.cube(_staged(spark, folder))


def source_volume_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily volume per source, with a seven-day moving average and a running total."""
    return volume.source_trend(_staged(spark, folder))


def top_authors_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent authors of each source."""
    return volume.top_authors_per_source(_staged(spark, folder))


def volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest a two-week forecast of each source's daily volume against actuals."""
    return volume.forecast_backtest(_staged(spark, folder))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily sketches and use them to estimate distinct sources, authors and URLs per period."""
    table = Lake.sandbox(Snapshot(spark, folder)).table("daily_sketches")
    return sketches.estimate_distinct_counts(
        table.replace(sketches.build_daily_sketches(_staged(spark, folder))).read()
    )


def approx_top_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent authors using bounded memory."""
    return sketches.estimate_frequent_authors(_staged(spark, folder))


def approx_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate weekly percentiles of publication-to-ingestion lag."""
    return sketches.weekly_lag_quantiles(_read_gold(spark, folder))


def category_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a category for every article and log the accuracy on the held-out set."""
    predictions = subjects.predict_categories(_staged(spark, folder))
    for overall in (
        subjects.held_out_accuracy(predictions).filter("label IS NULL").collect()
    ):
        log.info(
            "Held-out accuracy is %.3f on %d articles.",
            overall.accuracy,
            overall.articles,
        )
    return predictions


def category_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the held-out accuracy of category predictions, per category and overall."""
    return subjects.held_out_accuracy(
        subjects.predict_categories(_staged(spark, folder))
    )


def topic_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster articles into twelve topics and log each topic's size and top terms."""
    topics = subjects.cluster_topics(_read_staged_articles(spark, folder))
    for description in sorted(topics.descriptions.collect()):
        log.info("Topic %d has %d articles: %s", *description)
    return topics.articles


def topic_cluster_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and top terms of each of the twelve topics."""
    return subjects.cluster_topics(_read_staged_articles(spark, folder)).descriptions


def _read_gold(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).table("articles_gold")


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    return stage_articles(_read_gold(spark, folder))


def _read_staged_articles(spark: SparkSession, folder: str) -> DataFrame:
    return stage_articles(Snapshot(spark, folder).spread("articles_gold"))
