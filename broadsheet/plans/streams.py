"""Streaming plans: auditing the topic, consuming it, and incrementally updating tables from it."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.dates import epoch_seconds
from broadsheet.reports import topic as audits
from broadsheet.schemas import ARTICLE, GOLD_ARTICLES, TOPIC_POSITION
from broadsheet.sources import bronze, topic
from broadsheet.sources.lake import Lake
from broadsheet.sources.snapshot import Snapshot
from broadsheet.streaming import closed_days, consumers, live_tables


def topic_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report redeliveries, retries, missing offsets and out-of-order timestamps per partition."""
    return audits.audit_offsets(Snapshot(spark, folder).table("topic_messages"))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lag of each consumer group per partition."""
    snapshot = Snapshot(spark, folder)
    return audits.consumer_lag(
        snapshot.table("topic_messages"), snapshot.table("offset_commits")
    )


def topic_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Write messages that are not valid articles to the dead-letter table, with the rejection reason."""
    snapshot = Snapshot(spark, folder)
    dead_letters = topic.extract_dead_letters(
        topic.decode(snapshot.spread("topic_messages"))
    )
    return Lake.sandbox(snapshot).dead_letters().replace(dead_letters).read()


def topic_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the topic into Bronze from the earliest offset, and read the records back."""
    lake, messages = _create_lake_and_topic_stream(spark, folder)
    consumers.drain_to_bronze(lake, messages)
    return bronze.read_pending_records(lake.bronze).select(
        *TOPIC_POSITION.names, *ARTICLE.names
    )


def topic_resume_from_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the Bronze writer from its consumer group's committed offsets, and read the records back."""
    lake, messages = _create_lake_and_topic_stream(spark, folder, "offset_commits")
    consumers.resume_from_commits(lake, messages)
    return bronze.read_pending_records(lake.bronze).select(
        *TOPIC_POSITION.names, "id", "title", "source"
    )


def stream_bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pending files in two batches, run the Bronze watcher after each, and return Silver."""
    snapshot = Snapshot(spark, folder)
    lake = Lake.sandbox(snapshot)
    pending_files = snapshot.spread("bronze_objects").filter(
        F.col("object_key").startswith(bronze.PENDING_PREFIX)
    )
    for batch in _split_into_batches(
        pending_files, epoch_seconds(F.col("written_at")), 2
    ):
        lake.bronze.write(batch.select("object_key", "body"))
        consumers.watch_bronze(lake)
    columns = [
        "object_key",
        "pos",
        "id",
        "title",
        "source",
        "date",
        "content",
        "processing_layer",
    ]
    return lake.silver().read().select(columns)


def stream_topic_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Load Gold directly from the topic and return the inserted rows."""
    lake, messages = _create_lake_and_topic_stream(spark, folder, "articles_gold")
    start_version = lake.gold().version
    consumers.stream_to_gold(lake, messages)
    return (
        lake.gold()
        .read(since=start_version)
        .select(*GOLD_ARTICLES.names, *TOPIC_POSITION.names)
    )


def stream_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count articles and active sources per publication day, including late-arriving articles."""
    return live_tables.daily_volume(*_create_lake_and_topic_stream(spark, folder))


def stream_source_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a running count and the publication time range per source."""
    return live_tables.source_totals(*_create_lake_and_topic_stream(spark, folder))


def stream_hourly_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Run the not-null and accepted-values checks on the topic, aggregated by hour."""
    return live_tables.hourly_quality(
        *_create_lake_and_topic_stream(spark, folder),
        Snapshot(spark, folder).table("feed_sources")
    )


def stream_first_seen_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Track the first occurrence of each URL to distinguish new articles from re-scrapes."""
    return live_tables.first_seen_urls(*_create_lake_and_topic_stream(spark, folder))


def stream_source_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each source's messages into bursts of activity."""
    return live_tables.source_bursts(*_create_lake_and_topic_stream(spark, folder))


def stream_page_match(spark: SparkSession, folder: str) -> DataFrame:
    """Join article messages to the page downloads that occurred shortly before them."""
    return live_tables.page_matches(
        *_create_lake_and_topic_stream(spark, folder),
        Snapshot(spark, folder).stream("article_pages")
    )


def stream_closed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the topic in offset order over three evenly spaced runs, finalising daily windows in each.

    Returns each day's volume, whether it is final, and how many deliveries arrived too late to be included.
    """
    snapshot = Snapshot(spark, folder)
    lake = Lake.sandbox(snapshot)
    for batch in topic.split_by_offset_range(snapshot.table("topic_messages"), 3):
        lake.topic().append(batch)
        closed_days.close_days(lake, topic.read_lake_stream(lake))
    return closed_days.day_overview(lake)


def _create_lake_and_topic_stream(
    spark: SparkSession, folder: str, *layers: str
) -> tuple[Lake, DataFrame]:
    snapshot = Snapshot(spark, folder)
    return Lake.sandbox(snapshot, *layers), snapshot.stream("topic_messages")


def _split_into_batches(
    rows: DataFrame, arrival_time: Column, num_batches: int
) -> Iterator[DataFrame]:
    """Split ``rows`` into consecutive batches of roughly equal size, by quantiles of the numeric ``arrival_time``."""
    rows = rows.withColumn("_arrival", arrival_time.cast("double"))
    boundaries = rows.approxQuantile(
        "_arrival", [i / num_batches for i in range(1, num_batches)], 0.001
    )
    for low, high in pairwise([float("-inf"), *boundaries, float("inf")]):
        yield rows.filter((F.col("_arrival") > low) & (F.col("_arrival") <= high)).drop(
            "_arrival"
        )
