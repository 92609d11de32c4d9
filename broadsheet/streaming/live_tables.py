"""Tables that are incrementally updated from the topic.

Late messages always count, so none of these streams has a watermark, and their results do not
depend on batch sizes, arrival order or restarts. Each distinct value is its own state entry,
never part of a per-group set, so a skewed source or day is spread over all tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.dates import to_day, epoch_seconds, hour_of, parse_feed_date
from broadsheet.functions.evaluation import once
from broadsheet.functions.html import html_to_text
from broadsheet.functions.text import is_non_empty
from broadsheet.jobs.models import is_complete
from broadsheet.jobs.scrape import is_successful_fetch
from broadsheet.operators.joins import broadcast_if_small, salted_left_join, union_all
from broadsheet.schemas import TOPIC_POSITION, LONG, TEXT, TIME, build_schema
from broadsheet.session import Materializer, scratch_space
from broadsheet.sources.lake import Lake
from broadsheet.sources.table import Table
from broadsheet.sources.topic import extract_articles, decode
from broadsheet.streaming.repeats import deduplicate_stream
from broadsheet.streaming.running import MicroBatch, for_each_batch, upsert_aggregation

MATCH_WINDOW_HOURS = 6


def daily_volume(lake: Lake, messages: DataFrame) -> DataFrame:
    """Count distinct articles and sources per publication date, using the send date for undated articles."""
    published_at = F.when(F.isnull("date"), F.col("sent_at")).otherwise(
        parse_feed_date(F.col("date"))
    )
    articles = (
        extract_articles(decode(messages))
        .withColumn("published_date", once(to_day(published_at)))
        .filter(F.isnotnull("published_date"))
        .withColumn("content", html_to_text("content"))
        .filter(is_complete())
    )
    distinct_values = deduplicate_stream(
        articles.unpivot("published_date", ["id", "source"], "field", "value").dropna()
    )
    volume = distinct_values.groupBy("published_date").agg(
        F.count_if(F.col("field") == "id").alias("article_count"),
        F.count_if(F.col("field") == "source").alias("active_sources"),
    )
    return upsert_aggregation(lake, "live_daily_volume", volume, ["published_date"])


def source_totals(lake: Lake, messages: DataFrame) -> DataFrame:
    """Return each source's distinct article count, latest send time, and first and last publication times."""
    articles = extract_articles(decode(messages)).filter(F.isnotnull("id"))
    # Count each id once, but update the timestamps from every message, including resent ones.
    distinct_ids = deduplicate_stream(articles.select("source", "id"))
    timestamps = articles.select(
        "source", "sent_at", parse_feed_date(F.col("date")).alias("published_at")
    )
    totals = (
        distinct_ids.unionByName(timestamps, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.count("id").alias("article_count"),
            F.max("sent_at").alias("last_sent_at"),
            F.min("published_at").alias("first_article_date"),
            F.max("published_at").alias("last_article_date"),
        )
    )
    return upsert_aggregation(lake, "live_source_totals", totals, ["source"])


def hourly_quality(lake: Lake, messages: DataFrame, sources: DataFrame) -> DataFrame:
    """Count deliveries that are undecodable, lack a required field or have an unknown source, per send hour."""
    article = F.col("article")
    known_sources = broadcast_if_small(sources.select(F.col("source").alias("listed")))
    quality_metrics = (
        decode(messages)
        .join(known_sources, article["source"] == F.col("listed"), "left")
        .groupBy(hour_of("sent_at").alias("hour_start"))
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(article.isNull()).alias("undecodable"),
            *[
                F.count_if(article.isNotNull() & article[field].isNull()).alias(
                    f"null_{field}s"
                )
                for field in ("id", "title", "source", "content")
            ],
            F.count_if(article["source"].isNotNull() & F.isnull("listed")).alias(
                "unknown_sources"
            ),
        )
    )
    return upsert_aggregation(
        lake, "live_hourly_quality", quality_metrics, ["hour_start"]
    )


def first_seen_urls(lake: Lake, messages: DataFrame) -> DataFrame:
    """Return each URL's earliest message by send time, latest send time and message count."""
    occurrence = F.struct(
        F.col("sent_at").alias("first_sent_at"),
        *TOPIC_POSITION.names,
        "id",
        "source",
        "title",
    )
    url_stats = (
        _distinct_articles_with_url(messages, "source", "title")
        .groupBy("url")
        .agg(
            F.min(occurrence).alias("first"),
            F.max("sent_at").alias("last_sent_at"),
            F.count("*").alias("sightings"),
        )
        .select(
            "url",
            "first.first_sent_at",
            "first.id",
            "first.source",
            "first.title",
            "last_sent_at",
            "sightings",
        )
    )
    return upsert_aggregation(lake, "live_first_seen_urls", url_stats, ["url"])


def source_bursts(lake: Lake, messages: DataFrame) -> DataFrame:
    """Sessionize each message key's deliveries into bursts separated by gaps of more than an hour.

    Deliveries in the same clock hour always share a burst, so the stream keeps one row per key and hour,
    and those rows are merged into bursts. A session window would shuffle all of a key's rows to one task.
    """
    hourly_agg = messages.groupBy("msg_key", hour_of("sent_at").alias("hour")).agg(
        F.min("sent_at").alias("first"),
        F.max("sent_at").alias("last"),
        F.count("*").alias("deliveries"),
    )
    hourly_stats = upsert_aggregation(
        lake, "live_source_hours", hourly_agg, ["msg_key", "hour"]
    )

    key_window = Window.partitionBy("msg_key").orderBy("hour")
    is_new_burst = F.col("first") - F.lag("last").over(key_window) > F.expr(
        "INTERVAL 1 HOUR"
    )
    return (
        hourly_stats.withColumn("burst", F.count_if(is_new_burst).over(key_window))
        .groupBy("msg_key", "burst")
        .agg(
            F.min("first").alias("first_sent_at"),
            F.max("last").alias("last_sent_at"),
            F.sum("deliveries").alias("deliveries"),
        )
        .drop("burst")
    )


def page_matches(
    lake: Lake, messages: DataFrame, pages: DataFrame, hours: int = MATCH_WINDOW_HOURS
) -> DataFrame:
    """Join each article to the successful downloads of its URL in the ``hours`` up to its send time.

    A stream-stream join would need fixed salting for every URL. Instead, state is kept in the
    ``page_events`` table and the join runs per batch, so only the URLs that are hot by then are salted.
    """
    articles = extract_articles(decode(messages)).select(
        *TOPIC_POSITION.names, "id", "url", F.col("sent_at").alias("time")
    )
    downloads = pages.filter(is_successful_fetch()).select(
        "page_id", "url", F.col("fetched_at").alias("time")
    )
    event_stream = union_all([articles, downloads]).filter(is_non_empty("url"))

    def matches_table() -> Table:
        return lake.table(
            "page_matches",
            build_schema(
                TOPIC_POSITION, page_id=LONG, id=TEXT, url=TEXT, fetched_at=TIME
            ),
        )

    def process_batch(batch: MicroBatch) -> None:
        events = batch.append_once(
            lake.table("page_events", event_stream.schema.toNullable()),
            batch.rows.distinct(),
        )
        if not batch.is_in(matches_table()):
            with scratch_space(lake.spark) as materialize:
                matches_table().append(
                    _find_new_matches(events, hours, materialize), batch.marks
                )

    for_each_batch(lake, "page_events", event_stream, process_batch)
    return matches_table().read()


def _find_new_matches(
    events: Table, hours: int, materialize: Materializer
) -> DataFrame:
    """Return the matches where at least one side first appeared in the latest commit of ``events``.

    The join key includes a time bucket ``hours`` wide, so a message is compared only with nearby downloads.
    """

    def with_time_buckets(df: DataFrame) -> DataFrame:
        bucket = F.floor(epoch_seconds(F.col("time")) / (hours * 3600))
        return df.withColumn(
            "slot",
            F.explode(F.sequence(bucket, bucket + F.isnotnull("page_id").cast("int"))),
        )

    new_events = events.read(since=events.version - 1)
    lookback = F.make_dt_interval(hours=F.lit(hours))
    recent_events = events.read(with_commit=True).filter(
        F.col("time") >= new_events.agg(F.min("time") - lookback).scalar()
    )
    affected_keys = broadcast_if_small(
        materialize(
            with_time_buckets(new_events).select("url", "slot").distinct(), "touched"
        )
    )
    grouped_events = (
        with_time_buckets(recent_events)
        .join(affected_keys, ["url", "slot"], "left_semi")
        .groupBy(*events.schema.names, "slot")
    )
    candidates = materialize(
        grouped_events.agg((F.min("commit") == events.version).alias("is_new")), "seen"
    )
    articles = candidates.filter(F.isnull("page_id")).drop("page_id")
    downloads = candidates.filter(F.isnotnull("page_id")).selectExpr(
        "url", "slot", "page_id", "time AS fetched_at", "is_new AS page_is_new"
    )
    is_in_window = (F.col("time") - F.col("fetched_at")).between(
        F.make_dt_interval(), lookback
    )
    return (
        salted_left_join(articles, downloads, ["url", "slot"], TOPIC_POSITION.names)
        .filter(is_in_window)
        .filter("is_new OR page_is_new")
    )


def _distinct_articles_with_url(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the articles that have a URL, deduplicated by partition and offset."""
    articles = extract_articles(decode(messages)).filter(is_non_empty("url"))
    return deduplicate_stream(
        articles.select(*TOPIC_POSITION.names, "sent_at", "id", "url", *extra_cols),
        TOPIC_POSITION.names,
    )
