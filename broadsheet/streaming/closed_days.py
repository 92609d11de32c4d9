"""Append-only daily article volumes, finalized by an event-time watermark.

A day closes once a message is seen whose send time is past the end of that day by more than the allowed
lateness. Spark's watermarks silently drop late data; here late articles are routed to a separate table.
The state holds only the first open day and the distinct articles of open days, so it does not grow with history.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from broadsheet.functions.dates import to_day
from broadsheet.operators.joins import union_all
from broadsheet.schemas import LONG, MESSAGES, TEXT, build_schema
from broadsheet.session import cached
from broadsheet.sources.lake import Lake
from broadsheet.sources.table import Table
from broadsheet.sources.topic import decode
from broadsheet.streaming.running import MicroBatch, for_each_batch

ALLOWED_LATENESS = timedelta(hours=24)

_FIRST_OPEN_DAY_KEY = "first open day"


def open_articles_table(lake: Lake) -> Table:
    """Return the state table holding the articles of days that are still open."""
    return lake.table(
        "open_day_articles", build_schema(sent_day=DateType(), id=TEXT, source=TEXT)
    )


def closed_days_table(lake: Lake) -> Table:
    """Return the append-only table of final volumes, with one row per day."""
    return lake.table(
        "closed_days",
        build_schema(sent_day=DateType(), article_count=LONG, active_sources=LONG),
    )


def late_messages_table(lake: Lake) -> Table:
    """Return the table of raw messages that arrived after their day had closed."""
    return lake.table("late_messages", MESSAGES)


def close_days(
    lake: Lake, messages: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> None:
    """Count new articles with a non-null id by send date, and publish any days that close as a result."""
    for_each_batch(
        lake, "close_days", messages, partial(_process_batch, lake, lateness)
    )


def day_overview(lake: Lake) -> DataFrame:
    """Return each day's closed status, final or provisional volume, and late delivery count."""
    state = open_articles_table(lake)
    late_deliveries = (
        late_messages_table(lake)
        .read()
        .select(to_day("sent_at").alias("sent_day"), F.lit(1).alias("late_deliveries"))
    )
    count_cols = ["article_count", "active_sources", "late_deliveries"]
    by_day = union_all(
        [
            closed_days_table(lake).read(),
            _aggregate_daily_volume(state.read()),
            late_deliveries,
        ]
    ).groupBy("sent_day")
    totals = by_day.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols]
    )
    return totals.select(
        "sent_day",
        _is_closed(state.marks.get(_FIRST_OPEN_DAY_KEY)).alias("closed"),
        *count_cols
    )


def _process_batch(lake: Lake, lateness: timedelta, batch: MicroBatch) -> None:
    """Route late articles, publish newly closed days and update the state.

    The state is committed last, so a replay starts from the same first open day and gives the same result.
    """
    state = open_articles_table(lake)
    if batch.is_in(state):
        return
    prev_first_open_day = state.marks.get(_FIRST_OPEN_DAY_KEY)
    columns = [
        *MESSAGES.names,
        to_day("sent_at").alias("sent_day"),
        "article.id",
        "article.source",
    ]
    with cached(
        decode(batch.rows).select(*columns).filter(F.isnotnull("id"))
    ) as articles:
        batch.append_once(
            late_messages_table(lake), articles.filter(_is_closed(prev_first_open_day))
        )
        on_time_articles = (
            articles.filter(~_is_closed(prev_first_open_day))
            .select(state.schema.names)
            .distinct()
        )

        closed_days = closed_days_table(lake)
        if batch.is_in(closed_days):
            first_open_day = closed_days.marks[_FIRST_OPEN_DAY_KEY]
        else:
            first_open_day = _compute_first_open_day(
                articles, lateness, prev_first_open_day
            )
        if first_open_day == prev_first_open_day:
            state.append(on_time_articles, batch.marks)
            return
        buffered_articles = state.read().union(on_time_articles)
        marks = {**batch.marks, _FIRST_OPEN_DAY_KEY: first_open_day}
        if not batch.is_in(closed_days):
            closed_days.append(
                _aggregate_daily_volume(
                    buffered_articles.filter(_is_closed(first_open_day))
                ),
                marks,
            )
        state.replace(
            buffered_articles.filter(~_is_closed(first_open_day)).distinct(), marks
        )


def _compute_first_open_day(
    articles: DataFrame, lateness: timedelta, lower_bound: int | None
) -> int | None:
    """Return the first open day after these articles, in days since the epoch. Future timestamps are ignored."""
    max_sent_at = F.max(
        F.when(F.col("sent_at") <= F.localtimestamp(), F.col("sent_at"))
    )
    return articles.agg(
        F.greatest(
            F.unix_date(to_day(max_sent_at - F.lit(lateness))), F.lit(lower_bound)
        )
    ).first()[0]


def _is_closed(first_open_day: int | None) -> Column:
    return (
        F.lit(False)
        if first_open_day is None
        else F.unix_date("sent_day") < first_open_day
    )


def _aggregate_daily_volume(articles: DataFrame) -> DataFrame:
    return articles.groupBy("sent_day").agg(
        F.count_distinct("id").alias("article_count"),
        F.count_distinct("source").alias("active_sources"),
    )
