"""Warehouse models: a staging view over Gold and four marts built on that view."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from broadsheet.functions.dates import to_day
from broadsheet.functions.text import fold, null_if_empty
from broadsheet.jobs.scrape import DEFAULT_CATEGORY
from broadsheet.operators.pick import keep_last, order_nulls_last
from broadsheet.schemas import LONG, TEXT, build_schema
from broadsheet.session import materialize, run_concurrently
from broadsheet.sources.lake import Lake
from broadsheet.sources.table import retry_on_conflict

STAGING = "stg_articles"
# Content of this many characters or fewer is a stub, not an article.
STUB_CHARS = 10
TOP_AUTHORS = 20


def has_content() -> Column:
    """Return whether the trimmed content is longer than ``STUB_CHARS``, or null if the content is null."""
    # Checking for an eleventh character avoids computing the full string length.
    return F.substring(F.trim("content"), STUB_CHARS + 1, 1) != ""


def has_usable_date() -> Column:
    """Return whether an article's ``date`` is a valid publication timestamp."""
    return F.isnotnull("date") & (F.year("date") <= 9999)


def is_complete() -> Column:
    """Return whether a row has the fields required for staging: an id, a title and non-stub content."""
    return F.isnotnull("id") & F.isnotnull("title") & has_content()


def get_latest_versions(records: DataFrame, tie_break: Sequence[str]) -> DataFrame:
    """Deduplicate to the latest record per id, with a ``versions`` count.

    An id is dropped if its latest record is incomplete. A null ``processed_at`` counts as the latest.
    """
    order_by = [*order_nulls_last("processed_at"), *tie_break]
    return keep_last(records, ["id"], order_by, versions=F.count("*")).filter(
        is_complete()
    )


def stage_articles(gold: DataFrame) -> DataFrame:
    """Select complete articles, standardise column names, trim text and fill in defaults.

    Ids are unique in Gold, so no shuffle is needed. Deduplicate other tables with :func:`get_latest_versions` first.
    """
    return gold.filter(is_complete()).select(
        F.col("id").alias("article_id"),
        F.trim("title").alias("title"),
        fold("author").alias("author"),
        F.coalesce(null_if_empty(F.trim("category")), F.lit(DEFAULT_CATEGORY)).alias(
            "category"
        ),
        F.trim("content").alias("content"),
        "source",
        "url",
        F.when(has_usable_date(), F.col("date"))
        .otherwise(F.col("processed_at"))
        .alias("published_at"),
        F.col("processed_at").alias("ingested_at"),
    )


def articles_by_source(staged: DataFrame) -> DataFrame:
    """Return the article count, latest ingestion time and publication date range per source, including null."""
    sources = staged.groupBy("source").agg(
        F.count("*").alias("article_count"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.min("published_at").alias("first_article_date"),
        F.max("published_at").alias("last_article_date"),
    )
    return sources.orderBy(F.desc("article_count"), "source")


def articles_by_category(staged: DataFrame) -> DataFrame:
    """Return the article count, distinct source count and latest ingestion time per category."""
    categories = staged.groupBy("category").agg(
        F.count("*").alias("article_count"),
        F.count_distinct("source").alias("source_count"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return categories.orderBy(F.desc("article_count"), "category")


def daily_volume(staged: DataFrame) -> DataFrame:
    """Count articles and distinct sources per publication date, excluding rows with a null ``published_at``."""
    return _aggregate_by_day(_count_by_day_and_source(staged)).orderBy(
        F.desc("published_date")
    )


def top_authors(staged: DataFrame, n: int = TOP_AUTHORS) -> DataFrame:
    """Return the top ``n`` authors by article count, breaking ties by name."""
    authors = (
        staged.filter(F.isnotnull("author"))
        .groupBy("author")
        .agg(
            F.count("*").alias("article_count"),
            F.count_distinct("source").alias("sources_written_for"),
            F.max("published_at").alias("latest_article_date"),
        )
    )
    return authors.orderBy(F.desc("article_count"), "author").limit(n)


MARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "mart_articles_by_source": articles_by_source,
    "mart_articles_by_category": articles_by_category,
    "mart_daily_volume": daily_volume,
    "mart_top_authors": top_authors,
}
_MART_INPUTS = ("source", "category", "author", "published_at", "ingested_at")


def create_staging_view(gold: DataFrame) -> DataFrame:
    """Stage ``gold`` and register the result as the temp view ``stg_articles``."""
    staged = stage_articles(gold)
    staged.createOrReplaceTempView(STAGING)
    return staged


@retry_on_conflict
def build_mart(lake: Lake, name: str, staged: DataFrame) -> DataFrame:
    """Overwrite a mart's table, register it as a temp view of the same name and return the stored rows."""
    mart = lake.table(name).replace(MARTS[name](staged)).read()
    mart.createOrReplaceTempView(name)
    return mart


def build_models(lake: Lake) -> dict[str, DataFrame]:
    """Create the staging view, rebuild all marts from one Gold snapshot and return the five models by name.

    Article text makes up nearly all of Gold, so it is scanned once. The marts share a narrow materialized projection.
    """
    staged = create_staging_view(lake.gold().read())
    mart_inputs = materialize(staged.select(*_MART_INPUTS), "mart-inputs")
    marts = run_concurrently(
        lake.spark, [partial(build_mart, lake, name, mart_inputs) for name in MARTS]
    )
    return {STAGING: staged, **dict(zip(MARTS, marts))}


def load_models(lake: Lake) -> dict[str, DataFrame]:
    """Return the five models by name without rebuilding the marts."""
    return {
        STAGING: stage_articles(lake.gold().read()),
        **{name: lake.table(name).read() for name in MARTS},
    }


@retry_on_conflict
def refresh_daily_volume(lake: Lake) -> DataFrame:
    """Incrementally refresh the daily mart and return it with the number of articles ``added`` per day.

    Distinct source counts are not additive, so a separate table stores counts per day and source. This lets
    a refresh read only new Gold rows. Changes to existing Gold rows trigger a full refresh.
    """
    gold = lake.gold()
    mart = lake.table("mart_daily_volume")
    counts = lake.table(
        "daily_source_counts",
        build_schema(published_date=DateType(), source=TEXT, articles=LONG),
    )

    last_gold_version = counts.marks.get("gold version", 0)
    watermarks = {"gold version": gold.version}
    if gold.only_appended_since(last_gold_version):
        counts = counts.append(
            _count_by_day_and_source(
                stage_articles(gold.read(since=last_gold_version))
            ),
            watermarks,
        )
    else:
        counts = counts.replace(
            _count_by_day_and_source(stage_articles(gold.read())), watermarks
        )

    last_counts_version = mart.marks.get("counts version", 0)
    watermarks = {"counts version": counts.version}
    added = (
        counts.read(since=last_counts_version)
        .groupBy("published_date")
        .agg(F.sum("articles").alias("added"))
    )
    if counts.only_appended_since(last_counts_version):
        updates = _aggregate_by_day(
            counts.read().join(added, "published_date", "left_semi")
        )
        mart = mart.upsert(updates, ["published_date"], watermarks).compact_if_due()
    else:
        mart = mart.replace(_aggregate_by_day(counts.read()), watermarks)
    return mart.read().join(added, "published_date", "left").fillna({"added": 0})


def _count_by_day_and_source(staged: DataFrame) -> DataFrame:
    dated = staged.filter(F.isnotnull("published_at"))
    return dated.groupBy(to_day("published_at").alias("published_date"), "source").agg(
        F.count("*").alias("articles")
    )


def _aggregate_by_day(counts: DataFrame) -> DataFrame:
    return counts.groupBy("published_date").agg(
        F.sum("articles").alias("article_count"),
        F.count_distinct("source").alias("active_sources"),
    )
