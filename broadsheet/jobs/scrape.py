"""Extract article records from downloaded feeds and pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.dates import iso_text
from broadsheet.functions.feeds import ITEM_FIELDS, parse_feed
from broadsheet.functions.html import main_text
from broadsheet.operators.joins import broadcast_if_small, salted_left_join
from broadsheet.operators.ordered import integer_block, running_total
from broadsheet.operators.pick import top_n_per_key, keep_last
from broadsheet.session import materialize

# Defaults for feed items with no title or category.
DEFAULT_TITLE = "Sans titre"
DEFAULT_CATEGORY = "General"
# A run takes the newest items of each feed, and a streaming run stops when it reaches its quota.
ITEMS_PER_FEED = 10
STREAMING_QUOTA = 20

# The order in which a run processes its items.
POLLING_ORDER = ("list_position", "fetch_id", "pos")


def is_successful_fetch() -> Column:
    """Return whether the HTTP status is below 400, or null if there was no response."""
    return F.col("http_status") < 400


def parse_feed_items(
    fetches: DataFrame, fields: Sequence[str] = ITEM_FIELDS, first: int | None = None
) -> DataFrame:
    """Parse successful, well-formed fetches into one row per item, with the fetch metadata, ``pos`` and ``fields``."""
    feeds = fetches.filter(is_successful_fetch()).withColumn(
        "items", parse_feed("body", fields, first)
    )
    fetch_cols = [
        name for name in fetches.columns if name not in ("body", "http_status")
    ]
    return feeds.select(*fetch_cols, F.posexplode("items").alias("pos", "item")).select(
        *fetch_cols, "pos", "item.*"
    )


def with_article_fields(items: DataFrame) -> DataFrame:
    """Map feed item fields to article fields, filling in defaults for missing values."""
    return items.withColumns(
        {
            "title": F.coalesce("title", F.lit(DEFAULT_TITLE)),
            "author": F.coalesce("creator", "author", "source"),
            "date": F.coalesce("pub_date", iso_text("fetched_at")),
            "category": F.coalesce("category", F.lit(DEFAULT_CATEGORY)),
            "description": F.coalesce("description", F.lit("")),
            "url": F.coalesce("link", F.lit("")),
        }
    )


def with_main_text(pages: DataFrame, nest_paragraphs: bool = True) -> DataFrame:
    """Replace ``html`` with the page's extraction ``rule``, ``main_text`` and number of ``paragraphs``."""
    page_cols = [name for name in pages.columns if name != "html"]
    return pages.withColumn("story", main_text("html", nest_paragraphs)).select(
        *page_cols, "story.*"
    )


def extract_linked_page_texts(pages: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``(link, page_id, main_text)`` for the latest successful download of each page linked from ``items``.

    Downloads are deduplicated without reading their HTML. Only the selected pages are then read and parsed,
    once each, regardless of how many items share the link.
    """
    downloads = pages.filter(is_successful_fetch()).withColumnRenamed("url", "link")
    links = items.select("link").distinct()
    candidates = downloads.select("link", "fetched_at", "page_id").join(
        links, "link", "left_semi"
    )
    latest_ids = materialize(
        keep_last(candidates, ["link"], ["fetched_at", "page_id"]).select("page_id"),
        "chosen-pages",
    )
    latest_pages = downloads.join(
        broadcast_if_small(latest_ids), "page_id", "left_semi"
    )
    return with_main_text(latest_pages).select("link", "page_id", "main_text")


def with_content(items: DataFrame, page_texts: DataFrame) -> DataFrame:
    """Add ``content`` from the page text, falling back to the item description. ``content_from`` records the origin."""
    return salted_left_join(
        items, page_texts, ["link"], spread_by=["fetch_id", "pos"]
    ).withColumns(
        {
            "content_from": F.when(F.isnotnull("main_text"), "page").otherwise(
                "description"
            ),
            "content": F.coalesce("main_text", "description", F.lit("")),
        }
    )


def filter_listed_feeds(fetches: DataFrame, sources: DataFrame) -> DataFrame:
    """Keep the fetches of feeds listed in ``sources`` and add each feed's ``list_position``."""
    return fetches.join(
        broadcast_if_small(sources.select("source", "list_position")), "source"
    )


def apply_run_quota(items: DataFrame, quota: int) -> DataFrame:
    """Keep the first ``quota`` items of each run and add a zero-based ``seq``."""
    return top_n_per_key(items, ["run_id"], POLLING_ORDER, quota, "seq").withColumn(
        "seq", F.col("seq") - 1
    )


def scrape_runs(
    fetches: DataFrame,
    sources: DataFrame,
    pages: DataFrame,
    per_feed: int = ITEMS_PER_FEED,
    quota: int | None = None,
) -> DataFrame:
    """Return each run's articles as ``run_id``, position ``seq`` and seven article fields. Ids are not assigned yet."""
    items = parse_feed_items(filter_listed_feeds(fetches, sources), first=per_feed)
    if quota is None:
        items = materialize(items, "items")
        # Fetch ids are unique, so a block holds the items of at most 1,024 fetches.
        block = F.struct("list_position", integer_block("fetch_id", bits=10))
        numbered = running_total(
            items, ["run_id"], block, POLLING_ORDER, F.lit(1)
        ).withColumnRenamed("before", "seq")
    else:
        items = numbered = materialize(apply_run_quota(items, quota), "items")
    articles = with_article_fields(
        with_content(numbered, extract_linked_page_texts(pages, items))
    )
    return articles.select(
        "run_id",
        "seq",
        "title",
        "author",
        "date",
        "category",
        "content",
        "source",
        "url",
    )
