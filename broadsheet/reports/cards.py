"""Queries for the six dashboard cards. They read Gold as stored, without trimming, normalising or filtering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.dates import to_day, format_date
from broadsheet.jobs.models import stage_articles
from broadsheet.operators.joins import union_all
from broadsheet.operators.pick import top_n_per_key, top_n

TOP_AUTHORS_LIMIT = 10
LATEST_ARTICLES_LIMIT = 20


def total_articles(gold: DataFrame) -> DataFrame:
    """Return a single row with the article count, even when Gold is empty."""
    return _count_by(gold)


def count_by_category(gold: DataFrame) -> DataFrame:
    """Count articles per category. Null, empty and blank categories are separate groups."""
    return _count_by(gold, "category")


def count_by_source(gold: DataFrame) -> DataFrame:
    """Count articles per source, with each source's ``share`` of the total."""
    return _count_by(gold, "source").withColumn(
        "share", F.col("article_count") / total_articles(gold).scalar()
    )


def top_authors(gold: DataFrame, n: int = TOP_AUTHORS_LIMIT) -> DataFrame:
    """Return the top ``n`` authors by article count. Null authors are ranked as one group."""
    return top_n(
        _count_by(gold, "author"),
        [F.desc("article_count"), F.asc_nulls_last("author")],
        n,
    )


def daily_volume(gold: DataFrame) -> DataFrame:
    """Count articles per day. Null dates form one group."""
    return _count_by(gold, to_day("date").alias("article_date"))


def latest_articles(gold: DataFrame, n: int = LATEST_ARTICLES_LIMIT) -> DataFrame:
    """Return the ``n`` most recently processed articles. A null ``processed_at`` sorts as the most recent."""
    articles = gold.select(
        "id", "title", "author", "category", "source", "date", "processed_at"
    )
    return top_n(articles, [F.desc_nulls_first("processed_at"), "id"], n).drop(
        "processed_at"
    )


def dashboard(gold: DataFrame) -> DataFrame:
    """Return all cards as ``(card, label, article_count)`` from the same Gold files. No column is scanned twice."""
    total = total_articles(gold).withColumn("card", F.lit("total_articles"))
    latest = latest_articles(gold).selectExpr(
        "'latest_articles' AS card", "id AS label", "1 AS article_count"
    )
    return union_all([_aggregate_grouped_cards(gold), total, latest])


def find_mart_mismatches(gold: DataFrame) -> DataFrame:
    """Return the sources, categories and days whose card count differs from the mart count."""

    def unpivot_dimensions(df: DataFrame, time_col: str, on_card: bool) -> DataFrame:
        dimensions = df.select("source", "category", format_date(time_col).alias("day"))
        return dimensions.unpivot([], None, "dimension", "label").withColumn(
            "on_card", F.lit(on_card)
        )

    mart_labels = unpivot_dimensions(
        stage_articles(gold), "published_at", False
    ).filter((F.col("dimension") != "day") | F.isnotnull("label"))
    return (
        unpivot_dimensions(gold, "date", True)
        .union(mart_labels)
        .groupBy("dimension", "label")
        .agg(
            F.count_if("on_card").alias("card_count"),
            F.count_if(~F.col("on_card")).alias("mart_count"),
        )
        .withColumn("difference", F.col("card_count") - F.col("mart_count"))
        .filter(F.col("difference") != 0)
    )


def _aggregate_grouped_cards(gold: DataFrame) -> DataFrame:
    """Compute the four grouped-count cards in a single scan and aggregation using grouping sets."""
    card_by_column = {
        "category": "by_category",
        "source": "by_source",
        "author": "top_authors",
        "day": "over_time",
    }
    card_name = F.coalesce(
        *[
            F.when(F.grouping(column) == 0, name)
            for column, name in card_by_column.items()
        ]
    )
    counts = (
        gold.withColumn("day", to_day("date"))
        .groupingSets([[column] for column in card_by_column], *card_by_column)
        .agg(card_name.alias("card"), F.count("*").alias("article_count"))
        .select(
            "card",
            F.coalesce("category", "source", "author", format_date("day")).alias(
                "label"
            ),
            "article_count",
        )
    )
    # The top-N limit applies only to authors. Every other label gets its own window partition, so it is always kept.
    keyed_counts = counts.withColumn(
        "contest", F.when(F.col("card") != "top_authors", F.col("label"))
    )
    top_counts = top_n_per_key(
        keyed_counts,
        ["card", "contest"],
        [F.desc("article_count"), F.asc_nulls_last("label")],
        TOP_AUTHORS_LIMIT,
    )
    return top_counts.select(counts.columns)


def _count_by(gold: DataFrame, *keys: Column | str) -> DataFrame:
    return gold.groupBy(*keys).agg(F.count("*").alias("article_count"))
