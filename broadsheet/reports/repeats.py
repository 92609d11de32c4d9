"""Reports on duplicate articles.

Every scrape generates a new id, so duplicates are identified by source and URL instead. A live page can be
scraped any number of times, so these reports avoid shuffling all copies of a URL to a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.text import fold, is_non_empty, null_if_empty
from broadsheet.jobs.models import is_complete
from broadsheet.jobs.scrape import DEFAULT_TITLE
from broadsheet.operators.components import connected_components
from broadsheet.operators.joins import salted_left_join
from broadsheet.operators.ordered import value_periods
from broadsheet.operators.pick import keep_last, order_nulls_last
from broadsheet.session import materialize


def stable_id(source: Column, url: Column) -> Column:
    """Hash source and URL into an id that is stable across scrapes, or null if either is missing.

    The source is length-prefixed so that different pairs never produce the same hash input.
    """
    hash_input = F.concat(
        F.length(source).cast("string"), F.lit(":"), source, null_if_empty(url)
    )
    return F.sha2(hash_input, 256)


def with_stable_ids(silver: DataFrame) -> DataFrame:
    """Return each record's ``stable_id``, the number of ``copies`` sharing it, and an ``is_first`` flag."""
    records = silver.select(
        "object_key",
        "pos",
        "id",
        stable_id(F.col("source"), F.col("url")).alias("stable_id"),
    )
    file_position = F.struct("object_key", "pos")
    duplicates = (
        records.groupBy("stable_id")
        .agg(F.count("stable_id").alias("copies"), F.min(file_position).alias("first"))
        .filter(F.col("copies") > 1)
    )
    return salted_left_join(
        records, duplicates, ["stable_id"], spread_by=["object_key", "pos"]
    ).select(
        *records.columns,
        F.coalesce("copies", F.lit(1)).alias("copies"),
        (F.isnull("first") | (F.col("first") == file_position)).alias("is_first"),
    )


def get_latest_articles(gold: DataFrame) -> DataFrame:
    """Return the latest complete article per source and URL. Articles without a URL are not deduplicated."""
    articles = gold.filter(is_complete()).select(
        "id",
        "source",
        "url",
        "title",
        "processed_at",
        F.when(~is_non_empty("url"), F.col("id")).alias("alone"),
    )
    return keep_last(
        articles,
        ["url", "source", "alone"],
        [*order_nulls_last("processed_at"), "id"],
        copies=F.count("*"),
        first_processed_at=F.min("processed_at"),
    ).drop("alone")


def duplicate_stats_by_source(staged: DataFrame) -> DataFrame:
    """Measure how much re-scraping inflates each source's article count, and count URLs shared with other sources."""
    url_counts = (
        staged.filter(is_non_empty("url"))
        .groupBy("source", "url")
        .agg(F.count("*").alias("copies"))
    )
    # Each URL has one row per source at this point, so re-scrapes cannot skew the window.
    return (
        url_counts.withColumn(
            "carriers", F.count("source").over(Window.partitionBy("url"))
        )
        .groupBy("source")
        .agg(
            F.sum("copies").alias("article_count"),
            F.count("*").alias("distinct_urls"),
            (F.sum("copies") / F.count("*")).alias("inflation"),
            F.count_if(F.col("copies") > 1).alias("rescraped_urls"),
            F.max("copies").alias("max_copies"),
            F.count_if(F.col("carriers") > F.isnotnull("source").cast("int")).alias(
                "shared_urls"
            ),
        )
    )


def headline_history(gold: DataFrame) -> DataFrame:
    """Return each article's headline versions with their validity periods (SCD Type 2)."""
    scrapes = gold.filter(
        F.isnotnull("source") & F.isnotnull("processed_at") & is_non_empty("url")
    ).select("source", "url", "processed_at", "id", F.trim("title").alias("title"))
    return value_periods(
        scrapes, ["url", "source"], "processed_at", "id", "title"
    ).select(
        "source",
        "url",
        F.col("period").cast("int").alias("version_no"),
        "title",
        "valid_from",
        "valid_to",
        F.col("occurrences").alias("scrapes"),
    )


def story_groups(gold: DataFrame) -> DataFrame:
    """Group articles into stories: the connected components formed by shared URLs and titles.

    To avoid a self-join, the graph uses titles as nodes and links each URL's titles to its minimum
    title, the anchor. Only edited headlines connect different nodes, and duplicates do not grow the graph.
    """
    normalized_title = F.nullif(
        null_if_empty(fold("title")), F.lit(DEFAULT_TITLE.lower())
    )
    articles = gold.select(
        "id",
        "source",
        null_if_empty("url").alias("url"),
        normalized_title.alias("title"),
    )

    url_titles = articles.select("url", "title").dropna().distinct()
    anchors = materialize(
        url_titles.groupBy("url").agg(F.min("title").alias("anchor")), "anchors"
    )
    edges = salted_left_join(
        url_titles, anchors, ["url"], spread_by=["title"]
    ).selectExpr("title AS a", "anchor AS b")
    components = connected_components(edges).withColumnRenamed("node", "title")

    # Untitled articles fall back to their URL's anchor title, if there is one.
    untitled = salted_left_join(
        articles.filter(F.isnull("title")), anchors, ["url"], spread_by=["id"]
    )
    titled = articles.filter(F.isnotnull("title")).union(
        untitled.select("id", "source", "url", "anchor")
    )
    story_key = F.coalesce(
        F.concat(F.lit("title "), F.coalesce("component", "title")),
        F.concat(F.lit("url "), "url"),
        F.concat(F.lit("id "), "id"),
    )
    members = salted_left_join(titled, components, ["title"], spread_by=["id"]).select(
        "id", "source", story_key.alias("story")
    )
    members = materialize(members, "members")
    stories = members.groupBy("story").agg(
        F.min("id").alias("story_id"),
        F.count("*").alias("story_size"),
        F.count_distinct("source").alias("source_count"),
    )
    return salted_left_join(members, stories, ["story"], spread_by=["id"]).select(
        "id", "story_id", "story_size", "source_count"
    )
