"""Audits of Bronze, Silver and Gold: record counts per layer, dropped records and defaulted values."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.dates import month_start
from broadsheet.functions.json import value_type
from broadsheet.functions.text import is_non_empty
from broadsheet.jobs.clean import with_silver_status
from broadsheet.jobs.models import has_content, has_usable_date
from broadsheet.jobs.scrape import DEFAULT_CATEGORY, DEFAULT_TITLE
from broadsheet.operators.joins import union_all
from broadsheet.schemas import ARTICLE
from broadsheet.sources import bronze
from broadsheet.sources.lake import Lake


def cleaning_plan(files: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the next cleaning run's action for each Bronze file: ignore, skip, clean or unreadable."""
    file_stats = bronze.parse_files(files).select(
        "object_key",
        F.array_size("records").cast("long").alias("records"),
        F.octet_length("body").cast("long").alias("size_bytes"),
    )
    is_pending = F.isnotnull("silver_key")
    action = (
        F.when(~is_pending, "ignore")
        .when(F.col("in_silver"), "skip")
        .when(F.isnotnull("records"), "clean")
        .otherwise("unreadable")
    )
    return with_silver_status(file_stats, silver).select(
        "object_key",
        action.alias("action"),
        "silver_key",
        F.when(is_pending, F.concat(F.lit(bronze.ARCHIVED_PREFIX), "object_key")).alias(
            "archive_key"
        ),
        F.when(action == "clean", F.col("records")).alias("records"),
        "size_bytes",
    )


def trace_files(lake: Lake, files: DataFrame, **layers: DataFrame) -> DataFrame:
    """Return each previously pending file's current key and its record count in each of ``layers``."""
    current_keys = lake.bronze.list().files.select(
        F.col("object_key").alias("final_key")
    )
    original_key = F.regexp_replace("final_key", f"^{bronze.ARCHIVED_PREFIX}", "")
    # A file that is both pending and archived counts as unprocessed. Its pending key sorts last, so max picks it.
    locations = current_keys.groupBy(original_key.alias("object_key")).agg(
        F.max("final_key").alias("final_key")
    )
    layer_counts = (
        union_all(
            df.select("object_key", F.lit(name).alias("layer"))
            for name, df in layers.items()
        )
        .groupBy(F.col("object_key").alias("silver_key"))
        .agg(*[F.count_if(F.col("layer") == name).alias(name) for name in layers])
    )
    traced = files.withColumn("silver_key", bronze.silver_key("object_key"))
    traced = traced.join(locations, "object_key", "left").join(
        layer_counts, "silver_key", "left"
    )
    return traced.select("object_key", "final_key", *layers).fillna(0)


def schema_drift(files: DataFrame) -> DataFrame:
    """Return record counts, file counts and the earliest write time per top-level key and JSON type in Bronze.

    Expected keys that are absent from a record are counted under the type 'missing'.
    """
    records = bronze.parse_files_with_extras(files).select(
        "object_key", "written_at", F.explode("records").alias("members")
    )
    missing_fields = F.array_except(F.lit(ARTICLE.names), F.map_keys("members"))
    missing_types = F.map_from_entries(
        F.transform(missing_fields, lambda field: F.struct(field, F.lit("missing")))
    )
    field_types = F.map_concat(
        F.transform_values("members", lambda _, value: value_type(value)), missing_types
    )
    return (
        records.select(
            "object_key",
            "written_at",
            F.explode(field_types).alias("field", "json_type"),
        )
        .groupBy("field", "json_type")
        .agg(
            F.col("field").isin(ARTICLE.names).alias("expected"),
            F.count("*").alias("records"),
            F.count_distinct("object_key").alias("files"),
            F.min("written_at").alias("first_written_at"),
        )
    )


def reconcile_layers(files: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Count each source's distinct ids per layer, and the ids not found under any source in the next layer."""
    layers = {
        "bronze": bronze.explode_records(bronze.parse_files(files)),
        "silver": silver,
        "gold": gold,
    }
    layer_ids = union_all(
        df.select("id", "source", F.lit(name).alias("layer"))
        for name, df in layers.items()
    )
    presence_by_source = (
        layer_ids.filter(F.isnotnull("id"))
        .groupBy("id", "source")
        .agg(*[F.bool_or(F.col("layer") == name).alias(name) for name in layers])
    )
    # Each id has one row per source at this point, so duplicates cannot skew the window.
    any_source_flags = {
        f"in_{name}": F.bool_or(name).over(Window.partitionBy("id"))
        for name in ("silver", "gold")
    }
    return (
        presence_by_source.withColumns(any_source_flags)
        .groupBy("source")
        .agg(
            *[F.count_if(name).alias(f"{name}_ids") for name in layers],
            F.count_if(F.col("bronze") & ~F.col("in_silver")).alias("not_in_silver"),
            F.count_if(F.col("silver") & ~F.col("in_gold")).alias("not_in_gold"),
        )
    )


def path_coverage(silver: DataFrame) -> DataFrame:
    """Count each source's URLs ingested by batch, streaming or both, and how often each path was first."""
    paths = ("batch", "streaming")
    path_filters = {path: F.col("path") == path for path in paths}
    urls = (
        silver.withColumn("path", bronze.run_kind("object_key"))
        .filter(F.isnotnull("path") & is_non_empty("url"))
        .groupBy("source", "url")
        .agg(
            *[F.bool_or(path_filters[path]).alias(path) for path in paths],
            *[
                F.min(F.when(path_filters[path], F.col("processed_at"))).alias(
                    f"{path}_at"
                )
                for path in paths
            ],
        )
    )
    return urls.groupBy("source").agg(
        F.count_if(~F.col("streaming")).alias("batch_only"),
        F.count_if(~F.col("batch")).alias("streaming_only"),
        F.count_if(F.col("batch") & F.col("streaming")).alias("both_paths"),
        F.count_if(F.col("streaming_at") < F.col("batch_at")).alias("streaming_first"),
        F.count_if(F.col("batch_at") < F.col("streaming_at")).alias("batch_first"),
    )


def silver_per_day(silver_by_day: DataFrame) -> DataFrame:
    """Summarize each daily partition of the compacted Silver table."""
    return silver_by_day.groupBy("processed_day").agg(
        F.count("*").alias("records"),
        F.count_distinct("object_key").alias("source_files"),
        F.count_distinct("id").alias("distinct_ids"),
        F.coalesce(F.sum(F.length("content")), F.lit(0)).alias("content_chars"),
    )


def staging_drops(gold: DataFrame) -> DataFrame:
    """Count each source's Gold rows dropped by staging, and its staged rows without a usable publication date."""
    is_staged_without_date = has_content() & ~has_usable_date()
    return gold.groupBy("source").agg(
        F.count("*").alias("gold_rows"),
        F.count_if(F.isnull("content")).alias("null_content"),
        F.count_if(~has_content()).alias("short_content"),
        F.count_if(has_content()).alias("staged"),
        F.count_if(is_staged_without_date & F.isnotnull("processed_at")).alias(
            "date_fallbacks"
        ),
        F.count_if(is_staged_without_date & F.isnull("processed_at")).alias("undated"),
    )


def fallback_counts(gold: DataFrame) -> DataFrame:
    """Count articles with missing or default field values per source and month."""
    title, author, category, source, url = map(
        F.trim, ("title", "author", "category", "source", "url")
    )
    fallbacks = {
        "default_titles": ~is_non_empty(title) | (title == DEFAULT_TITLE),
        "default_authors": ~is_non_empty(author) | author.eqNullSafe(source),
        "default_categories": ~is_non_empty(category) | (category == DEFAULT_CATEGORY),
        "missing_urls": ~is_non_empty(url),
        "missing_dates": F.isnull("date"),
    }
    return gold.groupBy(
        "source", month_start("processed_at").alias("processed_month")
    ).agg(
        F.count("*").alias("articles"),
        *[F.count_if(condition).alias(name) for name, condition in fallbacks.items()],
        F.count_if(~reduce(or_, fallbacks.values())).alias("complete"),
    )
