"""End-to-end pipeline runs, from downloads or pending files to Gold."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.jobs import runs
from broadsheet.jobs.ingest import Downloads
from broadsheet.reports.layers import trace_files
from broadsheet.schemas import GOLD_ARTICLES
from broadsheet.session import run_concurrently
from broadsheet.sources import bronze
from broadsheet.sources.lake import Lake
from broadsheet.sources.snapshot import Snapshot
from broadsheet.streaming.consumers import drain_to_bronze

_ALL_LAYERS = ("bronze_objects", "silver_articles", "articles_gold")


def daily_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily pipeline from feeds to tested marts, and return the articles-by-source mart."""
    snapshot = Snapshot(spark, folder)
    run_result = runs.daily_run(
        Lake.sandbox(snapshot, "articles_gold"), Downloads.of(snapshot)
    )
    return run_result.models["mart_articles_by_source"]


def hourly_stream_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the hourly pipeline from feeds through the topic to Gold, and return the inserted rows."""
    snapshot = Snapshot(spark, folder)
    load_result = runs.hourly_run(
        Lake.sandbox(snapshot, "articles_gold"), Downloads.of(snapshot)
    )
    return load_result.inserted.select(GOLD_ARTICLES.names)


def batch_and_stream_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Load Silver, pending Bronze files and the topic into Gold, and return every Gold row with its origin."""
    snapshot = Snapshot(spark, folder)
    lake = Lake.sandbox(snapshot, *_ALL_LAYERS)
    silver_start_version = lake.silver().version
    drain_to_bronze(lake, snapshot.stream("topic_messages"))
    origin = (
        F.when(F.isnull("silver_commit"), "gold")
        .when(F.col("silver_commit") <= silver_start_version, "silver")
        .when(F.isnull("msg_offset"), "bronze")
        .otherwise("topic")
    )
    gold = runs.clean_and_load(lake).gold.read()
    return gold.select(
        "id", origin.alias("origin"), "title", "source", "content", "date"
    )


def overlapping_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run two clean-and-load jobs concurrently against the same lake.

    Returns each pending Bronze file's final location and its record counts in Silver, Gold and
    quarantine. The result is the same as for a single run.
    """
    lake = Lake.sandbox(Snapshot(spark, folder), *_ALL_LAYERS)
    pending = lake.bronze.list(bronze.PENDING_PREFIX)
    daily_job, hourly_job = (
        partial(runs.clean_and_load, Lake(spark, lake.root)) for _ in range(2)
    )
    run_concurrently(spark, [daily_job, hourly_job])
    return trace_files(
        lake,
        pending.files,
        silver_records=lake.silver().read(),
        gold_rows=lake.gold().read(),
        quarantined=lake.quarantine().read(),
    )
