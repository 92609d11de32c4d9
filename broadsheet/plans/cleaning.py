"""Bronze and Silver plans: reading raw files, cleaning them, and maintaining the Silver table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.dates import parse_feed_date
from broadsheet.functions.json import build_json_object
from broadsheet.jobs import clean, migrate, models, quality
from broadsheet.reports import layers, repeats
from broadsheet.schemas import ARTICLE, SILVER_ARTICLES
from broadsheet.session import create_scratch_dir
from broadsheet.sources import bronze
from broadsheet.sources.lake import Lake
from broadsheet.sources.objects import ObjectStore
from broadsheet.sources.snapshot import Snapshot


def bronze_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records of all pending and archived Bronze files, with lineage columns."""
    lake = Lake.sandbox(Snapshot(spark, folder), "bronze_objects")
    return clean.read_bronze(lake).select(
        "object_key", "pos", "run_kind", *ARTICLE.names
    )


def bronze_object_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Report the action the next cleaning run would take for each Bronze file."""
    snapshot = Snapshot(spark, folder)
    return layers.cleaning_plan(
        snapshot.spread("bronze_objects"), snapshot.table("silver_articles")
    )


def bronze_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the keys and JSON types of Bronze records to detect missing, null and unexpected fields."""
    return layers.schema_drift(Snapshot(spark, folder).spread("bronze_objects"))


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and archive the pending Bronze files, and return the rows added to Silver."""
    lake = Lake.sandbox(Snapshot(spark, folder), "bronze_objects", "silver_articles")
    start_version = lake.silver().version
    clean.clean_bronze(lake)
    return lake.silver().read(since=start_version).select(SILVER_ARTICLES.names)


def bronze_to_silver_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate crash recovery: clean the batch files without archiving them, then run the job normally.

    Returns the final location and Silver record count of each pending file.
    """
    lake = Lake.sandbox(Snapshot(spark, folder), "bronze_objects", "silver_articles")
    pending = lake.bronze.list(bronze.PENDING_PREFIX)
    batch_files = pending.files.filter(
        F.col("object_key").startswith(f"{bronze.PENDING_PREFIX}batch_")
    )
    clean.write_silver(lake, pending.narrowed_to(batch_files))
    clean.clean_bronze(Lake(spark, lake.root))
    return layers.trace_files(lake, pending.files, silver_records=lake.silver().read())


def object_store_run(
    spark: SparkSession, folder: str, bronze_root: str | None = None
) -> DataFrame:
    """Land, clean and archive Bronze files under a separate root, which need not support atomic renames.

    ``bronze_root`` may be a bucket and defaults to a scratch directory. Returns the final location
    and Silver record count of each pending file.
    """
    lake = Lake(
        spark,
        create_scratch_dir(spark, "lake"),
        bronze_root or create_scratch_dir(spark, "bucket"),
    )
    lake.restore(Snapshot(spark, folder), "bronze_objects", "silver_articles")
    pending = lake.bronze.list(bronze.PENDING_PREFIX)
    clean.clean_bronze(lake)
    return layers.trace_files(lake, pending.files, silver_records=lake.silver().read())


def silver_files_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import legacy Silver JSON files, preserving extra keys, and return the resulting table."""
    snapshot = Snapshot(spark, folder)
    store = ObjectStore(spark, create_scratch_dir(spark, "silver-files"))
    store.write(snapshot.spread("silver_objects").select("object_key", "body"))
    silver = migrate.import_silver_files(Lake.sandbox(snapshot), store.root).read()
    extra_json = F.when(F.size("extra") > 0, build_json_object(F.col("extra")))
    return silver.select(
        *SILVER_ARTICLES.names,
        F.size("extra").alias("extra_count"),
        extra_json.alias("extra"),
    )


def silver_files_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export Silver as one JSON array per cleaned file for non-Spark consumers, and read the files back."""
    store = ObjectStore(spark, create_scratch_dir(spark, "silver-files"))
    migrate.export_silver_files(
        Lake.sandbox(Snapshot(spark, folder), "silver_articles"), store.root
    )
    record_count = F.json_array_length("body").cast("long").alias("records")
    return store.read(store.list()).select("object_key", record_count, "body")


def silver_rebuild_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess the archived files, replace their Silver files, and report the changes."""
    lake = Lake.sandbox(Snapshot(spark, folder), "bronze_objects", "silver_articles")
    return clean.rebuild_from_archive(lake).select(
        "object_key", "pos", "id", "content", "change"
    )


def silver_compact_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compact Silver into one table partitioned by processing day, and summarise each day."""
    lake = Lake.sandbox(Snapshot(spark, folder), "silver_articles")
    return layers.silver_per_day(clean.compact_by_day(lake).read())


def silver_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each id in Silver, omitting ids whose latest version is incomplete."""
    columns = ["id", "object_key", "pos", "title", "content", "processed_at"]
    silver = Snapshot(spark, folder).table("silver_articles").select(columns)
    return models.get_latest_versions(silver, tie_break=["object_key", "pos"])


def silver_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Silver values that would fail the staging data tests."""
    snapshot = Snapshot(spark, folder)
    return quality.find_failing_silver_values(
        snapshot.table("silver_articles"), snapshot.table("feed_sources")
    )


def feed_date_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each Silver record's date string into a timestamp, with a status of missing, invalid or ok."""
    parsed = (
        Snapshot(spark, folder)
        .table("silver_articles")
        .withColumn("parsed_at", parse_feed_date(F.col("date")))
    )
    status = (
        F.when(F.isnull("date"), "missing")
        .when(F.isnull("parsed_at"), "invalid")
        .otherwise("ok")
    )
    return parsed.select(
        "object_key", "pos", "date", status.alias("status"), "parsed_at"
    )


def stable_article_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each Silver record a deterministic id that is stable across re-scrapes of the same article."""
    return repeats.with_stable_ids(Snapshot(spark, folder).table("silver_articles"))


def batch_stream_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per source, the links ingested by the batch and streaming paths and which path saw them first."""
    return layers.path_coverage(Snapshot(spark, folder).table("silver_articles"))


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per source, the ids in each layer and those missing from the next layer."""
    snapshot = Snapshot(spark, folder)
    silver = snapshot.table("silver_articles")
    gold = snapshot.table("articles_gold")
    return layers.reconcile_layers(snapshot.spread("bronze_objects"), silver, gold)
