"""Bronze to Silver: convert each record's markup to plain text, then archive the source file.

Silver is written before any file is moved. Both steps rely on persisted state, so a run can fail
between them, or overlap with another run, without losing a file or processing it twice.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.dates import to_day
from broadsheet.functions.html import html_to_text
from broadsheet.operators.joins import union_all
from broadsheet.schemas import TEXT, build_schema
from broadsheet.session import materialize
from broadsheet.sources import bronze
from broadsheet.sources.lake import Lake
from broadsheet.sources.objects import Listing
from broadsheet.sources.table import Table, retry_on_conflict

log = logging.getLogger(__name__)

SILVER_LAYER = "silver"
# Refresh the Silver file index when it lags by more than this many commits.
MOST_UNLISTED_COMMITS = 8


@dataclass(frozen=True)
class ArchiveResult:
    """Counts of files that were archived, left in place as unreadable, or are still waiting to be cleaned."""

    archived: int
    unreadable: int
    waiting: int = 0


def build_silver_records(
    parsed_df: DataFrame, prefix: str = bronze.PENDING_PREFIX
) -> DataFrame:
    """Build Silver rows from fully parsed files whose keys start with ``prefix``, without filtering or validation."""
    rekeyed_df = parsed_df.withColumn(
        "object_key", bronze.silver_key("object_key", prefix)
    )
    return with_clean_content(
        bronze.with_topic_position(bronze.explode_records_with_extras(rekeyed_df))
    )


def with_clean_content(records: DataFrame) -> DataFrame:
    """Convert ``content`` to plain text and add the processing timestamp and layer."""
    return records.withColumns(
        {
            "content": html_to_text("content"),
            "processed_at": F.localtimestamp(),
            "processing_layer": F.lit(SILVER_LAYER),
        }
    )


def clean_bronze(lake: Lake) -> ArchiveResult:
    """Clean all pending files into Silver and archive them. Unreadable files are reported and left in place."""
    pending = lake.bronze.list(bronze.PENDING_PREFIX)
    if not pending.tasks:
        log.info("No Bronze file is pending.")
        return ArchiveResult(archived=0, unreadable=0)
    write_silver(lake, pending)
    return archive_handled(lake, pending)


@retry_on_conflict
def write_silver(lake: Lake, pending: Listing) -> Table:
    """Append the listed files to Silver in one commit. Files already in Silver are skipped without being read."""
    silver = lake.silver()
    new_files = pending.narrowed_to(
        with_silver_status(pending.files, silver_files(lake, silver)).filter(
            "NOT in_silver"
        )
    )
    return silver.append(
        build_silver_records(
            bronze.parse_files_with_extras(lake.bronze.read(new_files))
        )
    )


@retry_on_conflict
def archive_handled(lake: Lake, pending: Listing) -> ArchiveResult:
    """Archive the listed files that are already in Silver or have no records, and report the unreadable ones."""
    files_df = with_silver_status(pending.files, silver_files(lake, lake.silver()))
    unprocessed_df = _count_records_per_file(
        lake, pending.narrowed_to(files_df.filter("NOT in_silver"))
    )
    # Materialize the statuses before moving any file, because a retried task could not read a moved file.
    status_df = materialize(
        union_all([files_df.filter("in_silver"), unprocessed_df]), "verdicts"
    )
    files_to_archive = pending.narrowed_to(status_df.filter("in_silver OR records = 0"))
    archived_count = lake.bronze.move(
        files_to_archive, bronze.ARCHIVED_PREFIX, bronze.DISPLACED_PREFIX
    )
    log.info("Archived %d Bronze files.", archived_count)
    not_in_silver_df = status_df.filter("in_silver IS NULL")
    unreadable_count, waiting_count = not_in_silver_df.selectExpr(
        "count_if(records IS NULL)", "count_if(records > 0)"
    ).first()
    if unreadable_count:
        _report_unreadable(lake, not_in_silver_df)
    return ArchiveResult(archived_count, unreadable_count, waiting_count)


def silver_files(lake: Lake, silver: Table) -> DataFrame:
    """Return the ``object_key`` of every file in ``silver``, possibly with duplicates.

    Keys from older commits are read from an index table to avoid a full scan of Silver on every run.
    """
    file_index = lake.table("silver_files", build_schema(object_key=TEXT))
    indexed_version = file_index.marks.get("silver version", 0)
    is_index_valid = silver.only_appended_since(indexed_version)
    unindexed_df = silver.read(since=indexed_version if is_index_valid else 0).select(
        "object_key"
    )
    if silver.version - indexed_version <= MOST_UNLISTED_COMMITS:
        return unindexed_df.union(file_index.read()) if is_index_valid else unindexed_df
    write_index = file_index.append if is_index_valid else file_index.replace
    return write_index(
        unindexed_df.distinct(), {"silver version": silver.version}
    ).read()


def with_silver_status(files_df: DataFrame, silver: DataFrame) -> DataFrame:
    """Add ``silver_key`` (null unless the file is pending) and ``in_silver`` (whether Silver contains that key)."""
    silver_keys_df = (
        silver.select(F.col("object_key").alias("silver_key"))
        .distinct()
        .withColumn("in_silver", F.lit(True))
    )
    join_key = F.when(
        F.col("object_key").startswith(bronze.PENDING_PREFIX),
        bronze.silver_key("object_key"),
    )
    return (
        files_df.withColumn("silver_key", join_key)
        .join(silver_keys_df, "silver_key", "left")
        .fillna({"in_silver": False})
    )


def unreadable_files(lake: Lake) -> Table:
    """Return the table of all Bronze files that have been reported as unreadable."""
    return lake.table("unreadable_files", build_schema(object_key=TEXT, path=TEXT))


def read_bronze(lake: Lake) -> DataFrame:
    """Read the records of all pending and archived Bronze files. Unreadable files are reported and skipped."""
    parsed_df = materialize(
        bronze.parse_files(lake.bronze.read(lake.bronze.list())).drop("body"),
        "bronze-records",
    )
    _report_unreadable(
        lake, parsed_df.withColumn("records", F.array_size("records.id"))
    )
    return bronze.explode_records(parsed_df).withColumn(
        "run_kind", bronze.run_kind("object_key")
    )


@retry_on_conflict
def rebuild_from_archive(lake: Lake) -> DataFrame:
    """Reprocess the archived files and replace their Silver rows, for example after a fix to the cleaning rules.

    Returns the new rows with a ``change`` column: 'new', 'same' or 'changed'. The archive is not modified.
    """
    prefix = bronze.ARCHIVED_PREFIX + bronze.PENDING_PREFIX
    parsed_df = bronze.parse_files_with_extras(
        lake.bronze.read(lake.bronze.list(prefix))
    )
    empty_files_df = parsed_df.filter("array_size(records) = 0").withColumn(
        "object_key", bronze.silver_key("object_key", prefix)
    )
    silver_before = lake.silver()
    silver_after = silver_before.upsert(
        build_silver_records(parsed_df, prefix), ["object_key"], erase=empty_files_df
    )

    rebuilt_df = silver_after.read(since=silver_before.version)
    previous_df = silver_before.read().select(
        "object_key", "pos", F.struct("id", "content").alias("earlier")
    )
    change_type = (
        F.when(F.isnull("earlier"), "new")
        .when(F.col("earlier").eqNullSafe(F.struct("id", "content")), "same")
        .otherwise("changed")
    )
    return (
        rebuilt_df.join(previous_df, ["object_key", "pos"], "left")
        .withColumn("change", change_type)
        .drop("earlier")
    )


@retry_on_conflict
def compact_by_day(lake: Lake) -> Table:
    """Rewrite Silver as the table ``silver_by_day``, partitioned by ``processed_day``.

    The rebalance hint writes small partitions as a single file and splits skewed ones across multiple tasks.
    """
    silver_df = lake.silver().read().withColumn("processed_day", to_day("processed_at"))
    return lake.table("silver_by_day").replace(
        silver_df.hint("rebalance", "processed_day"), partition_by=["processed_day"]
    )


def _count_records_per_file(lake: Lake, listing: Listing) -> DataFrame:
    """Return each file's record count as ``records``, which is null for unreadable files."""
    parsed_df = bronze.parse_files(lake.bronze.read(listing))
    return parsed_df.select(
        "object_key", "path", F.array_size("records").alias("records")
    )


@retry_on_conflict
def _report_unreadable(lake: Lake, counts: DataFrame) -> None:
    report_table = unreadable_files(lake)
    unreported_df = counts.filter(F.isnull("records")).join(
        report_table.read(), "object_key", "left_anti"
    )
    if report_table.append(unreported_df).version > report_table.version:
        log.warning(
            "Some Bronze files are unreadable and stay where they are; see %s.",
            report_table.path,
        )
