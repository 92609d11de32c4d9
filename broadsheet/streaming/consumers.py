"""Streaming consumers that move articles between layers with exactly-once semantics."""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import accumulate, groupby
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.json import add_members
from broadsheet.jobs import clean, load
from broadsheet.operators.joins import broadcast_if_small
from broadsheet.schemas import TOPIC_POSITION, SILVER_TABLE
from broadsheet.session import ObservedMetrics, cached, scratch_space, clone_session
from broadsheet.sources import bronze, topic
from broadsheet.sources.files import Location
from broadsheet.sources.lake import Lake
from broadsheet.sources.objects import ObjectStore
from broadsheet.sources.table import Table, retry_on_conflict
from broadsheet.streaming.running import MicroBatch, for_each_batch

BRONZE_WRITER_GROUP = "bronze-writer"
FILES_PER_BATCH = 100_000
RECORDS_PER_INSERT = 100_000_000

_INBOX_VERSION_KEY = "inbox version"


def drain_to_bronze(lake: Lake, messages: DataFrame) -> None:
    """Write new raw messages to Bronze, including redeliveries. Non-article messages go to the dead-letter table."""
    for_each_batch(
        lake, "drain_to_bronze", messages, partial(_write_batch_to_bronze, lake)
    )


def resume_from_commits(
    lake: Lake, messages: DataFrame, group: str = BRONZE_WRITER_GROUP
) -> None:
    """Deduplicate a consumer group's unread messages, write them to Bronze, and commit the new offsets.

    Offsets are committed only after the stream has caught up. Until then, written offsets are tracked in a
    separate table, so the batches of one run may deliver a partition's offsets out of order or more than once.
    """
    for_each_batch(
        lake, f"group_{group}", messages, partial(_write_unread_to_bronze, lake, group)
    )
    _commit_offsets(lake, group)


def watch_bronze(
    lake: Lake, files_per_batch: int = FILES_PER_BATCH
) -> clean.ArchiveResult:
    """Clean Bronze files added since the last run into Silver, and archive them once the stream has caught up."""

    @retry_on_conflict
    def write_batch_to_silver(batch: MicroBatch) -> None:
        silver = lake.silver()
        file_status = clean.with_silver_status(
            batch.rows.select("object_key"), clean.silver_files(lake, silver)
        )
        with scratch_space(lake.spark) as store:
            processed_files = broadcast_if_small(
                store(
                    file_status.filter("in_silver").select("object_key"), "known-files"
                )
            )
            new_files = batch.rows.join(processed_files, "object_key", "left_anti")
            silver.append(
                clean.build_silver_records(bronze.parse_files_with_extras(new_files))
            )

    # With many small files, Spark defaults to one listing task per file and one read task per 32 files.
    small_files_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            lake.spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "256k",
    }
    bronze_source = replace(
        lake.bronze, spark=clone_session(lake.spark, small_files_conf)
    )
    (Location(lake.spark, lake.bronze.root) / bronze.PENDING_PREFIX).make_folder()
    for_each_batch(
        lake,
        "watch_bronze",
        bronze_source.watch(bronze.PENDING_PREFIX, files_per_batch),
        write_batch_to_silver,
    )
    stream_result = clean.archive_handled(lake, lake.bronze.list(bronze.PENDING_PREFIX))
    if not stream_result.waiting:
        return stream_result
    # The stream processes each path only once, so a file that was repaired in place needs a batch run.
    batch_result = clean.clean_bronze(lake)
    return replace(
        batch_result, archived=stream_result.archived + batch_result.archived
    )


def stream_to_gold(lake: Lake, messages: DataFrame) -> None:
    """Decode, clean and validate new messages, and insert the records whose ids are not yet in Gold.

    A source may split its backlog across partitions, so micro-batches only stage records in ``topic_inbox``.
    Once the stream has caught up, that table is loaded into Gold in batches, in log order, and then truncated.
    Ids are deduplicated against Gold, which catches duplicates however late they arrive, without streaming state.
    """

    @retry_on_conflict
    def write_batch_to_inbox(batch: MicroBatch) -> None:
        with cached(topic.decode(batch.rows)) as decoded:
            batch.append_once(lake.dead_letters(), topic.extract_dead_letters(decoded))
            batch.append_once(
                _inbox_table(lake),
                clean.with_clean_content(topic.extract_articles(decoded)),
            )

    for_each_batch(lake, "stream_to_gold", messages, write_batch_to_inbox)
    _flush_inbox(lake)


def _inbox_table(lake: Lake) -> Table:
    return lake.table("topic_inbox", SILVER_TABLE)


@retry_on_conflict
def _flush_inbox(lake: Lake) -> None:
    gold = lake.gold()
    quarantine = lake.quarantine()
    inbox = _inbox_table(lake)
    records = inbox.read(gold.marks.get(_INBOX_VERSION_KEY, 0), with_commit=True)
    progress_marks = {_INBOX_VERSION_KEY: inbox.version}
    metrics = ObservedMetrics(
        records=F.count("*"),
        span=F.struct(F.min("partition_no"), F.max("partition_no")),
    )
    with scratch_space(lake.spark) as store:
        validation_results = store(
            load.verdicts_on(records), "verdicts", split_by="good", totals=metrics
        )
        if not metrics["records"]:
            return
        partition_ranges = list(
            _split_partition_range(
                validation_results, metrics["records"], metrics["span"]
            )
        )
        quarantine.append(
            load.bad_records(
                validation_results.filter(
                    F.col("commit") > quarantine.marks.get(_INBOX_VERSION_KEY, 0)
                )
            ),
            progress_marks,
        )
        for partition_range in partition_ranges:
            range_dfs = [
                df.filter(F.col("partition_no").between(*partition_range)).drop(
                    "commit"
                )
                for df in (records, validation_results)
            ]
            gold = load.insert_new_ids(
                gold,
                *range_dfs,
                progress_marks if partition_range == partition_ranges[-1] else None,
            )
    inbox.replace(records.limit(0))


def _split_partition_range(
    records: DataFrame, record_count: int, full_range: tuple[int, int]
) -> Iterator[tuple[int, int]]:
    """Split ``full_range`` into ordered ranges of topic partitions with about ``RECORDS_PER_INSERT`` records each.

    ``records`` is scanned only if ``record_count`` is too large for a single range.
    """
    if record_count <= RECORDS_PER_INSERT:
        yield full_range
        return
    partition_counts = sorted(records.groupBy("partition_no").count().collect())
    cumulative_counts = accumulate((count for _, count in partition_counts), initial=0)
    for _, chunk in groupby(
        zip(partition_counts, cumulative_counts),
        lambda pair: pair[1] // RECORDS_PER_INSERT,
    ):
        partitions = [partition for (partition, _), _ in chunk]
        yield partitions[0], partitions[-1]


@retry_on_conflict
def _write_batch_to_bronze(
    lake: Lake, batch: MicroBatch, keep_redeliveries: bool = True
) -> None:
    """Write a batch's articles to a per-batch folder in Bronze. Replaying the batch is idempotent."""
    folder = f"{bronze.PENDING_PREFIX}topic_{batch.stream_id}_{batch.number:010d}"
    # Replace the decoded article with a flag, since only the raw message is written.
    with cached(
        topic.decode(batch.rows).withColumn(
            "article", F.when(F.isnotnull("article"), True)
        )
    ) as decoded:
        batch.append_once(lake.dead_letters(), topic.extract_dead_letters(decoded))
        articles = decoded.filter("article").select(*TOPIC_POSITION.names, "msg_value")
        write = _write_file_by_file if lake.bronze_is_apart else _write_at_once
        write(lake, folder, articles if keep_redeliveries else articles.distinct())


def _write_at_once(lake: Lake, folder: str, articles: DataFrame) -> None:
    """Write the files to a hidden staging folder and rename it into Bronze. A replay skips a published folder."""
    bronze_root = Location(lake.spark, lake.bronze.root)
    if (bronze_root / folder).exists() or (
        bronze_root / (bronze.ARCHIVED_PREFIX + folder)
    ).exists():
        return
    staging_dir = bronze_root.make_temporary_child("_staged")
    if ObjectStore(lake.spark, str(staging_dir)).write(
        _assign_records_to_files(articles), bronze.json_array
    ):
        (bronze_root / bronze.PENDING_PREFIX).make_folder()
        staging_dir.publish_as(bronze_root / folder)


def _write_file_by_file(lake: Lake, folder: str, articles: DataFrame) -> None:
    """Write files without a rename. Names must derive from partition and offset so a replay adds only missing files.

    Redeliveries go to separate files, which bounds the file size however often a message is redelivered.
    """
    records_per_file = bronze.RECORDS_PER_FILE
    bucket_size = isqrt(bronze.RECORDS_PER_FILE)
    file_suffix = F.expr(
        f"if(copy = 0, string(msg_offset div {records_per_file}), msg_offset div {bucket_size} || '_again' || copy div {bucket_size})"
    )
    file_name = F.format_string(
        "%s/streaming_%d_%s.json", F.lit(folder), "partition_no", file_suffix
    )
    deliveries = (
        articles.groupBy(articles.columns)
        .count()
        .withColumn("copy", F.expr("explode(sequence(0, count - 1))"))
    )
    records_by_file = (
        deliveries.withColumn("name", file_name)
        .repartition("name")
        .sortWithinPartitions("name", "msg_offset")
    )
    lake.bronze.write(
        records_by_file.select("name", _build_record_json()),
        bronze.json_array,
        unless_under=["", bronze.ARCHIVED_PREFIX],
    )


def _assign_records_to_files(articles: DataFrame) -> DataFrame:
    """Return ``(file name, JSON text)`` per message. Each task splits its own messages into files, without a shuffle.

    Sorting first ensures that a retried task writes identical files.
    """
    file_no = F.expr(f"monotonically_increasing_id() div {bronze.RECORDS_PER_FILE}")
    file_name = F.format_string("streaming_%012d.json", file_no).alias("name")
    return articles.sortWithinPartitions(*TOPIC_POSITION.names).select(
        file_name, _build_record_json()
    )


def _build_record_json() -> Column:
    position_fields = {
        key: F.col(name) for name, key in bronze.TOPIC_POSITION_KEYS.items()
    }
    return add_members(F.col("msg_value"), **position_fields).alias("record")


def _load_consumer_progress(
    lake: Lake, group: str
) -> tuple[Table, DataFrame, Table, int]:
    """Return the commits table, the group's offsets, and its written-offsets table with its last committed version."""
    commits = lake.offset_commits()
    latest_commits = topic.get_latest_commits(
        commits.read().filter(F.col("consumer_group") == group)
    )
    written_offsets = lake.table(f"offsets_landed_by_{group}", TOPIC_POSITION)
    return (
        commits,
        latest_commits.select("partition_no", "next_offset", "committed_at"),
        written_offsets,
        commits.marks.get(group, 0),
    )


@retry_on_conflict
def _write_unread_to_bronze(lake: Lake, group: str, batch: MicroBatch) -> None:
    _, committed_offsets, written_offsets, committed_version = _load_consumer_progress(
        lake, group
    )
    with_offsets = batch.rows.join(
        broadcast_if_small(committed_offsets), "partition_no", "left"
    )
    unread = with_offsets.filter("next_offset IS NULL OR msg_offset >= next_offset")
    if written_offsets.version > committed_version:
        redelivered_offsets = written_offsets.read(since=committed_version).intersect(
            unread.select(TOPIC_POSITION.names)
        )
        unread = unread.join(
            broadcast_if_small(redelivered_offsets), TOPIC_POSITION.names, "left_anti"
        )
    _write_batch_to_bronze(lake, replace(batch, rows=unread), keep_redeliveries=False)
    batch.append_once(written_offsets, unread.select(TOPIC_POSITION.names).distinct())


@retry_on_conflict
def _commit_offsets(lake: Lake, group: str) -> None:
    commits, committed_offsets, written_offsets, committed_version = (
        _load_consumer_progress(lake, group)
    )
    if written_offsets.version == committed_version:
        return
    next_offsets = (
        written_offsets.read(since=committed_version)
        .groupBy("partition_no")
        .agg((F.max("msg_offset") + 1).alias("next_offset"))
    )
    last_commit_id = commits.read().agg(F.max("commit_id")).first()[0] or 0
    commit_columns = {
        "commit_id": last_commit_id + 1 + F.col("partition_no"),
        "consumer_group": F.lit(group),
        # A new commit must rank as the latest even if the previous commit has a future timestamp.
        "committed_at": F.greatest("committed_at", F.localtimestamp()),
    }
    new_commits = next_offsets.join(
        committed_offsets.drop("next_offset"), "partition_no", "left"
    ).withColumns(commit_columns)
    commits.append(new_commits, {group: written_offsets.version})
