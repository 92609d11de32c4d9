"""Ingest articles into the lake: batch runs land in Bronze and streaming runs are published to the topic."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.jobs.scrape import ITEMS_PER_FEED, STREAMING_QUOTA, scrape_runs
from broadsheet.operators.ordered import integer_block, running_total
from broadsheet.schemas import ARTICLE, LONG, build_schema
from broadsheet.session import materialize
from broadsheet.sources import bronze
from broadsheet.sources.lake import Lake
from broadsheet.sources.snapshot import Snapshot
from broadsheet.sources.table import Table, retry_on_conflict

log = logging.getLogger(__name__)

TOPIC_PARTITIONS = 12

# Group runs 1,000 per folder to keep folders small and allow listing them in parallel.
_RUN_FILE_TEMPLATE = bronze.PENDING_PREFIX + "runs_%07d/batch_run%010d_part%05d.json"
_RUN_FILE_PATTERN = r"/batch_run(-?\d+)_part(\d+)\.json$"


@dataclass(frozen=True)
class Downloads:
    """Crawler output. All downloads for a run must be delivered together."""

    sources: DataFrame
    fetches: DataFrame
    pages: DataFrame

    @classmethod
    def of(cls, snapshot: Snapshot) -> "Downloads":
        return cls(
            snapshot.table("feed_sources"),
            snapshot.spread("feed_fetches"),
            snapshot.table("article_pages"),
        )

    def new_fetches(self, run_kind: str, processed_runs: Table) -> DataFrame:
        """Return the fetches of the given ``run_kind`` whose ``run_id`` is not in ``processed_runs``."""
        fetches_df = self.fetches.filter(F.col("run_kind") == run_kind)
        if processed_runs.version == 0:
            return fetches_df
        # Materialize the new run ids so Spark knows their size and can broadcast them instead of shuffling the feeds.
        new_runs_df = (
            fetches_df.select("run_id")
            .distinct()
            .join(processed_runs.read(), "run_id", "left_anti")
        )
        return fetches_df.join(
            materialize(new_runs_df, "new-runs"), "run_id", "left_semi"
        )


@retry_on_conflict
def land_batch_runs(
    lake: Lake, downloads: Downloads, per_feed: int = ITEMS_PER_FEED
) -> int:
    """Scrape new batch runs into Bronze and return the number of records written.

    File names are derived from the run id, and existing files, pending or archived, are skipped.
    Reruns are therefore idempotent: they write only the missing files and leave existing ids unchanged.
    """
    landed_runs = lake.table("landed_runs", build_schema(run_id=LONG))
    fetches_df = downloads.new_fetches("batch", landed_runs)
    object_key = F.format_string(
        _RUN_FILE_TEMPLATE,
        F.expr("run_id div 1000"),
        "run_id",
        F.expr(f"seq div {bronze.RECORDS_PER_FILE}"),
    )
    articles_df = scrape_runs(
        fetches_df, downloads.sources, downloads.pages, per_feed
    ).withColumn("object_key", object_key)
    partitioned_df = articles_df.repartition("object_key").sortWithinPartitions(
        "object_key", "seq"
    )
    records_df = partitioned_df.select("object_key", _to_json_with_new_id())
    written_count = lake.bronze.write(
        records_df, bronze.json_array, unless_under=["", bronze.ARCHIVED_PREFIX]
    )
    landed_runs.append(fetches_df.select("run_id").distinct())
    log.info("Landed %d records in Bronze.", written_count)
    return written_count


def read_landed_articles(lake: Lake) -> DataFrame:
    """Read the pending batch records from Bronze, with their ``run_id`` and their ``pos`` within the run."""
    records_df = bronze.read_pending_records(lake.bronze).filter(
        F.col("object_key").rlike(_RUN_FILE_PATTERN)
    )
    run_id, part_number = (
        F.regexp_extract("object_key", _RUN_FILE_PATTERN, group).cast("long")
        for group in (1, 2)
    )
    pos = (part_number * bronze.RECORDS_PER_FILE + F.col("pos")).cast("int")
    return records_df.select(run_id.alias("run_id"), pos.alias("pos"), *ARTICLE.names)


@retry_on_conflict
def publish_streaming_runs(
    lake: Lake,
    downloads: Downloads,
    per_feed: int = ITEMS_PER_FEED,
    quota: int = STREAMING_QUOTA,
    partitions: int = TOPIC_PARTITIONS,
) -> int:
    """Scrape new streaming runs, publish them to the topic in one commit and return the number of messages.

    Messages are partitioned by source, which preserves the scrape order within each source.
    """
    topic = lake.topic()
    fetches_df = downloads.new_fetches("streaming", topic)
    messages_df = materialize(
        scrape_runs(
            fetches_df, downloads.sources, downloads.pages, per_feed, quota
        ).select(
            "run_id",
            "seq",
            F.pmod(F.xxhash64("source"), F.lit(partitions)).alias("partition_no"),
            F.localtimestamp().alias("sent_at"),
            F.col("source").alias("msg_key"),
            _to_json_with_new_id().alias("msg_value"),
        ),
        "messages",
    )
    message_counts = dict(messages_df.groupBy("partition_no").count().collect())
    end_offsets = [
        topic.marks.get(f"end of {partition}", 0) for partition in range(partitions)
    ]
    numbered_df = running_total(
        messages_df,
        ["partition_no"],
        integer_block("run_id", bits=10),
        ["run_id", "seq"],
        F.lit(1),
    )
    topic.append(
        numbered_df.withColumn(
            "msg_offset",
            F.get(F.lit(end_offsets), F.col("partition_no").cast("int"))
            + F.col("before"),
        ),
        marks={
            f"end of {partition}": end_offsets[partition] + count
            for partition, count in message_counts.items()
        },
    )
    log.info("Published %d messages.", sum(message_counts.values()))
    return sum(message_counts.values())


def _to_json_with_new_id() -> Column:
    return F.to_json(
        F.struct(
            F.uuid().alias("id"), *[name for name in ARTICLE.names if name != "id"]
        )
    )
