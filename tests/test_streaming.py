"""Test streaming jobs across multiple runs, including replays and crash recovery. All messages are synthetic."""

import json
import random
from contextlib import contextmanager
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql.streaming import DataStreamWriter

from broadsheet.jobs import clean
from broadsheet.schemas import ARTICLE_PAGES, MESSAGES
from broadsheet.sources import bronze, topic
from broadsheet.sources.lake import Lake
from broadsheet.sources.objects import ObjectStore
from broadsheet.sources.table import Table
from broadsheet.streaming import closed_days, consumers, live_tables
from broadsheet.streaming.running import for_each_batch
from tests import awkward
from tests.helpers import (
    make_article,
    at,
    read_bronze_files,
    crashing_at,
    make_df,
    make_message,
    put_bronze,
    collect_sorted_tuples,
)


def read_lake_messages(lake, *messages):
    lake.topic().append(
        make_df(lake.spark, "topic_messages", list(messages)).coalesce(1)
    )
    return topic.read_lake_stream(lake)


@contextmanager
def dying_after_the_batch():
    """Simulate a crash after a batch's writes but before its checkpoint commit, so Spark replays it on the next run."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, process_batch):
        def process_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("rehearsed crash")

        return original_foreach_batch(writer, process_and_crash)

    with mock.patch.object(
        DataStreamWriter, "foreachBatch", foreach_batch_with_crash
    ), pytest.raises(Exception, match="rehearsed"):
        yield


@pytest.mark.parametrize(
    "name",
    [
        "daily_volume",
        "source_totals",
        "hourly_quality",
        "first_seen_urls",
        "source_bursts",
        "page_matches",
    ],
)
def test_live_table_is_independent_of_batching_order_and_restarts(
    spark, tmp_path, name
):
    tables = awkward.tables()
    messages = tables["topic_messages"]
    pages = tables["article_pages"]

    def run_stream(lake, new_messages, new_pages):
        extra_inputs = []
        if name == "hourly_quality":
            extra_inputs = [make_df(spark, "feed_sources", tables["feed_sources"])]
        if name == "page_matches":
            make_df(spark, "article_pages", new_pages).write.mode("append").parquet(
                f"{lake.root}/pages"
            )
            extra_inputs = [
                spark.readStream.schema(ARTICLE_PAGES).parquet(f"{lake.root}/pages")
            ]
        return collect_sorted_tuples(
            getattr(live_tables, name)(
                lake, read_lake_messages(lake, *new_messages), *extra_inputs
            )
        )

    single_run_rows = run_stream(Lake(spark, str(tmp_path / "once")), messages, pages)

    lake = Lake(spark, str(tmp_path / "steps"))
    random.Random(1).shuffle(messages)
    with dying_after_the_batch():
        run_stream(lake, messages[:60], pages[::2])
    assert (
        single_run_rows
        and run_stream(lake, messages[60:], pages[1::2]) == single_run_rows
    )


def test_drain_to_bronze_replay_is_idempotent_after_archiving(lake):
    duplicate_message = make_message(0, 5, make_article("a", lang="fr"))
    with dying_after_the_batch():
        consumers.drain_to_bronze(
            lake,
            read_lake_messages(
                lake, duplicate_message, duplicate_message, make_message(0, 6, "ping")
            ),
        )
    clean.clean_bronze(lake)

    consumers.drain_to_bronze(
        lake, read_lake_messages(lake, make_message(1, 0, make_article("é")))
    )
    files = read_bronze_files(lake)
    consumers.drain_to_bronze(lake, topic.read_lake_stream(lake))

    assert read_bronze_files(lake) == files
    assert collect_sorted_tuples(bronze.read_pending_records(lake.bronze), "id") == [
        ("é",)
    ]
    assert (
        collect_sorted_tuples(lake.silver().read(), "id", "msg_offset", "extra")
        == [("a", 5, [("lang", '"fr"')])] * 2
    )
    assert collect_sorted_tuples(lake.dead_letters().read(), "msg_value", "reason") == [
        ("ping", "not_json")
    ]


def test_offsets_are_committed_only_after_successful_write(spark, lake):
    def get_committed_offsets():
        return collect_sorted_tuples(
            topic.get_latest_commits(lake.offset_commits().read()),
            "partition_no",
            "next_offset",
        )

    commit = {
        "commit_id": 1,
        "consumer_group": "bronze-writer",
        "partition_no": 0,
        "next_offset": 2,
    }
    lake.offset_commits().append(
        make_df(spark, "offset_commits", [commit | {"committed_at": at("2999-01-01")}])
    )
    first_batch = [
        make_message(0, offset, make_article(str(offset))) for offset in (1, 2, 2)
    ] + [make_message(1, 8, None)]

    with crashing_at(ObjectStore, "write"):
        consumers.resume_from_commits(lake, read_lake_messages(lake, *first_batch))
    assert get_committed_offsets() == [(0, 2)]
    with crashing_at(
        Table, "append", lambda table, *args: table.path.endswith("offset_commits")
    ):
        consumers.resume_from_commits(lake, topic.read_lake_stream(lake))
    consumers.resume_from_commits(
        lake,
        read_lake_messages(lake, *first_batch, make_message(0, 4, make_article("4"))),
    )

    assert get_committed_offsets() == [(0, 5), (1, 9)]
    assert collect_sorted_tuples(bronze.read_pending_records(lake.bronze), "id") == [
        ("2",),
        ("4",),
    ]


def test_stream_to_gold_deduplicates_by_id_across_batches(lake):
    first_batch = [
        make_message(0, 1, make_article("a", date="soon")),
        make_message(0, 2, make_article("b", title="first")),
        make_message(0, 3, "[]"),
    ]
    with dying_after_the_batch():
        consumers.stream_to_gold(lake, read_lake_messages(lake, *first_batch))

    consumers.stream_to_gold(
        lake,
        read_lake_messages(
            lake,
            make_message(0, 4, make_article("b")),
            make_message(0, 5, make_article("a")),
        ),
    )

    assert collect_sorted_tuples(lake.gold().read(), "id", "title", "msg_offset") == [
        ("a", "Title a", 5),
        ("b", "first", 2),
    ]
    assert collect_sorted_tuples(lake.quarantine().read(), "msg_offset", "reasons") == [
        (1, ["date_invalid"])
    ]
    assert collect_sorted_tuples(
        lake.dead_letters().read(), "msg_offset", "reason"
    ) == [(3, "not_object")]


def test_stream_to_gold_handles_no_articles_all_invalid_articles_and_redeliveries(lake):
    consumers.stream_to_gold(
        lake, read_lake_messages(lake, make_message(0, 0, None, key=None))
    )
    assert lake.gold().version == lake.quarantine().version == 0
    consumers.stream_to_gold(
        lake,
        read_lake_messages(
            lake, make_message(0, 1, make_article(None)), make_message(0, 2, {})
        ),
    )
    duplicate_message = make_message(7, 0, make_article("a", date=None, content=None))

    consumers.stream_to_gold(
        lake,
        read_lake_messages(
            lake,
            make_message(9, 0, make_article("a")),
            duplicate_message,
            duplicate_message,
            make_message(2, 4, make_article("")),
        ),
    )

    assert collect_sorted_tuples(lake.gold().read(), "id", "partition_no") == [
        ("", 2),
        ("a", 7),
    ]
    assert collect_sorted_tuples(lake.quarantine().read(), "reasons") == [
        (["id_null"],),
        (["id_null", "title_null"],),
    ]
    assert collect_sorted_tuples(lake.dead_letters().read(), "reason") == [
        ("null_value",)
    ]


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_backlog_produces_same_gold_and_bronze_regardless_of_batch_size(
    spark, lake, monkeypatch, files_per_batch
):
    monkeypatch.setattr(consumers, "RECORDS_PER_INSERT", files_per_batch * 2)
    read_lake_messages(
        lake,
        make_message(1, 5, make_article("a")),
        make_message(0, 9, make_article("b")),
    )
    read_lake_messages(
        lake,
        make_message(0, 7, make_article("a")),
        make_message(0, 9, make_article("b")),
    )
    read_lake_messages(lake, make_message(0, 3, make_article("b")))
    reader = spark.readStream.schema(MESSAGES).option(
        "maxFilesPerTrigger", files_per_batch
    )
    backlog_df = reader.parquet(f"{lake.topic().path}/commit=*")

    consumers.stream_to_gold(lake, backlog_df)
    consumers.resume_from_commits(lake, backlog_df)

    assert collect_sorted_tuples(
        lake.gold().read(), "id", "partition_no", "msg_offset"
    ) == [("a", 0, 7), ("b", 0, 3)]
    assert collect_sorted_tuples(
        bronze.read_pending_records(lake.bronze), "partition_no", "msg_offset"
    ) == [(0, 3), (0, 7), (0, 9), (1, 5)]
    assert collect_sorted_tuples(
        lake.offset_commits().read(), "partition_no", "next_offset"
    ) == [(0, 10), (1, 6)]


def test_drain_to_bronze_limits_records_per_file_and_replay_writes_only_missing_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(bronze, "RECORDS_PER_FILE", 4)
    lake = Lake(spark, str(tmp_path / "lake"), str(tmp_path / "bucket"))
    offsets = [*range(9), *[8] * 9]
    original_write = ObjectStore.write

    def write_partial_batch(store, chunks_df, *args, **kwargs):
        return original_write(
            store, chunks_df.filter("name NOT LIKE '%_0_1.json'"), *args, **kwargs
        )

    with dying_after_the_batch(), mock.patch.object(
        ObjectStore, "write", write_partial_batch
    ):
        consumers.drain_to_bronze(
            lake,
            read_lake_messages(
                lake,
                *[make_message(0, offset, make_article("a")) for offset in offsets],
            ),
        )
    clean.clean_bronze(lake)
    consumers.drain_to_bronze(lake, topic.read_lake_stream(lake))

    files = [json.loads(body) for body in read_bronze_files(lake).values()]
    assert (
        sorted(record["_topic_offset"] for records in files for record in records)
        == offsets
    )
    assert max(map(len, files)) == bronze.read_pending_records(lake.bronze).count() == 4


def test_running_stream_does_not_modify_session_config(spark, lake):
    original_conf = spark.conf.getAll
    observed_confs = []

    for_each_batch(
        lake,
        "probe",
        read_lake_messages(lake, make_message(0, 0, None)),
        lambda batch: observed_confs.append(spark.conf.getAll),
    )

    assert observed_confs == [original_conf]


def test_watch_bronze_cleans_each_file_once_including_repaired_files(lake):
    for name in "ab":
        put_bronze(lake, f"raw_news/{name}.json", [make_article(name)])
    with dying_after_the_batch():
        consumers.watch_bronze(lake, files_per_batch=1)
    put_bronze(lake, "raw_news/late/c.json", [make_article("c")])
    put_bronze(lake, "raw_news/d.json", "[")

    with mock.patch.object(
        clean,
        "clean_bronze",
        side_effect=AssertionError("the stream should have done this"),
    ):
        assert consumers.watch_bronze(lake) == clean.ArchiveResult(
            archived=3, unreadable=1
        )
    put_bronze(lake, "raw_news/d.json", [make_article("d")])

    assert consumers.watch_bronze(lake) == clean.ArchiveResult(archived=1, unreadable=0)
    assert collect_sorted_tuples(lake.silver().read(), "id") == [
        ("a",),
        ("b",),
        ("c",),
        ("d",),
    ]


def test_closed_day_is_immutable_and_its_articles_are_evicted_from_state(lake):
    def run_close_days(*events):
        messages = [
            make_message(0, 0, make_article(article_id), sent=sent_at)
            for article_id, sent_at in events
        ]
        closed_days.close_days(
            lake, read_lake_messages(lake, *messages), timedelta(hours=6)
        )
        return [
            (str(day), *rest)
            for day, *rest in collect_sorted_tuples(closed_days.day_overview(lake))
        ]

    assert run_close_days(
        ("a", "2025-05-02T10:00"),
        ("b", "2025-05-03T05:59"),
        ("wrong clock", "2999-01-01"),
    ) == [
        ("2025-05-02", False, 1, 1, 0),
        ("2025-05-03", False, 1, 1, 0),
        ("2999-01-01", False, 1, 1, 0),
    ]
    with crashing_at(Table, "replace"):
        run_close_days(
            ("a", "2025-05-02T11:00"),
            ("c", "2025-05-02T12:00"),
            ("d", "2025-05-03T06:00"),
        )

    assert run_close_days(
        ("late", "2025-05-02T23:00"),
        ("later", "2025-05-01T00:00"),
        ("b", "2025-05-03T01:00"),
    ) == [
        ("2025-05-01", True, 0, 0, 1),
        ("2025-05-02", True, 2, 1, 1),
        ("2025-05-03", False, 2, 1, 0),
        ("2999-01-01", False, 1, 1, 0),
    ]
    assert set(
        collect_sorted_tuples(closed_days.open_articles_table(lake).read(), "id")
    ) == {("b",), ("d",), ("wrong clock",)}


def test_messages_round_trip_through_kafka_schema(spark, lake, tmp_path):
    read_lake_messages(lake, make_message(3, 9, make_article("é")))
    topic.forward_messages(lake, {"path": str(tmp_path / "broker")}, sink="parquet")
    kafka_df = spark.read.parquet(str(tmp_path / "broker")).selectExpr(
        "binary(key) key",
        "binary(value) value",
        "3 partition",
        "9L offset",
        "timestamp'2025-05-12 10:00' timestamp",
    )

    [(*metadata, value)] = collect_sorted_tuples(topic.from_kafka_rows(kafka_df))

    assert (metadata, json.loads(value)) == (
        [3, 9, at("2025-05-12T10:00"), "Alpha"],
        make_article("é"),
    )
