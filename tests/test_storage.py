from functools import partial
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import functions as F

from broadsheet.schemas import INT, TEXT, build_schema
from broadsheet.session import materialize, run_concurrently, scratch_space
from broadsheet.sources import objects
from broadsheet.sources import table as table_module
from broadsheet.sources.files import Location
from broadsheet.sources.lake import Lake
from broadsheet.sources.objects import path_to_key, key_to_path
from broadsheet.sources.table import WriteConflict, retry_on_conflict
from tests.helpers import read_bronze_files, make_df, put_bronze, collect_sorted_tuples

KEY_VALUE_SCHEMA = build_schema(key=TEXT, value=INT)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), KEY_VALUE_SCHEMA).coalesce(1)


def test_table_versions_are_immutable(lake, pairs):
    v1 = lake.table("t", KEY_VALUE_SCHEMA).append(pairs(("a", 1)))
    v2 = v1.append(pairs(("b", 2)), {"read up to": 7})
    v3 = v2.replace(pairs(("c", 3)))

    assert collect_sorted_tuples(v1.read()) == [("a", 1)]
    assert collect_sorted_tuples(v2.read(since=1, with_commit=True)) == [("b", 2, 2)]
    assert collect_sorted_tuples(lake.table("t").read()) == [("c", 3)]
    assert lake.table("t").marks == {"read up to": 7}
    assert [Path(directory).name for directory in v3.unused_folders()] == [
        "commit=1",
        "commit=2",
    ]


def test_empty_append_creates_no_commit(lake, pairs):
    assert lake.table("t", KEY_VALUE_SCHEMA).append(pairs()).version == 0
    assert collect_sorted_tuples(lake.table("t", KEY_VALUE_SCHEMA).read()) == []
    with pytest.raises(FileNotFoundError):
        lake.table("t").read()


def test_schema_evolution_adds_column(lake, pairs):
    evolved_df = pairs(("b", 2)).withColumn("note", F.lit("new"))
    lake.table("declared", KEY_VALUE_SCHEMA).append(pairs(("a", 1)))
    lake.table("derived").append(pairs(("a", 1))).replace(evolved_df)

    declared_table = lake.table(
        "declared", build_schema(KEY_VALUE_SCHEMA, note=TEXT)
    ).append(evolved_df)

    assert collect_sorted_tuples(declared_table.read()) == [
        ("a", 1, None),
        ("b", 2, "new"),
    ]
    assert collect_sorted_tuples(lake.table("derived").read()) == [("b", 2, "new")]


def test_start_from_rejects_non_empty_table(lake, pairs, tmp_path):
    with pytest.raises(FileExistsError):
        lake.table("t", KEY_VALUE_SCHEMA).append(pairs(("a", 1))).start_from(
            str(tmp_path)
        )


def test_failed_write_creates_no_commit(spark, lake):
    failing_col = F.when(F.col("id") == 99, F.raise_error("rehearsed")).otherwise(1)
    with pytest.raises(Exception, match="rehearsed"):
        lake.table("t", KEY_VALUE_SCHEMA).append(
            spark.range(100, numPartitions=10).select(failing_col.alias("value"))
        )

    assert lake.table("t", KEY_VALUE_SCHEMA).version == 0


def test_upserts_replace_and_delete_by_key_and_are_compacted(
    lake, pairs, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "MOST_PENDING_UPSERTS", 2)
    pairs(("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)).write.parquet(
        str(tmp_path / "base")
    )
    table = lake.table("t", KEY_VALUE_SCHEMA).start_from(str(tmp_path / "base"))

    table = table.upsert(pairs(("a", 6), (None, 7)), ["key"], erase=pairs(("b", None)))
    assert collect_sorted_tuples(table.read()) == [(None, 7), ("a", 6), ("c", 5)]
    with pytest.raises(ValueError):
        table.upsert(pairs(), ["value"])
    table = table.append(pairs(("a", 8))).upsert(pairs(("b", 9)), ["key"])
    assert table.compact_if_due() is table
    table = table.upsert(pairs(("b", 10)), ["key"]).compact_if_due()

    assert collect_sorted_tuples(table.read()) == [
        (None, 7),
        ("a", 6),
        ("a", 8),
        ("b", 10),
        ("c", 5),
    ]
    assert len(table.unused_folders()) == table.version - 1
    assert lake.spark.read.parquet(str(tmp_path / "base")).count() == 5


def test_stale_writer_raises_write_conflict(lake, pairs):
    table = lake.table("t", KEY_VALUE_SCHEMA)
    table.append(pairs(("winner", 1)))

    with pytest.raises(WriteConflict):
        table.append(pairs(("loser", 2)))
    assert collect_sorted_tuples(lake.table("t").read()) == [("winner", 1)]


def test_staged_data_is_not_visible_after_rename_conflict(spark, lake, pairs):
    table = lake.table("t", KEY_VALUE_SCHEMA).append(pairs(("winner", 1)))
    table_dir = Location(spark, table.path)
    staging_dir = table_dir.make_temporary_child("_staged")
    commit_dir = table_dir / "commit=1"
    pairs(("loser", 2)).write.mode("append").parquet(str(staging_dir))

    # Simulate a race: the first existence check misses the commit directory.
    with mock.patch.object(commit_dir, "exists", side_effect=[False, True]):
        assert not staging_dir.publish_as(commit_dir)
    assert collect_sorted_tuples(lake.table("t").read()) == [("winner", 1)]


def test_concurrent_writers_retry_against_latest_version(spark, lake, pairs):
    @retry_on_conflict
    def append_row_count(key):
        table = lake.table("t", KEY_VALUE_SCHEMA)
        table.append(pairs((key, table.read().count())))

    run_concurrently(spark, [partial(append_row_count, key) for key in "abcd"])

    assert collect_sorted_tuples(lake.table("t").read(), "value") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_space_is_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), scratch_space(spark) as materialize_temp:
        file = Location(
            spark, materialize_temp(spark.range(3), "numbers").inputFiles()[0]
        )
        assert file.exists()
        raise ZeroDivisionError
    assert not file.exists()


def test_atomic_renames_are_required_for_tables_but_not_bronze(spark, tmp_path):
    with pytest.raises(ValueError, match="atomic renames, which s3a lacks"):
        Lake(spark, "s3a://made-up-bucket/lake")
    assert (
        Lake(spark, str(tmp_path), "s3a://made-up-bucket/bronze/").bronze.root
        == "s3a://made-up-bucket/bronze"
    )


def test_topic_table_is_append_only(spark, lake):
    topic = lake.topic().append(
        make_df(spark, "topic_messages", [{"partition_no": 0, "msg_offset": 0}])
    )

    with pytest.raises(PermissionError, match="read as a stream"):
        topic.compact()
    assert lake.topic().version == 1


KEYS = st.lists(
    st.sampled_from([*"/._%- +é:*a", "..", ".json", "%25", "%-/-", "x" * 199]),
    max_size=8,
).map("".join)


@settings(max_examples=2000, deadline=None, database=None, derandomize=True)
@given(KEYS, KEYS)
def test_key_maps_to_unique_non_hidden_path_under_root(key, suffix):
    path = key_to_path(key)
    assert path_to_key(path) == key
    assert all(
        0 < len(segment) < 230 and segment[0] not in "._" for segment in path.split("/")
    )
    assert not key_to_path(f"{key}/{suffix}").startswith(f"{path}/")


def test_listing_includes_empty_files_and_skips_hidden_files(lake):
    for key, body in {
        "a/empty": "",
        "a/b/c/deep": b"\xff",
        "a/.part": "x",
        "a/_work/x": "x",
        "other": "x",
    }.items():
        put_bronze(lake, key, body)

    listing = lake.bronze.list("a/")

    assert collect_sorted_tuples(listing.files, "object_key", "size_bytes") == [
        ("a/b/c/deep", 1),
        ("a/empty", 0),
    ]
    assert collect_sorted_tuples(lake.bronze.read(listing), "object_key", "body") == [
        ("a/b/c/deep", None),
        ("a/empty", ""),
    ]
    assert lake.bronze.list("missing/").tasks == 0


def test_flat_directory_is_listed_in_bounded_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(objects, "ENTRIES_PER_BATCH", 100)
    for i in range(250):
        (tmp_path / f"{i}.json").touch()
    root_batch = pa.record_batch(
        {"object_key": [""], "path": [""], "size_bytes": pa.nulls(1, pa.int64())}
    )

    assert [
        len(batch)
        for batch in objects._expand_directories(f"file:{tmp_path}", [root_batch])
    ] == [0, 100, 100, 50]
    remote_fs = fs.SubTreeFileSystem(str(tmp_path.parent), fs.LocalFileSystem())
    assert dict(objects._entries(remote_fs, tmp_path.name)) == {
        f"{i}.json": 0 for i in range(250)
    }


def test_nested_archive_directories_are_listed_in_parallel(lake, tmp_path, monkeypatch):
    original_entries = objects._entries

    def record_task_and_list(filesystem, directory):
        if "day_" in directory:
            (tmp_path / f"task-{TaskContext.get().partitionId()}").touch()
        return original_entries(filesystem, directory)

    monkeypatch.setattr(objects, "_entries", record_task_and_list)
    keys = sorted(
        f"archived/raw_news/2025/day_{day}/{name}.json"
        for day in range(20)
        for name in "ab"
    )
    for key in keys:
        put_bronze(lake, key, [])

    assert collect_sorted_tuples(lake.bronze.list().files, "object_key") == [
        (key,) for key in keys
    ]
    assert (
        len(list(tmp_path.glob("task-*"))) == lake.spark.sparkContext.defaultParallelism
    )


def test_move_backs_up_existing_target_and_is_idempotent(lake):
    put_bronze(lake, "in/x", "new")
    put_bronze(lake, "done/in/x", "old")
    listing = lake.bronze.list("in/")

    assert [lake.bronze.move(listing, "done/", "_aside/") for _ in range(2)] == [1, 0]

    assert {
        key.partition(".")[0]: body for key, body in read_bronze_files(lake).items()
    } == {
        "_aside/in/x": b"old",
        "done/in/x": b"new",
    }
    assert lake.bronze.read(listing).isEmpty()
