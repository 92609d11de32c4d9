"""Tests for job outputs in the lake, including idempotency and crash recovery. All articles are synthetic."""

import json
from functools import partial
from unittest import mock

import pytest
from pyspark import TaskContext

from broadsheet.jobs import clean, ingest, migrate, models, quality, runs
from broadsheet.session import run_concurrently
from broadsheet.sources import bronze, objects
from broadsheet.sources.lake import Lake
from broadsheet.sources.objects import ObjectStore
from broadsheet.sources.table import Table
from broadsheet.streaming import consumers
from tests.awkward import feed, make_feed_items
from tests.helpers import (
    make_article,
    at,
    read_bronze_files,
    crashing_at,
    make_df,
    put_bronze,
    collect_dicts,
    collect_sorted_tuples,
)


def make_downloads(spark, run_kind, *run_ids, items=3):
    sources = [
        {"source": name, "list_position": n}
        for n, name in enumerate(["Alpha", "Beta", "Gamma"])
    ]
    polls = [(run_id, row["source"]) for run_id in run_ids for row in reversed(sources)]
    fetches = [
        {
            "fetch_id": n,
            "run_id": run_id,
            "run_kind": run_kind,
            "source": source,
            "http_status": 200,
        }
        | {
            "fetched_at": at("2025-05-12"),
            "body": feed(*make_feed_items(f"{source}-{run_id}", items)),
        }
        for n, (run_id, source) in enumerate(polls)
    ]
    return ingest.Downloads(
        make_df(spark, "feed_sources", sources),
        make_df(spark, "feed_fetches", fetches),
        make_df(spark, "article_pages", []),
    )


def append_silver(lake, file_name, *records, processed="2025-05-12"):
    metadata = {
        "object_key": f"cleaned_news/{file_name}",
        "processed_at": at(processed),
        "processing_layer": "silver",
    }
    rows = [record | metadata | {"pos": pos} for pos, record in enumerate(records)]
    lake.silver().append(make_df(lake.spark, "silver_articles", rows))


def writes_to(table_name):
    return lambda table, *args, **kwargs: table.path.endswith(table_name)


def test_large_run_is_split_into_json_files_and_landed_once(spark, lake, monkeypatch):
    monkeypatch.setattr(bronze, "RECORDS_PER_FILE", 4)

    assert ingest.land_batch_runs(lake, make_downloads(spark, "batch", 7)) == 9
    files = read_bronze_files(lake)
    assert {key: len(json.loads(body)) for key, body in files.items()} == {
        f"raw_news/runs_0000000/batch_run0000000007_part0000{part}.json": size
        for part, size in enumerate([4, 4, 1])
    }
    titles = [
        f"{source}-7 {n}" for source in ("Alpha", "Beta", "Gamma") for n in range(3)
    ]
    assert collect_sorted_tuples(
        ingest.read_landed_articles(lake), "pos", "title"
    ) == list(enumerate(titles))

    assert ingest.land_batch_runs(lake, make_downloads(spark, "batch", 7, 8)) == 9
    assert files.items() < read_bronze_files(lake).items()


def test_publish_fills_quota_in_source_order_with_contiguous_offsets(spark, lake):
    def publish(*run_ids):
        return ingest.publish_streaming_runs(
            lake, make_downloads(spark, "streaming", *run_ids, items=12), 10, 25, 1
        )

    assert [publish(1), publish(1, 2), publish(1, 2)] == [25, 25, 0]

    keys = ["Alpha"] * 10 + ["Beta"] * 10 + ["Gamma"] * 5
    assert collect_sorted_tuples(lake.topic().read(), "msg_offset", "msg_key") == list(
        enumerate(keys * 2)
    )


def test_clean_bronze_preserves_extra_keys_archives_files_and_reports_errors(lake):
    put_bronze(
        lake,
        "raw_news/sub/a.json",
        [make_article("1", content="<p>a&amp;b</p>", lang="fr", image={"w": 1})],
    )
    put_bronze(lake, "raw_news/empty.json", [])
    put_bronze(lake, "raw_news/latin1.json", '[{"id": "é"}]'.encode("latin-1"))

    assert clean.clean_bronze(lake) == clean.ArchiveResult(archived=2, unreadable=1)
    assert clean.clean_bronze(lake) == clean.ArchiveResult(archived=0, unreadable=1)

    [row] = collect_dicts(lake.silver().read())
    assert (row["content"], dict(row["extra"])) == (
        "a&b",
        {"lang": '"fr"', "image": '{"w":1}'},
    )
    assert lake.silver().version == 1
    archived_keys = ["archived/raw_news/empty.json", "archived/raw_news/sub/a.json"]
    assert list(read_bronze_files(lake)) == [*archived_keys, "raw_news/latin1.json"]
    assert collect_sorted_tuples(clean.unreadable_files(lake).read(), "object_key") == [
        ("raw_news/latin1.json",)
    ]


def test_silver_file_index_tracks_appends_and_deletes(spark, lake, monkeypatch):
    def get_file_names():
        return "".join(
            key[-1]
            for (key,) in collect_sorted_tuples(
                clean.silver_files(lake, lake.silver()).distinct()
            )
        )

    monkeypatch.setattr(clean, "MOST_UNLISTED_COMMITS", 1)
    for expected_names in ("a", "ab", "abc", "abcd"):
        append_silver(lake, expected_names[-1], make_article("1"))
        assert get_file_names() == expected_names
    deletes_df = make_df(spark, "silver_articles", [{"object_key": "cleaned_news/a"}])
    lake.silver().upsert(deletes_df.limit(0), ["object_key"], erase=deletes_df)
    assert get_file_names() == "bcd"
    append_silver(lake, "e", make_article("1"))

    assert get_file_names() == get_file_names() == "bcde"
    assert lake.table("silver_files").version == 3


def test_clean_bronze_writes_nothing_for_empty_store(lake, tmp_path):
    clean.clean_bronze(lake)
    assert list(tmp_path.iterdir()) == []


def test_rebuild_replaces_only_files_with_readable_archive(lake):
    for name in ("shorter", "emptied", "broken", "untouched"):
        append_silver(lake, name, make_article("old"), make_article("old"))
    for name, body in {
        "shorter": [make_article("new")],
        "emptied": [],
        "broken": "[",
    }.items():
        put_bronze(lake, f"archived/raw_news/{name}", body)
    archived_files = read_bronze_files(lake)

    clean.rebuild_from_archive(lake)

    expected = (
        [("broken", "old")] * 2 + [("shorter", "new")] + [("untouched", "old")] * 2
    )
    assert collect_sorted_tuples(lake.silver().read(), "object_key", "id") == [
        (f"cleaned_news/{name}", id) for name, id in expected
    ]
    assert read_bronze_files(lake) == archived_files


def test_compacting_twice_leaves_one_file_per_day(lake):
    for name, day in enumerate(["2025-05-01", "2025-05-01", None]):
        append_silver(lake, name, make_article("a"), make_article("b"), processed=day)

    clean.compact_by_day(lake)
    compacted_df = clean.compact_by_day(lake).read()

    assert collect_sorted_tuples(
        compacted_df, *lake.silver().schema.names
    ) == collect_sorted_tuples(lake.silver().read())
    assert len(compacted_df.inputFiles()) == 2


def test_daily_run_recovers_from_crash_at_every_stage(spark, lake):
    downloads = make_downloads(spark, "batch", 1, 2)
    with crashing_at(Table, "append", writes_to("landed_runs")):
        runs.daily_run(lake, downloads)
    landed_files = read_bronze_files(lake)

    with crashing_at(Table, "append", writes_to("silver_articles")):
        runs.daily_run(lake, downloads)
    assert read_bronze_files(lake) == landed_files
    with crashing_at(ObjectStore, "move"):
        runs.daily_run(lake, downloads)
    with crashing_at(Table, "append", writes_to("articles_gold")):
        runs.daily_run(lake, downloads)
    assert lake.table("mart_daily_volume").version == 0
    with crashing_at(Table, "replace", writes_to("mart_top_authors")):
        runs.daily_run(lake, downloads)

    assert runs.daily_run(lake, downloads).quality.passed
    ids = sorted(
        (record["id"],) for body in landed_files.values() for record in json.loads(body)
    )
    assert (
        len(ids) == 18
        and collect_sorted_tuples(lake.silver().read(), "id")
        == collect_sorted_tuples(lake.gold().read(), "id")
        == ids
    )


def test_hourly_run_resumes_from_previous_run(spark, lake):
    assert (
        runs.hourly_run(lake, make_downloads(spark, "streaming", 1)).inserted.count()
        == 9
    )
    with crashing_at(ObjectStore, "write"):
        runs.hourly_run(lake, make_downloads(spark, "streaming", 1, 2))
    assert (
        runs.hourly_run(lake, make_downloads(spark, "streaming", 1, 2)).inserted.count()
        == 9
    )

    titles = collect_sorted_tuples(lake.gold().read(), "title")
    assert len(set(titles)) == len(titles) == 18


def test_daily_and_hourly_jobs_can_run_concurrently(spark, lake):
    daily_job = partial(runs.daily_run, lake, make_downloads(spark, "batch", 1))
    hourly_job = partial(runs.hourly_run, lake, make_downloads(spark, "streaming", 2))

    run_concurrently(spark, [daily_job, hourly_job])

    titles = collect_sorted_tuples(lake.gold().read(), "title")
    assert len(set(titles)) == len(titles) == lake.silver().read().count() == 18
    assert all(key.startswith("archived/") for key in read_bronze_files(lake))


def test_task_retry_after_write_causes_no_data_loss_or_duplicates(
    spark, lake, monkeypatch, tmp_path
):
    original_put = objects._put
    failure_marker = tmp_path / "died"

    def put_then_fail_first_attempt(*args):
        original_put(*args)
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("rehearsed loss of a task")

    monkeypatch.setattr(objects, "_put", put_then_fail_first_attempt)
    monkeypatch.setattr(bronze, "RECORDS_PER_FILE", 2)

    ingest.land_batch_runs(lake, make_downloads(spark, "batch", 1, 2))
    runs.hourly_run(lake, make_downloads(spark, "streaming", 3, 4))

    ids, titles = zip(*collect_sorted_tuples(lake.silver().read(), "id", "title"))
    assert (
        failure_marker.exists()
        and len(set(ids)) == len(set(titles)) == len(titles) == 36
    )


def test_separate_bronze_root_avoids_directory_rename_and_recovers_from_partial_move(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path / "lake"), str(tmp_path / "bucket"))
    with crashing_at(ObjectStore, "move"), mock.patch.object(
        consumers, "_write_at_once", side_effect=AssertionError
    ):
        runs.hourly_run(lake, make_downloads(spark, "streaming", 1))
    landed_files = read_bronze_files(lake)
    for key, body in landed_files.items():
        put_bronze(lake, f"archived/{key}", body)

    runs.hourly_run(lake, make_downloads(spark, "streaming", 1))

    assert lake.silver().read().count() == lake.gold().read().count() == 9
    assert collect_sorted_tuples(lake.bronze.list().files, "object_key") == [
        (f"archived/{key}",) for key in sorted(landed_files)
    ]
    assert not (tmp_path / "lake" / "bronze").exists()


def test_silver_import_preserves_records_and_is_idempotent(lake, tmp_path):
    source_dir = tmp_path / "old" / "cleaned_news"
    source_dir.mkdir(parents=True)
    record = make_article(
        "a",
        content="<b>",
        processed_at="2025-05-01T10:00:00.5",
        processing_layer="silver",
        lang="fr",
    )
    (source_dir / "1.json").write_text(
        json.dumps([record, {}, {"processed_at": "soon"}], indent=2)
    )
    (source_dir / "2.json").write_text("[")

    for _ in range(2):
        migrate.import_silver_files(lake, str(source_dir.parent))

    columns = [
        "object_key",
        "pos",
        "content",
        "processed_at",
        "processing_layer",
        "extra",
    ]
    assert collect_sorted_tuples(lake.silver().read(), *columns) == [
        (
            "cleaned_news/1.json",
            0,
            "<b>",
            at("2025-05-01T10:00:00.5"),
            "silver",
            [("lang", '"fr"')],
        ),
        ("cleaned_news/1.json", 1, None, None, None, []),
        ("cleaned_news/1.json", 2, None, None, None, []),
    ]
    assert collect_sorted_tuples(migrate.get_import_errors_table(lake).read()) == [
        ("cleaned_news/1.json", 2, "processed_at_invalid", "soon"),
        ("cleaned_news/2.json", None, "unreadable", None),
    ]


def test_silver_export_overwrites_deterministically_and_skips_empty_table(
    lake, tmp_path
):
    export_dir = tmp_path / "export"
    assert (
        migrate.export_silver_files(lake, str(export_dir)) == 0
        and not export_dir.exists()
    )
    append_silver(lake, "sub/1.json", make_article("a"), make_article("é"))
    migrate.export_silver_files(lake, str(export_dir))
    [exported_file] = [path for path in export_dir.rglob("*") if path.is_file()]
    original_bytes = exported_file.read_bytes()
    exported_file.write_text("stale")

    assert migrate.export_silver_files(lake, str(export_dir)) == 2
    assert (export_dir / "cleaned_news/sub/1.json").read_bytes() == original_bytes
