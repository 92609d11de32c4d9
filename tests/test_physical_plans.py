"""Tests for physical plan properties that affect job scalability."""

import re
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from broadsheet.cli import discover_plans
from broadsheet.sources.lake import Lake
from broadsheet.sources.snapshot import Snapshot
from broadsheet.streaming import consumers
from tests.helpers import explain_plan, settings


@pytest.fixture
def plan(spark, data_dir):
    return lambda name: explain_plan(
        discover_plans()[name](spark, str(data_dir / "sf0.001"))
    )


@contextmanager
def plans_of_writes():
    """Capture the plan of every Parquet write, since materialized steps do not appear in the final plan."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(explain_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def get_operator_input_columns(plans, operator):
    """Return the input column names of all plan nodes matching ``operator``."""
    return set(
        re.findall(
            r"(\w+)#",
            " ".join(re.findall(rf"\) \w*{operator}.*\nInput (.*)", "\n".join(plans))),
        )
    )


def get_scanned_columns(plan):
    return set(
        re.findall(r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("card_total_articles", ""),
        ("dashboard_refresh", "id author category source date processed_at"),
        ("ingest_lag_by_source", "source date processed_at"),
        ("stable_article_ids", "object_key pos id source url"),
        (
            "consumer_lag",
            "partition_no msg_offset sent_at consumer_group committed_offset end_offset",
        ),
    ],
)
def test_scans_prune_unused_columns(plan, name, columns):
    assert get_scanned_columns(plan(name)) == set(columns.split())


def test_dashboard_aggregates_four_groupings_in_one_scan(plan):
    scans = [
        get_scanned_columns(scan)
        for scan in re.findall("ReadSchema: .*", plan("dashboard_refresh"))
    ]
    assert sorted(scans, key=len) == [
        set(),
        {"id", "processed_at"},
        {"author", "category", "source", "date"},
    ]


def test_staging_needs_no_shuffle(plan):
    assert "Exchange" not in plan("stg_articles")


@pytest.mark.parametrize("name", ["bronze_schema_drift", "topic_offset_audit"])
def test_json_and_date_parsing_use_no_python_udfs(plan, name):
    assert "Python" not in plan(name)


@pytest.mark.parametrize(
    ("name", "partial_step"),
    [
        ("gold_dedup_by_url", "partial_max_by"),
        ("silver_latest_version", "partial_max_by"),
        ("top_authors_per_source", "10, Partial"),
        ("card_latest_articles", "TakeOrderedAndProject"),
    ],
)
def test_deduplication_and_top_n_reduce_rows_before_shuffle(plan, name, partial_step):
    assert partial_step in plan(name)


@pytest.mark.parametrize(
    "name",
    ["card_by_source", "consumer_lag", "source_freshness", "source_volume_trend"],
)
def test_totals_and_date_spines_need_no_cross_join(plan, name):
    with plans_of_writes() as plans:
        plans.append(plan(name))
    assert not re.search("Cartesian|NestedLoop", "\n".join(plans))


def get_validation_partition_filters(plans):
    """Return the partition filter of each scan of the materialized validation results."""
    return sorted(
        re.findall(r"PartitionFilters: .*?((?:NOT )?good)#\d+\]", "\n".join(plans))
    )


def test_stream_to_gold_scans_each_validation_partition_once(spark, data_dir):
    snapshot = Snapshot(spark, str(data_dir / "sf0.001"))
    lake = Lake.sandbox(snapshot, "articles_gold")
    forbid_collect = mock.patch.object(
        type(spark.range(0)), "collect", side_effect=AssertionError("a pass of its own")
    )

    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), plans_of_writes() as plans, forbid_collect:
        consumers.stream_to_gold(lake, snapshot.stream("topic_messages"))

    assert get_validation_partition_filters(plans) == ["NOT good", "good"]
