"""Tests for the generic operators, using block and chunk sizes small enough to exercise every boundary."""

import math
import random
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from broadsheet.operators import data_tests
from broadsheet.operators.components import connected_components
from broadsheet.operators.joins import broadcast_if_small, salted_left_join
from broadsheet.operators.ordered import (
    exact_percentiles,
    integer_block,
    merge_spans,
    running_total,
    value_periods,
)
from broadsheet.operators.pick import (
    top_n_per_key,
    keep_first,
    keep_last,
    order_nulls_last,
    top_n,
)
from tests.helpers import explain_plan, settings, collect_sorted_tuples

KEYS = ["hot"] * 4 + ["cold", "", None]


@pytest.fixture
def chance():
    return random.Random(11)


def test_deduplication_and_top_n(spark):
    rows = [
        ("a", 2, "x"),
        ("a", None, "y"),
        ("a", 1, "z"),
        (None, 5, "p"),
        (None, 5, "q"),
    ]
    df = spark.createDataFrame(rows, "key string, time int, v string")

    assert collect_sorted_tuples(keep_first(df, ["key"], ["time", "v"])) == [
        (None, 5, "p"),
        ("a", None, "y"),
    ]
    latest_df = keep_last(df, ["key"], [*order_nulls_last("time"), "v"], n=F.count("*"))
    assert collect_sorted_tuples(latest_df) == [(None, 5, "q", 2), ("a", None, "y", 3)]
    assert collect_sorted_tuples(
        top_n_per_key(df, ["key"], ["v"], 2), "v", "place"
    ) == [("p", 1), ("q", 2), ("x", 1), ("y", 2)]
    assert collect_sorted_tuples(top_n(df, [F.desc("v")], 2), "place", "v") == [
        (1, "z"),
        (2, "y"),
    ]


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_salted_join_distributes_hot_key_and_preserves_rows(spark, hot_key):
    keys = [hot_key] * 900 + [f"k{n}" for n in range(100)]
    lookup = {hot_key: 1, "k7": 2, "unused": 3}
    skewed_df = spark.createDataFrame(list(enumerate(keys)), "n int, key string")
    lookup_df = spark.createDataFrame(list(lookup.items()), "key string, value int")

    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        joined = collect_sorted_tuples(
            salted_left_join(skewed_df, lookup_df, ["key"], ["n"], 20).withColumn(
                "task", F.spark_partition_id()
            )
        )

    assert [row[:3] for row in joined] == [
        (n, key, lookup.get(key)) for n, key in enumerate(keys)
    ]
    partition_ids = [row[3] for row in joined]
    assert max(map(partition_ids.count, set(partition_ids))) < 450


def test_broadcast_hint_applies_only_to_small_tables(spark):
    df = spark.range(100)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Broadcast" in explain_plan(df.join(broadcast_if_small(df), "id"))
        assert "Broadcast" not in explain_plan(
            df.join(broadcast_if_small(df, most_bytes=100), "id")
        )


def test_running_total_across_blocks(spark, chance):
    rows = [
        (chance.choice(KEYS), position, chance.randrange(5))
        for position in range(-100, 100)
    ]
    df = spark.createDataFrame(
        chance.sample(rows, len(rows)), "key string, place int, amount int"
    )

    totals_df = running_total(
        df, ["key"], integer_block("place", bits=3), ["place"], F.col("amount")
    )

    assert collect_sorted_tuples(totals_df, "place", "before", "total") == [
        (
            position,
            sum(a for k, p, a in rows if k == key and p < position),
            sum(a for k, _, a in rows if k == key),
        )
        for key, position, _ in rows
    ]


def test_exact_percentiles(spark, chance):
    rows = [
        (chance.choice(KEYS), chance.randrange(-9, 9) * chance.choice([1, 40_000]))
        for _ in range(700)
    ]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "top": 100}

    result_df = exact_percentiles(
        spark.createDataFrame(rows, "key string, v long"), ["key"], "v", percentiles
    )

    sorted_values_by_key = {key: sorted(v for k, v in rows if k == key) for key in KEYS}
    assert set(collect_sorted_tuples(result_df)) == {
        (
            key,
            *[
                values[math.ceil(p * len(values) / 100) - 1]
                for p in percentiles.values()
            ],
        )
        for key, values in sorted_values_by_key.items()
    }


def test_merge_spans_compares_adjacent_spans_across_blocks(spark, chance):
    points = sorted(chance.sample(range(300), 120))
    spans_df = spark.createDataFrame(
        [("k", p, p, 0) for p in points], "key string, first int, last int, gaps long"
    )

    gap_count = F.sum("gaps") + F.count_if(F.col("first") > F.col("previous") + 1)
    merged_df = merge_spans(
        spans_df, ["key"], integer_block("first", bits=2), gaps=gap_count
    )

    assert collect_sorted_tuples(merged_df) == [
        ("k", points[0], points[-1], sum(b > a + 1 for a, b in pairwise(points)))
    ]


def test_value_periods_continue_across_blocks(spark, chance):
    rows = [
        (
            chance.choice(KEYS),
            n // 7,
            n,
            "same" if 100 < n < 250 else chance.choice("aaab"),
        )
        for n in range(400)
    ]
    df = spark.createDataFrame(
        chance.sample(rows, len(rows)), "key string, time int, n int, value string"
    )

    periods_df = value_periods(df, ["key"], "time", "n", "value", blocks=23)

    expected = []
    for key in set(KEYS):
        runs = [
            list(run)
            for _, run in groupby(
                [row for row in rows if row[0] == key], lambda row: row[3]
            )
        ]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, n + 1, run[0][3], run[0][1], end_times[n], len(run))
            for n, run in enumerate(runs)
        ]
    assert sorted(collect_sorted_tuples(periods_df), key=str) == sorted(
        expected, key=str
    )


def test_connected_components_on_chain_star_and_pair_graphs(spark):
    chain_edges = list(pairwise(range(60)))
    star_edges = [(n, 100) for n in range(101, 140)]
    edges_df = spark.createDataFrame(
        [*chain_edges, *star_edges, (200, 201), (201, 200), (300, 300)],
        "a long, b long",
    )

    assignments = collect_sorted_tuples(
        connected_components(edges_df), "component", "node"
    )

    components = [
        [node for _, node in members]
        for _, members in groupby(assignments, lambda row: row[0])
    ]
    assert components == [list(range(60)), list(range(100, 140)), [200, 201]]


def test_nulls_fail_only_not_null_check(spark):
    df = spark.createDataFrame(
        list(enumerate(["a", "a", "b", "b", "c", None, None])), "n int, v string"
    )
    accepted_df = spark.createDataFrame([("a",), ("a",)], "v string")
    tests = (
        data_tests.not_null("v", "n")
        + data_tests.unique("v")
        + data_tests.accepted_values("v", accepted_df)
    )

    assert collect_sorted_tuples(data_tests.outcomes(df, tests)) == [
        ("n", "not_null", 0, True),
        ("v", "accepted_values", 2, False),
        ("v", "not_null", 2, False),
        ("v", "unique", 2, False),
    ]
    assert collect_sorted_tuples(
        data_tests.find_failing_rows(df, tests), "n", "test"
    ) == [
        *[(n, "accepted_values") for n in (2, 3, 4)],
        *[(n, "not_null") for n in (5, 6)],
    ]
