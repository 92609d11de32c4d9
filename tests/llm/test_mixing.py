import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from broadsheet.llm.mixing import (
    mix_documents,
    build_mix_schedule,
    schedule_pfair_period,
    compute_tempered_weights,
)
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df


def make_corpus_df(spark, rows: list[tuple]):
    return make_documents_df(spark, rows, ", source string")


def weights(spark, source_weights: dict):
    return spark.createDataFrame(
        list(source_weights.items()), "source string, weight double"
    )


def max_share_deviation(sequence: list, shares: dict) -> Fraction:
    counts, max_deviation = Counter(), 0
    for n_slots, source in enumerate(sequence, 1):
        counts[source] += 1
        max_deviation = max(
            max_deviation,
            *[abs(counts[other] - share * n_slots) for other, share in shares.items()],
        )
    return max_deviation


def mixed_sources(docs, weights_df) -> list:
    """Return the source of each slot in the mixture, treating each document as one block."""
    segments = (
        build_mix_schedule(docs, weights_df, block_size=1, size=F.lit(1))
        .filter("in_mix")
        .orderBy("slot")
        .collect()
    )
    assert [segment.slot for segment in segments] == list(range(len(segments)))
    return [segment.source for segment in segments]


def max_weight_deviation(sequence: list, source_weights: dict) -> Fraction:
    """Return the maximum deviation from integer weights, which occurs next to a source's own slot or at the end."""
    counts = Counter()
    total_weight = sum(source_weights.values())
    max_deviation = 0
    for slot, source in enumerate(sequence):
        lag = source_weights[source] * slot - counts[source] * total_weight
        max_deviation = max(
            max_deviation, lag, total_weight - lag - source_weights[source]
        )
        counts[source] += 1
    final_lags = [
        weight * len(sequence) - counts[source] * total_weight
        for source, weight in source_weights.items()
    ]
    return Fraction(max(max_deviation, *final_lags), total_weight)


# In the first case, scheduling by deadline alone would let the high-quota lane get many blocks ahead.
@pytest.mark.parametrize("quotas", [[30] + [1] * 30, [7, 5, 3, 2, 13, 1], [1]])
def test_lanes_stay_within_one_block_of_target_share(spark, quotas):
    lanes_df = spark.createDataFrame(list(enumerate(quotas)), "lane int, quota long")

    period = schedule_pfair_period(lanes_df).orderBy("phase").collect()

    assert [row.phase for row in period] == list(range(sum(quotas)))
    shares = {lane: Fraction(quota, sum(quotas)) for lane, quota in enumerate(quotas)}
    assert max_share_deviation([row.lane for row in period], shares) < 1


def test_schedule_covers_each_character_once_per_epoch_and_matches_weights(spark):
    rng = random.Random(0)
    rows = [
        (100 + n, "x" * rng.randrange(900), rng.choice(["hot"] * 4 + ["cold", None]))
        for n in range(300)
    ]
    rows += [(doc_id, text, "hot") for doc_id, text in EDGE_CASE_ROWS]
    excluded_rows = [(98, "no weight", "unlisted"), (99, "no weight", "zero")]
    weights_df = weights(
        spark, {"hot": 0.5, "cold": 0.3, None: 0.2, "zero": 0.0, "absent": 9.0}
    )

    schedule_df = build_mix_schedule(
        make_corpus_df(spark, rows + excluded_rows),
        weights_df,
        block_size=500,
        epochs=2,
    )

    scheduled_lengths = Counter()
    expected_lengths = Counter()
    slots = defaultdict(list)
    for segment in schedule_df.orderBy("slot", "offset").collect():
        scheduled_lengths[segment.doc_id] += segment.length
        assert segment.offset == sum(
            previous.length for previous in slots[segment.slot]
        )
        assert segment.release <= segment.slot < segment.deadline
        slots[segment.slot].append(segment)
    for doc_id, text, _ in rows:
        expected_lengths[doc_id] += 2 * (len(text or "") + 1)
    assert scheduled_lengths == expected_lengths
    assert (
        sum(sum(segment.length for segment in block) != 500 for block in slots.values())
        <= 3
    )

    mixed = [block[0] for block in slots.values() if block[0].in_mix]
    assert [segment.slot for segment in mixed] == list(range(len(mixed))) and len(
        mixed
    ) not in slots
    shares = {"hot": Fraction(5, 10), "cold": Fraction(3, 10), None: Fraction(2, 10)}
    assert max_share_deviation([segment.source for segment in mixed], shares) < 1


def test_interleaves_whole_documents_regardless_of_input_order(spark):
    docs = make_corpus_df(
        spark,
        [(n, f"text {n}", "ab"[n < 20]) for n in range(100)] + [(0, "text 0", "b")],
    )
    weights_df = weights(spark, {"a": 2.0, "b": 1.0})

    mixed_df, repartitioned_mix_df = (
        mix_documents(df, weights_df, block_size=1, size=F.lit(1))
        for df in (docs, docs.repartition(7))
    )

    assert mixed_df.columns == docs.columns
    assert "".join(row.source for row in mixed_df.collect()) == "aab" * 21 + "aa"
    assert mixed_df.collect() == repartitioned_mix_df.collect()


def test_tempered_weights_are_capped_at_source_size(spark):
    docs = make_corpus_df(
        spark,
        [(0, "x" * 8099, "large"), (1, "x" * 1599, "middle"), (2, "x" * 299, "small")],
    )

    assert dict(compute_tempered_weights(docs, keep=0.4).collect()) == pytest.approx(
        {"large": 3700 * 9 / 13, "middle": 3700 * 4 / 13, "small": 300}
    )


def test_many_low_weight_sources_leave_no_empty_slots(spark):
    docs = make_corpus_df(
        spark, [(n, "x", f"host{n}" if n % 3 else "hot") for n in range(9000)]
    )

    schedule_df = build_mix_schedule(
        docs, compute_tempered_weights(docs, exponent=1), block_size=1, size=F.lit(1)
    )
    segments = schedule_df.orderBy("slot").collect()

    assert [segment.slot for segment in segments] == list(range(9000))
    assert (
        max_share_deviation(
            [segment.source == "hot" for segment in segments], {True: Fraction(1, 3)}
        )
        < 1
    )


def test_low_weight_sources_keep_their_weights_and_end_mixture_when_exhausted(spark):
    host_weights = {f"host{n}": 1 + n % 2 for n in range(5000)}
    source_weights = host_weights | {"hot": 1500}
    docs = make_corpus_df(
        spark,
        [
            (n, "x", source)
            for n, source in enumerate([*host_weights] * 4 + ["hot"] * 10000)
        ],
    )

    mixed = mixed_sources(
        docs,
        weights(
            spark, {source: float(weight) for source, weight in source_weights.items()}
        ),
    )

    assert Counter(mixed[:18000]) == {
        source: 2 * weight for source, weight in source_weights.items()
    }
    # The hot source has the earliest deadline once more, then the mixture ends at an exhausted host.
    assert mixed[18000:] == ["hot"]
    assert max_weight_deviation(mixed, source_weights) < 1


def test_long_mixture_does_not_drift_from_skewed_weights(spark):
    source_weights = {f"rank{rank}": 10**9 // rank for rank in range(1, 201)}
    sources = [
        source
        for source, weight in source_weights.items()
        for _ in range(weight // 200_000)
    ]
    docs = make_corpus_df(spark, [(n, "x", source) for n, source in enumerate(sources)])

    mixed = mixed_sources(
        docs,
        weights(
            spark, {source: float(weight) for source, weight in source_weights.items()}
        ),
    )

    assert max_weight_deviation(mixed, source_weights) < 1
    assert len(mixed) > 29000


def test_near_zero_weight_source_is_scheduled_after_mixture(spark):
    docs = make_corpus_df(spark, [(n, "x", "ab"[n % 2]) for n in range(10)])

    segments = (
        build_mix_schedule(docs, weights(spark, {"a": 1.0, "b": 1e-30}), block_size=2)
        .orderBy("slot")
        .collect()
    )

    assert [(segment.source, segment.in_mix) for segment in segments] == [
        ("a", True)
    ] * 5 + [("b", False)] * 5
    assert all(
        segment.release <= segment.slot < segment.deadline for segment in segments
    )


def test_empty_input(spark):
    docs = make_corpus_df(spark, [])

    assert mix_documents(docs, compute_tempered_weights(docs)).isEmpty()
