"""Tests for scoring articles against many labels. All articles are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from broadsheet.functions.sparse import iter_row_sums
from broadsheet.reports import subjects
from tests.helpers import collect_sorted_tuples

STAGED_SCHEMA = (
    "article_id string, category string, url string, title string, content string"
)


def get_shuffle_write_bytes(spark) -> int:
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def test_each_additional_article_shuffles_less_than_one_byte_per_label(spark):
    n_labels, step = 200, 6000

    def measure_shuffle_bytes(n_articles: int) -> int:
        rows = [
            (str(n), f"tag{n % n_labels}", "", "the news", f"about tag{n % n_labels}")
            for n in range(n_articles)
        ]
        bytes_before = get_shuffle_write_bytes(spark)
        accuracy_df = subjects.held_out_accuracy(
            subjects.predict_categories(spark.createDataFrame(rows, STAGED_SCHEMA))
        )
        assert collect_sorted_tuples(accuracy_df.filter("label IS NULL")) == [
            (None, n_articles, 1.0)
        ]
        return get_shuffle_write_bytes(spark) - bytes_before

    assert (
        measure_shuffle_bytes(2 * step) - measure_shuffle_bytes(step) < step * n_labels
    )


def test_article_words_are_shuffled_once(spark):
    rng = random.Random(3)
    n_words = 500
    step = 1000
    bytes_per_word = 8
    vocabulary = [f"w{n}" for n in range(20_000)]
    train_rows = [
        (f"t{n}", f"tag{n % 2}", "", "", f"about tag{n % 2}") for n in range(60)
    ]

    def measure_shuffle_bytes(n_articles: int) -> int:
        texts = [" ".join(rng.sample(vocabulary, n_words)) for _ in range(n_articles)]
        rows = train_rows + [
            (str(n), "General", "", "", text) for n, text in enumerate(texts)
        ]
        bytes_before = get_shuffle_write_bytes(spark)
        assert subjects.predict_categories(
            spark.createDataFrame(rows, STAGED_SCHEMA)
        ).count() == len(rows)
        return get_shuffle_write_bytes(spark) - bytes_before

    assert (
        measure_shuffle_bytes(2 * step) - measure_shuffle_bytes(step)
        < 1.4 * step * n_words * bytes_per_word
    )


def test_skewed_url_is_split_across_scoring_blocks(spark, monkeypatch):
    def report_block_size(texts: pa.Table, _: pa.Table) -> pa.Table:
        scored = texts.select(["article_id", "label"]).append_column(
            "label_no", pa.nulls(len(texts), pa.int64())
        )
        return scored.append_column(
            "confidence", pa.repeat(float(len(texts)), len(texts))
        )

    monkeypatch.setattr(subjects, "WORDS_PER_BLOCK", 20_000)
    monkeypatch.setattr(subjects, "_score_block", report_block_size)
    live_page = " ".join(f"w{n:04}" for n in range(100))
    rows = [(str(n), "Space", "live", "", live_page) for n in range(2000)]
    rows += [(f"other{n}", "Games", "", "", "about games") for n in range(40)]

    block_sizes = [
        size
        for (size,) in collect_sorted_tuples(
            subjects.predict_categories(spark.createDataFrame(rows, STAGED_SCHEMA)),
            "confidence",
        )
    ]

    assert len(block_sizes) == len(rows) and max(block_sizes) < 1.3 * 20_000 / 100


@pytest.mark.parametrize("value", [15_000_000, -(1 << 31)])
def test_row_sums_avoid_int32_overflow(value):
    entries = [[(0, value), (1, 1)]] * 1000
    rows = pa.chunked_array(
        [entries], pa.list_(pa.struct({"at": pa.int64(), "value": pa.int32()}))
    )

    [(_, sums)] = iter_row_sums(
        pa.array([list(range(1000)), [7]]),
        pa.chunked_array([range(1000)]),
        rows,
        np.arange(2),
    )

    assert sums.tolist() == [[1000 * value, 1000], [value, 1]]


@pytest.mark.parametrize("cells", [1, 500, 1 << 19])
def test_row_sums_match_dense_product_in_bounded_batches(cells):
    rng = random.Random(1)
    matrix = np.zeros((400, 40), np.int64)
    columns = np.arange(40)[::-1] << 33
    for key in range(300):
        for col_idx in rng.sample(range(40), 40 if key < 20 else 1):
            matrix[key, col_idx] = rng.randrange(1, 1 << 30)
    entries = [
        [(columns[col_idx], row[col_idx]) for col_idx in np.flatnonzero(row)]
        for row in matrix[:300]
    ]
    rows = pa.chunked_array(
        [entries[:7], entries[7:]],
        pa.list_(pa.struct({"at": pa.int64(), "value": pa.int32()})),
    )
    key_lists = [
        [],
        *(rng.sample(range(20), 5) + rng.sample(range(400), 3) for _ in range(200)),
        [399],
    ]

    batches = list(
        iter_row_sums(
            pa.array(key_lists), pa.chunked_array([range(300)]), rows, columns, cells
        )
    )

    assert np.array_equal(
        np.vstack([sums for _, sums in batches]),
        [matrix[keys].sum(axis=0) for keys in key_lists],
    )
    assert all(
        len(sums) == len(key_lists[batch_slice]) and sums.size <= cells + 40
        for batch_slice, sums in batches
    )


def test_block_scoring_matches_reference_naive_bayes(spark, monkeypatch):
    rng = random.Random(2)
    labels = [f"tag{n % 7}" for n in range(210)] + [None] * 30
    word_sets = [
        {"", "the", *(f"w{rng.randrange(10 + n)}" for _ in range(n % 9))}
        for n in range(240)
    ]
    # Two labels with identical texts always tie; the label that sorts last is chosen.
    labels, word_sets = (
        labels + ["twin b"] * 21 + ["twin a"] * 21,
        word_sets + [{"", "twin"}] * 42,
    )
    vocab_size = (
        len(
            set().union(
                *(doc_words for doc_words, label in zip(word_sets, labels) if label)
            )
        )
        + 1
    )
    monkeypatch.setattr(subjects, "WORDS_PER_BLOCK", 100)
    monkeypatch.setattr(
        subjects, "_fold", lambda _: F.expr("int(article_id) % 3 AS fold")
    )

    def reference_score(n: int, label: str) -> float:
        train_docs = [
            doc_words
            for m, doc_words in enumerate(word_sets)
            if labels[m] == label and m % 3 != n % 3
        ]
        counts = Counter(word for doc_words in train_docs for word in doc_words)
        likelihoods = [
            (counts[word] + 0.1) / (counts.total() + 0.1 * vocab_size)
            for word in word_sets[n]
        ]
        return (len(train_docs) + 0.1) * math.prod(likelihoods)

    rows = [
        (str(n), label or "General", "", "", " ".join(word_sets[n]))
        for n, label in enumerate(labels)
    ]
    actual = {
        int(n): rest
        for n, *rest in collect_sorted_tuples(
            subjects.predict_categories(spark.createDataFrame(rows, STAGED_SCHEMA))
        )
    }

    assert len(actual) == len(rows)
    for n, label in enumerate(labels):
        scores = sorted(
            (reference_score(n, candidate), candidate)
            for candidate in set(labels) - {None}
        )
        confidence = scores[-1][0] / sum(value for value, _ in scores)
        assert actual[n] == [label, scores[-1][1], pytest.approx(confidence, abs=1e-4)]
