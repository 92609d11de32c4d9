import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from broadsheet.llm.corpus import sample_labelled_docs
from broadsheet.llm.factorization_machine import FactorizationMachine, SparseRows
from broadsheet.llm.quality_classifier import fit_quality, score_quality
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    make_random_text,
)

ROWS = SparseRows(
    np.array([0, 3, 4, 2, 1, 3]),
    np.array([1, -2, 0.5, 3, 1, 1]),
    np.array([0, 3, 4, 6]),
)
FM_MODEL = FactorizationMachine(0.3, np.random.default_rng(0).normal(size=(4, 5)))


def make_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_linear_time_scores_match_pairwise_sum():
    linear_weights = FM_MODEL.weights[0]
    factors = FM_MODEL.weights[1:].T
    for row, score in enumerate(FM_MODEL.log_odds(ROWS)):
        entries = list(zip(ROWS.features, ROWS.values))[
            ROWS.offsets[row] : ROWS.offsets[row + 1]
        ]
        pairwise_sum = sum(
            factors[i] @ factors[j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        assert score == pytest.approx(
            0.3 + sum(linear_weights[i] * x for i, x in entries) + pairwise_sum
        )


def test_gradient_matches_log_likelihood_finite_difference():
    labels = np.array([1, 0, 1])
    perturbation = np.random.default_rng(1).normal(0, 1e-6, FM_MODEL.weights.shape)

    def log_likelihood(weights: np.ndarray) -> float:
        return np.log(
            np.abs(1 - labels - FactorizationMachine(0.3, weights).probabilities(ROWS))
        ).sum()

    finite_difference = log_likelihood(
        FM_MODEL.weights + perturbation
    ) - log_likelihood(FM_MODEL.weights)
    assert (FM_MODEL.gradient(ROWS, labels)[1] * perturbation).sum() == pytest.approx(
        finite_difference, rel=1e-3
    )


def test_learns_nonlinear_feature_interaction(spark):
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(600):
        kind = rng.choice(["table", None])
        has_pipes = rng.random() < 0.5
        rows.append(
            (
                doc_id,
                make_random_text(doc_id, rng.randint(20, 80)).replace(
                    " ", " | " if has_pipes else " "
                ),
                kind,
            )
        )
        labels.append((doc_id, int(has_pipes == (kind == "table"))))
    docs = make_documents_df(spark, rows, ", kind string")

    model = fit_quality(
        docs, make_labels_df(spark, labels[:400]), metadata=["kind"], most_rows=300
    )

    scores = dict(score_quality(docs, model).collect())
    assert (
        np.mean([(scores[doc_id] >= 0.7) == label for doc_id, label in labels[400:]])
        > 0.97
    )


def test_edge_case_scores_depend_only_on_text(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    labels_df = make_labels_df(
        spark,
        [(1, 0), (2, 0), (4, 1), (6, 1), (6, 0), (7, 1), (None, 0), (9, None), (99, 1)],
    )

    scores = score_quality(docs, fit_quality(docs, labels_df)).collect()

    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert all(0 <= row.score <= 1 for row in scores)
    text_score_pairs = {
        (text or "", round(row.score, 9))
        for (_, text), row in zip(EDGE_CASE_ROWS, scores)
    }
    assert len(text_score_pairs) == len(dict(text_score_pairs))


def test_sample_is_bounded_and_has_unique_ids(spark):
    docs = spark.range(3000).selectExpr("id % 1000 AS doc_id", "string(id) AS text")

    sample_df = sample_labelled_docs(
        docs,
        spark.range(5000).selectExpr("id AS doc_id", "id % 2 AS quality"),
        "quality",
        100,
    )

    assert Counter(to_multiset(sample_df, "doc_id").values()) == {1: 100}


def test_empty_documents_and_labels(spark):
    model = fit_quality(make_documents_df(spark, []), make_labels_df(spark, []))

    assert score_quality(make_documents_df(spark, []), model).isEmpty()
    assert to_multiset(score_quality(make_documents_df(spark, [(1, None)]), model)) == {
        (1, 0.5): 1
    }
