"""Score toxicity from the clauses matched by a weighted finite-state grammar.

The grammar weights each word by its context. Labelled data is used to learn additional insult terms, in any
language, and to map a document's clause scores to a probability. Scoring takes a single pass without
a shuffle, and the state machine runs only on texts that contain an insult or a violent term.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.batches import limit_arrow_batches
from broadsheet.llm.clause_grammar import FUNCTION_WORDS, TRANSDUCERS, Grammar, Symbol
from broadsheet.llm.corpus import sample_labelled_docs, text_or_empty
from broadsheet.llm.insult_lexicon import (
    BUILT_IN_TERMS,
    learn_terms,
    match_terms,
    tokens,
)
from broadsheet.llm.words import map_slices
from broadsheet.session import scratch_space

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 40_000


@dataclass(frozen=True)
class ToxicityModel:
    """Weighted insult terms and logistic regression coefficients (intercept, abuse amount, abuse density).

    The defaults work on English text without any training.
    """

    terms: Mapping[str, float] = field(default_factory=BUILT_IN_TERMS.copy)
    coefficients: tuple[float, float, float] = (-3.5, 2.5, 2.0)


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit a model on a sample of at most ``max_rows`` documents that have a 0/1 ``label_col`` in ``labels_df``.

    Null ids and labels are ignored, and ids are deduplicated. Returns the default model if there are no labels.
    """
    limit_arrow_batches(docs_df.sparkSession)
    with scratch_space(docs_df.sparkSession) as store:
        train_df = store(
            sample_labelled_docs(
                docs_df.select("doc_id", text_or_empty()),
                labels_df,
                label_col,
                max_rows,
            ),
            "examples",
        )
        model = ToxicityModel(BUILT_IN_TERMS | learn_terms(train_df))
        matches_df = train_df.select("label", _find_matches(model).alias("matches"))
        labels, *features = (
            matches_df.select("label", *_build_features(F.col("matches")))
            .toArrow()
            .columns
        )
    coefficients = _fit_logistic_regression(
        np.column_stack(features), labels.to_numpy(), np.array(model.coefficients)
    )
    return replace(model, coefficients=tuple(coefficients.tolist()))


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return ``(doc_id, score, n_clauses, worst_clause)`` per row: the toxicity probability and its supporting matches.

    Null and empty texts have no matches and get the lowest score. Texts are never truncated, and ties for the worst
    clause go to the first. Null ids and duplicate rows are preserved. Empty input produces empty output.
    """
    limit_arrow_batches(docs_df.sparkSession)
    matches_df = docs_df.select("doc_id", _find_matches(model).alias("matches"))
    score = _predict_probability(model, F.col("matches")).alias("score")
    return matches_df.select(
        "doc_id", score, "matches.n_clauses", "matches.worst_clause"
    )


def drop_toxic(
    docs_df: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the rows whose :func:`score_toxicity` score is below ``threshold``, preserving all columns."""
    limit_arrow_batches(docs_df.sparkSession)
    matches_df = docs_df.select(
        F.struct("*").alias("row"), _find_matches(model).alias("matches")
    )
    return matches_df.filter(
        _predict_probability(model, F.col("matches")) < threshold
    ).select("row.*")


def _find_matches(model: ToxicityModel) -> Column:
    match_func = partial(_match_texts, Grammar.compose(TRANSDUCERS), dict(model.terms))
    return map_slices(
        match_func,
        "n_tokens long, n_clauses long, abuse double, worst_clause string",
        text_or_empty(),
    )


def _build_features(matches: Column) -> list[Column]:
    density = 100 * matches["abuse"] / (matches["n_tokens"] + 50)
    return [
        F.lit(1.0).alias("constant"),
        F.log1p(matches["abuse"]).alias("amount"),
        F.log1p(density).alias("density"),
    ]


def _predict_probability(model: ToxicityModel, matches: Column) -> Column:
    return 1 / (
        1
        + F.exp(
            -sum(
                coef * feature
                for coef, feature in zip(model.coefficients, _build_features(matches))
            )
        )
    )


def _match_texts(
    grammar: Grammar, terms: dict[str, float], texts: pa.Array
) -> pa.StructArray:
    words = tokens(texts)
    symbols, weights = _classify_words(words.vocabulary, terms)
    trigger_positions = np.flatnonzero(
        np.isin(symbols, [Symbol.INSULT, Symbol.HARM, Symbol.FATE])[words.codes]
    )

    n_clauses = np.zeros(len(texts), np.int64)
    abuse_scores = np.zeros(len(texts))
    worst_clauses = [None] * len(texts)
    for row in np.unique(
        np.searchsorted(words.offsets, trigger_positions, side="right") - 1
    ):
        codes = words.codes[words.offsets[row] : words.offsets[row + 1]]
        if clauses := list(
            grammar.clauses(symbols[codes].tolist(), weights[codes].tolist())
        ):
            _, start, end = max(clauses, key=lambda clause: clause[0])
            n_clauses[row], abuse_scores[row] = len(clauses), sum(
                score for score, _, _ in clauses
            )
            worst_clauses[row] = " ".join(
                words.vocabulary.take(codes[start:end]).to_pylist()
            )
    columns = [
        words.counts.astype(np.int64),
        n_clauses,
        abuse_scores,
        pa.array(worst_clauses, pa.string()),
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_tokens", "n_clauses", "abuse", "worst_clause"]
    )


def _classify_words(
    words: pa.Array, terms: dict[str, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's grammar symbol and weight: the highest matching term weight for insults, otherwise 1."""
    symbol_by_word = {
        word: symbol
        for symbol, word_list in FUNCTION_WORDS.items()
        for word in word_list.split()
    }
    indices = (
        pc.index_in(words, pa.array(list(symbol_by_word))).fill_null(-1).to_numpy()
    )
    symbols = np.array([*symbol_by_word.values(), Symbol.OTHER])[indices]
    weights = np.array([*terms.values(), 0.0])[
        match_terms(words, pa.array(list(terms), pa.string()))
    ].max(axis=1)
    is_insult = (weights > 0) & (symbols == Symbol.OTHER)
    return np.where(is_insult, Symbol.INSULT, symbols), np.where(
        is_insult, weights, 1.0
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior_mean: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by damped Newton steps, with a unit-variance Gaussian prior around ``prior_mean``."""
    coefficients = prior_mean.copy()
    for _ in range(100):
        probabilities = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        hessian = features.T @ (
            features * (probabilities * (1 - probabilities))[:, None]
        ) + np.eye(len(prior_mean))
        step = np.linalg.solve(
            hessian, features.T @ (labels - probabilities) + prior_mean - coefficients
        )
        coefficients += step / max(1, 2 * np.abs(step).max())
    return coefficients
