import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from broadsheet.llm.language_model import (
    END,
    FIRST_WORD,
    RARE,
    score_texts,
    train_language_model,
)
from broadsheet.llm.log_bilinear import LogBilinear, Hyperparameters
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    lower_ascii,
    make_random_text,
    split_on_whitespace,
)

SMALL_SHAPE = Hyperparameters(symbols=40, classes=5, batch_tokens=256)


def reference_tokenize(text: str | None) -> list[str | None]:
    return [*split_on_whitespace(lower_ascii(text)), None]


def unigram_scores(text: str | None, counts: Counter) -> tuple[int, int, float]:
    tokens = reference_tokenize(text)
    total = counts.total() + len(counts) + 1
    score = sum(log10((counts[token] + 1) / total) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), score


def make_markov_text(seed: int) -> str:
    """Generate text from a Markov chain in which each word has two possible successors."""
    rng, word_ids = random.Random(seed), [seed % 30]
    for _ in range(50):
        word_ids.append((word_ids[-1] * 7 + rng.randrange(1, 3)) % 30)
    return " ".join(f"w{word_id}" for word_id in word_ids)


def test_scores_match_per_token_reference(spark):
    train_rows = [
        *EDGE_CASE_ROWS[:4],
        *EDGE_CASE_ROWS[5:],
        *[(n, make_random_text(n, 30, vocabulary=200)) for n in range(20, 60)],
    ]
    eval_rows = [*EDGE_CASE_ROWS, (70, "never SEEN before W1")]
    model = train_language_model(
        make_documents_df(spark, train_rows), SMALL_SHAPE, common_words=100
    )
    counts = Counter(
        token for _, text in train_rows for token in reference_tokenize(text)
    )
    network = LogBilinear(
        SMALL_SHAPE, model.lexicon.symbol_counts(SMALL_SHAPE), model.parameters
    )
    token_to_symbol = dict(
        zip(model.lexicon.words.to_pylist(), range(FIRST_WORD, SMALL_SHAPE.symbols))
    ) | {None: END}
    rare_total = (
        sum(
            count + 1 for token, count in counts.items() if token not in token_to_symbol
        )
        + 1
    )

    def reference_score(text: str | None) -> float:
        symbols = [END] * 3 + [
            token_to_symbol.get(token, RARE) for token in reference_tokenize(text)
        ]
        contexts = np.array([symbols[i : i + 3][::-1] for i in range(len(symbols) - 3)])
        rare_log_prob = sum(
            log10((counts[token] + 1) / rare_total)
            for token in reference_tokenize(text)
            if token not in token_to_symbol
        )
        return (
            network.log_probabilities(contexts, np.array(symbols[3:])).sum()
            / np.log(10)
            + rare_log_prob
        )

    actual = (
        score_texts(make_documents_df(spark, eval_rows), model)
        .drop("perplexity")
        .fillna({"doc_id": 0})
        .collect()
    )

    expected = [
        (doc_id or 0, *unigram_scores(text, counts), reference_score(text))
        for doc_id, text in eval_rows
    ]
    assert model.lexicon.n_tokens == counts.total()
    np.testing.assert_allclose(sorted(actual), sorted(expected), rtol=1e-5)


def test_probabilities_sum_to_one_for_any_context():
    rng = np.random.default_rng(0)
    network = LogBilinear(SMALL_SHAPE, rng.integers(1, 1000, 40))
    network.parameters += rng.normal(0, 0.5, len(network.parameters))

    for context in rng.integers(40, size=(10, 3)):
        probabilities = np.exp(
            network.log_probabilities(np.tile(context, (40, 1)), np.arange(40))
        )
        assert probabilities.sum() == pytest.approx(1, abs=1e-4)


def test_learned_word_order_generalizes_to_held_out_texts(spark):
    model = train_language_model(
        make_documents_df(spark, [(n, make_markov_text(n)) for n in range(1500)]),
        SMALL_SHAPE,
        epochs=2,
    )
    reversed_text = " ".join(reversed(make_markov_text(5000).split()))

    original_row, reversed_row = sorted(
        score_texts(
            make_documents_df(spark, [(0, make_markov_text(5000)), (1, reversed_text)]),
            model,
        ).collect()
    )

    assert (
        original_row.perplexity < 4 and original_row.score > original_row.base_score / 2
    )
    assert (
        reversed_row.score
        < reversed_row.base_score
        == pytest.approx(original_row.base_score)
    )


def test_empty_input(spark):
    model = train_language_model(make_documents_df(spark, []), SMALL_SHAPE, parts=1)

    [row] = score_texts(make_documents_df(spark, [(1, "two words")]), model).collect()

    assert (row.n_tokens, row.n_known, row.base_score, row.perplexity) == (
        3,
        0,
        0,
        pytest.approx(2),
    )
    assert score_texts(make_documents_df(spark, []), model).isEmpty()
