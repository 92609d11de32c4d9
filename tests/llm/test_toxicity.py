import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from broadsheet.llm.clause_grammar import TRANSDUCERS, Grammar, Symbol
from broadsheet.llm.insult_lexicon import BUILT_IN_TERMS
from broadsheet.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    make_random_text,
)

GRAMMAR = Grammar.compose(TRANSDUCERS)

# All abusive sentences in this file are synthetic test data.
TOXIC_TEXTS = [
    "You are an idiot.",
    "What a MORON!",
    "I'll hurt you",
    "I hope you rot.",
    "That is not true, you idiot.",
    "He said hello. You idiot!",
    'She wrote "hello" and you are scum',
    "He said so\nyou idiot",
    "It's not as if you were ever anything except an idiot",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "You aren't stupid",
    "I will never hurt you.",
    "She said he was an idiot.",
    'The witness testified, "Stop. You idiot!"',
    "This will kill the process.",
    "The battery will die soon, you know.",
    "An idiomatic oxymoron.",
]


@given(st.lists(st.sampled_from(list(Symbol)[:-1]), max_size=30))
def test_composed_grammar_matches_sequential_transducers(symbols):
    tape = [(symbol, 1.0) for symbol in symbols]
    for transducer in TRANSDUCERS:
        state = transducer.start
        for i, (symbol, weight) in enumerate(tape):
            state, output_symbol, factor = transducer.step(state, symbol)
            tape[i] = output_symbol, weight * factor

    total = sum(score for score, _, _ in GRAMMAR.clauses(symbols, [1.0] * len(symbols)))

    assert total == pytest.approx(
        sum(weight for symbol, weight in tape if symbol == Symbol.ABUSE)
    )


def test_toxicity_depends_on_clause_context(spark):
    texts = TOXIC_TEXTS + NON_TOXIC_TEXTS

    scores = dict(
        zip(
            texts,
            score_toxicity(make_documents_df(spark, list(enumerate(texts)))).collect(),
        )
    )

    assert [text for text in texts if scores[text].score >= THRESHOLD] == TOXIC_TEXTS
    assert scores["You are an idiot."].score > scores["What a MORON!"].score
    assert scores["That is not true, you idiot."].worst_clause == "you idiot"


def test_learns_toxic_stems_but_not_benign_words_from_duplicated_toxic_text(spark):
    rng = random.Random(0)

    def make_text(doc_id: int, is_toxic: bool, suffixes: str) -> str:
        slurs = [
            rng.choice(["zorgl", "brükk"]) + rng.choice(suffixes)
            for _ in range(3 * is_toxic)
        ]
        return " ".join([make_random_text(doc_id, rng.randint(20, 200)), *slurs])

    rows = [
        (n, make_text(n, n % 8 == 0, "aeiou" if n < 600 else "xyz")) for n in range(800)
    ]
    rows += [(1000 + 8 * n, "bystander " * 3 + "zorgla brükko " * 4) for n in range(30)]
    labels = [
        (doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows if not 600 <= doc_id < 800
    ]
    docs = make_documents_df(spark, rows)

    model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))

    assert set(model.terms) - set(BUILT_IN_TERMS) == {"zorgl", "brükk"}
    assert all(
        (row.score >= THRESHOLD) == (row.doc_id % 8 == 0)
        for row in score_toxicity(docs, model).collect()
    )


def test_keeps_edge_case_rows_and_detects_abuse_at_end_of_long_text(spark):
    docs = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (11, f"{LONG_TEXT}. I will hurt you, you idiot"),
            (None, "idiot"),
        ],
    )
    label_rows = [(1, 0), (4, 0), (6, 0), (6, 0), (None, 1), (2, None), (11, 1)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")

    filtered_df = drop_toxic(docs, fit_toxicity(docs, labels_df))

    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df, "doc_id", "text") == to_multiset(
        make_documents_df(spark, EDGE_CASE_ROWS), "doc_id", "text"
    )


def test_empty_documents_and_labels(spark):
    docs = make_documents_df(spark, [])

    assert (
        fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
        == ToxicityModel()
    )
    assert score_toxicity(docs).isEmpty()
    assert to_multiset(
        score_toxicity(make_documents_df(spark, [(1, None)])),
        "n_clauses",
        "worst_clause",
    ) == {(0, None): 1}
