import random
import re
from collections import Counter

from pyspark.sql import functions as F

from broadsheet.llm.quality_rules import (
    Rule,
    apply_rules,
    first_matching_rule,
    learn_rules,
)
from broadsheet.llm.text_statistics import compute_text_statistics
from tests.helpers import explain_plan
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    make_random_text,
    split_on_whitespace,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "a\n", "A ", "é|", "\n", "\r", " "], k=n % 50))
        for n in range(400)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(random_texts, 100), (11, "spam " * 30_000)]

    actual = to_multiset(
        compute_text_statistics(make_documents_df(spark, rows)),
        "doc_id",
        *COUNT_COLUMNS,
    )

    assert actual == Counter((doc_id, *brute_force(text)) for doc_id, text in rows)


def test_applies_base_rules_first_and_reports_first_matching_learned_rule(spark):
    half_repeated = f"{'x ' * 25}{make_random_text(0, 25)}"
    texts = [
        None,
        make_random_text(1, 49),
        make_random_text(1, 50),
        half_repeated,
        "x " + half_repeated,
        make_random_text(2, 60).replace(" ", "#! "),
    ]
    rules = [
        Rule(("marks_per_word >= 0.5", "n_words >= 10")),
        Rule(("symbols_per_word >= 0.5",)),
    ]

    result_df = apply_rules(
        compute_text_statistics(make_documents_df(spark, list(enumerate(texts)))), rules
    )

    assert sorted(to_multiset(result_df, "doc_id", "base_failed", "kept", "rule")) == [
        (0, True, False, None),
        (1, True, False, None),
        (2, False, True, None),
        (3, False, True, None),
        (4, True, False, None),
        (5, False, False, "marks_per_word >= 0.5 AND n_words >= 10"),
    ]
    assert not re.search("Exchange|EvalPython|Arrow", explain_plan(result_df))


def test_recovers_ground_truth_rules_from_noisy_labels(spark):
    uniform_cols = [F.rand(seed * 99).alias(name) for seed, name in enumerate("abcde")]
    features_df = spark.range(6000).select(F.col("id").alias("doc_id"), *uniform_cols)
    is_low_quality = F.expr("(a >= 0.7 AND b < 0.5) OR c < 0.1")
    noisy_label = (
        F.when(F.col("e") > 0.99, None)
        .when(F.col("e") < 0.03, is_low_quality)
        .otherwise(~is_low_quality)
    )
    labels_df = features_df.filter("doc_id % 4 != 0").select(
        "doc_id", noisy_label.cast("int").alias("quality")
    )

    rules = learn_rules(features_df, labels_df, features="abcd")

    assert len(rules) == 2 and sum(len(rule.conditions) for rule in rules) <= 4
    assert (
        features_df.filter("doc_id % 4 = 0")
        .filter(F.isnotnull(first_matching_rule(rules)) != is_low_quality)
        .count()
        <= 15
    )


def test_learns_no_rules_from_empty_input_or_single_class(spark):
    labels_df = spark.createDataFrame(
        [(6, 0), (6, 0), (7, 0), (9, 0), (None, 1), (1, None)],
        "doc_id long, quality int",
    )

    assert (
        learn_rules(
            compute_text_statistics(make_documents_df(spark, EDGE_CASE_ROWS)), labels_df
        )
        == []
    )
    assert (
        learn_rules(compute_text_statistics(make_documents_df(spark, [])), labels_df)
        == []
    )
    assert apply_rules(
        compute_text_statistics(make_documents_df(spark, [])), []
    ).isEmpty()
