import random
import re
from collections import Counter

import pytest

from broadsheet.llm.license_templates import BASE_NAMES, NOTICES, Template
from broadsheet.llm.licenses import build_rare_word_index, scan_licenses
from tests.helpers import explain_plan
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df, lower_ascii

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def brute_force(text: str | None) -> tuple[int, tuple]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    return len(words), tuple(
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    )


def test_finds_all_license_name_occurrences(spark):
    rng = random.Random(0)
    fragments = (
        "GNU General,public license LICENSE Apache cc-BY by cc MIT_ mité 2".split()
    )
    random_rows = [
        (100 + n, " ".join(rng.choices(fragments, k=n % 40))) for n in range(400)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *random_rows,
        (11, f"{LONG_TEXT} MIT\nLicense"),
        (12, "cc by " * 5000),
    ]

    scanned = scan_licenses(make_documents_df(spark, rows), BASE_NAMES).collect()

    actual = Counter(
        (
            row.doc_id,
            row.n_words,
            tuple((match.start, match.label) for match in row.matches),
        )
        for row in scanned
    )
    assert actual == Counter((doc_id, *brute_force(text)) for doc_id, text in rows)


def test_word_delimiters_and_lowercasing_are_ascii_only(spark):
    # Synthetic texts. Unicode lowercasing would map the Kelvin sign (U+212A) to an ASCII k.
    separators = [*map(chr, range(256)), "\u0130", "\u2028", "\u212a", "😀"]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            f"{sep} MIT{sep}License  {sep * 2}CC {sep} by{sep}" for sep in separators
        ),
    ]
    custom_templates = [
        Template("accent", "[Été libre]"),
        Template("plain", "[kopimi]"),
    ]
    mixed_case_df = make_documents_df(
        spark, list(enumerate(["ÉTé LIBRE", "été libre", "KOPIMI", "\u212aopimi"]))
    )

    scanned = scan_licenses(make_documents_df(spark, rows), BASE_NAMES).collect()

    actual = Counter(
        (
            row.doc_id,
            row.n_words,
            tuple((match.start, match.label) for match in row.matches),
        )
        for row in scanned
    )
    assert actual == Counter((doc_id, *brute_force(text)) for doc_id, text in rows)
    assert [
        len(row.matches)
        for row in sorted(scan_licenses(mixed_case_df, custom_templates).collect())
    ] == [1, 0, 1, 0]


def test_plan_splits_text_once_without_regex_extraction(spark):
    plan = explain_plan(scan_licenses(make_documents_df(spark, [(1, "MIT License")])))

    assert "regexp_extract_all" not in plan
    assert plan.count("split(") == 1


def test_notice_matching_allows_rewording_but_requires_aligned_key_phrases(spark):
    notice_texts = [re.sub(r"[][]", "", template.wording) for template in NOTICES]
    texts = [
        *[" * " + notice.upper().replace(", ", ",\n * ") for notice in notice_texts],
        notice_texts[0].replace("any person", "any person or firm in Utopia"),
        notice_texts[0].replace("without restriction", "with restriction"),
        notice_texts[0].replace("any person", "any person " + "and so on " * 10),
        "Permission is hereby granted, free of charge, "
        + "la " * 22
        + "without restriction",
    ]

    scanned = sorted(
        scan_licenses(make_documents_df(spark, list(enumerate(texts)))).collect()
    )

    *verbatim, reworded, negated, long_insertion, key_phrases_only = [
        [(match.label, match.coverage) for match in row.matches] for row in scanned
    ]
    assert verbatim == [[(template.label, 1.0)] for template in NOTICES]
    assert reworded == [("mit", pytest.approx(0.96, abs=0.02))]
    assert negated == long_insertion == key_phrases_only == []


def test_templates_are_indexed_by_rarest_key_phrase_words():
    frequencies = {"the": 90, "open": 9, "data": 30, "licence": 2}

    index = build_rare_word_index(
        [Template("x", "rarest [the open data licence]")], frequencies
    )

    assert [list(postings) for postings in index] == [["licence"], ["open"], ["data"]]
    with pytest.raises(ValueError, match="no key phrase"):
        build_rare_word_index([Template("x", "nothing marked")], {})


def test_handles_empty_input_and_avoids_python_udfs_and_shuffles(spark):
    scanned_df = scan_licenses(make_documents_df(spark, []))

    assert scanned_df.isEmpty()
    assert not re.search("Exchange|EvalPython|Arrow", explain_plan(scanned_df))
