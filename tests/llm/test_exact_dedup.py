from collections import Counter, defaultdict
from itertools import product
from unittest import mock

import pytest

from broadsheet.llm import exact_dedup
from broadsheet.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    split_on_whitespace,
)


def brute_force(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_on_whitespace(text))].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    return Counter(
        (member[-1], min(group)[-1], len(group), place == 0)
        for group in groups.values()
        for place, member in enumerate(sorted(group))
    )


def test_odd_rows(spark):
    assert to_multiset(
        find_exact_duplicates(
            make_documents_df(spark, EDGE_CASE_ROWS), block_bytes=1 << 16
        )
    ) == brute_force(EDGE_CASE_ROWS)


@pytest.mark.parametrize("buckets", [1, exact_dedup.BUCKETS])
def test_names_tell_all_short_texts_apart_even_if_every_hash_collides(spark, buckets):
    texts = [
        "".join(letters)
        for length in range(7)
        for letters in product("aé ", repeat=length)
    ]
    rows = list(enumerate(texts))

    with mock.patch.multiple(exact_dedup, BUCKETS=buckets, COPIES_PER_PIECE=20):
        found = find_exact_duplicates(make_documents_df(spark, rows), block_bytes=3)

    assert to_multiset(found) == brute_force(rows)


def test_dropping_keeps_the_longest_copy_once_with_all_its_columns(spark):
    rows = [
        (1, "a b"),
        (2, "a  b"),
        (3, "a \nb"),
        (4, "c"),
        (4, "c"),
        (None, "d"),
        (5, None),
        (6, ""),
    ]
    docs = make_documents_df(spark, rows)

    kept = drop_exact_duplicates(docs)

    assert kept.columns == docs.columns
    assert to_multiset(kept, "doc_id", "text") == Counter(
        [(2, "a  b"), (4, "c"), (None, "d"), (5, None)]
    )


def test_no_rows(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
