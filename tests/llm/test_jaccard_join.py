import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from broadsheet.llm import jaccard_join
from broadsheet.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from broadsheet.llm.segments import ShingleSets, Similarity
from broadsheet.llm.shared_keys import pack_keys, find_shared_keys
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    apply_random_edits,
    lower_ascii,
    make_random_text,
    split_on_whitespace,
)


def shingles(text: str | None, width: int) -> set:
    words = split_on_whitespace(lower_ascii(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_pairs(rows: list[tuple], similarity: Similarity) -> list[tuple]:
    sets = [shingles(text, similarity.words) for _, text in rows]
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(rows)), 2)
    ]
    return [
        pair
        for pair in overlaps
        if pair[2] and 100 * pair[2] >= similarity.percent * pair[3]
    ]


def brute_force_groups(
    rows: list[tuple], similarity: Similarity = Similarity()
) -> Counter:
    components = list(range(len(rows)))
    for a, b, _, _ in brute_force_pairs(rows, similarity):
        components = [
            components[a] if component == components[b] else component
            for component in components
        ]
    ids_by_component = defaultdict(list)
    for component, (doc_id, _) in zip(components, rows):
        ids_by_component[component] += [doc_id] * (doc_id is not None)
    return Counter(
        (
            doc_id,
            len(shingles(text, similarity.words)),
            min(ids_by_component[component], default=None),
        )
        for component, (doc_id, text) in zip(components, rows)
    )


def make_near_threshold_rows() -> list[tuple]:
    """Generate distinct texts of varying length, with many pairs just above or below the similarity threshold."""
    rng, texts = random.Random(3), set()
    for seed in range(70):
        original = make_random_text(
            seed, int(1.085**seed) + 3, vocabulary=rng.choice([3, 5000])
        )
        n_edits = [rng.randint(1, 2 + len(original) // 100) for _ in range(3)]
        texts |= {
            original,
            *[
                apply_random_edits(original, 10 * seed + n, edits)
                for n, edits in enumerate(n_edits)
            ],
        }
    words = make_random_text(100, 90).split()
    texts |= {" ".join(words[:length]) for length in range(1, 90, 2)}
    texts |= {
        f"{make_random_text(101, 80)} {make_random_text(200 + n, rng.randint(5, 30))}"
        for n in range(60)
    }
    return list(enumerate(sorted(texts)))


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(words=2, percent=55)])
def test_finds_all_similar_pairs(spark, similarity):
    rows = make_near_threshold_rows()

    assert to_multiset(
        find_similar_pairs(make_documents_df(spark, rows), similarity)
    ) == Counter(brute_force_pairs(rows, similarity))


def test_near_threshold_and_edge_case_groups_match_brute_force(spark):
    rows = EDGE_CASE_ROWS + [
        (doc_id + 100, text) for doc_id, text in make_near_threshold_rows()
    ]

    assert to_multiset(
        find_near_duplicates(make_documents_df(spark, rows))
    ) == brute_force_groups(rows)


def test_large_near_duplicate_group_needs_linear_number_of_comparisons(spark):
    original = make_random_text(0, 150)
    rows = [(n, apply_random_edits(original, n, 3)) for n in range(600)] + [
        (600, original)
    ]
    comparison_counts = []
    original_verified = jaccard_join._Index.verified

    def count_and_verify(index, pairs):
        comparison_counts.append(pairs.count())
        return original_verified(index, pairs)

    with mock.patch.object(jaccard_join._Index, "verified", count_and_verify):
        result_df = find_near_duplicates(make_documents_df(spark, rows))

    assert to_multiset(result_df, "component_id") == {(0,): 601}
    assert sum(comparison_counts) < 10 * len(rows)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = make_random_text(0, 200)
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (4, ""),
        (5, ""),
        (6, "x"),
    ]
    docs_df = make_documents_df(spark, rows)

    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id") == Counter([(2,), (4,), (5,), (6,)])


def test_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉé \n\x1c", max_size=40), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_hashed_shingle_set_sizes_match_exact_sizes(texts, width):
    similarity = Similarity(words=width)
    sizes = [len(shingles(text, width)) for text in texts]

    assert ShingleSets.of(pa.array(texts), similarity).sizes.tolist() == sizes
    assert [len(similarity.shingles(text.encode())) for text in texts] == sizes


def test_hot_key_shuffles_two_owners_per_batch_but_is_counted_for_all(spark):
    owners = np.arange(1000)
    batches = [
        (np.full(500, 7), owners[:500]),
        (np.full(500, 7), owners[500:]),
        (owners + 10, owners),
        ([10], [1]),
    ]
    packed = pa.Table.from_batches(
        [
            rows
            for batch in batches
            for rows in pack_keys(*map(np.array, batch), shards=4)
        ]
    )

    assert sum(keys.count(7) for keys in packed["keys"].drop_null().to_pylist()) == 4
    counts_df = find_shared_keys(spark.createDataFrame(packed)).groupBy("owner").count()
    assert dict(counts_df.collect()) == {0: 2, 1: 2} | dict.fromkeys(range(2, 1000), 1)
