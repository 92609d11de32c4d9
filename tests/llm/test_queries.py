"""Integration tests for the queries and the pipeline against the supplied tables."""

from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from broadsheet.llm import queries, sql
from broadsheet.session import materialize
from tests.helpers import read_table
from tests.llm import (
    test_bpe,
    test_chat,
    test_language_model,
    test_licenses,
    test_quality_rules,
)
from tests.llm.texts import to_multiset


@pytest.fixture(scope="module")
def small(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def texts(small) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_table(small, "documents")}


def run_duckdb_query(statement: str, docs) -> list[tuple]:
    with duckdb.connect() as connection:
        return (
            connection.register("documents", docs.toArrow()).sql(statement).fetchall()
        )


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_dedup, sql.EXACT_DUPLICATES),
        (queries.jaccard_join, sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["exact", "near"],
)
def test_deduplication_matches_reference_sql(spark, small, query, statement):
    assert to_multiset(query(spark, small)) == Counter(
        run_duckdb_query(statement, queries.table(spark, small, "documents"))
    )


def test_license_scan(spark, small, texts):
    rows = queries.license_scan(spark, small).collect()

    assert len(rows) == len(texts) and any(
        row.labels != row.base_labels for row in rows
    )
    for row in rows:
        n_words, matches = test_licenses.brute_force(texts[row.doc_id])
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert row[1:5] == (
            n_words,
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row.base_labels == ",".join(labels)
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, small, texts
):
    train_ids = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 7 != 2}
    counts = Counter(
        token
        for doc_id in train_ids
        for token in test_language_model.reference_tokenize(texts[doc_id])
    )

    rows = queries.language_model_scores(spark, small).collect()

    assert len(rows) == len(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id not in train_ids,
            counts.total(),
        )
        expected = test_language_model.unigram_scores(texts[row.doc_id], counts)
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(expected)
    assert sum(row.score for row in rows if row.held_out) > 0.97 * sum(
        row.base_score for row in rows if row.held_out
    )


def test_source_mix_schedules_all_text(spark, small, texts):
    scheduled_lengths_df = (
        queries.source_mix(spark, small).groupBy("doc_id").agg(F.sum("length"))
    )

    assert dict(scheduled_lengths_df.collect()) == {
        doc_id: len(text) + 1 for doc_id, text in texts.items()
    }


def test_chat_round_trip(spark, small):
    conversations_df = queries.table(spark, small, "conversations")

    digests_df = queries.chat_round_trip(conversations_df).drop("formatted_chars")

    assert to_multiset(digests_df) == test_chat.expected_digests(
        conversations_df.collect()
    )


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifiers_are_accurate_for_both_classes_on_held_out_documents(
    spark, data_dir, query, label
):
    dataset_dir = str(data_dir / "sf0.1")

    held_out_df = (
        query(spark, dataset_dir)
        .filter("held_out")
        .join(queries.table(spark, dataset_dir, "labels"), "doc_id")
    )

    positive_rate_by_label = dict(
        held_out_df.groupBy(label).agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[0] < 0.02 and positive_rate_by_label[1] > 0.9


def test_quality_rule_verdicts(spark, small, texts):
    labels = {row["doc_id"]: row["quality"] for row in read_table(small, "labels")}

    rows = queries.quality_rule_verdicts(spark, small).collect()

    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: test_quality_rules.brute_force(texts[doc_id]) for doc_id in texts
    }
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(is_correct) > 0.97 * len(is_correct)


def test_bpe_round_trip(spark, small, texts):
    def expected_digests(text: str) -> tuple:
        token_ids = test_bpe.ids_of(text)
        outputs = [
            " ".join(map(str, token_ids)),
            test_bpe.REFERENCE_TOKENIZER.decode(token_ids, skip_special_tokens=False),
        ]
        return len(token_ids), *[
            sha256(output.encode()).hexdigest() for output in outputs
        ]

    assert to_multiset(queries.bpe_round_trip(spark, small)) == Counter(
        (doc_id, *expected_digests(text)) for doc_id, text in texts.items()
    )


def test_each_pipeline_stage_filters_previous_stage_output(spark, small, texts):
    stage_dfs = [queries.table(spark, small, "documents")]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], small), name))
        assert stage_dfs[-1].schema == stage_dfs[0].schema and to_multiset(
            stage_dfs[-1]
        ) < to_multiset(stage_dfs[-2])
    _, non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = [
        {row.doc_id for row in df.collect()} for df in stage_dfs
    ]

    retention_counts = Counter(
        (row["toxic"], row["doc_id"] in non_toxic_ids)
        for row in read_table(small, "labels")
    )
    assert (
        retention_counts[0, False] <= 0.01 * retention_counts[0, True]
        and retention_counts[1, False] > 3 * retention_counts[1, True]
    )
    assert exact_dedup_ids == {
        row[1] for row in run_duckdb_query(sql.EXACT_DUPLICATES, stage_dfs[1])
    }
    assert near_dedup_ids == {
        row[2] for row in run_duckdb_query(sql.NEAR_DUPLICATE_GROUPS, stage_dfs[2])
    }
    encoded_rows = corpus_pipeline.run(spark, small).select("doc_id", "ids").collect()
    assert sorted(encoded_rows) == [
        (doc_id, test_bpe.ids_of(texts[doc_id])) for doc_id in sorted(mixed_ids)
    ]


@pytest.mark.parametrize(
    "rows", [[], [(None, None, "a"), (1, "", None), *[(2, "two words", None)] * 2]]
)
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.withColumns(dict.fromkeys(["key", "row", "ids"], F.lit(1))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))

    assert to_multiset(encoded_df, "doc_id", "n_tokens") == Counter(
        [(1, 0), (2, 2)] if rows else []
    )
