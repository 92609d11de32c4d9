"""Shared helpers for document tables: text normalisation, row keys, folds and labels."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.joins import broadcast_if_small
from broadsheet.operators.pick import keep_first

WHITESPACE = " \t\n\v\f\r"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    # ``translate`` does a map lookup per character. For ASCII-only text, ``lower`` is equivalent and much faster.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def row_key() -> Column:
    """Return a deterministic, non-null ``key`` column for use in ``select``. Only exact duplicate rows share a key.

    The key combines the id with a row hash, which distinguishes rows with duplicate or null ids.
    """
    metadata_json = F.to_json(F.struct("*").withField("text", F.isnull("text")))
    return F.struct("doc_id", F.xxhash64(metadata_json, "text").alias("variant")).alias(
        "key"
    )


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the deduplicated rows of ``docs`` marked as kept in the materialized ``decisions (key, copies, kept)``.

    Only rejected or duplicate keys are joined, so no text is shuffled if they are small enough to broadcast.
    """
    rows = docs.select(row_key(), F.struct("*").alias("row"))
    rejected_or_duplicate = decisions.filter("NOT kept OR copies > 1")
    filtered = rows.join(
        broadcast_if_small(rejected_or_duplicate.select("key")), "key", "left_anti"
    )
    duplicate_keys = rejected_or_duplicate.filter("kept").select("key")
    if not duplicate_keys.isEmpty():
        filtered = filtered.union(
            rows.join(
                broadcast_if_small(duplicate_keys), "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return filtered.select("row.*")


def get_valid_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return ``(doc_id, label)`` from the 0/1 ``label_column``. Nulls are dropped and conflicts resolve to 1."""
    non_null_labels = labels.select(
        "doc_id", F.col(label_column).cast("int").alias("label")
    ).dropna()
    return non_null_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``docs`` by id hash, returning one row per id with its ``label``."""
    doc_labels = get_valid_labels(labels, label_column).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    # Pre-filter so the final sort handles about twice the sample size, regardless of the number of labels.
    sampled = (
        doc_labels.filter(sample_key * doc_labels.count() < 2 * max_rows)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )
    return keep_first(
        docs.join(F.broadcast(sampled), "doc_id"),
        ["doc_id"],
        [F.xxhash64(*docs.columns)],
    )
