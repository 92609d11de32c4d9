"""Exact deduplication by deterministic block ID assignment (after Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks. Sorting assigns the same integer ID to equal blocks and
different IDs to different blocks. Adjacent IDs are then paired and the pairs assigned IDs in the same
way, level by level, until each text is represented by a single ID. Hashes are only used for
partitioning, never to test texts for equality, so a hash collision cannot merge documents.

Text is shuffled once, as blocks. Each subsequent level has half as many rows, of a few numbers each.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.evaluation import let
from broadsheet.llm.corpus import (
    WHITESPACE,
    filter_by_decisions,
    row_key,
    text_or_empty,
)
from broadsheet.operators.joins import (
    find_hot_keys,
    salted_left_join,
    union_all,
    with_salt_counts,
)
from broadsheet.session import Materializer, materialize, scratch_space

BLOCK_BYTES = 2048
# Values are sorted within this many buckets. An ID is the bucket number followed by a 32-bit rank.
BUCKETS = 1 << 24
# Hot values are salted into groups of about this many rows.
COPIES_PER_PIECE = 256
PADDING_ID = -1


def remove_whitespace(text: Column) -> Column:
    """Normalise text for comparison by removing all ASCII whitespace."""
    for char in WHITESPACE:
        text = F.replace(text, F.lit(char))
    return text


def find_exact_duplicates(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, **extra_columns: Column
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept)`` and ``extra_columns`` for every row of ``docs``.

    Among texts that are equal ignoring whitespace, the one with the most code points is kept. Ties go
    to the smallest ID, with nulls last. Null, empty and blank texts are equal. Rows that share an ID
    are each evaluated on their own text. Every occurrence of a repeated row is counted and reported,
    but at most one is kept. Texts are compared in full, regardless of length. Empty input gives empty output.
    """
    decisions = _compute_dedup_decisions(docs, block_bytes, extra_columns).withColumn(
        "copy", F.expr("explode(sequence(1, copies))")
    )
    is_kept = (F.col("kept") & (F.col("copy") == 1)).alias("kept")
    return decisions.select(
        "key.doc_id",
        "keep_id",
        "group_size",
        is_kept,
        *[f"facts.{name}" for name in extra_columns],
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all their columns."""
    return filter_by_decisions(docs, _compute_dedup_decisions(docs, block_bytes, {}))


def assign_text_ids(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, store: Materializer = materialize
) -> DataFrame:
    """Return ``(key, level, name)`` per distinct row, where ``name`` is the text's ID within its level.

    Two rows have the same ``level`` and ``name`` if and only if their texts are equal ignoring whitespace.
    """
    values = docs.select(
        row_key(),
        F.inline(_split_into_blocks(remove_whitespace(text_or_empty()), block_bytes)),
    )
    text_ids_by_level = []
    for level in count():
        value_ids = _assign_value_ids(values, store)
        text_ids_by_level.append(
            value_ids.filter("last = 0").select(
                "key", F.lit(level).alias("level"), "name"
            )
        )
        values = store(_pair_adjacent_ids(value_ids.filter("last > 0")), "pairs")
        if values.isEmpty():
            return union_all(text_ids_by_level).distinct()


def _compute_dedup_decisions(
    docs: DataFrame, block_bytes: int, extra_columns: dict[str, Column]
) -> DataFrame:
    metadata = F.struct(
        F.length(text_or_empty()).alias("_length"),
        *[column.alias(name) for name, column in extra_columns.items()],
    )
    row_counts = (
        docs.select(row_key(), metadata.alias("facts"))
        .groupBy("key", "facts")
        .agg(F.count("*").alias("copies"))
    )
    sort_key = F.struct(-F.col("facts._length"), F.isnull("key.doc_id"), "key")

    with scratch_space(docs.sparkSession) as store:
        members = store(
            row_counts.join(assign_text_ids(docs, block_bytes, store), "key"), "members"
        )
        groups = members.groupBy("level", "name").agg(
            F.min(sort_key)["key"].alias("winner"), F.sum("copies").alias("group_size")
        )
        decisions = salted_left_join(
            members, groups, ["level", "name"], ["key"], COPIES_PER_PIECE
        ).selectExpr(
            "key",
            "facts",
            "copies",
            "group_size",
            "winner.doc_id AS keep_id",
            "key = winner AS kept",
        )
        return materialize(decisions, "exact-duplicates")


def _split_into_blocks(text: Column, size: int) -> Column:
    """Split the text's bytes into ``(place, last, value)`` blocks. An empty text has one empty block."""

    def split_bytes(data: Column) -> Column:
        last_index = F.greatest(F.floor((F.length(data) - 1) / size), F.lit(0)).cast(
            "int"
        )
        return F.transform(
            F.sequence(F.lit(0), last_index),
            lambda index: F.struct(
                index.alias("place"),
                last_index.alias("last"),
                F.substring(data, index * size + 1, size).alias("value"),
            ),
        )

    return let(text.cast("binary"), split_bytes)


def _assign_value_ids(values: DataFrame, store: Materializer) -> DataFrame:
    """Replace ``value`` with the ID column ``name``, built from a bucket and the value's dense rank within it.

    A hot value is salted across several buckets, then takes the minimum of the IDs assigned to it.
    """
    hot_keys = store(find_hot_keys(values, ["value"], COPIES_PER_PIECE), "frequent")
    salt = F.pmod(F.xxhash64("key", "place"), F.col("_pieces"))
    bucketed = with_salt_counts(values, ["value"], hot_keys).withColumn(
        "bucket", F.pmod(F.xxhash64("value", salt), F.lit(BUCKETS))
    )

    bucket_window = Window.partitionBy("bucket").orderBy("value")
    value_id = F.shiftleft("bucket", 32) + F.dense_rank().over(bucket_window)
    is_salt_representative = (F.col("_pieces") > 1) & (
        F.rank().over(bucket_window) == F.row_number().over(bucket_window)
    )
    representative_value = F.when(is_salt_representative, F.col("value"))
    with_ids = store(
        bucketed.select(
            "key",
            "place",
            "last",
            value_id.alias("name"),
            representative_value.alias("value"),
        ),
        "names",
    )
    if hot_keys.isEmpty():
        return with_ids.drop("value")

    canonical_id = F.min("name").over(Window.partitionBy("value"))
    id_mapping = with_ids.filter(F.isnotnull("value")).select(
        "name", canonical_id.alias("least")
    )
    with_canonical_ids = with_ids.drop("value").join(id_mapping, "name", "left")
    return store(
        with_canonical_ids.select(
            "key", "place", "last", F.coalesce("least", "name").alias("name")
        ),
        "names",
    )


def _pair_adjacent_ids(value_ids: DataFrame) -> DataFrame:
    """Pair each ID at an even position with the next one, or with ``PADDING_ID`` at the end of the text."""
    left, right = (
        F.max(F.when(F.col("side") == side, F.col("name")).otherwise(PADDING_ID))
        for side in (0, 1)
    )
    pair_members = value_ids.selectExpr(
        "key", "place DIV 2 AS place", "last DIV 2 AS last", "place % 2 AS side", "name"
    )
    return pair_members.groupBy("key", "place", "last").agg(
        F.array(left, right).alias("value")
    )
