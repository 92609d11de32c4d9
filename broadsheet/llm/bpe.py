"""BPE encoding by tree concatenation, and decoding.

A long text is split recursively at its midpoint, even inside a word or a multi-byte character.
The leaves are encoded in separate tasks. Their token ids are then concatenated bottom-up, and each
boundary is corrected by re-encoding an expanding window around it until both sides match. The result is
identical to encoding the whole text at once. A text that fits in one leaf is encoded without a shuffle.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.batches import limit_arrow_batches
from broadsheet.llm.corpus import row_key, text_or_empty
from broadsheet.llm.word_end_codec import WordEndCodec
from broadsheet.llm.words import SLICE_BYTES, map_slices

DEFAULT_TOKENIZER = "word_bpe_49k.json"
LEAF_BYTES = 16 << 10


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer broadcast once to each worker. Its size depends on the tokenizer file, not on the corpus."""

    parts: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Vocabulary":
        """Load a ``tokenizers`` library file, defaulting to :data:`DEFAULT_TOKENIZER` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        return cls(
            spark.sparkContext.broadcast(
                vars(WordEndCodec.from_json(file.read_text("utf-8")))
            )
        )

    def apply(
        self,
        func: Callable[..., pa.Array],
        return_type: str,
        values: Column,
        size: int = SLICE_BYTES,
    ) -> Column:
        """Apply ``func(codec, array)`` to a column, which must not contain nulls."""
        return map_slices(
            lambda array: func(WordEndCodec(**self.parts.value), array),
            return_type,
            values,
            size,
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Encode each row as ``(doc_id, ids)`` without adding tokens or truncating.

    Special token strings map to their token ids. Null, empty and blank texts produce no tokens. Each row gets
    the tokens of its own text, including duplicates and rows with a null or shared id. Empty input returns no rows.
    """
    return _encode_documents(
        docs, vocabulary, leaf_bytes, "ids array<int>", lambda codec, ids: {"ids": ids}
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Run :func:`encode` and add the :func:`decode` output as ``decoded``, using one worker per task instead of two."""

    def build_outputs(codec: WordEndCodec, ids: pa.ListArray) -> dict[str, pa.Array]:
        return {"ids": ids, "decoded": codec.spell(ids)}

    return _encode_documents(
        docs, vocabulary, leaf_bytes, "ids array<int>, decoded string", build_outputs
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode ids to space-separated vocabulary tokens, as the ``tokenizers`` library does for this tokenizer type.

    Special tokens are kept, null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    return vocabulary.apply(
        WordEndCodec.spell, "string", _empty_if_null(ids), SLICE_BYTES // 4
    )


def decode_text(ids: Column, vocabulary: Vocabulary) -> Column:
    """Like :func:`decode`, but return readable normalised text with one space between pre-tokens."""
    return vocabulary.apply(
        WordEndCodec.restore, "string", _empty_if_null(ids), SLICE_BYTES // 4
    )


def _encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    leaf_bytes: int,
    schema: str,
    output_fn: Callable,
) -> DataFrame:
    """Encode ``docs`` and return ``doc_id`` plus the ``schema`` columns built by ``output_fn(codec, ids)``."""

    def build_result(
        encode_fn: Callable[..., pa.ListArray], values: Column, size: int
    ) -> Column:
        def encode_batch(codec: WordEndCodec, array: pa.Array) -> pa.StructArray:
            return pa.record_batch(
                output_fn(codec, encode_fn(codec, array))
            ).to_struct_array()

        return vocabulary.apply(encode_batch, schema, values, size).alias("result")

    limit_arrow_batches(docs.sparkSession)
    is_long = F.octet_length(text_or_empty()) > leaf_bytes
    direct_result = build_result(
        lambda codec, texts: codec.merge(codec.streams(texts)),
        text_or_empty(),
        SLICE_BYTES,
    )
    short_docs = docs.filter(~is_long).select("doc_id", direct_result)

    leaves = vocabulary.apply(
        partial(_split_into_leaves, size=max(leaf_bytes, 2)),
        "array<binary>",
        F.col("text"),
    )
    leaf_ids = vocabulary.apply(WordEndCodec.merge, "array<int>", F.col("leaf"))
    merged_result = build_result(
        _merge_leaves, F.col("leaves.ids"), max(SLICE_BYTES // leaf_bytes, 1)
    )
    long_docs = (
        docs.filter(is_long)
        .select("doc_id", "text")
        .select(row_key(), leaves.alias("leaves"))
        .select("key", F.posexplode("leaves").alias("place", "leaf"))
        .groupBy("key", "place", "leaf")
        .agg(F.count("*").alias("copies"))
        .withColumn("ids", leaf_ids)
        .groupBy("key", "copies")
        .agg(F.sort_array(F.collect_list(F.struct("place", "ids"))).alias("leaves"))
        .select("key.doc_id", merged_result, "copies")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )
    return short_docs.union(long_docs.select("doc_id", "result")).select(
        "doc_id", "result.*"
    )


def _empty_if_null(ids: Column) -> Column:
    return F.coalesce(ids, F.array().cast("array<int>"))


def _split_into_leaves(codec: WordEndCodec, texts: pa.Array, size: int) -> pa.ListArray:
    def split_stream(stream: bytes) -> list[bytes]:
        if len(stream) <= size:
            return [stream]
        # A space marks the preceding byte as the end of a word, so keep both in the same leaf.
        midpoint = len(stream) // 2 + (stream[len(stream) // 2] == ord(" "))
        return split_stream(stream[:midpoint]) + split_stream(stream[midpoint:])

    return pa.array(
        map(split_stream, codec.streams(texts).to_pylist()), pa.list_(pa.binary())
    )


def _merge_leaves(codec: WordEndCodec, documents: pa.ListArray) -> pa.ListArray:
    def merge_subtree(leaves: pa.ListArray) -> np.ndarray:
        if len(leaves) == 1:
            return leaves.flatten().to_numpy()
        return codec.concatenate(
            merge_subtree(leaves[: len(leaves) // 2]),
            merge_subtree(leaves[len(leaves) // 2 :]),
        )

    return pa.array(
        [merge_subtree(leaves.values) for leaves in documents], pa.list_(pa.int32())
    )
