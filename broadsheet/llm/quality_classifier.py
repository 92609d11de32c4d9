"""Document quality classifier: a factorization machine over hashed words, structural features and metadata.

Every pair of features interacts through low-rank factors, so the model can learn that a high symbol
ratio is acceptable alongside certain words or in a short file, but signals low quality elsewhere. It is
trained on a bounded sample. Scoring takes one pass with no shuffle, and the model size is fixed by the
number of hash buckets.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.corpus import sample_labelled_docs, text_or_empty
from broadsheet.llm.factorization_machine import FactorizationMachine, SparseRows
from broadsheet.llm.words import (
    Words,
    to_list_array,
    map_slices,
    counts_to_offsets,
    run_indices,
)

MAX_TRAINING_ROWS = 10_000
# Feature indices span three consecutive ranges: structural features, metadata values and words.
STRUCTURE_SLOTS = 16
METADATA_BUCKETS = 1 << 10
WORD_BUCKETS = 1 << 14
N_FEATURES = STRUCTURE_SLOTS + METADATA_BUCKETS + WORD_BUCKETS
# Character classes whose fraction of each text is used as a feature.
CHARACTER_CLASSES = (
    ascii_uppercase,
    digits,
    ".,;:",
    "!?",
    "#*$%&",
    "|",
    "<>{}[]=_/\\",
    "\n",
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorization machine and the SQL expressions that provide its categorical features."""

    machine: FactorizationMachine
    metadata: tuple[str, ...]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata: Sequence[str] = (),
    most_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit a quality model on at most ``most_rows`` documents that have a 0/1 ``label_col`` in ``labels``.

    ``metadata`` lists SQL expressions over ``docs``, such as a file type or size bucket. Null IDs and labels
    are ignored, and examples are deduplicated by ID. With no labels, the model scores every text as 0.5.
    """
    sample_df = sample_labelled_docs(
        docs.select("doc_id", _build_feature_inputs(metadata).alias("inputs")),
        labels,
        label_col,
        most_rows,
    )
    vector = map_slices(
        _extract_feature_lists,
        "features array<int>, values array<float>",
        F.col("inputs"),
    ).alias("row")
    examples = (
        sample_df.select("doc_id", "label", vector)
        .select("doc_id", "label", "row.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("features", "values")
    )
    rows = SparseRows(
        features,
        values,
        counts_to_offsets(pc.list_value_length(examples["features"]).to_numpy()),
    )
    return QualityModel(
        FactorizationMachine.fit(rows, examples["label"].to_numpy(), N_FEATURES),
        tuple(metadata),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for each row, where ``score`` is the probability of label 1.

    Null text is scored as an empty string, null metadata is its own category, and long texts are never
    truncated. Null IDs and duplicate rows pass through. Empty input yields empty output.
    """

    def score(inputs: pa.StructArray) -> pa.Array:
        return pa.array(model.machine.probabilities(_extract_features(inputs)))

    return docs.select(
        "doc_id",
        map_slices(score, "double", _build_feature_inputs(model.metadata)).alias(
            "score"
        ),
    )


def _build_feature_inputs(metadata: Sequence[str]) -> Column:
    buckets = [
        F.pmod(F.hash(F.lit(expr), F.expr(expr)), F.lit(METADATA_BUCKETS))
        for expr in metadata
    ]
    return F.struct(
        text_or_empty(),
        F.array_distinct(F.array(*buckets).cast("array<int>")).alias("metadata"),
    )


def _extract_features(inputs: pa.StructArray) -> SparseRows:
    texts, metadata = inputs.flatten()
    words = Words.split(pc.utf8_lower(texts))
    buckets = (words.hashes() % WORD_BUCKETS).astype(np.int64)
    flat_indices, counts = np.unique(
        run_indices(words.counts) * WORD_BUCKETS + buckets, return_counts=True
    )
    word_rows, buckets = np.divmod(flat_indices, WORD_BUCKETS)
    structure = _compute_structural_features(texts, words)
    structure_rows, structure_cols = np.indices(structure.shape).reshape(2, -1)
    categories = metadata.flatten().to_numpy()

    rows = np.concatenate(
        [structure_rows, run_indices(metadata.value_lengths().to_numpy()), word_rows]
    )
    features = np.concatenate(
        [
            structure_cols,
            STRUCTURE_SLOTS + categories,
            STRUCTURE_SLOTS + METADATA_BUCKETS + buckets,
        ]
    )
    # Each text's word features have unit L2 norm, regardless of its word count.
    values = np.concatenate(
        [
            structure.ravel(),
            np.ones(len(categories)),
            np.sqrt(counts / words.counts[word_rows]),
        ]
    )
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        features[order].astype(np.int32),
        values[order].astype(np.float32),
        counts_to_offsets(np.bincount(rows)),
    )


def _extract_feature_lists(inputs: pa.StructArray) -> pa.StructArray:
    rows = _extract_features(inputs)
    list_arrays = [
        to_list_array(rows.features, rows.offsets),
        to_list_array(rows.values, rows.offsets),
    ]
    return pa.StructArray.from_arrays(list_arrays, ["features", "values"])


def _compute_structural_features(texts: pa.Array, words: Words) -> np.ndarray:
    """Return one row of structural features per text.

    Ratios are square-root transformed so that small values still carry signal, then scaled to the range 0 to 4.
    """
    n_bytes = pc.binary_length(texts).to_numpy()
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES, 1):
        byte_to_class[list(characters.encode())] = class_id
    class_ids = byte_to_class[
        np.frombuffer(
            pc.binary_join(to_list_array(texts, [0, len(texts)]), "")[0].as_buffer(),
            np.uint8,
        )
    ]
    positions = np.flatnonzero(class_ids)
    flat_indices = (
        (np.searchsorted(counts_to_offsets(n_bytes), positions, side="right") - 1)
        * len(CHARACTER_CLASSES)
        + class_ids[positions]
        - 1
    )
    characters = np.bincount(
        flat_indices, minlength=len(texts) * len(CHARACTER_CLASSES)
    ).reshape(len(texts), -1)

    word_rows = run_indices(words.counts)
    adjacent_repeats = np.bincount(
        word_rows[1:][(np.diff(words.codes) == 0) & (np.diff(word_rows) == 0)],
        minlength=len(texts),
    )
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    ratios = [
        characters / (n_bytes[:, None] + 1),
        adjacent_repeats / (words.counts + 1),
        *map(_compute_repeat_ratio, [words, lines]),
    ]
    length_features = [
        np.log1p(words.counts) / 5 - 1,
        np.log1p(n_bytes / (words.counts + 1)) - 2,
    ]
    return np.column_stack([4 * np.sqrt(np.column_stack(ratios)), *length_features])


def _compute_repeat_ratio(items: Words) -> np.ndarray:
    """Return the fraction of items in each text that duplicate an earlier item."""
    packed_keys = np.sort(run_indices(items.counts) << 32 | items.codes)
    return np.bincount(
        packed_keys[1:][np.diff(packed_keys) == 0] >> 32, minlength=len(items.counts)
    ) / (items.counts + 1)
