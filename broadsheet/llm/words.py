"""Flat array representation of tokenized texts, for operators that process Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from broadsheet.batches import release_memory

# Intermediate arrays use tens of bytes per byte of text, so this keeps them at around 50 MB.
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.

    Per-word operations run once per distinct word on ``vocabulary`` and are mapped back through ``codes``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split each text on ASCII whitespace."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> "Words":
        """Build from one list of strings per text, dropping empty strings."""
        words = word_lists.flatten()
        is_non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(is_non_empty).dictionary_encode()
        offsets = counts_to_offsets(is_non_empty)[
            counts_to_offsets(word_lists.value_lengths().to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence, deterministic across processes."""
        return pd.util.hash_array(
            self.vocabulary.to_numpy(zero_copy_only=False), categorize=False
        )[self.codes]

    def expand(self, expansions: pa.ListArray) -> pa.ListArray:
        """Concatenate the expansions of each text's words. ``expansions`` holds one list per vocabulary entry."""
        expanded = expansions.take(self.codes)
        return to_list_array(expanded.values, expanded.offsets.to_numpy()[self.offsets])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_indices(counts: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_runs(counts: np.ndarray) -> np.ndarray:
    """Return the position of each element within its run, given the lengths of consecutive runs."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Slice an array of non-null texts or lists into about ``size`` bytes or elements each, never splitting a value.

    Structs are measured by their first field.
    """
    if pa.types.is_struct(values.type):
        return iter_slices(values.field(0), size)
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = counts_to_offsets(lengths.to_numpy() + 1)[:-1] // size
    boundaries = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*boundaries, len(values)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``size`` bytes in the ``text`` column."""
    yield from (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], size)
    )
    release_memory()


def map_slices(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply an Arrow array function to a non-null column in bounded slices, evaluating each row only once."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            func(batch[row_slice])
            for batch in batches
            for row_slice in iter_slices(batch, size)
        )
        release_memory()

    # Mark the UDF nondeterministic so that Spark does not duplicate it into every filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(column)
