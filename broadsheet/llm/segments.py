"""Compute shingle sets and segment signatures from a batch of texts for the Jaccard similarity join."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from broadsheet.llm.words import (
    Words,
    to_list_array,
    counts_to_offsets,
    positions_in_runs,
    run_indices,
)

BITMAP_LONGS = 8


@dataclass(frozen=True)
class Similarity:
    """Match criteria: sets of ``words``-word shingles must have a Jaccard similarity of at least ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the similarity must be from 1 to 100 percent."
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set of a UTF-8 text. Too few words give one shingle; no words give none."""
        words = text.lower().split()
        return set(
            zip(*[words[start:] for start in range(min(self.words, len(words)))])
        )

    def most_differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between two matching sets of these sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def largest_partner(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the size of the largest set that can match a set of ``size`` shingles."""
        return size * 100 // self.percent

    def band_tops(self) -> np.ndarray:
        """Return each size band's inclusive upper bound. A set's larger matches fall in its own band or the next."""
        upper_bounds = [8]
        while upper_bounds[-1] < 1 << 40:
            upper_bounds.append(
                max(upper_bounds[-1] * 8 // 5, self.largest_partner(upper_bounds[-1]))
            )
        return np.array(upper_bounds)


@dataclass(frozen=True)
class SegmentedSets:
    """A subset of a batch's shingle sets, each partitioned into the segments of one size band."""

    is_own_band: bool
    # Per set: batch row index, size band, segment count, and maximum symmetric difference from a match in that band.
    rows: np.ndarray
    bands: np.ndarray
    n_segments: np.ndarray
    most_differences: np.ndarray
    # Per segment, ordered by set: a hash of the band, the segment index and the segment's shingles.
    signatures: np.ndarray
    # Per shingle: its hash, and the index of its segment in ``signatures``.
    hashes: np.ndarray
    homes: np.ndarray

    def filled(self) -> np.ndarray:
        """Return a boolean mask of the non-empty segments."""
        return np.bincount(self.homes, minlength=len(self.signatures)) > 0

    def deletion_signatures(self) -> np.ndarray:
        """For each shingle, return the signature of its segment with that shingle removed."""
        return self.signatures[self.homes] - self.hashes


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text in a batch, as 64-bit hashes."""

    similarity: Similarity
    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, similarity: Similarity) -> "ShingleSets":
        """Build the hashed equivalent of :meth:`Similarity.shingles` for each text."""
        words = Words.split(pc.ascii_lower(texts))
        padding = similarity.words - 1
        # Zero padding after each text stops shingles from spanning two texts and completes a short text's shingle.
        starts = words.offsets + padding * np.arange(len(words.offsets))
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[np.arange(len(words.codes)) + padding * run_indices(words.counts)] = (
            words.hashes()
        )
        rolling_hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(similarity.words):
            rolling_hashes = _mix64(
                rolling_hashes + padded[shift : shift + len(rolling_hashes)]
            )

        counts = np.maximum(words.counts - padding, np.minimum(words.counts, 1))
        rows = run_indices(counts)
        hashes = rolling_hashes[starts[rows] + positions_in_runs(counts)]
        for start, end in pairwise(counts_to_offsets(counts).tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        return cls(
            similarity,
            hashes[is_first].view(np.int64),
            np.bincount(rows[is_first], minlength=len(texts)),
        )

    def segmented(self) -> Iterator[SegmentedSets]:
        """Segment the non-empty sets for their own band, then for the next band if they can have a match there."""
        upper_bounds = self.similarity.band_tops()
        max_match_sizes = self.similarity.largest_partner(self.sizes)
        own_bands = np.searchsorted(upper_bounds, self.sizes)
        for band_offset, is_eligible in enumerate(
            [self.sizes > 0, max_match_sizes > upper_bounds[own_bands]]
        ):
            rows = np.flatnonzero(is_eligible)
            bands = own_bands[rows] + band_offset
            sizes = self.sizes[rows]
            # Use 20% more segments than the pigeonhole principle requires, so that expensive ones can be skipped.
            n_segments = (
                self.similarity.most_differences(
                    upper_bounds[bands], upper_bounds[bands]
                )
                * 6
                // 5
                + 3
            )
            max_diffs = self.similarity.most_differences(
                sizes, np.minimum(max_match_sizes[rows], upper_bounds[bands])
            )

            hashes = self.hashes[np.repeat(is_eligible, self.sizes)]
            segments = (hashes >> 32 & 0x7FFFFFFF) * np.repeat(n_segments, sizes) >> 31
            signature_indices = (
                np.repeat(counts_to_offsets(n_segments)[:-1], sizes) + segments
            )
            segment_keys = np.repeat(bands + 1 << 32, n_segments) + positions_in_runs(
                n_segments
            )
            signatures = _mix64(_mix64(segment_keys.view(np.uint64))).view(np.int64)
            np.add.at(signatures, signature_indices, hashes)
            yield SegmentedSets(
                band_offset == 0,
                rows,
                bands,
                n_segments,
                max_diffs,
                signatures,
                hashes,
                signature_indices,
            )

    def bitmaps(self) -> pa.ListArray:
        """Return a bitmap per set, in which each shingle toggles one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
        """
        n_bits = 64 * BITMAP_LONGS
        n_sets = len(self.sizes)
        toggle_counts = np.zeros(n_sets * n_bits, np.uint8)
        np.add.at(
            toggle_counts,
            run_indices(self.sizes) * n_bits + self.hashes % n_bits,
            np.uint8(1),
        )
        return to_list_array(
            np.packbits(toggle_counts & 1).view(np.int64),
            np.arange(n_sets + 1) * BITMAP_LONGS,
        )


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values. The multiplier is 2 ** 64 divided by the golden ratio."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> np.uint64(29)
