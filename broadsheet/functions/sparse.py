"""Adding up rows of a sparse matrix inside a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A working array holds about this many numbers.
MAX_CELLS = 1 << 19
# The rows that are written out in full take at most the room of this many working arrays.
_DENSE_ARRAYS = 16
# Adding a single entry takes about as long as adding this many numbers of a row that is written out.
_ENTRY_COST = 12


def iter_row_sums(
    picks: pa.ListArray,
    keys: pa.ChunkedArray,
    rows: pa.ChunkedArray,
    columns: np.ndarray,
    cells: int = MAX_CELLS,
) -> Iterator[tuple[slice, np.ndarray]]:
    """For one stretch of ``picks`` after another, the sum of the rows that each list names, one number per column.

    ``rows`` has a list of ``(column, whole number)`` for each of ``keys``; other keys add nothing. Sums are exact.
    Rows that are full and often picked are written out and added whole, and all others entry by entry.
    """
    entries = pc.list_flatten(rows)
    width = len(columns)
    places = pc.index_in(pc.struct_field(entries, 0), pa.array(columns)).to_numpy()
    values = pc.struct_field(entries, 1).to_numpy()
    lengths = pc.list_value_length(rows).to_numpy().astype(np.int64)
    ends = np.cumsum(lengths)
    rows_at_once = max(1, cells // width)

    def added(numbers: np.ndarray, targets: np.ndarray, height: int) -> np.ndarray:
        counts = lengths[numbers]
        chosen = np.arange(counts.sum()) + np.repeat(
            ends[numbers] - np.cumsum(counts), counts
        )
        spots = np.repeat(targets * width, counts) + places.take(chosen)
        return (
            np.bincount(spots, values.take(chosen), height * width)
            .astype(float, copy=False)
            .reshape(height, width)
        )

    picked = (
        pc.index_in(picks.flatten(), keys.combine_chunks()).fill_null(-1).to_numpy()
    )
    owners = pc.list_parent_indices(picks).to_numpy()[picked >= 0]
    picked = picked[picked >= 0]
    saved = np.bincount(picked, minlength=len(keys)) * (lengths * _ENTRY_COST - width)
    full = np.argsort(-saved)[
        : min(_DENSE_ARRAYS * rows_at_once, np.count_nonzero(saved > 0))
    ]
    dense = np.empty((len(full), width), values.dtype)
    rank = np.full(len(keys), -1)
    rank[full] = np.arange(len(full))
    for first in range(0, len(full), rows_at_once):
        numbers = full[first : first + rows_at_once]
        dense[rank[numbers]] = added(numbers, np.arange(len(numbers)), len(numbers))
    # Adding is fastest in the values' own narrow type, so no more rows are added in one step than that can hold.
    largest = max(int(dense.max(initial=1)), -int(dense.min(initial=0)))
    step = max(1, min(rows_at_once, np.iinfo(dense.dtype).max // largest))

    is_sparse = (rank < 0)[picked]
    needs = np.bincount(owners[is_sparse], lengths[picked[is_sparse]], len(picks))
    needs = needs + np.bincount(owners, minlength=len(picks)) + width
    cuts = np.flatnonzero(np.diff((np.cumsum(needs) - needs) // cells, prepend=-1))
    for start, end in pairwise([*cuts, len(picks)]):
        part = slice(*np.searchsorted(owners, [start, end]))
        numbers, targets, by_entry = picked[part], owners[part] - start, is_sparse[part]
        sums = added(numbers[by_entry], targets[by_entry], end - start)
        ranks = rank[numbers[~by_entry]]
        bounds = np.searchsorted(targets[~by_entry], np.arange(len(sums) + 1))
        for total, (low, high) in zip(sums, pairwise(bounds.tolist())):
            for first in range(low, high, step):
                total += np.add.reduce(
                    dense.take(ranks[first : min(first + step, high)], axis=0),
                    dtype=dense.dtype,
                )
        yield slice(start, end), sums
