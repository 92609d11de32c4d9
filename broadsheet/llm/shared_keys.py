"""Find keys with more than one owner in a very large set of mostly unique keys.

Keys are shuffled as one array per shard and batch, which is much cheaper than one row per key.
Two owners prove that a key is shared, so each batch sends a key at most twice and hot keys cause no skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.words import to_list_array, counts_to_offsets

PACKED_KEYS_SCHEMA = "shard long, keys array<int>, owners array<long>"
# A shard's keys are sorted in memory.
KEYS_PER_SHARD = 1 << 20


def estimate_num_shards(df: DataFrame, keys_per_row: Column) -> int:
    """Estimate the number of shards for ``df`` from the approximate ``keys_per_row``."""
    # Shards are hash partitioned across tasks, which is balanced only if each task gets several.
    min_shards = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        min_shards, int(df.agg(F.sum(keys_per_row)).first()[0] or 0) // KEYS_PER_SHARD
    )


def count_distinguishable_keys(
    keys: np.ndarray, owners: np.ndarray, n_owners: int
) -> np.ndarray:
    """Count each owner's distinct keys after truncation to the 32 shuffled bits. Owners are numbered from 0."""
    pairs = np.sort((owners << 32) + keys.astype(np.uint32))
    return np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] >> 32, minlength=n_owners)


def pack_keys(
    keys: np.ndarray, owners: np.ndarray, shards: int
) -> Iterator[pa.RecordBatch]:
    """Pack (key, owner) pairs into ``PACKED_KEYS_SCHEMA``. Rows with null keys list owners known to share a key."""
    keys, owners, overflow_owners = _cap_owners_per_key(keys, owners)
    # The high 32 bits of a key select its shard, and only the low 32 bits are shuffled.
    yield _group_by_shard(keys >> 32, shards, keys=keys.astype(np.int32), owners=owners)
    if len(overflow_owners):
        overflow_batch = _group_by_shard(
            overflow_owners, shards, owners=overflow_owners
        )
        yield overflow_batch.add_column(
            1, "keys", pa.nulls(len(overflow_batch), pa.list_(pa.int32()))
        )


def find_shared_keys(packed_df: DataFrame) -> DataFrame:
    """Given the output of :func:`pack_keys`, return one ``(owner)`` row per shared key of each owner.

    There are no false negatives among the keys counted by :func:`count_distinguishable_keys`. An owner gets
    a few extra rows if a pair was sent twice, or if its key collides with another owner's in the same shard.
    """
    return packed_df.groupBy("shard").applyInArrow(
        _find_shared_key_owners, "owner long"
    )


def _group_by_shard(
    shard_keys: np.ndarray, shards: int, **columns: np.ndarray
) -> pa.RecordBatch:
    shard_ids = (shard_keys % shards).astype(np.min_scalar_type(shards))
    order = np.argsort(shard_ids, kind="stable")
    distinct_shards, counts = np.unique(shard_ids[order], return_counts=True)
    list_columns = {
        name: to_list_array(values[order], counts_to_offsets(counts))
        for name, values in columns.items()
    }
    return pa.record_batch({"shard": distinct_shards.astype(np.int64), **list_columns})


def _find_shared_key_owners(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    keys = np.empty(0, np.int32)
    owners = np.empty(0, np.int64)
    for batch in batches:
        has_keys = pc.is_valid(batch["keys"])
        keys, owners, overflow_owners = _cap_owners_per_key(
            np.concatenate([keys, batch["keys"].flatten()]),
            np.concatenate([owners, batch["owners"].filter(has_keys).flatten()]),
        )
        confirmed_owners = batch["owners"].filter(pc.invert(has_keys)).flatten()
        yield pa.record_batch(
            {"owner": np.concatenate([overflow_owners, confirmed_owners])}
        )
    yield pa.record_batch({"owner": owners[_has_equal_neighbour(keys)]})


def _cap_owners_per_key(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the deduplicated pairs, sorted by key and capped at two per key, and the owners of the excess pairs."""
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    tie_indices = np.flatnonzero(_has_equal_neighbour(keys))
    owners[tie_indices] = owners[tie_indices][
        np.lexsort([owners[tie_indices], keys[tie_indices]])
    ]

    is_first = np.ones(len(keys), bool)
    is_first[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
    keys, owners = keys[is_first], owners[is_first]
    is_overflow = np.zeros(len(keys), bool)
    is_overflow[2:] = keys[2:] == keys[:-2]
    return keys[~is_overflow], owners[~is_overflow], owners[is_overflow]


def _has_equal_neighbour(keys: np.ndarray) -> np.ndarray:
    equals_previous = np.zeros(len(keys) + 1, bool)
    equals_previous[1:-1] = keys[1:] == keys[:-1]
    return equals_previous[1:] | equals_previous[:-1]
