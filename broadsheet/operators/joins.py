"""Join helpers for nullable and skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 16 << 20
# Keys with more rows than this are salted into buckets of about this size, capped at the maximum number of tasks.
ROWS_PER_SALT = 4_000
MAX_SALT_BUCKETS = 20_000
# Caps the broadcast hot key table (two numbers per key). Any further key has under 0.01% of the rows and is not salted.
MAX_HOT_KEYS = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def total_bytes() -> Column:
    """Return the aggregate that :func:`broadcast_if_small` uses to measure size in bytes; null for empty input."""
    return F.sum(F.octet_length(F.to_json(F.struct("*"))))


def broadcast_if_small(
    df: DataFrame, most_bytes: int = MAX_BROADCAST_BYTES, size: int | None = None
) -> DataFrame:
    """Add a broadcast hint if ``df`` is at most ``most_bytes``. Otherwise joins fall back to a shuffle.

    Scans ``df`` to measure it, unless a ``size`` precomputed with :func:`total_bytes` is given.
    """
    if size is None:
        size = df.agg(total_bytes()).first()[0] or 0
    return F.broadcast(df) if size <= most_bytes else df


def can_auto_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold. Scans no data."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which has at most one row per key, salting the hot keys.

    Rows with a hot key are assigned to salt buckets by hashing ``spread_by``, columns that distinguish
    them, and the matching ``lookup_df`` row is replicated to every bucket. Other keys are not replicated.
    Adaptive query execution cannot split a skewed join whose other side comes directly from an aggregation.

    ``df`` is scanned twice, so it should be materialized or cheap to recompute. The join is null-safe.
    """
    hot_keys = find_hot_keys(df, keys, rows_per_salt)
    salted = with_salt_counts(df, keys, hot_keys).withColumn(
        "_piece", F.pmod(F.xxhash64(*spread_by), F.col("_pieces"))
    )
    replicated = with_salt_counts(lookup_df, keys, hot_keys).withColumn(
        "_piece", F.expr("explode(sequence(0, _pieces - 1))")
    )
    return join_null_safe(
        salted.drop("_pieces"), replicated.drop("_pieces"), [*keys, "_piece"], "left"
    ).drop("_piece")


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Return the hash and salt bucket count of keys with more than ``rows_per_salt`` rows."""
    return (
        df.groupBy(F.xxhash64(*keys).alias("_key_hash"))
        .agg(
            F.least(
                F.ceil(F.count("*") / rows_per_salt), F.lit(MAX_SALT_BUCKETS)
            ).alias("_pieces")
        )
        .filter("_pieces > 1")
        .orderBy(F.desc("_pieces"), "_key_hash")
        .limit(MAX_HOT_KEYS)
    )


def with_salt_counts(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Add the salt bucket count ``_pieces`` via a broadcast join to :func:`find_hot_keys` output, defaulting to 1."""
    hashed = df.withColumn("_key_hash", F.xxhash64(*keys))
    return (
        hashed.join(F.broadcast(hot_keys), "_key_hash", "left")
        .fillna({"_pieces": 1})
        .drop("_key_hash")
    )
