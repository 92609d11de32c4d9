"""Deduplication and top-N selection per key.

Every operator reduces rows on the map side, so even a key with billions of rows shuffles
only a few rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def order_nulls_last(time_col: str) -> list[Column]:
    """Return sort keys that order ``time_col`` ascending with nulls last."""
    return [F.isnull(time_col), F.col(time_col)]


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Order, **aggs: Column
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` and adding ``aggs`` over all the key's rows.

    Nulls sort first, and null keys are treated as equal.
    """
    return _deduplicate(F.min_by, df, keys, order_by, aggs)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Order, **aggs: Column
) -> DataFrame:
    """Deduplicate like :func:`keep_first`, but keep the last row by ``order_by``."""
    return _deduplicate(F.max_by, df, keys, order_by, aggs)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``n`` rows per key, with a one-based row number in ``rank_col``.

    Spark applies the limit before the shuffle for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def top_n(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows overall, with the one-based row number ``place`` as the first column."""
    # The window runs after the limit, so its single partition holds at most n rows.
    rank = F.row_number().over(
        Window.partitionBy(F.spark_partition_id()).orderBy(*order_by)
    )
    return df.orderBy(*order_by).limit(n).coalesce(1).select(rank.alias("place"), "*")


def _deduplicate(
    agg_fn, df: DataFrame, keys: Sequence[str], order_by: Order, aggs: dict[str, Column]
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    agg_exprs = [agg.alias(name) for name, agg in aggs.items()]
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(F.struct(*value_cols), F.struct(*order_by)).alias("_chosen"), *agg_exprs
    )
    return deduplicated.select(
        *[name if name in keys else f"_chosen.{name}" for name in df.columns], *aggs
    )
