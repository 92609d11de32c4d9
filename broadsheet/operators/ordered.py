"""Order-dependent operations on groups that are too large for one task.

A window over a whole group sorts that group in a single task. These operators split each group into
contiguous blocks, process the blocks in parallel, and combine the results using one summary row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.operators.joins import join_null_safe
from broadsheet.session import materialize

# Distinct integers are assigned to blocks by dropping their low-order bits, which caps a block at 16,384 rows.
BLOCK_BITS = 14


def integer_block(column: Column | str, bits: int = BLOCK_BITS) -> Column:
    """Return the block index of ``column``, where each block spans ``2 ** bits`` consecutive integers."""
    return F.shiftright(column, bits)


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over the key's preceding rows, and ``total``, the sum over all its rows.

    ``block`` must be non-decreasing when sorted by ``order_by``. With an amount of 1, ``before`` is a
    zero-based row number.
    """
    blocked = df.withColumns({"_block": block, "_amount": amount})
    key_window = Window.partitionBy(*keys)
    block_offsets = (
        blocked.groupBy(*keys, "_block")
        .agg(F.sum("_amount").alias("_sum"))
        .select(
            *keys,
            "_block",
            (F.sum("_sum").over(key_window.orderBy("_block")) - F.col("_sum")).alias(
                "_start"
            ),
            F.sum("_sum").over(key_window).alias("total"),
        )
    )
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = blocked.withColumn(
        "before", F.sum("_amount").over(block_window) - F.col("_amount")
    )
    return (
        join_null_safe(local_totals, block_offsets, [*keys, "_block"])
        .withColumn("before", F.col("_start") + F.col("before"))
        .drop("_block", "_amount", "_start")
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: dict[str, int],
    **aggs: Column
) -> DataFrame:
    """Compute named ``percentiles`` of the integer ``value_col`` per key, at nearest rank ``ceil(p * n / 100)``.

    ``aggs`` are additional aggregates over the distinct values, whose row counts are in ``occurrences``.
    """
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("occurrences"))
    ranked = running_total(
        value_counts, keys, integer_block(value_col), [value_col], F.col("occurrences")
    )
    scaled_rank = (F.col("before") + F.col("occurrences")) * 100
    return ranked.groupBy(*keys).agg(
        *[agg.alias(name) for name, agg in aggs.items()],
        *[
            F.min(F.when(scaled_rank >= F.col("total") * p, F.col(value_col))).alias(
                name
            )
            for name, p in percentiles.items()
        ],
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], block: Column, **aggs: Column
) -> DataFrame:
    """Merge each key's disjoint spans, from ``first`` to ``last``, into one while comparing adjacent spans.

    ``aggs`` are aggregates that may also reference ``previous``, the ``last`` of the preceding span.
    They are applied within each block and then across blocks, so each must accept its own output as input.
    """
    spans = spans.withColumn("_block", block)
    for group_keys in ([*keys, "_block"], keys):
        spans = (
            spans.withColumn(
                "previous",
                F.lag("last").over(Window.partitionBy(*group_keys).orderBy("first")),
            )
            .groupBy(*group_keys)
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                *[agg.alias(name) for name, agg in aggs.items()],
            )
        )
    return spans


def value_periods(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_break: str,
    value_col: str,
    blocks: int | None = None,
) -> DataFrame:
    """Collapse each key's consecutive rows with the same non-null ``value_col`` into periods (gaps and islands).

    Returns ``keys``, a one-based ``period``, ``value_col``, ``valid_from``, ``valid_to`` and ``occurrences``.
    Timestamps may all be equal, so the blocks are range partitions: ``blocks`` of them, or as many as
    Spark chooses. They are materialized because range partitioning resamples its bounds on each evaluation.
    """
    sort_cols = [*keys, time_col, tie_break]
    partitioned = (
        df.repartitionByRange(blocks, *sort_cols)
        if blocks
        else df.repartitionByRange(*sort_cols)
    )
    blocked = materialize(
        partitioned.withColumn("block", F.spark_partition_id()), "blocks"
    )

    block_window = Window.partitionBy(*keys, "block").orderBy(time_col, tie_break)
    has_changed = ~F.col(value_col).eqNullSafe(F.lag(value_col).over(block_window))
    runs = (
        blocked.withColumn("run", F.sum(has_changed.cast("long")).over(block_window))
        .groupBy(*keys, "block", "run", value_col)
        .agg(F.min(time_col).alias("valid_from"), F.count("*").alias("occurrences"))
    )

    key_window = Window.partitionBy(*keys).orderBy("block")
    continues_run = (
        F.col("opens_with")
        .eqNullSafe(F.lag("closes_with").over(key_window))
        .cast("long")
    )
    block_offsets = (
        runs.groupBy(*keys, "block")
        .agg(
            F.max("run").alias("runs"),
            F.min_by(value_col, "run").alias("opens_with"),
            F.max_by(value_col, "run").alias("closes_with"),
        )
        .select(
            *keys,
            "block",
            (
                F.sum(F.col("runs") - continues_run).over(key_window) - F.col("runs")
            ).alias("earlier"),
        )
        .filter(F.col("earlier") > 0)
    )

    # Emit each run for both its own period and the previous one, where its start time supplies valid_to.
    is_own_period = F.col("back") == 0
    return (
        join_null_safe(runs, block_offsets, [*keys, "block"], "left")
        .withColumn("back", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn(
            "period", F.coalesce("earlier", F.lit(0)) + F.col("run") - F.col("back")
        )
        .filter(F.col("period") > 0)
        .groupBy(*keys, "period")
        .agg(
            F.max(F.when(is_own_period, F.col(value_col))).alias(value_col),
            F.min(F.when(is_own_period, F.col("valid_from"))).alias("valid_from"),
            F.min(F.when(~is_own_period, F.col("valid_from"))).alias("valid_to"),
            F.sum(F.when(is_own_period, F.col("occurrences"))).alias("occurrences"),
        )
    )
