"""Earliest-deadline-first (EDF) scheduling of single-slot jobs, without iterating over the slots sequentially.

A job never waits for a lower-priority job, and the slots that a set of jobs occupies do not depend on their order.
A running count of pending jobs therefore identifies the slots used by the higher-priority half, leaving the rest
to the lower-priority half. Each half is split recursively until it is small enough to assign slots greedily.
The result is identical to that of a sequential slot-by-slot scheduler.

Running counts are computed over two types of event: job releases, which carry the job's priority ``rank``,
and slots, for which each split determines one more bit of the assigned job's rank.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.evaluation import let
from broadsheet.operators.ordered import running_total
from broadsheet.session import Materializer

# Stop splitting at groups of 2 ** 11 jobs, which fit in a single row. This size does not affect the schedule.
LOCAL_BITS = 11

_EVENT_ORDER = ["time", "is_slot", "rank"]


def earliest_deadline_first(
    jobs_df: DataFrame,
    tie_break_cols: Sequence[str],
    store: Materializer,
    local_bits: int = LOCAL_BITS,
) -> DataFrame:
    """Add a ``slot`` column, giving each slot to the pending job with the earliest ``deadline``.

    A job is pending from its ``release`` until it is scheduled. Slots with no pending job stay empty.
    ``tie_break_cols`` must uniquely order jobs with equal deadlines.
    """
    priority_cols = ["deadline", *tie_break_cols]
    ranked_df = running_total(
        _partition_by_range(jobs_df, priority_cols, store),
        [],
        F.col("range"),
        priority_cols,
        F.lit(1),
    )
    ranked_df = store(
        ranked_df.select(*jobs_df.columns, F.col("before").alias("rank")), "ranked"
    )
    n_bits = max(ranked_df.count() - 1, 0).bit_length()

    releases_df = ranked_df.select(
        F.col("release").alias("time"), F.lit(False).alias("is_slot"), "rank"
    )
    queue_df = _partition_by_range(releases_df, _EVENT_ORDER, store).withColumns(
        {"group": F.lit(0), "change": F.lit(1)}
    )
    # Find the occupied slots with a FIFO schedule: each job follows the previous one, but never before its release.
    fifo_df = _with_running_count(queue_df, at_least=F.col("time"))
    slots_df = fifo_df.select(
        F.col("count").alias("time"),
        F.lit(True).alias("is_slot"),
        F.lit(0).alias("rank"),
    )

    events_df = _partition_by_range(
        releases_df.unionByName(slots_df), _EVENT_ORDER, store
    )
    for bit in reversed(range(local_bits, n_bits)):
        events_df = store(_split_by_rank_bit(events_df, bit), "events")
    return ranked_df.join(_assign_free_slots(events_df, local_bits), "rank").drop(
        "rank"
    )


def _partition_by_range(
    df: DataFrame, order_cols: Sequence[str], store: Materializer
) -> DataFrame:
    """Range-partition ``df`` and add the partition id as ``range``.

    The result is materialized because Spark resamples the range boundaries on every evaluation.
    """
    return store(
        df.repartitionByRange(*order_cols).withColumn("range", F.spark_partition_id()),
        "ranges",
    )


def _split_by_rank_bit(events_df: DataFrame, bit: int) -> DataFrame:
    """Set ``bit`` in the rank of each slot that has no pending job from the higher-priority half of its group."""
    change = F.expr(f"if(is_slot, -1, 1 - getbit(rank, {bit}))")
    counts_df = _with_running_count(
        events_df.withColumns(
            {"group": F.shiftright("rank", bit + 1), "change": change}
        ),
        F.lit(0),
    )
    is_free = F.expr("is_slot AND count = 0").cast("long")
    return counts_df.select(
        "range",
        "time",
        "is_slot",
        (F.col("rank") + F.shiftleft(is_free, bit)).alias("rank"),
    )


def _with_running_count(events_df: DataFrame, at_least: Column) -> DataFrame:
    """Add ``count``: the running sum of prior ``change`` values per ``group``, floored at ``at_least`` at each event."""
    running_window = (
        Window.partitionBy("range", "group")
        .orderBy(*_EVENT_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_df = events_df.withColumn(
        "before", F.sum("change").over(running_window) - F.col("change")
    )
    local_df = local_df.withColumn(
        "raised", F.max(at_least - F.col("before")).over(running_window)
    )
    preceding_window = (
        Window.partitionBy("group")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        local_df.groupBy("range", "group")
        .agg(F.sum("change").alias("change"), F.max("raised").alias("raised"))
        .withColumn(
            "start", F.coalesce(F.sum("change").over(preceding_window), F.lit(0))
        )
        .select(
            "range",
            "group",
            (
                F.col("start") + F.max(F.expr("raised - start")).over(preceding_window)
            ).alias("carried"),
        )
    )
    return local_df.join(carry_df, ["range", "group"]).withColumn(
        "count", F.expr("before + greatest(raised, carried)")
    )


def _assign_free_slots(events_df: DataFrame, local_bits: int) -> DataFrame:
    """Return ``(rank, slot)``, giving each job, in rank order, its group's first free slot at or after its release."""

    def assign_slot(slots: Column, release: Column) -> Column:
        # Assigned slots move to the end of the array, so they end up in job order.
        first_free = F.filter(slots, lambda slot: slot >= release)[0]
        return let(
            first_free, lambda slot: F.array_append(F.array_remove(slots, slot), slot)
        )

    groups_df = events_df.groupBy(F.shiftright("rank", local_bits).alias("group")).agg(
        F.expr(
            "sort_array(collect_list(struct(rank, time)) FILTER (WHERE NOT is_slot))"
        ).alias("jobs"),
        F.expr("sort_array(collect_list(time) FILTER (WHERE is_slot))").alias("slots"),
    )
    assigned_df = groups_df.select(
        "group",
        F.posexplode(F.aggregate("jobs.time", "slots", assign_slot)).alias(
            "place", "slot"
        ),
    )
    return assigned_df.select(
        (F.shiftleft("group", local_bits) + F.col("place")).alias("rank"), "slot"
    )
