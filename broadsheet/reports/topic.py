"""Audits of the message topic. Topic partitions can be heavily skewed, so offsets are processed in blocks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.joins import union_all
from broadsheet.operators.ordered import integer_block, merge_spans
from broadsheet.session import materialize
from broadsheet.sources.topic import get_latest_commits


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report redeliveries, offset gaps, out-of-order timestamps and duplicate values per partition.

    Values are compared by SHA-256 digest to avoid shuffling message bodies.
    """
    count_cols = ("deliveries", "messages")
    span_endpoint = F.struct("msg_offset", "sent_at")
    offsets = (
        messages.groupBy("partition_no", "msg_offset")
        .agg(F.min("sent_at").alias("sent_at"), F.count("*").alias("deliveries"))
        .withColumns(
            {
                "first": span_endpoint,
                "last": span_endpoint,
                "messages": F.lit(1),
                "gaps": F.lit(0),
                "out_of_order": F.lit(0),
            }
        )
    )
    partition_stats = merge_spans(
        offsets,
        ["partition_no"],
        integer_block("msg_offset"),
        **{name: F.sum(name) for name in count_cols},
        gaps=F.sum("gaps")
        + F.count_if(F.col("first.msg_offset") - 1 > F.col("previous.msg_offset")),
        out_of_order=F.sum("out_of_order")
        + F.count_if(F.col("first.sent_at") < F.col("previous.sent_at")),
    )
    resent_counts = (
        messages.filter(F.isnotnull("msg_value"))
        .select("partition_no", "msg_offset", F.sha2("msg_value", 256).alias("digest"))
        .distinct()
        .groupBy("partition_no")
        .agg((F.count("*") - F.count_distinct("digest")).alias("resent"))
    )
    first_offset = F.col("first.msg_offset")
    last_offset = F.col("last.msg_offset")
    return partition_stats.join(resent_counts, "partition_no", "left").select(
        "partition_no",
        *count_cols,
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        "gaps",
        (last_offset - first_offset - F.col("messages") + 1).alias("missing_offsets"),
        "out_of_order",
        F.coalesce("resent", F.lit(0)).alias("resent"),
    )


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the pending message count and oldest pending timestamp per consumer group and partition.

    Blocks entirely after a group's committed offset use pre-aggregated totals. Individual offsets are
    compared only in the block that contains the committed offset.
    """
    consumer_offsets = materialize(
        _get_consumer_offsets(messages, commits), "positions"
    )
    offsets = (
        messages.groupBy("partition_no", "msg_offset")
        .agg(F.min("sent_at").alias("oldest"))
        .withColumns({"block": integer_block("msg_offset"), "waiting": F.lit(1)})
    )
    block_totals = offsets.groupBy("partition_no", "block").agg(
        F.count("*").alias("waiting"), F.min("oldest").alias("oldest")
    )
    committed_block = integer_block("committed_offset")
    pending_blocks = consumer_offsets.join(block_totals, "partition_no").filter(
        committed_block.isNull() | (F.col("block") > committed_block)
    )
    boundary_offsets = consumer_offsets.withColumn("block", committed_block).join(
        offsets, ["partition_no", "block"]
    )
    return (
        union_all(
            [
                consumer_offsets,
                pending_blocks,
                boundary_offsets.filter(
                    F.col("msg_offset") >= F.col("committed_offset")
                ),
            ]
        )
        .groupBy("consumer_group", "partition_no", "committed_offset", "end_offset")
        .agg(
            F.coalesce(F.sum("waiting"), F.lit(0)).alias("pending"),
            F.min("oldest").alias("oldest_pending_at"),
        )
    )


def _get_consumer_offsets(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return ``end_offset`` and ``committed_offset`` (or null) per partition and consumer group. Assumes few groups."""
    end_offsets = messages.groupBy("partition_no").agg(
        (F.max("msg_offset") + 1).alias("end_offset")
    )
    groups = commits.agg(F.collect_set("consumer_group")).scalar()
    group_partitions = end_offsets.withColumn("groups", groups).withColumn(
        "consumer_group", F.explode("groups")
    )
    return group_partitions.join(
        get_latest_commits(commits), ["consumer_group", "partition_no"], "left"
    ).select(
        "consumer_group",
        "partition_no",
        F.col("next_offset").alias("committed_offset"),
        "end_offset",
    )
