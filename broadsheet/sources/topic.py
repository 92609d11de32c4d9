"""The article topic: messages keyed by source, each containing one article as a JSON object.

Consumers read a stream of ``(partition_no, msg_offset, sent_at, msg_key, msg_value)``, either
from the lake's topic table or, with Spark's Kafka connector installed, from a broker.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.dates import epoch_seconds
from broadsheet.functions.evaluation import once
from broadsheet.functions.json import is_json, parse_object
from broadsheet.operators.joins import broadcast_if_small
from broadsheet.operators.pick import keep_last
from broadsheet.schemas import ARTICLE, MESSAGES
from broadsheet.session import materialize
from broadsheet.sources.files import Location
from broadsheet.sources.lake import Lake
from broadsheet.sources.snapshot import FILE_STREAM_OPTIONS


def read_lake_stream(lake: Lake) -> DataFrame:
    """Stream the lake's topic table from the beginning."""
    path = lake.topic().path
    Location(lake.spark, path).make_folder()
    return (
        lake.spark.readStream.schema(MESSAGES)
        .options(**FILE_STREAM_OPTIONS)
        .parquet(f"{path}/commit=*")
    )


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_batch_size: int = 100_000_000,
) -> DataFrame:
    """Stream a Kafka topic from the earliest offsets, with up to ``max_batch_size`` messages per micro-batch."""
    reader = spark.readStream.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    )
    reader = reader.options(
        subscribe=topic, startingOffsets="earliest", maxOffsetsPerTrigger=max_batch_size
    )
    return from_kafka_rows(reader.load())


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the message schema."""
    return kafka_df.select(
        F.col("partition").cast("long").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("sent_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def forward_messages(lake: Lake, options: dict[str, str], sink: str = "kafka") -> None:
    """Forward new messages from the lake to a broker as ``(key, value)``.

    Delivery is at least once. IDs are already assigned in the lake, so Gold deduplicates redelivered messages.
    """
    messages_df = read_lake_stream(lake).select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )
    writer = messages_df.writeStream.format(sink).options(
        checkpointLocation=lake.checkpoint("forward"), **options
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def split_by_offset_range(messages_df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split stored messages into ``n_batches`` consecutive batches, simulating a consumer polling at regular intervals.

    Each batch covers one offset range per partition, ending before the first message sent after its cutoff time.
    """
    sent_seconds = epoch_seconds(F.col("sent_at"))
    min_time, max_time = (
        time or 0
        for time in messages_df.agg(F.min(sent_seconds), F.max(sent_seconds)).first()
    )
    cutoffs = [
        min_time + (max_time - min_time) * i // n_batches
        for i in range(1, n_batches + 1)
    ]
    end_offsets = F.array(
        *[
            F.min(F.when(sent_seconds > cutoff, F.col("msg_offset")))
            for cutoff in cutoffs
        ]
    ).alias("ends")
    ranges_df = materialize(
        messages_df.groupBy("partition_no").agg(end_offsets), "offset-ranges"
    )
    joined_df = messages_df.join(broadcast_if_small(ranges_df), "partition_no")
    batch_index = F.size(
        F.filter("ends", lambda end_offset: end_offset <= F.col("msg_offset"))
    )
    return [
        joined_df.filter(batch_index == i).select(messages_df.columns)
        for i in range(n_batches)
    ]


def decode(messages_df: DataFrame) -> DataFrame:
    """Parse each message into an ``article`` struct, which is null unless the value is exactly one JSON object."""
    return messages_df.withColumn(
        "article", once(parse_object(F.col("msg_value"), ARTICLE))
    )


def extract_articles(decoded_df: DataFrame) -> DataFrame:
    """Return successfully parsed messages with their partition, offset, timestamp and the eight article fields."""
    return decoded_df.filter(F.isnotnull("article")).select(
        "partition_no", "msg_offset", "sent_at", "article.*"
    )


def extract_dead_letters(decoded_df: DataFrame) -> DataFrame:
    """Return the raw messages that failed to parse, deduplicated, with a ``reason`` and a ``deliveries`` count."""
    value = F.col("msg_value")
    reason = (
        F.when(value.isNull(), "null_value")
        .when(is_json(value), "not_object")
        .otherwise("not_json")
    )
    dead_letters_df = (
        decoded_df.filter(F.isnull("article"))
        .groupBy(MESSAGES.names)
        .agg(F.count("*").alias("deliveries"))
    )
    return dead_letters_df.select(*MESSAGES.names, reason.alias("reason"), "deliveries")


def get_latest_commits(commits_df: DataFrame) -> DataFrame:
    """Return the latest offset commit per consumer group and partition, even if it rewound the offset."""
    return keep_last(
        commits_df, ["consumer_group", "partition_no"], ["committed_at", "commit_id"]
    )
