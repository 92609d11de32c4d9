"""Run streaming queries with the ``availableNow`` trigger, checkpointing offsets and state in the lake."""

import json
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from broadsheet.session import is_local
from broadsheet.sources.files import Location
from broadsheet.sources.lake import Lake
from broadsheet.sources.table import HighWaterMarks, Table

# State grows with history, so keep it on disk rather than on the heap, and checkpoint only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class MicroBatch:
    """A streaming micro-batch. After a failure, Spark replays the same rows with the same batch number."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def marks(self) -> HighWaterMarks:
        """The high-water marks to commit with this batch's rows so that :meth:`is_in` can detect a replay."""
        return {self.stream_id: self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch has already been committed to ``table``."""
        return table.marks.get(self.stream_id, -1) >= self.number

    def append_once(self, table: Table, df: DataFrame) -> Table:
        """Append ``df`` to ``table`` unless an earlier attempt already committed this batch."""
        return table if self.is_in(table) else table.append(df, self.marks)


def run_available_now(lake: Lake, name: str, writer: DataStreamWriter) -> None:
    """Run the streaming query ``name`` and block until all available data is processed."""
    # A query copies the session's configuration when it starts.
    with _START_LOCK, _stream_defaults(lake.spark):
        query = (
            writer.option("checkpointLocation", lake.checkpoint(name))
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    lake: Lake,
    name: str,
    stream: DataFrame,
    handler: Callable[[MicroBatch], object],
    mode: str = "append",
) -> None:
    """Call ``handler`` on each available micro-batch. It must be idempotent, as batches can be replayed."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids restart with a new checkpoint, so use its query id to distinguish them.
        metadata_path = Location(lake.spark, lake.checkpoint(name)) / "metadata"
        handler(
            MicroBatch(batch_df, json.loads(metadata_path.read_text())["id"], batch_id)
        )

    run_available_now(
        lake, name, stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    )


def upsert_aggregation(
    lake: Lake, name: str, aggregation: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Process all available data, upsert the changed groups into table ``name``, and return its contents."""

    def target_table() -> Table:
        return lake.table(name, aggregation.schema.toNullable())

    def upsert_batch(batch: MicroBatch) -> None:
        target_table().upsert(batch.rows, keys).compact_if_due()

    for_each_batch(lake, name, aggregation, upsert_batch, mode="update")
    return target_table().read()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for config keys that the session has not set."""
    defaults = dict(STATE_SETTINGS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
