"""Limit Arrow batch sizes and memory usage in Python workers."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

MAX_BATCH_BYTES = 2 << 20
ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of the Arrow batches sent to Python workers, unless the session already sets a limit.

    Spark defaults to 64 MB, and the JVM and the worker each hold several copies of a batch per task. The
    setting is not restored afterwards, because Spark only reads it when a lazy result is evaluated.
    """
    if spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, str(MAX_BATCH_BYTES))


def split_by_size(
    batch: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield consecutive zero-copy slices of at most ``MAX_BATCH_BYTES``. An oversized row gets its own slice."""
    if len(batch) <= 1 or batch.nbytes <= MAX_BATCH_BYTES:
        yield batch
    else:
        yield from split_by_size(batch[: len(batch) // 2])
        yield from split_by_size(batch[len(batch) // 2 :])


def release_memory() -> None:
    """Return unused memory to the OS. Workers outlive their tasks and would otherwise hold peak memory while idle."""
    pa.default_memory_pool().release_unused()
    # Releasing the system pool trims the C heap, which numpy and other native libraries also use.
    pa.system_memory_pool().release_unused()
