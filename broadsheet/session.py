"""Spark session setup and shared scratch storage for intermediate results."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from broadsheet.sources.files import Location

T = TypeVar("T")
# Writes a DataFrame to storage under a label and returns a DataFrame backed by the written files.
Materializer = Callable[..., DataFrame]

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A run generates several hundred classes, so the default cache size of 100 would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Lets a task write two partitions concurrently without reaching the limit that triggers a sort-based write.
_PARTITIONED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


class ObservedMetrics:
    """Named aggregates collected during a write and available once it completes."""

    def __init__(self, **aggregates: Column):
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        self._seen = Observation()

    def __getitem__(self, name: str):
        return self._seen.get[name]

    def taken_of(self, rows: DataFrame) -> DataFrame:
        return rows.observe(self._seen, *self._aggregates)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("broadsheet").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, defaults: dict[str, str]) -> SparkSession:
    """Create a new session with the configuration of ``spark``, using ``defaults`` for unset keys."""
    new_session = spark.newSession()
    for key, value in (defaults | spark.conf.getAll).items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``, which is removed when the application ends."""
    return str(_get_checkpoint_dir(spark).make_temporary_child(label))


def materialize(
    rows: DataFrame,
    label: str,
    split_by: str | None = None,
    totals: ObservedMetrics | None = None,
) -> DataFrame:
    """Compute ``rows`` once and write the result to shared storage so it survives executor loss.

    ``split_by`` names a boolean column to partition by, so filters on it benefit from partition pruning.
    The metrics in ``totals`` are collected during the write.
    """
    return _materialize_to_parquet(
        rows, f"{create_scratch_dir(rows.sparkSession, label)}/rows", split_by, totals
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of :func:`materialize` whose output is deleted when the ``with`` block exits."""
    counter = count()
    with _get_checkpoint_dir(spark).short_lived_child("steps") as scratch_dir:
        yield lambda rows, label, **options: _materialize_to_parquet(
            rows, f"{scratch_dir}/{label}-{next(counter)}", **options
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _get_checkpoint_dir(spark: SparkSession) -> Location:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="broadsheet-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def _materialize_to_parquet(
    rows: DataFrame,
    path: str,
    split_by: str | None = None,
    totals: ObservedMetrics | None = None,
) -> DataFrame:
    if split_by or totals:
        # Clone the session to keep the caller's unchanged and serializable (an observation breaks this in Spark 4.1).
        isolated_df = _rebind_to_session(
            clone_session(rows.sparkSession, _PARTITIONED_WRITE_SETTINGS), rows
        )
        (totals.taken_of(isolated_df) if totals else isolated_df).write.parquet(
            path, partitionBy=split_by
        )
    else:
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _rebind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind ``rows`` to ``spark`` via a union with an empty DataFrame. A union uses the session of its left side."""
    return spark.range(0).select().limit(0).unionByName(rows, allowMissingColumns=True)
