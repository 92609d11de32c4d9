"""Deduplication for streams with heavily skewed keys."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Keep the first row for each value of ``keys`` (all columns by default) over the stream's entire history.

    On a stream, ``dropDuplicates`` shuffles every row, so all duplicates of a hot key would go to
    one task. Each task therefore deduplicates within its own Arrow batches before the shuffle.
    """
    return stream.mapInArrow(_deduplicate_batches, stream.schema).dropDuplicates(
        list(keys or stream.columns)
    )


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
