"""Prevent the optimizer from evaluating an expensive expression more than once."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from broadsheet.batches import split_by_size


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def once(value: Column) -> Column:
    """Wrap ``value`` for ``withColumn`` so downstream filters read the column instead of re-evaluating it."""
    return F.explode(F.array(value))


def apply_text_udf(
    func: Callable[[str | None], object], return_type: DataType, text: Column | str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, once per row and in size-limited chunks."""
    arrow_type = to_arrow_type(return_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in split_by_size(batch):
                yield pa.array(
                    (func(value.as_py()) for value in chunk),
                    arrow_type,
                    size=len(chunk),
                )

    # Mark the UDF nondeterministic, otherwise Spark inlines it into every filter on its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(text)
