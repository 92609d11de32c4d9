"""The Bronze layer: raw article records, stored as one JSON array per file."""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.evaluation import once
from broadsheet.functions.json import (
    parse_member_array,
    parse_object_array,
    value_json,
    value_to_text,
)
from broadsheet.functions.text import replace_prefix
from broadsheet.schemas import ARTICLE, TEXT, build_schema
from broadsheet.sources.objects import ObjectStore

# Object key prefixes for pending Bronze files, archived Bronze files and cleaned Silver files.
PENDING_PREFIX = "raw_news/"
ARCHIVED_PREFIX = "archived/"
CLEANED_PREFIX = "cleaned_news/"
# Backup location for an archived file that is overwritten by a newer file with the same name.
DISPLACED_PREFIX = "_displaced/"

# Each file is read by a single task, so larger runs are split across multiple files.
RECORDS_PER_FILE = 10_000

# JSON keys that hold the partition and offset of a record consumed from the topic.
TOPIC_POSITION_KEYS = {
    "partition_no": "_topic_partition",
    "msg_offset": "_topic_offset",
}
RECORD_SCHEMA = build_schema(
    ARTICLE, **dict.fromkeys(TOPIC_POSITION_KEYS.values(), TEXT)
)


def json_array(records: Iterable[str]) -> Iterator[str]:
    """Yield the chunks of a Bronze file's JSON array from JSON-encoded records."""
    yield "[\n"
    for index, record in enumerate(records):
        yield ",\n" + record if index else record
    yield "\n]\n"


def silver_key(object_key: Column | str, prefix: str = PENDING_PREFIX) -> Column:
    """Return the Silver key for a Bronze object key that starts with ``prefix``."""
    return replace_prefix(object_key, prefix, CLEANED_PREFIX)


def run_kind(object_key: Column | str) -> Column:
    """Infer 'batch' or 'streaming' from the file name, or null if neither matches."""
    file_name = F.substring_index(object_key, "/", -1)
    return F.when(file_name.startswith("batch_"), "batch").when(
        file_name.startswith("streaming_"), "streaming"
    )


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse each file into a ``records`` column, which is null unless the body is exactly one JSON array of objects."""
    return files_df.withColumn(
        "records", once(parse_object_array(F.col("body"), RECORD_SCHEMA))
    )


def parse_files_with_extras(files_df: DataFrame) -> DataFrame:
    """Like :func:`parse_files`, but preserve all keys of each record for :func:`explode_records_with_extras`."""
    return files_df.withColumn("records", once(parse_member_array(F.col("body"))))


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per record, with its file position, topic position and the eight article fields."""
    exploded_df = parsed_df.select(
        "object_key", F.posexplode("records").alias("pos", "record")
    )
    return with_topic_position(exploded_df.select("object_key", "pos", "record.*"))


def explode_records_with_extras(
    parsed_df: DataFrame, fields: Sequence[str] = tuple(RECORD_SCHEMA.names)
) -> DataFrame:
    """Return one row per record, with its position, ``fields`` as text and an ``extra`` map of other keys to JSON."""
    exploded_df = parsed_df.select(
        "object_key", F.posexplode("records").alias("pos", "members")
    )
    extra_members = F.map_filter("members", lambda key, _: ~key.isin(*fields))
    field_cols = [
        value_to_text(F.col("members")[field]).alias(field) for field in fields
    ]
    extra = F.transform_values(extra_members, lambda _, value: value_json(value))
    return exploded_df.select("object_key", "pos", *field_cols, extra.alias("extra"))


def with_topic_position(records: DataFrame) -> DataFrame:
    """Replace the raw topic position columns with numeric ``partition_no`` and ``msg_offset`` columns."""
    position_cols = {
        name: F.col(key).try_cast("long") for name, key in TOPIC_POSITION_KEYS.items()
    }
    return records.withColumns(position_cols).drop(*TOPIC_POSITION_KEYS.values())


def read_pending_records(store: ObjectStore) -> DataFrame:
    """Read records from pending Bronze files, skipping malformed files."""
    return explode_records(parse_files(store.read(store.list(PENDING_PREFIX))))
