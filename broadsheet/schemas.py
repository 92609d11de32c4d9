"""Explicit schemas for each layer. The library never infers a schema from data."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampNTZType()


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts`` followed by the named ``columns``."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


FEED_SOURCES = build_schema(source=TEXT, list_position=INT, rss_url=TEXT)
FEED_FETCHES = build_schema(
    fetch_id=LONG,
    run_id=LONG,
    run_kind=TEXT,
    source=TEXT,
    fetched_at=TIME,
    http_status=INT,
    body=TEXT,
)
ARTICLE_PAGES = build_schema(
    page_id=LONG, url=TEXT, fetched_at=TIME, http_status=INT, html=TEXT
)
WEB_PAGES = build_schema(page_id=LONG, url=TEXT, html=TEXT)

# An article as scraped. Every field is a raw, nullable string.
ARTICLE = build_schema(
    id=TEXT,
    title=TEXT,
    author=TEXT,
    date=TEXT,
    category=TEXT,
    content=TEXT,
    source=TEXT,
    url=TEXT,
)

# Record lineage: the position in the source file and, for messages, the topic partition and offset.
FILE_POSITION = build_schema(object_key=TEXT, pos=INT)
TOPIC_POSITION = build_schema(partition_no=LONG, msg_offset=LONG)
LINEAGE = build_schema(FILE_POSITION, TOPIC_POSITION)

MESSAGES = build_schema(TOPIC_POSITION, sent_at=TIME, msg_key=TEXT, msg_value=TEXT)
TOPIC_TABLE = build_schema(MESSAGES, run_id=LONG, seq=INT)
OFFSET_COMMITS = build_schema(
    commit_id=LONG,
    consumer_group=TEXT,
    partition_no=LONG,
    next_offset=LONG,
    committed_at=TIME,
)
DEAD_LETTERS = build_schema(MESSAGES, reason=TEXT, deliveries=LONG)

BRONZE_OBJECTS = build_schema(object_key=TEXT, written_at=TIME, body=TEXT)

SILVER_ARTICLES = build_schema(
    FILE_POSITION, ARTICLE, processed_at=TIME, processing_layer=TEXT
)
SILVER_TABLE = build_schema(SILVER_ARTICLES, TOPIC_POSITION, extra=MapType(TEXT, TEXT))

GOLD_ARTICLES = build_schema(
    id=TEXT,
    title=TEXT,
    author=TEXT,
    category=TEXT,
    content=TEXT,
    source=TEXT,
    url=TEXT,
    date=TIME,
    processed_at=TIME,
    processed_by=TEXT,
)
GOLD_TABLE = build_schema(GOLD_ARTICLES, LINEAGE, silver_commit=LONG)
QUARANTINE = build_schema(SILVER_ARTICLES, TOPIC_POSITION, reasons=ArrayType(TEXT))

# Gold constraints: non-nullable columns and maximum string lengths in characters.
GOLD_REQUIRED = ("id", "title")
GOLD_MAX_CHARS = {
    "id": 255,
    "author": 255,
    "category": 100,
    "source": 100,
    "processed_by": 100,
}
