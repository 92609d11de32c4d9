"""The data lake: a root directory containing all layers, reports and streaming checkpoints."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from broadsheet import schemas
from broadsheet.session import create_scratch_dir
from broadsheet.sources.files import Location, qualify_path, get_scheme
from broadsheet.sources.objects import ObjectStore
from broadsheet.sources.snapshot import Snapshot
from broadsheet.sources.table import Table

# File systems that support atomic directory renames, which table commits require.
ATOMIC_SCHEMES = (
    "file",
    "hdfs",
    "viewfs",
    "webhdfs",
    "swebhdfs",
    "abfs",
    "abfss",
    "ofs",
)


class AppendOnlyTable(Table):
    """A table used as a streaming file source. Rewrites are rejected because streams would reprocess the rows."""

    def replace(self, *args, **kwargs) -> Table:
        raise PermissionError(
            f"{self.path} is read as a stream and can only be appended to."
        )

    upsert = replace


class Lake:
    """Stateless access to the data under ``root``. Tables are always opened at their latest version.

    Bronze can be stored under a separate ``bronze_root``, such as a bucket, which need not support atomic renames.
    """

    RESTORABLE = (
        "bronze_objects",
        "silver_articles",
        "articles_gold",
        "offset_commits",
    )

    def __init__(self, spark: SparkSession, root: str, bronze_root: str | None = None):
        if (scheme := get_scheme(spark, root)) not in ATOMIC_SCHEMES:
            raise ValueError(
                f"Tables need atomic renames, which {scheme} lacks. Only the Bronze root can lie there."
            )
        self.spark = spark
        self.root = str(Location(spark, root))
        self.bronze_is_apart = bronze_root is not None
        self.bronze = ObjectStore(
            spark, qualify_path(spark, bronze_root or f"{self.root}/bronze")
        )

    @classmethod
    def sandbox(cls, snapshot: Snapshot, *layers: str) -> Lake:
        """Create a temporary lake initialized with the given ``layers`` of ``snapshot``."""
        lake = cls(snapshot.spark, create_scratch_dir(snapshot.spark, "lake"))
        lake.restore(snapshot, *layers)
        return lake

    def restore(self, snapshot: Snapshot, *layers: str) -> None:
        """Initialize ``layers`` from a snapshot. Bronze files are written out; tables are referenced in place."""
        tables = {
            "silver_articles": self.silver,
            "articles_gold": self.gold,
            "offset_commits": self.offset_commits,
        }
        for layer in layers:
            if layer == "bronze_objects":
                self.bronze.write(snapshot.spread(layer).select("object_key", "body"))
            else:
                tables[layer]().start_from(snapshot.path(layer))

    def table(self, name: str, schema: StructType | None = None) -> Table:
        """Open a table by name. The table is created on first write."""
        return Table.open(self.spark, f"{self.root}/tables/{name}", schema)

    def silver(self) -> Table:
        """Open the Silver table: all cleaned records, with their source file and position."""
        return self.table("silver_articles", schemas.SILVER_TABLE)

    def gold(self) -> Table:
        """Open the Gold table: valid articles, deduplicated by ID."""
        return self.table("articles_gold", schemas.GOLD_TABLE)

    def quarantine(self) -> Table:
        """Open the quarantine table: records rejected from Gold, with their rejection reasons."""
        return self.table("quarantine", schemas.QUARANTINE)

    def topic(self) -> Table:
        """The published messages, which can be read as a stream."""
        return AppendOnlyTable.open(
            self.spark, f"{self.root}/tables/topic_messages", schemas.TOPIC_TABLE
        )

    def dead_letters(self) -> Table:
        """Open the dead-letter table: messages that could not be parsed as articles."""
        return self.table("dead_letters", schemas.DEAD_LETTERS)

    def offset_commits(self) -> Table:
        """Open the table of committed consumer group offsets."""
        return self.table("offset_commits", schemas.OFFSET_COMMITS)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint directory for a stream's offsets and state."""
        return f"{self.root}/checkpoints/{stream_name}"
