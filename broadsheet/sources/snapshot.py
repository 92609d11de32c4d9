"""A read-only directory of Parquet tables containing the downloads and a point-in-time copy of each layer."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from broadsheet import schemas
from broadsheet.batches import limit_arrow_batches
from broadsheet.sources.files import Location

SCHEMAS = {
    "feed_sources": schemas.FEED_SOURCES,
    "feed_fetches": schemas.FEED_FETCHES,
    "article_pages": schemas.ARTICLE_PAGES,
    "pages": schemas.WEB_PAGES,
    "topic_messages": schemas.MESSAGES,
    "offset_commits": schemas.OFFSET_COMMITS,
    "bronze_objects": schemas.BRONZE_OBJECTS,
    "silver_objects": schemas.BRONZE_OBJECTS,
    "silver_articles": schemas.SILVER_ARTICLES,
    "articles_gold": schemas.GOLD_ARTICLES,
}

# Typical size of a Parquet row group, the smallest unit a task can read.
ROW_GROUP_BYTES = 128 << 20
# Read files regardless of age, and cap the micro-batch size so a failure replays only one batch of a backlog.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d", "maxBytesPerTrigger": 64 << 30}


@dataclass(frozen=True)
class Snapshot:
    """Reader for the tables in :data:`SCHEMAS`, each stored as a file or directory at ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def spread(self, name: str) -> DataFrame:
        """Read a table for parsing, repartitioning it if it has too few row groups to use all cores."""
        return self._spread(name, self.table(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table in place as a stream."""
        # The braces turn the path into a glob, which lets the file source accept a single file too.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return self._spread(
            name,
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**FILE_STREAM_OPTIONS)
            .parquet(pattern),
        )

    def _spread(self, name: str, df: DataFrame) -> DataFrame:
        limit_arrow_batches(self.spark)
        parallelism = self.spark.sparkContext.defaultParallelism
        if (
            Location(self.spark, self.path(name)).size_bytes()
            >= parallelism * ROW_GROUP_BYTES
        ):
            return df
        return df.repartition(parallelism)
