"""Import and export layers between a lake and other installations. Bronze files are read directly, without an import."""

import json
import logging
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.dates import iso_text, parse_feed_date
from broadsheet.jobs.clean import silver_files
from broadsheet.operators.joins import join_null_safe, union_all
from broadsheet.schemas import ARTICLE, FILE_POSITION, TEXT, build_schema
from broadsheet.session import scratch_space
from broadsheet.sources import bronze
from broadsheet.sources.database import Database
from broadsheet.sources.files import qualify_path
from broadsheet.sources.lake import Lake
from broadsheet.sources.objects import ObjectStore
from broadsheet.sources.table import Table, retry_on_conflict

log = logging.getLogger(__name__)

# JSON keys of a Silver file record, in output order.
SILVER_KEYS = (*ARTICLE.names, "processed_at", "processing_layer")


@retry_on_conflict
def import_silver_files(lake: Lake, folder: str) -> Table:
    """Add the JSON array files under ``<folder>/cleaned_news/`` that Silver lacks, without cleaning them again.

    The files are only read. An unreadable one gives no rows, and an invalid ``processed_at`` becomes
    null; :func:`import_problems` lists both.
    """
    silver = lake.silver()
    object_store = ObjectStore(lake.spark, qualify_path(lake.spark, folder))
    listing = object_store.list(bronze.CLEANED_PREFIX)
    new_files = listing.narrowed_to(
        listing.files.join(
            silver_files(lake, silver).distinct(), "object_key", "left_anti"
        )
    )
    with scratch_space(lake.spark) as store:
        parsed = store(
            bronze.parse_files_with_extras(object_store.read(new_files)).select(
                "object_key", "records"
            ),
            "parsed",
        )
        records = bronze.explode_records_with_extras(
            parsed, SILVER_KEYS
        ).withColumnRenamed("processed_at", "value")
        records = records.withColumn("processed_at", parse_feed_date(F.col("value")))
        unreadable = parsed.filter(F.isnull("records")).select(
            "object_key", F.lit("unreadable").alias("problem")
        )
        invalid_dates = records.filter(
            "processed_at IS NULL AND value IS NOT NULL"
        ).select("object_key", "pos", "value")
        _report_import_errors(
            lake,
            union_all(
                [
                    unreadable,
                    invalid_dates.withColumn("problem", F.lit("processed_at_invalid")),
                ]
            ),
        )
        return silver.append(records)


def get_import_errors_table(lake: Lake) -> Table:
    """Return the table of import errors: unreadable files and records with an invalid ``processed_at``."""
    return lake.table(
        "import_problems", build_schema(FILE_POSITION, problem=TEXT, value=TEXT)
    )


def export_silver_files(lake: Lake, folder: str) -> int:
    """Write each Silver file under ``folder`` as one indented JSON array and return the record count.

    Each file is written atomically and overwrites any existing file with the same key.
    """
    timestamp = F.regexp_replace(iso_text("processed_at"), r"\.000000$", "")
    records = (
        lake.silver()
        .read()
        .withColumn("processed_at", F.when(F.isnotnull("processed_at"), timestamp))
    )
    json_rows = records.select(
        "object_key",
        "pos",
        F.to_json(F.struct(*SILVER_KEYS), {"ignoreNullFields": "false"}),
    )
    partitioned = (
        json_rows.repartition("object_key")
        .sortWithinPartitions("object_key", "pos")
        .drop("pos")
    )
    return ObjectStore(lake.spark, qualify_path(lake.spark, folder)).write(
        partitioned, _format_json_array
    )


@retry_on_conflict
def import_gold(lake: Lake, database: Database) -> Table:
    """Append the database articles whose id is not yet in Gold."""
    gold = lake.gold()
    return gold.append(database.read().join(gold.read(), "id", "left_anti"))


def _report_import_errors(lake: Lake, errors: DataFrame) -> None:
    table = get_import_errors_table(lake)
    if (
        table.append(
            join_null_safe(errors, table.read(), FILE_POSITION.names, "left_anti")
        ).version
        > table.version
    ):
        log.warning("Some files or times could not be read; see %s.", table.path)


def _format_json_array(records: Iterable[str]) -> Iterator[str]:
    yield json.dumps(list(map(json.loads, records)), indent=2, ensure_ascii=False)
