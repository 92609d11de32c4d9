"""Versioned Parquet tables with atomic commits.

A plain Parquet append exposes files one at a time, and an overwrite deletes the old rows before
the new ones exist. Here Spark writes each change to a hidden staging directory, which is atomically
renamed to ``commit=<n>``. Only one writer can commit a given version, so jobs can run concurrently.
Committed data is never modified or deleted.
"""

from __future__ import annotations

import dataclasses
import functools
import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from broadsheet.operators.joins import join_null_safe, union_all
from broadsheet.schemas import LONG, build_schema
from broadsheet.sources.files import Location

# Upserts are merged on read with a join. Above this threshold, the table is due for compaction to avoid that join.
MOST_PENDING_UPSERTS = 16
MAX_ATTEMPTS = 10

_STATE_FILE = "_state.json"
# An empty write produces at most one footer-only file, which is far smaller than this.
_NONEMPTY_THRESHOLD_BYTES = 64 << 10
# A deleted key is stored as a tombstone row with this flag set.
_TOMBSTONE_SCHEMA = build_schema(_erased=BooleanType())

HighWaterMarks = Mapping[str, int]


class WriteConflict(Exception):
    """Another writer changed the table after it was opened."""


def retry_on_conflict(step: Callable) -> Callable:
    """Retry ``step`` on :class:`WriteConflict` so it can run against the latest table version."""

    @functools.wraps(step)
    def wrapper(*args, **kwargs):
        for _ in range(MAX_ATTEMPTS - 1):
            try:
                return step(*args, **kwargs)
            except WriteConflict:
                continue
        return step(*args, **kwargs)

    return wrapper


@dataclasses.dataclass(frozen=True)
class _TableState:
    """Table metadata, stored in full with each commit so readers only need the latest state file."""

    schema: dict | None = None
    marks: HighWaterMarks = dataclasses.field(default_factory=dict)
    partition_by: Sequence[str] = ()
    # The version of the last full overwrite, and the external dataset it references, if any.
    replaced_at: int = 0
    base: str | None = None
    # Upsert commits since that overwrite. Their rows supersede older rows with the same keys.
    upserts: Sequence[int] = ()
    upsert_keys: Sequence[str] = ()


@dataclasses.dataclass(frozen=True)
class Table:
    """A single version of a table. Writes return the next version or raise :class:`WriteConflict`.

    Columns are matched to the schema by name: extra columns are dropped and missing ones read as null.
    ``marks`` are high-water marks committed atomically with the rows. Jobs use them to track input
    progress, so a restart neither skips nor reprocesses data.
    """

    spark: SparkSession
    path: str
    version: int
    _declared: StructType | None
    _state: _TableState

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> Table:
        """Open the latest version. ``schema`` defaults to that of the write that created or last overwrote the table."""
        table_dir = Location(spark, path)
        commits = [
            name.removeprefix("commit=")
            for name in table_dir.child_names()
            if name.startswith("commit=")
        ]
        version = max(map(int, commits), default=0)
        state = (
            json.loads((table_dir / f"commit={version}/{_STATE_FILE}").read_text())
            if version
            else {}
        )
        return cls(spark, str(table_dir), version, schema, _TableState(**state))

    @property
    def schema(self) -> StructType:
        if not self._has_schema:
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        return self._declared or StructType.fromJson(self._state.schema)

    @property
    def marks(self) -> HighWaterMarks:
        return self._state.marks

    def only_appended_since(self, version: int) -> bool:
        """Return whether all commits after ``version`` were appends."""
        return max([self._state.replaced_at, *self._state.upserts]) <= version

    def unused_folders(self) -> list[str]:
        """List commit directories superseded by an overwrite. They can be deleted once no reader uses an older version."""
        return [
            f"{self.path}/commit={version}"
            for version in range(1, self._state.replaced_at)
        ]

    def read(self, since: int = 0, with_commit: bool = False) -> DataFrame:
        """Read all rows, or only those written after version ``since``, optionally including the ``commit`` column."""
        state = self._state
        start_version = max(since + 1, state.replaced_at)
        df = self._scan(range(start_version, self.version + 1))
        if state.base and since < state.replaced_at:
            base_df = self.spark.read.schema(self.schema).parquet(state.base)
            df = union_all([df, base_df.withColumn("commit", F.lit(state.replaced_at))])
        if upsert_versions := [
            version for version in state.upserts if version > start_version
        ]:
            latest_upserts_df = (
                self._scan(upsert_versions)
                .groupBy(*state.upsert_keys)
                .agg(F.max("commit").alias("_renewed_at"))
            )
            df = join_null_safe(df, latest_upserts_df, state.upsert_keys, "left")
            df = df.filter(F.col("commit") >= F.coalesce("_renewed_at", F.lit(0)))
        if state.upserts:
            df = df.filter(F.isnull("_erased"))
        return _align_to_schema(
            df, build_schema(self.schema, commit=LONG) if with_commit else self.schema
        )

    def start_from(self, parquet_path: str) -> Table:
        """Initialize the table from an existing Parquet dataset without copying or modifying it."""
        if self.version:
            raise FileExistsError(f"{self.path} has been written to already.")
        return self._publish(
            self._stage(),
            self._next(base=str(Location(self.spark, parquet_path)), replaced_at=1),
        )

    def append(self, rows: DataFrame, marks: HighWaterMarks | None = None) -> Table:
        """Append ``rows``. The commit is skipped if there are no rows and the high-water marks are unchanged."""
        if not self._has_schema:
            return self.replace(rows, marks)
        return self._add(rows, self._next(marks))

    def replace(
        self,
        rows: DataFrame,
        marks: HighWaterMarks | None = None,
        partition_by: Sequence[str] = (),
    ) -> Table:
        """Overwrite the table with ``rows``."""
        schema = self._declared or rows.schema.toNullable()
        next_table = self._next(
            marks,
            schema,
            partition_by=partition_by,
            replaced_at=self.version + 1,
            base=None,
            upserts=(),
        )
        return self._publish(next_table._stage(rows), next_table)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        marks: HighWaterMarks | None = None,
        erase: DataFrame | None = None,
    ) -> Table:
        """Upsert ``rows``, replacing all rows with the same ``keys``, and delete existing rows for the keys in ``erase``.

        Only the changes are written, regardless of table size.
        """
        if not self._has_schema:
            return self.replace(rows, marks)
        if self._state.upserts and list(keys) != list(self._state.upsert_keys):
            raise ValueError(
                f"{self.path} is upserted by {self._state.upsert_keys}, not by {keys}."
            )
        if erase is not None:
            rows = union_all([rows, erase.select(*keys, F.lit(True).alias("_erased"))])
        upsert_versions = [*self._state.upserts, self.version + 1]
        return self._add(
            rows, self._next(marks, upserts=upsert_versions, upsert_keys=keys)
        )

    def compact_if_due(self) -> Table:
        """Compact the table if the number of pending upserts exceeds :data:`MOST_PENDING_UPSERTS`."""
        return (
            self.compact() if len(self._state.upserts) > MOST_PENDING_UPSERTS else self
        )

    def compact(self) -> Table:
        """Rewrite the current rows as one commit. Each task reads many small files, so merging them needs no shuffle."""
        return self.replace(self.read(), partition_by=self._state.partition_by)

    @property
    def _has_schema(self) -> bool:
        return bool(self._declared or self._state.schema)

    def _scan(self, versions: Sequence[int]) -> DataFrame:
        storage_schema = build_schema(self.schema, _TOMBSTONE_SCHEMA, commit=LONG)
        if not versions:
            return self.spark.range(0).select().to(storage_schema).limit(0)
        commit_dirs = [f"{self.path}/commit={version}" for version in versions]
        return (
            self.spark.read.schema(storage_schema)
            .option("basePath", self.path)
            .parquet(*commit_dirs)
        )

    def _next(
        self,
        marks: HighWaterMarks | None = None,
        schema: StructType | None = None,
        **changes,
    ) -> Table:
        """Build the next table version without committing it."""
        state = dataclasses.replace(
            self._state,
            schema=(schema or self.schema).jsonValue(),
            marks={**self.marks, **(marks or {})},
            **changes,
        )
        return dataclasses.replace(self, version=self.version + 1, _state=state)

    def _add(self, rows: DataFrame, next_table: Table) -> Table:
        staging_dir = next_table._stage(rows)
        if next_table.marks == self.marks and self._holds_no_rows(staging_dir):
            return self
        return self._publish(staging_dir, next_table)

    def _stage(self, rows: DataFrame | None = None) -> Location:
        staging_dir = Location(self.spark, self.path).make_temporary_child("_staged")
        if rows is not None:
            rows = _align_to_schema(rows, build_schema(self.schema, _TOMBSTONE_SCHEMA))
            rows.write.mode("append").partitionBy(*self._state.partition_by).parquet(
                str(staging_dir)
            )
        return staging_dir

    def _publish(self, staging_dir: Location, next_table: Table) -> Table:
        (staging_dir / _STATE_FILE).write_text(
            json.dumps(dataclasses.asdict(next_table._state))
        )
        if not staging_dir.publish_as(
            Location(self.spark, f"{self.path}/commit={next_table.version}")
        ):
            raise WriteConflict(self.path)
        return next_table

    def _holds_no_rows(self, folder: Location) -> bool:
        if folder.size_bytes() >= _NONEMPTY_THRESHOLD_BYTES:
            return False
        data_paths = [
            f"{folder}/{name}"
            for name in folder.child_names()
            if not name.startswith("_")
        ]
        return (
            not data_paths
            or self.spark.read.schema(self.schema).parquet(*data_paths).isEmpty()
        )


def _align_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the ``schema`` columns present in ``rows``. ``DataFrame.to`` would rebuild maps without codegen."""
    input_columns = set(rows.columns)
    column_types = {
        field.name: field.dataType.simpleString()
        for field in schema
        if field.name in input_columns
    }
    return rows.selectExpr(
        [
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in column_types.items()
        ]
    )
