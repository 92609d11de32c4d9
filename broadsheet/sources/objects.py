"""An object store that lists, reads, writes and moves files in Spark tasks.

Spark's built-in file sources cannot name their output files, skip empty files, and read an entire
directory even if a join then drops most of it. Here a listing is a DataFrame, so jobs select
files by joining on object keys, without shuffling file contents.

All operations are idempotent, so a task can fail and be retried at any point.
"""

import hashlib
import math
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby, islice
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.batches import MAX_BATCH_BYTES, split_by_size, limit_arrow_batches
from broadsheet.operators.joins import union_all
from broadsheet.session import materialize

BYTES_PER_TASK = 128 << 20
ENTRIES_PER_BATCH = 10_000
# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
FILE_OPEN_COST_BYTES = 64 << 10

_LISTING_SCHEMA = "object_key string, path string, size_bytes long"
# Markers a path may add to its escaped key: a separator that splits long segments, and trailing percent signs.
_SEGMENT_BREAK = "%-/-"
_PADDING_PATTERN = "%+(?![^/])"


def key_to_path(key: str) -> str:
    """A relative path for any key. An ordinary key such as ``raw_news/batch_1.json`` is its own path.

    Others are escaped so that they stay inside the folder, are not taken for hidden files, have no
    empty or overlong name, and never need one name for both a file and a folder.
    """
    segments = [
        re.sub("^[._]", lambda match: f"%{ord(match[0]):X}", quote(segment, safe=""))
        for segment in key.split("/")
    ]
    dir_names = [
        f"{segment}%%" if not segment or segment.endswith(".json") else segment
        for segment in segments[:-1]
    ]
    file_name = segments[-1] if segments[-1].endswith(".json") else f"{segments[-1]}%"
    return re.sub(
        "([^/]{200})(?=[^/])", rf"\1{_SEGMENT_BREAK}", "/".join([*dir_names, file_name])
    )


def path_to_key(path: str) -> str:
    """Decode a relative path into its object key. Inverse of :func:`key_to_path`."""
    return unquote(re.sub(_PADDING_PATTERN, "", path.replace(_SEGMENT_BREAK, "")))


@dataclass(frozen=True)
class Listing:
    """A listing of ``files`` as ``(object_key, path, size_bytes)``, with the number of ``tasks`` to use (0 if empty)."""

    files: DataFrame
    tasks: int

    def narrowed_to(self, files_df: DataFrame) -> "Listing":
        """Return a listing for a subset of these files, with the same task count."""
        return Listing(files_df, self.tasks)

    def dealt_out(self, *columns: str) -> DataFrame:
        """Select ``columns`` and repartition the files evenly across tasks."""
        return self.files.select(*columns).repartition(max(self.tasks, 1))


@dataclass(frozen=True)
class ObjectStore:
    """The files under ``root``, a fully qualified URI such as ``hdfs://host/lake/bronze``."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        limit_arrow_batches(self.spark)

    def list(self, prefix: str = "") -> Listing:
        """Recursively list the files in the directory ``prefix``. Directories at each level are listed in parallel."""
        dirs_df = self.spark.sql(
            "SELECT '' AS object_key, :path AS path, bigint(NULL) AS size_bytes",
            {"path": prefix},
        )
        expand_dirs = partial(_expand_directories, self.root)
        parallelism = self.spark.sparkContext.defaultParallelism
        level_dfs = []
        n_files = 0
        total_bytes = 0
        n_dirs = 1
        while n_dirs:
            children_df = (
                dirs_df.repartition(parallelism) if level_dfs else dirs_df
            ).mapInArrow(expand_dirs, _LISTING_SCHEMA)
            entries_df = materialize(
                children_df.repartition(parallelism, "path").mapInArrow(
                    expand_dirs, _LISTING_SCHEMA
                ),
                "listing",
            )
            level_dfs = [*level_dfs, entries_df]
            dirs_df = entries_df.filter(F.isnull("size_bytes"))
            stats = entries_df.selectExpr(
                "count(size_bytes)", "sum(size_bytes)", "count_if(size_bytes IS NULL)"
            ).first()
            n_files = n_files + stats[0]
            total_bytes = total_bytes + (stats[1] or 0)
            n_dirs = stats[2]
        files_df = union_all(level_dfs).filter(F.isnotnull("size_bytes"))
        tasks_by_size = math.ceil(
            (total_bytes + n_files * FILE_OPEN_COST_BYTES) / BYTES_PER_TASK
        )
        return Listing(files_df, min(n_files, max(tasks_by_size, parallelism)))

    def read(self, listing: Listing) -> DataFrame:
        """Read listed files as ``(object_key, path, body)``, skipping missing ones. ``body`` is null for invalid UTF-8."""
        root = self.root

        def read_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            system, base_path = _get_filesystem(root)
            buffer, buffered_bytes = [], 0
            for key, path in _iter_rows(batches):
                with suppress(FileNotFoundError):
                    buffer.append(
                        {
                            "object_key": key,
                            "path": path,
                            "body": _read_bytes(system, f"{base_path}/{path}"),
                        }
                    )
                    buffered_bytes += len(buffer[-1]["body"])
                if buffered_bytes >= MAX_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield pa.RecordBatch.from_pylist(buffer)

        files_df = listing.dealt_out("object_key", "path").mapInArrow(
            read_partition, "object_key string, path string, body binary"
        )
        return files_df.withColumn("body", _decode_utf8(F.col("body")))

    def watch(self, prefix: str, files_per_batch: int) -> DataFrame:
        """Stream ``(object_key, body)`` for each file that appears in the directory ``prefix``, regardless of age."""
        files_df = (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length long, content binary"
            )
            .options(recursiveFileLookup=True, ignoreMissingFiles=True)
            .options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
            .load(f"{self.root}/{prefix}")
        )
        relative_path = F.substr("path", F.lit(len(self.root) + 2))
        encoded_key = F.regexp_replace(
            F.replace(relative_path, F.lit(_SEGMENT_BREAK)), _PADDING_PATTERN, ""
        )
        key = F.coalesce(
            F.try_url_decode(F.replace(encoded_key, F.lit("+"), F.lit("%2B"))),
            encoded_key,
        )
        return files_df.select(
            key.alias("object_key"), _decode_utf8(F.col("content")).alias("body")
        )

    def write(
        self,
        df: DataFrame,
        serialize: Callable[[Iterable[str]], Iterable[str]] = iter,
        unless_under: Sequence[str] = (),
    ) -> int:
        """Write consecutive ``(key, text)`` rows with the same key to one UTF-8 file. Return the number of rows written.

        ``serialize`` converts a file's text values into chunks, which are streamed so no file is buffered in full.
        Each file is written atomically, and is skipped if it exists under any prefix in ``unless_under``.
        """

        def write_partition(
            system: fs.FileSystem, base_path: str, rows: Iterator[tuple]
        ) -> Iterator[int]:
            for key, group in groupby(rows, itemgetter(0)):
                path, row_counter = key_to_path(key), count()
                if not any(
                    system.get_file_info(f"{base_path}/{prefix}{path}").is_file
                    for prefix in unless_under
                ):
                    texts = (text for (_, text), _ in zip(group, row_counter))
                    _put(
                        system, f"{base_path}/{path}", map(str.encode, serialize(texts))
                    )
                    yield next(row_counter)

        return self._sum_over_tasks(df, write_partition)

    def move(self, listing: Listing, into: str, backup_prefix: str) -> int:
        """Move the listed files under the prefix ``into`` and return the number moved.

        An existing target file is first copied under ``backup_prefix`` to prevent data loss.
        """

        def move_files(
            system: fs.FileSystem, base_path: str, rows: Iterator[tuple]
        ) -> Iterator[int]:
            for (path,) in rows:
                source = f"{base_path}/{path}"
                target = f"{base_path}/{into}{path}"
                if (
                    system.get_file_info(target).is_file
                    and system.get_file_info(source).is_file
                ):
                    old_content = _read_bytes(system, target)
                    _put(
                        system,
                        f"{base_path}/{backup_prefix}{path}.{hashlib.sha256(old_content).hexdigest()[:16]}",
                        [old_content],
                    )
                system.create_dir(posixpath.dirname(target))
                # A concurrent run or an earlier attempt of this task may have already moved the file.
                with suppress(FileNotFoundError):
                    system.move(source, target)
                    yield 1

        return self._sum_over_tasks(listing.dealt_out("path"), move_files)

    def _sum_over_tasks(
        self, rows: DataFrame, action: Callable[..., Iterator[int]]
    ) -> int:
        root = self.root

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {"done": [sum(action(*_get_filesystem(root), _iter_rows(batches)))]}
            )

        return sum(
            result.done
            for result in rows.mapInArrow(process_partition, "done long").collect()
        )


def _expand_directories(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each directory in a listing (an entry with a null size) with its non-hidden children."""
    system, base_path = _get_filesystem(root)
    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid())
        for dir_path in batch.filter(batch["size_bytes"].is_null())["path"].to_pylist():
            entries = _entries(system, f"{base_path}/{dir_path}".rstrip("/"))
            visible_entries = (
                (posixpath.join(dir_path, name), size)
                for name, size in entries
                if not name.startswith((".", "_"))
            )
            while page := [
                (path_to_key(path), path, size)
                for path, size in islice(visible_entries, ENTRIES_PER_BATCH)
            ]:
                yield pa.record_batch(list(zip(*page)), schema=batch.schema)


def _entries(system: fs.FileSystem, folder: str) -> Iterator[tuple[str, int | None]]:
    """Yield ``(name, size)`` per entry. Local directories use ``os.scandir`` because Arrow loads all entries at once."""
    if not isinstance(system, fs.LocalFileSystem):
        yield from (
            (entry.base_name, entry.size)
            for entry in system.get_file_info(fs.FileSelector(folder, True))
        )
    elif os.path.isdir(folder):
        for entry in os.scandir(folder):
            with suppress(FileNotFoundError):
                yield entry.name, None if entry.is_dir() else entry.stat().st_size


def _decode_utf8(content: Column) -> Column:
    return F.try_validate_utf8(content.cast("string"))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for chunk in split_by_size(batch):
            yield from zip(*[column.to_pylist() for column in chunk.columns])


def _get_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", root), safe="/:@"))


def _read_bytes(system: fs.FileSystem, path: str) -> bytes:
    with system.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _put(system: fs.FileSystem, path: str, content: Iterable[bytes]) -> None:
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    system.create_dir(parent_dir)
    with system.open_output_stream(
        temp_path, compression=None, buffer_size=FILE_OPEN_COST_BYTES
    ) as stream:
        stream.writelines(content)
    system.move(temp_path, path)
