"""Helpers for building small test tables and comparing results regardless of row order."""

import io
import json
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from broadsheet.sources.lake import Lake
from broadsheet.sources.snapshot import SCHEMAS


def at(text: str | None, **offsets: int) -> np.datetime64 | None:
    """Parse a timestamp and add any numpy offsets such as ``h=2``. Unlike ``datetime``, supports years past 9999."""
    return text and np.datetime64(text, "us") + sum(
        np.timedelta64(amount, unit) for unit, amount in offsets.items()
    )


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the named snapshot table. Missing keys become nulls."""
    schema = to_arrow_schema(SCHEMAS[name])
    return pa.table(
        {
            field.name: pa.array([row.get(field.name) for row in rows], field.type)
            for field in schema
        }
    )


def make_df(spark, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_snapshot(folder: Path, **tables: list[dict]) -> str:
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table(folder: str, name: str) -> list[dict]:
    return collect_dicts(pq.read_table(f"{folder}/{name}.parquet"))


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps and dates as numpy values."""
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def to_list(column: pa.ChunkedArray) -> list:
        if pa.types.is_temporal(column.type):
            return [None if np.isnat(value) else value for value in column.to_numpy()]
        return column.to_pylist()

    return [
        dict(zip(table.column_names, row)) for row in zip(*map(to_list, table.columns))
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(v is not None, v) for v in row],
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    def to_multiset(rows: list[dict]) -> Counter:
        return Counter(
            tuple(
                (
                    name,
                    round(row[name], 9) if isinstance(row[name], float) else row[name],
                )
                for name in sorted(row)
            )
            for row in rows
        )

    extra = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert (
        not extra and not missing
    ), f"surplus: {list(extra)[:3]}\nmissing: {list(missing)[:3]}"


def make_article(id: str | None, **overrides) -> dict:
    """Build a synthetic article whose default values pass all validation rules, then apply ``overrides``."""
    defaults = {
        "title": f"Title {id}",
        "author": "Ann",
        "date": "2025-05-01T10:00:00",
        "category": "Space",
        "content": f"The story of article {id}.",
        "source": "Alpha",
        "url": f"https://alpha.example/{id}",
    }
    return {"id": id, **defaults, **overrides}


def make_message(
    partition: int,
    offset: int,
    value: dict | str | None,
    sent="2025-05-12T10:00",
    key="Alpha",
) -> dict:
    return {
        "partition_no": partition,
        "msg_offset": offset,
        "sent_at": at(sent),
        "msg_key": key,
        "msg_value": (
            json.dumps(value, ensure_ascii=False) if isinstance(value, dict) else value
        ),
    }


def bronze_folder(lake: Lake) -> Path:
    return Path(lake.bronze.root.removeprefix("file:"))


def put_bronze(lake: Lake, key: str, body: list | str | bytes) -> None:
    """Write a file directly to Bronze to simulate an external producer."""
    path = bronze_folder(lake) / key
    path.parent.mkdir(parents=True, exist_ok=True)
    payload = json.dumps(body, indent=2) if isinstance(body, list) else body
    path.write_bytes(payload if isinstance(payload, bytes) else payload.encode())


def read_bronze_files(lake: Lake) -> dict[str, bytes]:
    folder = bronze_folder(lake)
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in sorted(folder.rglob("*"))
        if path.is_file()
    }


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def settings(spark, values: dict):
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def crashing_at(owner, name: str, when=lambda *args, **kwargs: True):
    """Patch ``owner.name`` to fail on calls matching ``when``, and assert that the block raises the injected error."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if when(*args, **kwargs):
            raise RuntimeError("rehearsed crash")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="rehearsed crash"
    ):
        yield
