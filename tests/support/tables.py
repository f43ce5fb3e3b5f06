"""Helpers for writing small input tables and comparing results."""

from __future__ import annotations

import itertools
import math
import os
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkmeter.sources.schemas import SCHEMAS


def utc_timestamp(iso_string: str, offset_seconds: float = 0) -> datetime:
    return datetime.fromisoformat(iso_string).replace(tzinfo=timezone.utc) + timedelta(
        seconds=offset_seconds
    )


def floor_to(timestamp: datetime, interval_seconds: int = 300) -> datetime:
    return timestamp - (timestamp - utc_timestamp("1970-01-01")) % timedelta(
        seconds=interval_seconds
    )


def create_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table with the named input schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def create_dataframe(spark, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(name, rows))


def append_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each table, with a later mtime than existing files to simulate a new arrival."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        temp_path = table_dir / "_unfinished"
        pq.write_table(create_arrow_table(name, rows), temp_path)
        os.utime(temp_path, (temp_path.stat().st_mtime + part_number,) * 2)
        temp_path.rename(table_dir / f"part-{part_number:03d}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def query_arrow_table(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(query).to_arrow_table()


def query_rows(data_dir: str, query: str) -> list[dict]:
    return query_arrow_table(data_dir, query).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_column(df: DataFrame, name: str) -> list:
    return df.select(name).toArrow()[name].to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [
        tuple(row.values())
        for row in collect_rows(
            df.select(*columns).coalesce(1).sortWithinPartitions(*columns)
        )
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows match, ignoring order and comparing doubles within a small tolerance."""

    def sort_rows(rows) -> list[dict]:
        rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
        float_columns = {
            name
            for row in rows
            for name, value in row.items()
            if isinstance(value, float)
        }

        def sort_key(row: dict) -> list[str]:
            values = (row[name] for name in sorted(row.keys() - float_columns))
            return [
                str(value.timestamp() if isinstance(value, datetime) else value)
                for value in values
            ]

        return sorted(rows, key=sort_key)

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row.keys() == expected_row.keys() and all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        )
        assert rows_match, f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"extra {actual[len(expected) :][:1]}, missing {expected[len(actual) :][:1]}"


@contextmanager
def settings(spark, values: Mapping[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping_at(owner, name: str, after_calls: int = 0):
    """Patch a function to fail after ``after_calls`` calls, and assert that the block raises the injected error."""
    original = getattr(owner, name)
    call_counter = itertools.count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise RuntimeError("simulated stop")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield
