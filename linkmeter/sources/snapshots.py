"""Versioned snapshots with atomic multi-table commits."""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkmeter.concurrency import run_concurrently
from linkmeter.sources import files
from linkmeter.sources.partitioned import create_empty_df

_RETAINED_VERSIONS = 3


class SnapshotStore:
    """Single-writer versioned storage for a set of tables or an export.

    Each version is written to a new directory and committed by creating a marker file, so an
    interrupted write leaves the previous version current and intact. A long-running writer
    expires its own older versions, but never those written by other runs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._own_versions: deque[str] = deque()

    def current(self) -> str | None:
        """Return the latest version's directory, which has the standard source layout, or None if there is none."""
        versions = files.list_directory(self._spark, f"{self._path}/_published")
        return f"{self._path}/{versions[-1]}" if versions else None

    def has(self, name: str) -> bool:
        version_dir = self.current()
        return version_dir is not None and files.exists(
            self._spark, f"{version_dir}/{name}.parquet"
        )

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table from the latest version. If ``schema`` is given, a missing table yields an empty DataFrame."""
        if schema and not self.has(name):
            return create_empty_df(self._spark, schema)
        return self._spark.read.load(
            f"{self.current()}/{name}.parquet", "parquet", schema
        )

    def publish(self, **tables: DataFrame | None) -> None:
        """Commit the given tables as a new version. Tables passed as None are dropped; omitted ones carry over."""
        outputs = {f"{name}.parquet": df for name, df in tables.items()}
        if previous_dir := self.current():
            for entry in (
                set(files.list_directory(self._spark, previous_dir)) - outputs.keys()
            ):
                outputs[entry] = self._spark.read.parquet(f"{previous_dir}/{entry}")
        outputs = {entry: df for entry, df in outputs.items() if df is not None}
        with self.new_version() as version_dir:
            writes = (
                partial(df.write.parquet, f"{version_dir}/{entry}")
                for entry, df in outputs.items()
            )
            run_concurrently(self._spark, *writes)

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield an output directory and commit it as the current version if the block succeeds."""
        previous_dir = self.current()
        version_number = (
            int(previous_dir.rsplit("/", 1)[1].split("-")[0]) + 1 if previous_dir else 0
        )
        version = f"{version_number:010d}-{uuid.uuid4().hex[:12]}"
        yield f"{self._path}/{version}"
        files.make_marker(self._spark, f"{self._path}/_published/{version}")
        self._own_versions.append(version)
        if len(self._own_versions) > _RETAINED_VERSIONS:
            expired_version = self._own_versions.popleft()
            files.delete_owned_path(
                self._spark, f"{self._path}/_published/{expired_version}"
            )
            files.delete_owned_path(self._spark, f"{self._path}/{expired_version}")
