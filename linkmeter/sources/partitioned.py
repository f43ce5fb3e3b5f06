"""Output tables partitioned by day, month or similar, written so that reruns are idempotent."""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkmeter.scratch import materialize, materialize_with_count
from linkmeter.sources import files

_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.range(0).select().to(_to_struct_type(schema).toNullable()).limit(0)


def collect_partition_values(df: DataFrame, column: Column | str) -> list:
    """Collect the distinct partition values. These are days or months, so cardinality is low."""
    return [value for (value,) in df.select(column).distinct().collect()]


class PartitionedTable:
    """A Parquet table with Hive-style partitioning on ``partition_cols``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_cols: Sequence[str],
    ):
        self._spark = spark
        self.path = path
        self.schema = _to_struct_type(schema)
        self._by = list(partition_cols)

    def _folder(self, values: Sequence) -> str:
        return "/".join(
            [self.path, *(f"{name}={value}" for name, value in zip(self._by, values))]
        )

    def _existing(self, paths: Iterable[str]) -> list[str]:
        return [path for path in paths if files.exists(self._spark, path)]

    def exists(self) -> bool:
        return files.exists(self._spark, self.path)

    def folders(self, *prefix) -> list[str]:
        """List the partition values, as strings, one level below the given partition prefix."""
        return [
            name.partition("=")[2]
            for name in files.list_directory(self._spark, self._folder(prefix))
            if "=" in name
        ]

    def read_folders(self, partitions: Iterable[Sequence]) -> DataFrame:
        """Read the given partitions, each specified by its values starting from the top level.

        Explicit paths avoid listing the other partitions, so the cost does not grow with table history.
        """
        paths = (
            self._existing(set(map(self._folder, partitions))) if self.exists() else []
        )
        if not paths:
            return create_empty_df(self._spark, self.schema)
        reader = self._spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def read(self, partition_values: Iterable | None = None) -> DataFrame:
        """Read the whole table, or only the given top-level partitions."""
        return self.read_folders(
            [()]
            if partition_values is None
            else ([value] for value in partition_values)
        )

    def replace(self, df: DataFrame, covering: Iterable[Sequence] = ()) -> None:
        """Overwrite only the partitions present in ``df``, using dynamic partition overwrite.

        New files are staged and committed only after all are written. ``covering`` lists the
        partitions that ``df`` replaces, so any that have no rows in ``df`` are truncated.
        """
        paths_to_truncate = set(self._existing(map(self._folder, covering)))
        if paths_to_truncate:
            df = materialize(df)
            paths_to_truncate -= {
                self._folder(values)
                for values in df.select(*self._by).distinct().collect()
            }
        writer = df.select(*self.schema.names).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite", partitionBy=self._by)
        for path in paths_to_truncate:
            create_empty_df(self._spark, self.schema).drop(*self._by).write.parquet(
                path, mode="overwrite"
            )

    def append(self, df: DataFrame) -> None:
        # Randomize the attempt ID: a commit publishes all finished tasks under it, even from a killed earlier run.
        writer = df.select(*self.schema.names).write.option(
            _ATTEMPT_ID_KEY, 1 + secrets.randbelow(2**30)
        )
        writer.parquet(self.path, mode="append", partitionBy=self._by)

    def missing(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return rows whose key is not yet in the table. A key must always map to the same top-level partition.

        The anti join only considers existing rows within the range of the first key column in ``df``. Put
        a timestamp first, so that appending five minutes of data does not shuffle the whole day.
        """
        if not self.exists():
            return df
        partition_values = collect_partition_values(df, self._by[0])
        if not partition_values:
            return df.limit(0)
        min_key, max_key = (
            df.agg(agg_func(key_cols[0])).scalar() for agg_func in (F.min, F.max)
        )
        existing_df = self.read(partition_values).filter(
            F.col(key_cols[0]).between(min_key, max_key)
        )
        return df.join(existing_df, list(key_cols), "left_anti")

    def insert_new(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append rows with new keys, rebalancing to avoid small or skewed files."""
        self.append(self.missing(df, key_cols).hint("rebalance", *self._by))

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], partitions: Iterable[Sequence]
    ) -> None:
        """Append rows with new keys, and rewrite only those ``partitions`` in which an existing row changed.

        Stale rows are removed in the same write that adds their replacements, unless the replacements
        belong to another partition. Retrying completes an interrupted upsert.
        """
        columns = self.schema.names
        key_cols = list(key_cols)
        if not self.exists():
            self.append(df.hint("rebalance", *self._by))
            return
        existing_df = self.read_folders(partitions)
        joined_df = df.join(
            existing_df.select(*key_cols, F.struct(*columns).alias("_stored")),
            key_cols,
            "left",
        )
        changes, count = materialize_with_count(
            joined_df.filter(~F.struct(*columns).eqNullSafe(F.col("_stored")))
        )
        if not count:
            return
        stale_df = (
            changes.filter("_stored is not null")
            .select(*(f"_stored.{name}" for name in self._by))
            .distinct()
        )
        if stale_partitions := stale_df.collect():
            # Small enough to broadcast: one row per partition.
            stale_df = F.broadcast(stale_df)
            merged_df = existing_df.join(changes, key_cols, "left_anti").unionByName(
                changes.select(*columns)
            )
            self.replace(
                merged_df.join(stale_df, self._by, "left_semi").hint(
                    "rebalance", *self._by
                ),
                stale_partitions,
            )
            changes = changes.join(stale_df, self._by, "left_anti")
        self.append(changes.hint("rebalance", *self._by))


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Overwrite the partitions present in ``df`` and return the full stored table."""
    table = PartitionedTable(df.sparkSession, path, df.schema, partition_cols)
    table.replace(df)
    return table.read()


def overwrite_period_partitions(
    totals: DataFrame, path: str, period_col: str
) -> DataFrame:
    """Like ``overwrite_partitions``, for totals that each span ``first_slot`` to ``last_slot``.

    Changing the time zone or start day changes the periods' partition values, so every stored period
    that overlaps the new time range is also replaced to avoid double counting.
    """
    table = PartitionedTable(totals.sparkSession, path, totals.schema, [period_col])
    overlapping_partitions = []
    if table.exists():
        totals = materialize(totals)
        min_slot = totals.agg(F.min("first_slot")).scalar()
        max_slot = totals.agg(F.max("last_slot")).scalar()
        overlapping_df = table.read().filter(
            (F.col("last_slot") >= min_slot) & (F.col("first_slot") <= max_slot)
        )
        overlapping_partitions = [
            [value] for value in collect_partition_values(overlapping_df, period_col)
        ]
    table.replace(totals, covering=overlapping_partitions)
    return table.read().drop("first_slot", "last_slot")
