"""Incremental reads of a growing table for recurring batch jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmeter.functions.slots import collect_timestamp, from_epoch, floor_to_slot
from linkmeter.scratch import materialize
from linkmeter.sources.snapshots import SnapshotStore
from linkmeter.sources.tables import Source, read_table, table_path


class Backlog:
    """The rows to process, starting at the earliest slot affected by a new file or account.

    Progress is tracked as the set of files and accounts seen by the last run rather than as a watermark,
    so late-arriving rows are never skipped. ``accounts`` has an ``identity``, which changes when an account
    needs different rows, and a ``posted`` high-water mark, which is null if it needs the full history.

    Publish ``progress`` as the state table ``name``, atomically with the results derived from ``rows``.
    """

    def __init__(
        self,
        source: Source,
        table: str,
        accounts: DataFrame,
        state: SnapshotStore,
        name: str,
    ):
        spark = accounts.sparkSession
        # List files before opening the table, so a file that arrives in between is read twice rather than missed.
        files = spark.read.load(
            table_path(source, table), "binaryFile", recursiveFileLookup=True
        )
        self.rows = read_table(spark, source, table, verify=True)
        inputs = files.select(
            F.xxhash64("path", "length", "modificationTime").alias("identity"), "path"
        ).unionByName(
            accounts.select(
                "identity", F.coalesce("posted", F.lit(from_epoch(0))).alias("posted")
            ),
            allowMissingColumns=True,
        )
        self.progress = {name: inputs.select("identity")}
        self.is_empty = False
        if state.has(name):
            seen = state.read(name, "identity bigint").withColumn("seen", F.lit(True))
            changes = inputs.join(seen, "identity", "full").filter(
                "seen is null or (path is null and posted is null)"
            )
            changes = materialize(changes)
            self.is_empty = changes.isEmpty()
            start_ts = None if self.is_empty else self._earliest(changes)
            self.rows = (
                self.rows.filter(F.col("poll_ts") >= start_ts)
                if start_ts
                else self.rows.limit(0)
            )

    def _earliest(self, changes: DataFrame) -> datetime | None:
        ts_df = changes.select("posted")
        if paths := [path for (path,) in changes.select("path").dropna().collect()]:
            ts_df = ts_df.union(
                changes.sparkSession.read.schema("poll_ts timestamp")
                .parquet(*paths)
                .select("poll_ts")
            )
        return collect_timestamp(ts_df, floor_to_slot(F.min("posted")))
