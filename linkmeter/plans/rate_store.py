"""Partitioned storage for port rate time series."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmeter.functions.slots import SLOT_SECONDS, day_of
from linkmeter.operators.history import HISTORY_SCHEMA
from linkmeter.sources.partitioned import PartitionedTable
from linkmeter.sources.snapshots import SnapshotStore

_PORT_SCHEMA = "port_name string, slot timestamp"
_AVERAGE_SCHEMA = """
    port_name string, resolution_s int, bucket timestamp, in_avg double, out_avg double, in_known bigint,
    out_known bigint, bucket_date date"""


def _list_partition_dates(
    table: PartitionedTable, start: datetime, end: datetime, *prefix: int
) -> list[date]:
    return [
        day
        for day in map(date.fromisoformat, table.folders(*prefix))
        if start.date() <= day <= end.date()
    ]


class RateStore:
    """Store five-minute rates in ``history`` and downsampled averages in ``archives``, both partitioned by date.

    ``history_ports`` tracks every port ever written to the history, so readers of a single partition
    can still identify ports with no data for that day.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.history = PartitionedTable(
            spark, f"{output}/history", HISTORY_SCHEMA, ["slot_date"]
        )
        self._archives = PartitionedTable(
            spark,
            f"{output}/archives",
            _AVERAGE_SCHEMA,
            ["resolution_s", "bucket_date"],
        )
        self._ports = SnapshotStore(spark, f"{output}/history_ports")

    def ports(self) -> DataFrame:
        """Return each port's latest ``slot``, scanning the stored rates if no port list exists yet."""
        if self._ports.current():
            return self._ports.read("ports", _PORT_SCHEMA)
        rates = (
            (self.history if self.history.exists() else self._archives)
            .read()
            .withColumnRenamed("bucket", "slot")
        )
        return rates.groupBy("port_name").agg(F.max("slot").alias("slot"))

    def _list_ports(self, df: DataFrame) -> None:
        slots = (
            self.ports().union(df.select("port_name", "slot"))
            if self._ports.current()
            else self.history.read()
        )
        self._ports.publish(
            ports=slots.groupBy("port_name").agg(F.max("slot").alias("slot"))
        )

    def replace_days(self, df: DataFrame, days: Iterable[date] | None = None) -> None:
        """Overwrite the date partitions present in ``df``, or exactly ``days`` if given.

        Each task writes one file per date it holds, so multi-day input should be sorted by date to avoid small files.
        """
        self.history.replace(df, covering=[[day] for day in days or ()])
        self._list_ports(self.history.read(days))

    def add(self, df: DataFrame) -> None:
        """Insert rates whose ``(slot, port_name)`` key is not already stored."""
        self.history.insert_new(df, ["slot", "port_name"])
        self._list_ports(df)

    def replace_averages(self, averages: DataFrame) -> DataFrame:
        """Overwrite the (resolution, date) partitions present in ``averages`` and return all archives."""
        dated_averages = averages.withColumn("bucket_date", day_of("bucket"))
        self._archives.replace(
            dated_averages.hint("rebalance", "resolution_s", "bucket_date")
        )
        return self._archives.read().drop("bucket_date")

    def resolutions(self) -> list[int]:
        return sorted(
            {
                *[SLOT_SECONDS] * self.history.exists(),
                *map(int, self._archives.folders()),
            }
        )

    def read(self, resolution: int, start: datetime, end: datetime) -> DataFrame:
        """Read rates at ``resolution`` for an inclusive date range, with ``slot`` as each interval's start."""
        if resolution == SLOT_SECONDS:
            return self.history.read(_list_partition_dates(self.history, start, end))
        days = _list_partition_dates(self._archives, start, end, resolution)
        averages = self._archives.read_folders([resolution, day] for day in days)
        return averages.withColumnsRenamed(
            {"bucket": "slot", "in_avg": "in_bps", "out_avg": "out_bps"}
        )
