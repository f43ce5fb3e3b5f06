"""Tables for streams that accept arbitrarily late data.

These streams cannot use a watermark, and without one their state would grow unbounded. Instead, rows
are appended to a log on disk, and each micro-batch recomputes only the keys it affects from their
slots. The recomputation is idempotent, so replaying a batch after a restart is safe.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmeter.functions.columns import integer_divide
from linkmeter.functions.slots import (
    HOUR_SECONDS,
    SLOT_SECONDS,
    add_seconds,
    day_of,
    from_epoch,
    floor_to_hour,
    hour_of_day,
    floor_to_slot,
)
from linkmeter.sources.partitioned import PartitionedTable

# Slots are identified by their start time in epoch seconds.
Slots = Collection[int]

_QUARTER_HOUR_SECONDS = 900


def collect_affected_slots(
    df: DataFrame, time_col: str, before: int = 0, after: int = 0
) -> set[int]:
    """Return the slots spanning ``before`` seconds before to ``after`` seconds after each row's timestamp."""
    first_slot, last_slot = (
        F.unix_seconds(floor_to_slot(add_seconds(time_col, offset)))
        for offset in (-before, after)
    )
    slot_ranges = df.select(first_slot, last_slot).distinct().collect()
    return {
        slot
        for start, end in slot_ranges
        for slot in range(start, end + 1, SLOT_SECONDS)
    }


def include_adjacent_slots(slots: Slots) -> set[int]:
    return {
        slot + offset for slot in slots for offset in (-SLOT_SECONDS, 0, SLOT_SECONDS)
    }


def filter_by_slots(df: DataFrame, time_col: str, slots: Slots) -> DataFrame:
    # Build a single SQL string to avoid one JVM call per value.
    in_list = ", ".join(map(str, slots)) or "null"
    return df.filter(
        f"unix_seconds({time_col}) - pmod(unix_seconds({time_col}), {SLOT_SECONDS}) IN ({in_list})"
    )


class EventLog:
    """An append-only table partitioned by day. Replaying a batch writes duplicate rows."""

    def __init__(self, spark: SparkSession, path: str, schema: str, time_col: str):
        self._table = PartitionedTable(
            spark, path, f"{schema}, epoch_hour bigint, day date", ["day"]
        )
        self._time = time_col

    def append(self, df: DataFrame) -> None:
        dated = df.withColumns(
            {
                "epoch_hour": F.unix_seconds(floor_to_hour(self._time)),
                "day": day_of(self._time),
            }
        )
        self._table.append(dated.hint("rebalance", "day"))

    def read(self, slots: Slots) -> DataFrame:
        """Read the rows in ``slots``, listing only their day partitions and skipping files for other times."""
        day_rows = self._table.read({from_epoch(slot).date() for slot in slots})
        hour_rows = day_rows.filter(
            F.col("epoch_hour").isin({slot - slot % HOUR_SECONDS for slot in slots})
        )
        start = from_epoch(min(slots, default=0))
        end = from_epoch(max(slots, default=0) + SLOT_SECONDS)
        in_range = hour_rows.filter(F.col(self._time).between(start, end))
        return filter_by_slots(in_range, self._time, slots).drop("epoch_hour", "day")


class HourlyTable:
    """A result table partitioned by day and hour, and optionally by quarter hour for frequently updated data."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time_col: str,
        quarters: bool = False,
    ):
        self._levels: dict[str, Column] = {
            "day": day_of(time_col),
            "hour": hour_of_day(time_col),
        }
        schema += ", day date, hour int"
        if quarters:
            seconds_into_hour = F.pmod(F.unix_seconds(time_col), F.lit(HOUR_SECONDS))
            self._levels["quarter"] = integer_divide(
                seconds_into_hour, _QUARTER_HOUR_SECONDS
            ).cast("int")
            schema += ", quarter int"
        self._table = PartitionedTable(spark, path, schema, list(self._levels))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``."""
        self._table.replace(
            df.withColumns(self._levels).hint("rebalance", *self._levels)
        )

    def upsert(self, df: DataFrame, key_columns: Sequence[str], slots: Slots) -> None:
        """Insert new rows and update changed ones. The rows and their previous versions must fall within ``slots``."""
        starts = map(from_epoch, slots)
        partitions = {
            (start.date(), start.hour, start.minute * 60 // _QUARTER_HOUR_SECONDS)
            for start in starts
        }
        self._table.upsert(df.withColumns(self._levels), key_columns, partitions)

    def read(self) -> DataFrame:
        return self._table.read().drop(*self._levels)
