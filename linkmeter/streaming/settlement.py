"""Buffers incoming readings until their slot is complete.

Accounting requires each port's slots in order and exactly once, but readings can be late or
duplicated. The latest reading per key and slot is therefore buffered in a small table, and a slot
is finalized for all keys together once the watermark passes it.

A watermarked aggregation would do the same, but its watermark only advances between micro-batches.
The entire backlog after downtime would pass through the state store, and rows behind the watermark
would be dropped. Here only open slots are buffered, and every late row is retained.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmeter.concurrency import run_concurrently
from linkmeter.functions.columns import is_true
from linkmeter.functions.slots import SLOT_SECONDS, add_seconds, day_of
from linkmeter.operators.skew import repartition_with_duplicates, join_lookup
from linkmeter.scratch import materialize, materialize_with_count, scratch_scope
from linkmeter.sources.partitioned import PartitionedTable
from linkmeter.sources.snapshots import SnapshotStore
from linkmeter.streaming.runner import StreamRun

# Receives complete slots in order. The same slots may be replayed after a failure.
FinalizeHandler = Callable[[DataFrame], None]

_PROGRESS_SCHEMA = "batch_id bigint, settled_through bigint"


@dataclass(frozen=True)
class ReadingLayout:
    """Column roles for a reading, in addition to ``slot`` and ``poll_ts``."""

    keys: Sequence[str]
    # Deduplication keeps the greatest reading per key and slot, ordered by ``poll_ts`` and then these columns.
    identity: Sequence[str]
    values: Sequence[str]
    arrived: str


class Settlement:
    """Buffers open slots under ``held`` and writes late readings under ``late``.

    Arrival timestamps must come from a single reliable clock.
    """

    def __init__(
        self,
        run: StreamRun,
        layout: ReadingLayout,
        lateness_seconds: int,
        on_finalize: FinalizeHandler,
    ):
        self._run = run
        self._layout = layout
        self._lateness = lateness_seconds
        self._settle = on_finalize
        self._held = SnapshotStore(run.spark, f"{run.output}/held")
        progress = (
            self._held.has("progress")
            and self._held.read("progress", _PROGRESS_SCHEMA).first()
        )
        self._last_batch, self._settled_through = progress or (-1, None)

    def take(self, readings: DataFrame, batch_id: int) -> None:
        """Buffer a micro-batch and finalize slots ending at least ``lateness_seconds`` before the latest arrival."""
        if batch_id <= self._last_batch:
            return
        slot = F.unix_seconds("slot")
        arrival_ts = F.col(self._layout.arrived)
        is_late = (arrival_ts > add_seconds("poll_ts", self._lateness)) | is_true(
            slot <= self._settled_through
        )
        merged_df, _ = run_concurrently(
            self._run.spark,
            lambda: materialize(self._merged(readings.filter(~is_late))),
            lambda: self._set_aside(readings.filter(is_late)),
        )
        slot_cutoff = (
            F.unix_seconds(self._now(merged_df)) - self._lateness - SLOT_SECONDS
        )
        min_slot = merged_df.agg(F.min(slot).alias("oldest"))
        min_slot, watermark = min_slot.select(
            "oldest", F.greatest(slot_cutoff, F.lit(self._settled_through))
        ).first()
        if None not in (min_slot, watermark) and min_slot <= watermark:
            self._settle(merged_df.filter(slot <= watermark))
        self._hold(merged_df.filter(~is_true(slot <= watermark)), batch_id, watermark)

    def finish(self) -> None:
        """Finalize the remaining open slots at the end of all input."""
        if self._run.final and self._held.has("readings"):
            buffer_df = self._held.read("readings")
            slot = F.unix_seconds("slot")
            max_slot = self._last_credible(
                sorted(
                    ts for (ts,) in buffer_df.select(slot).dropna().distinct().collect()
                )
            )
            if max_slot is not None:
                with scratch_scope(self._run.spark):
                    self._settle(buffer_df.filter(slot <= max_slot))
                self._hold(
                    buffer_df.filter(slot > max_slot), self._last_batch, max_slot
                )

    def _now(self, readings: DataFrame) -> Column:
        return readings.agg(F.max(self._layout.arrived)).scalar()

    def _last_credible(self, slots: list[int]) -> int | None:
        return max(slots, default=None)

    def _merged(self, readings: DataFrame) -> DataFrame:
        layout = self._layout
        group_cols = [*layout.keys, "slot"]
        fields = list(
            dict.fromkeys(["poll_ts", *layout.identity, *layout.values, layout.arrived])
        )
        valid_df = readings.dropna(subset=list(layout.values)).select(
            *group_cols, *fields
        )
        combined_df = valid_df.union(self._held.read("readings", valid_df.schema))

        def get_latest_per_slot(df: DataFrame) -> DataFrame:
            return (
                df.groupBy(*group_cols)
                .agg(F.max(F.struct(*fields)).alias("last"))
                .select(*group_cols, "last.*")
            )

        return get_latest_per_slot(
            repartition_with_duplicates(combined_df, layout.keys, get_latest_per_slot)
        )

    def _set_aside(self, late_df: DataFrame) -> None:
        dated_df, row_count = materialize_with_count(
            late_df.distinct().withColumn("slot_date", day_of("slot"))
        )
        if row_count:
            table = PartitionedTable(
                self._run.spark,
                f"{self._run.output}/late",
                dated_df.schema,
                ["slot_date"],
            )
            table.insert_new(dated_df, self._layout.identity)

    def _hold(self, readings: DataFrame, batch_id: int, watermark: int | None) -> None:
        progress = self._run.spark.range(1, numPartitions=1).select(
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.lit(watermark).cast("bigint").alias("settled_through"),
        )
        self._held.publish(readings=readings, progress=progress)
        self._last_batch, self._settled_through = batch_id, watermark


class QuorumSlotFinalizer(Settlement):
    """Finalizes slots for readings timestamped by multiple clocks, any of which may be wrong.

    Only readings from known ``routers`` are used. The watermark advances only when a slot has readings from
    ``quorum_percent`` of them, with a minimum of two if at least two exist. Future-dated readings stay
    buffered until the other routers catch up. Without a quorum, slots stay buffered and none are dropped.

    At the end of the input, slots need no quorum if they continue without a large gap from the watermark
    or from ``get_account_watermark()``, the time in epoch seconds that the accounts had already reached.
    """

    def __init__(
        self,
        run: StreamRun,
        layout: ReadingLayout,
        lateness_seconds: int,
        on_finalize: FinalizeHandler,
        routers: Callable[[], DataFrame],
        quorum_percent: int,
        get_account_watermark: Callable[[], int | None],
    ):
        super().__init__(run, layout, lateness_seconds, on_finalize)
        self._routers = routers
        self._percent = quorum_percent
        self._quorum = 0
        self._accounted_through = get_account_watermark

    def take(self, readings: DataFrame, batch_id: int) -> None:
        routers, router_count = materialize_with_count(
            self._routers().select("routerip").distinct()
        )
        self._quorum = max(
            min(router_count, 2), math.ceil(router_count * self._percent / 100)
        )
        super().take(
            join_lookup(
                readings, routers, ["routerip"], self._layout.identity[0], "left_semi"
            ),
            batch_id,
        )

    def finish(self) -> None:
        """Finalize open slots and warn about readings left buffered beyond a large time gap.

        Raise instead if nothing has been finalized and more than one poll remains.
        """
        super().finish()
        if self._run.final and self._held.has("readings"):
            pending, polls = (
                self._held.read("readings")
                .agg(F.count("*"), F.count_distinct("routerip", "slot"))
                .first()
            )
            message = f"{pending} readings are left unposted under {self._run.output}/held: no quorum confirms their time"
            if polls > 1 and self._settled_through is None:
                raise RuntimeError(message)
            if pending:
                warnings.warn(message, RuntimeWarning, stacklevel=2)

    def _now(self, readings: DataFrame) -> Column:
        slot_stats = readings.groupBy("slot").agg(
            F.count_distinct("routerip").alias("routers"),
            F.max(self._layout.arrived).alias("newest"),
        )
        return (
            slot_stats.filter(F.col("routers") >= self._quorum)
            .agg(F.max("newest"))
            .scalar()
        )

    def _last_credible(self, slots: list[int]) -> int | None:
        """Return the latest slot reachable from the watermark without a large gap.

        Clock skew is tolerated equally in both directions, and each accepted slot can advance the watermark.
        """
        watermarks = [
            ts
            for ts in (self._settled_through, self._accounted_through())
            if ts is not None
        ]
        if not watermarks:
            return None
        watermark, max_slot = max(watermarks), None
        for slot in slots:
            if slot > watermark + 2 * (self._lateness + SLOT_SECONDS):
                break
            watermark, max_slot = max(watermark, slot), slot
        return max_slot
