"""Helpers for starting a streaming query and awaiting its termination."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linkmeter.scratch import materialize_with_count, new_scratch_dir, scratch_scope
from linkmeter.sources.tables import Source, stream_table

# Called with a micro-batch and its batch ID. The same batch is replayed after a failure.
BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming job.

    ``files_per_batch`` limits the size of each micro-batch. With an ``interval`` such as ``"1 minute"``
    the job keeps running. ``final`` marks the end of the input, so slots still waiting for late
    rows are finalized once the job has caught up.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    final: bool = False


# Treat the available data as the complete input. To resume later from the same output, pass ``Pace()``.
DRAIN_TRIGGER = Pace(final=True)


class StreamRun:
    """A single run of a streaming job. It cannot be resumed unless ``output`` is set."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str | None,
        trigger_config: Pace,
    ):
        self.spark = spark
        self.source = source
        self._pace = trigger_config
        self.final = trigger_config.final
        self.output = output or new_scratch_dir(spark)

    def follow(self, table: str) -> DataFrame:
        return stream_table(self.spark, self.source, table, self._pace.files_per_batch)

    def execute(
        self, df: DataFrame, step: BatchHandler, output_mode: str = "append"
    ) -> None:
        """Pass each micro-batch to ``step`` until the input is drained or the query is stopped."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                step(batch, batch_id)

        trigger = (
            {"processingTime": self._pace.interval}
            if self._pace.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .trigger(**trigger)
        )
        query = writer.start(checkpointLocation=f"{self.output}/_progress")
        try:
            query.awaitTermination()
        finally:
            query.stop()


def computed_once(step: BatchHandler) -> BatchHandler:
    """Materialize each batch so that ``step`` can reuse it without recomputation. Empty batches are skipped."""

    def wrapper(batch: DataFrame, batch_id: int) -> None:
        batch, row_count = materialize_with_count(batch)
        if row_count:
            step(batch, batch_id)

    return wrapper
