"""Jobs that store five-minute rates and report on them."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmeter.concurrency import run_concurrently
from linkmeter.functions.slots import (
    HOUR_SECONDS,
    SLOT_SECONDS,
    TimestampLike,
    collect_timestamp,
    from_epoch,
    to_utc_datetime,
)
from linkmeter.operators import history, samples
from linkmeter.plans.inputs import read_rates
from linkmeter.plans.rate_store import RateStore
from linkmeter.scratch import (
    discards_scratch,
    materialize,
    new_scratch_dir,
    scratch_scope,
)
from linkmeter.sources.exports import export_tab_separated
from linkmeter.sources.tables import Source, resolve_locations, read_table

__all__ = [
    "sample_compact",
    "rate_history_write",
    "rate_history_reload",
    "rate_history_store",
    "rate_resample",
    "recent_history",
    "rate_range_fetch",
    "rate_report_csv",
    "last_hour_report",
]

_SLOT_DURATION = timedelta(seconds=SLOT_SECONDS)
_DAY = timedelta(days=1)


def _read_rates_by_day(spark: SparkSession, source: Source) -> DataFrame:
    readings = read_table(spark, source, "counter_samples", verify=True)
    return samples.compute_rates_by_day(samples.get_slot_samples(readings))


def _build_history(readings: DataFrame) -> DataFrame:
    return history.history_rows(
        samples.with_measured_rates(
            samples.counter_shift(samples.get_slot_samples(readings))
        )
    )


def _build_history_between(
    readings: DataFrame, start: datetime, stop: datetime
) -> DataFrame:
    """Build history for ``[start, stop)``. A rate needs only the previous slot, so nothing earlier is read."""
    poll_ts = F.col("poll_ts")
    return _build_history(
        readings.filter((poll_ts >= start - _SLOT_DURATION) & (poll_ts < stop))
    ).filter(F.col("slot") >= start)


def _get_latest_poll_time(readings: DataFrame) -> datetime:
    """Return the timestamp of the latest complete reading, or the epoch if there is none."""
    return collect_timestamp(
        samples.filter_complete_readings(readings), F.max("poll_ts")
    ) or from_epoch(0)


def _floor_timestamp(ts: datetime, seconds: int) -> datetime:
    return ts - (ts - from_epoch(0)) % timedelta(seconds=seconds)


def _slot_range(end: datetime, lookback: int) -> tuple[datetime, datetime]:
    """Return the first and last slot of the ``lookback``-second window ending with the slot that contains ``end``."""
    if lookback < SLOT_SECONDS:
        raise ValueError(
            f"lookback must be at least one slot of {SLOT_SECONDS} seconds"
        )
    last = _floor_timestamp(end, SLOT_SECONDS)
    return last - (lookback // SLOT_SECONDS - 1) * _SLOT_DURATION, last


def _export_report(rates: DataFrame, path: str) -> DataFrame:
    report = materialize(history.rate_report_csv(rates))
    lines = report.repartition("port_name").sortWithinPartitions("port_name", "slot")
    export_tab_separated(lines.select("port_name", "line"), path)
    return report


def sample_compact(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    table: str | None = None,
    buckets: int = 0,
) -> DataFrame:
    """Deduplicate samples by port and slot, and save them as a new catalog ``table`` bucketed by port.

    A report on the raw archive shuffles it twice. Passing this table as ``compacted`` avoids the
    shuffles for per-port operations, which pays off once a month's reports are run together. By default
    there is one bucket per shuffle partition.
    """
    table = table or f"slot_samples_{uuid.uuid4().hex}"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    deduped = samples.get_slot_samples(
        read_table(spark, source, "counter_samples", verify=True), "routerip"
    )
    writer = (
        deduped.repartition(buckets, "port_name")
        .write.bucketBy(buckets, "port_name")
        .sortBy("port_name", "slot")
    )
    writer.saveAsTable(
        table, format="parquet", path=f"{output or new_scratch_dir(spark)}/{table}"
    )
    return spark.table(table)


def rate_history_write(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rates: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the ``history`` partition of each day in the archive, and return the full history.

    Pass ``rates`` to reuse a precomputed ``compute_rates_by_day`` result for the source.
    """
    store = RateStore(spark, output or new_scratch_dir(spark))
    store.replace_days(
        history.history_rows(
            _read_rates_by_day(spark, source) if rates is None else rates
        )
    )
    return store.history.read()


@discards_scratch
def rate_history_reload(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    day: date | str | None = None,
) -> DataFrame:
    """Overwrite one UTC day of ``history``, by default the latest, and return the full history."""
    readings = read_table(spark, source, "counter_samples", verify=True)
    start = to_utc_datetime(str(day or _get_latest_poll_time(readings).date()))
    store = RateStore(spark, output or new_scratch_dir(spark))
    store.replace_days(
        _build_history_between(readings, start, start + _DAY), [start.date()]
    )
    return store.history.read()


def rate_history_store(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the whole archive into ``history``, partitioned by day, and return the full history.

    New samples keep arriving during a long load, so the latest day is reloaded at the end.
    """
    output = output or new_scratch_dir(spark)
    rate_history_write(spark, source, output)
    return rate_history_reload(spark, source, output)


def rate_resample(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    resolutions: tuple[int, ...] = (1800, 7200, 86400),
    rates: DataFrame | None = None,
) -> DataFrame:
    """Write average rates (half-hour, two-hour and daily by default) to ``archives`` by resolution and day.

    Partitions for the days in the source are overwritten, and older ones are kept. Returns all archives.
    Pass ``rates`` to reuse the source's precomputed measured rates.
    """
    averages = history.rate_resample(
        read_rates(spark, source) if rates is None else rates, resolutions
    )
    return RateStore(spark, output or new_scratch_dir(spark)).replace_averages(averages)


def fill_rate_store(spark: SparkSession, source: Source, output: str) -> None:
    """Write both ``history`` and ``archives`` in a single pass over the samples."""
    with scratch_scope(spark):
        measured = _read_rates_by_day(spark, source).select(
            "port_name", "slot", "in_measured", "out_measured"
        )
        rates = samples.with_bit_rates(materialize(measured))
        run_concurrently(
            spark,
            lambda: rate_history_write(spark, source, output, rates=rates),
            lambda: rate_resample(spark, source, output, rates=rates),
        )


def recent_history(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    end: TimestampLike | None = None,
    lookback: int = HOUR_SECONDS,
) -> DataFrame:
    """Return the most recent slots of ``history``, sorted by port and slot, with null rates for missing slots.

    Every port in the store is included, however long it has been inactive, but only the days in range
    are read. ``end`` defaults to the store's latest slot. If the store does not exist, it is written first.
    """
    output = output or new_scratch_dir(spark)
    store = RateStore(spark, output)
    if not store.history.exists():
        rate_history_write(spark, source, output)
    ports = store.ports()
    first, last = _slot_range(
        to_utc_datetime(
            end or collect_timestamp(ports, F.max("slot")) or from_epoch(0)
        ),
        lookback,
    )
    recent = history.recent_history(
        store.read(SLOT_SECONDS, first, last), ports, first, last
    )
    return recent.orderBy("port_name", "slot")


def rate_range_fetch(
    spark: SparkSession,
    source: Source,
    start: TimestampLike,
    end: TimestampLike,
    resolution: int = SLOT_SECONDS,
) -> DataFrame:
    """Return each port's average rates for ``[start, end)`` at the stored resolution closest to ``resolution``.

    The source is the ``output`` of the jobs that write history and archives; it is not modified, and no
    samples are read. Ties go to the finer resolution. Each interval that overlaps the range has its
    rates averaged over the whole interval, or nulls if there is no data.
    """
    store_path = resolve_locations(source).measurements
    store, start, end = (
        RateStore(spark, store_path),
        to_utc_datetime(start),
        to_utc_datetime(end),
    )
    if end <= start:
        raise ValueError("a range must end after its start")
    if not (stored_resolutions := store.resolutions()):
        raise FileNotFoundError(f"there are no stored rates in {store_path}")
    seconds = min(stored_resolutions, key=lambda candidate: abs(candidate - resolution))
    first, last = (
        _floor_timestamp(ts, seconds) for ts in (start, end - timedelta.resolution)
    )
    rates = history.recent_history(
        store.read(seconds, first, last), store.ports(), first, last, seconds
    )
    return rates.select(
        "port_name",
        F.lit(seconds).alias("resolution_s"),
        F.col("slot").alias("bucket"),
        "in_bps",
        "out_bps",
    )


def rate_report_csv(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export one text line per sampled slot of the archive to ``full_report``, in ``last_hour_report`` format."""
    rates = _build_history(read_table(spark, source, "counter_samples")).drop(
        "slot_date"
    )
    return _export_report(rates, f"{output or new_scratch_dir(spark)}/full_report")


def last_hour_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    end: TimestampLike | None = None,
    lookback: int = HOUR_SECONDS,
) -> DataFrame:
    """Export each port's five-minute averages as text lines, for the ``lookback`` seconds up to ``end``.

    ``end`` defaults to the latest sample. In the files under ``report``, each line is prefixed with
    the port name and a tab, and lines are grouped by port and sorted by time.
    """
    readings = read_table(spark, source, "counter_samples")
    latest_polls = materialize(
        samples.filter_complete_readings(readings)
        .groupBy("port_name")
        .agg(F.max("poll_ts").alias("newest"))
    )
    first, last = _slot_range(
        to_utc_datetime(
            end or collect_timestamp(latest_polls, F.max("newest")) or from_epoch(0)
        ),
        lookback,
    )
    recent = history.recent_history(
        _build_history_between(readings, first, last + _SLOT_DURATION),
        latest_polls,
        first,
        last,
    )
    return _export_report(recent, f"{output or new_scratch_dir(spark)}/report")
