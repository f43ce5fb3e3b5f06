"""Compute deltas, volumes and rates from raw counter readings.

Always apply ``get_slot_samples`` first. It deduplicates map-side and leaves at most 288 rows per
port and day, which bounds the partition size of downstream per-port windows. After
``repartition_readings_by_port``, it shares one shuffle with those windows and task size is bounded.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linkmeter.functions.columns import reusable
from linkmeter.functions.counters import (
    DIRECTIONS,
    bit_rate,
    counted_volume,
    exceeds,
    peak,
)
from linkmeter.functions.slots import (
    SLOT_SECONDS,
    add_seconds,
    day_of,
    seconds_between,
    floor_to_slot,
)
from linkmeter.operators.skew import repartition_with_duplicates

COUNTER_COLUMNS = ["in_octets", "out_octets"]


@reusable
def by_port() -> WindowSpec:
    return Window.partitionBy("port_name").orderBy("slot")


def filter_complete_readings(readings: DataFrame) -> DataFrame:
    """Keep the readings in which both counters are non-null."""
    return readings.filter(
        F.col("in_octets").isNotNull() & F.col("out_octets").isNotNull()
    )


def _latest_reading_agg(*extra_cols: str) -> Column:
    return F.max(F.struct("poll_ts", "sample_id", *COUNTER_COLUMNS, *extra_cols)).alias(
        "last"
    )


def _get_latest_per_slot(readings: DataFrame, *extra_cols: str) -> DataFrame:
    per_slot = filter_complete_readings(readings).groupBy(
        "port_name", floor_to_slot("poll_ts").alias("slot")
    )
    return per_slot.agg(_latest_reading_agg(*extra_cols)).select(
        "port_name", "slot", "last.*"
    )


def get_slot_samples(readings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest complete reading per port and slot, including ``poll_ts`` and ``extra_cols``."""
    return _get_latest_per_slot(readings, *extra_cols).drop("sample_id")


def repartition_readings_by_port(readings: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the columns ``get_slot_samples`` needs and repartition by port, scaling partitions with row count."""
    projected = readings.select(
        "port_name", "poll_ts", "sample_id", *COUNTER_COLUMNS, *extra_cols
    )
    return repartition_with_duplicates(
        projected,
        ["port_name"],
        lambda skewed: _get_latest_per_slot(skewed, *extra_cols),
    )


def get_slot_samples_since(readings: DataFrame, first_slot: datetime) -> DataFrame:
    """Return the samples from ``first_slot`` onward, plus each port's latest sample before it."""
    recent_slot = F.when(F.col("poll_ts") >= first_slot, floor_to_slot("poll_ts"))
    deduplicated = (
        filter_complete_readings(readings)
        .groupBy("port_name", recent_slot)
        .agg(_latest_reading_agg())
    )
    return deduplicated.select(
        "port_name", floor_to_slot("last.poll_ts").alias("slot"), "last.*"
    ).drop("sample_id")


def latest_slot_subquery(samples: DataFrame) -> Column:
    """Return the latest slot in the table as a scalar subquery."""
    return samples.agg(F.max("slot")).scalar()


def slot_range_aggs() -> list[Column]:
    """Return aggregate expressions for the first and last slot."""
    return [F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot")]


def get_poll_cycles(samples: DataFrame) -> DataFrame:
    """Return the distinct slots that have at least one sample."""
    return samples.select("slot").distinct()


def counter_shift(
    samples: DataFrame,
    fallback_cols: Mapping[str, str] | None = None,
    series: WindowSpec | None = None,
) -> DataFrame:
    """Compute counter deltas from each port's previous sample, regardless of gaps.

    Adds ``prev_slot``, ``prev_in``, ``prev_out`` and the signed ``in_delta`` and ``out_delta``.
    ``fallback_cols`` maps the ``prev_*`` columns to the columns that fill them in a port's first row.
    ``series`` overrides the ``by_port`` window, for tables that interleave other rows with the samples.
    """
    lag_sources = {
        "prev_slot": "slot",
        "prev_in": "in_octets",
        "prev_out": "out_octets",
    }
    lag_cols = {
        name: F.lag(source).over(series or by_port())
        for name, source in lag_sources.items()
    }
    for name, fallback_col in (fallback_cols or {}).items():
        lag_cols[name] = F.coalesce(lag_cols[name], fallback_col)
    delta_cols = {
        f"{direction}_delta": F.col(f"{direction}_octets") - F.col(f"prev_{direction}")
        for direction in DIRECTIONS
    }
    return samples.withColumns(lag_cols).withColumns(delta_cols)


def guarded_delta(deltas: DataFrame) -> DataFrame:
    """Add ``in_volume`` and ``out_volume``, the octets that count toward the traffic totals."""
    return deltas.withColumns(
        {
            f"{direction}_volume": counted_volume(
                f"{direction}_octets", f"prev_{direction}"
            )
            for direction in DIRECTIONS
        }
    )


def port_rate(deltas: DataFrame, elapsed: bool = False) -> DataFrame:
    """Add the rates used for accounting: ``in_bps``, ``out_bps`` and ``peak_bps``.

    Rates are negative after a counter reset, and inflated after a missed poll because the divisor
    ``seconds`` is fixed at one slot. Set ``elapsed`` to divide by the actual time between slots.
    """
    seconds = seconds_between("prev_slot", "slot") if elapsed else F.lit(SLOT_SECONDS)
    return deltas.withColumns(
        {
            "seconds": seconds,
            "in_bps": bit_rate("in_delta", seconds),
            "out_bps": bit_rate("out_delta", seconds),
            "peak_bps": bit_rate(peak("in_delta", "out_delta"), seconds),
        }
    )


def burst_detect(rates: DataFrame, ports: DataFrame) -> DataFrame:
    """Add ``over_contract``: whether the peak is strictly above a known contract speed."""
    with_speed = rates.join(
        ports.select("port_name", "contract_speed"), "port_name", "left"
    )
    is_over_contract = exceeds(
        peak("in_delta", "out_delta"), "contract_speed", F.col("seconds")
    )
    return with_speed.withColumn("over_contract", is_over_contract)


def with_measured_rates(deltas: DataFrame) -> DataFrame:
    """Add validated rates for history and statistics.

    ``in_measured`` and ``out_measured`` hold the octets for exactly one slot; ``in_bps`` and
    ``out_bps`` hold their rates. They are null after a gap, a counter decrease or a zero reading.
    """
    is_consecutive = seconds_between("prev_slot", "slot") == SLOT_SECONDS
    measured_cols = {
        f"{direction}_measured": F.when(
            is_consecutive
            & (F.col(f"{direction}_delta") >= 0)
            & (F.col(f"prev_{direction}") > 0),
            F.col(f"{direction}_delta"),
        )
        for direction in DIRECTIONS
    }
    return with_bit_rates(deltas.withColumns(measured_cols))


def compute_rates_by_day(samples: DataFrame) -> DataFrame:
    """Compute measured rates, range-partitioned by UTC day so that writing them by day needs no extra shuffle.

    A rate depends only on the preceding slot, so each day's last slot is duplicated into the next day.
    """
    days = F.array_distinct(
        F.array(day_of("slot"), day_of(add_seconds("slot", SLOT_SECONDS)))
    )
    with_day = samples.select(
        "port_name", "slot", *COUNTER_COLUMNS, F.explode(days).alias("day")
    )
    series = Window.partitionBy("day", "port_name").orderBy("slot")
    deltas = counter_shift(
        with_day.repartitionByRange("day", "port_name"), series=series
    )
    return with_measured_rates(
        deltas.filter(F.col("day") == day_of("slot")).drop("day")
    )


def with_bit_rates(measurements: DataFrame) -> DataFrame:
    """Add ``in_bps`` and ``out_bps``, computed from the octet counts ``in_measured`` and ``out_measured``."""
    return measurements.withColumns(
        {
            f"{direction}_bps": bit_rate(f"{direction}_measured")
            for direction in DIRECTIONS
        }
    )


def compute_slot_loads(rates: DataFrame) -> DataFrame:
    """Keep the slots measured in both directions and add the larger value as ``load_octets`` and ``load_bps``."""
    load = F.greatest("in_measured", "out_measured")
    complete_rates = rates.dropna(subset=["in_measured", "out_measured"])
    return complete_rates.withColumns({"load_octets": load, "load_bps": bit_rate(load)})
