"""Rate time series: history rows, downsampled rollups and the text report."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmeter.functions.columns import integer_divide
from linkmeter.functions.counters import DIRECTIONS, bit_rate
from linkmeter.functions.slots import (
    SLOT_SECONDS,
    format_asctime,
    day_of,
    floor_time,
    floor_to_hour,
)

HISTORY_SCHEMA = (
    "port_name string, slot timestamp, slot_date date, in_bps double, out_bps double"
)


def history_rows(rates: DataFrame) -> DataFrame:
    return rates.select(
        "port_name", "slot", day_of("slot").alias("slot_date"), "in_bps", "out_bps"
    )


def rate_resample(rates: DataFrame, resolutions: Sequence[int]) -> DataFrame:
    """Compute the mean and count of non-null rates per port and time bucket, at each resolution in seconds.

    Slots are pre-aggregated once at the greatest common divisor of the resolutions. Only those
    partial aggregates are exploded per resolution, after repartitioning by port.
    """
    if not resolutions or any(
        seconds <= 0 or seconds % SLOT_SECONDS for seconds in resolutions
    ):
        raise ValueError(
            f"resolutions must be positive multiples of {SLOT_SECONDS} seconds"
        )
    partial_aggs = rates.groupBy(
        "port_name", floor_time("slot", math.gcd(*resolutions)).alias("step")
    ).agg(
        *(
            F.sum(f"{direction}_measured").alias(f"{direction}_octets")
            for direction in DIRECTIONS
        ),
        *(
            F.count(f"{direction}_measured").alias(f"{direction}_slots")
            for direction in DIRECTIONS
        ),
    )
    return (
        partial_aggs.repartition("port_name")
        .withColumn("resolution_s", F.explode(F.lit(sorted(set(resolutions)))))
        .groupBy(
            "port_name",
            "resolution_s",
            floor_time("step", F.col("resolution_s")).alias("bucket"),
        )
        .agg(
            *(
                _mean_rate(
                    F.sum(f"{direction}_octets"), F.sum(f"{direction}_slots")
                ).alias(f"{direction}_avg")
                for direction in DIRECTIONS
            ),
            *(
                F.sum(f"{direction}_slots").alias(f"{direction}_known")
                for direction in DIRECTIONS
            ),
        )
    )


def hourly_rates(rates: DataFrame) -> DataFrame:
    """Compute the mean and peak of non-null rates per port and hour."""
    octet_cols = {direction: F.col(f"{direction}_measured") for direction in DIRECTIONS}
    return rates.groupBy("port_name", floor_to_hour("slot").alias("hour_start")).agg(
        F.count("*").alias("samples"),
        *(
            _mean_rate(F.sum(octets), F.count(octets)).alias(f"{direction}_avg")
            for direction, octets in octet_cols.items()
        ),
        *(
            bit_rate(F.max(octets)).alias(f"{direction}_max")
            for direction, octets in octet_cols.items()
        ),
    )


def _mean_rate(octets: Column, slot_count: Column) -> Column:
    return bit_rate(octets, slot_count * SLOT_SECONDS)


def recent_history(
    history: DataFrame,
    ports: DataFrame,
    first_slot: datetime,
    last_slot: datetime,
    step_seconds: int = SLOT_SECONDS,
) -> DataFrame:
    """Return one row per port every ``step_seconds`` in the range, with null rates for gaps in the history."""
    start_epoch, end_epoch = (
        F.unix_seconds(F.lit(ts)) for ts in (first_slot, last_slot)
    )
    grid = ports.select(
        "port_name",
        F.explode(F.sequence(start_epoch, end_epoch, F.lit(step_seconds))).alias(
            "slot"
        ),
    )
    history_in_range = history.filter(F.col("slot").between(first_slot, last_slot))
    return grid.withColumn("slot", F.timestamp_seconds("slot")).join(
        history_in_range.select("port_name", "slot", "in_bps", "out_bps"),
        ["port_name", "slot"],
        "left",
    )


def _format_rate(rate_col: str) -> Column:
    """Format a rate to two decimals like C's printf. Java's ``%.2f`` gets the last digits of huge values wrong."""
    integer_part = F.floor(rate_col)
    hundredths = F.rint((F.col(rate_col) - integer_part) * 100).cast("bigint")
    decimals = F.lpad((hundredths % 100).cast("string"), 2, "0")
    return F.coalesce(
        F.concat(integer_part + integer_divide(hundredths, 100), F.lit("."), decimals),
        F.lit("nan"),
    )


def rate_report_csv(history: DataFrame) -> DataFrame:
    """Add the report ``line``: the time and both rates, as in ``Fri Mar  1 03:55:00 2024,  812.40,     nan ``."""
    line = F.format_string(
        "%s,%8s,%8s ",
        format_asctime("slot"),
        _format_rate("in_bps"),
        _format_rate("out_bps"),
    )
    return history.withColumn("line", line)
