"""Reports on fleet traffic and sample data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkmeter.operators import capacity, quality, sketches, volumes
from linkmeter.operators.traps import extract_router_restarts
from linkmeter.plans.inputs import (
    read_loads,
    read_port_index,
    read_rates,
    read_samples,
    read_traps,
    read_volumes,
)
from linkmeter.sources.tables import Source, read_table

__all__ = [
    "top_ports_daily",
    "router_volume_rollup",
    "router_busy_hour",
    "link_utilization",
    "sample_gaps",
    "counter_discontinuities",
    "unbilled_volume",
    "approx_load_quantiles",
    "approx_polled_ports",
]


def top_ports_daily(spark: SparkSession, source: Source, count: int = 10) -> DataFrame:
    """Return each day's top ports by traffic volume, with their contract speeds."""
    daily_volumes = volumes.daily_volume(read_volumes(spark, source))
    return volumes.get_top_ports(
        daily_volumes, read_table(spark, source, "port_sources"), count
    )


def router_volume_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate traffic by router and day, with per-router and per-day subtotals and a grand total."""
    return volumes.rollup_router_volumes(read_volumes(spark, source, "routerip"))


def router_busy_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Find the busiest one-hour sliding window per router and day."""
    return capacity.router_busy_hour(read_rates(spark, source, "routerip"))


def link_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each port's daily load as a fraction of its physical interface speed."""
    speed_periods = capacity.link_speed_periods(read_table(spark, source, "mib_values"))
    return capacity.link_utilization(
        read_loads(spark, source), read_port_index(spark, source), speed_periods
    )


def sample_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find missed polls per port, distinguishing router outages from single-port gaps."""
    return quality.sample_gaps(read_samples(spark, source, "routerip"))


def counter_discontinuities(spark: SparkSession, source: Source) -> DataFrame:
    """Find counter decreases that caused lost volume and correlate them with router restart traps."""
    restarts = extract_router_restarts(read_traps(spark, source))
    return quality.counter_discontinuities(
        read_samples(spark, source, "routerip"), restarts
    )


def unbilled_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Compute traffic left unbilled by zero readings, counter wraps and resets, per port and month."""
    return quality.unbilled_volume(read_samples(spark, source))


def approx_load_quantiles(
    spark: SparkSession, source: Source, percents: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Estimate five-minute load percentiles per router and across the fleet."""
    return sketches.estimate_load_quantiles(
        read_loads(spark, source, "routerip"), percents
    )


def approx_polled_ports(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct count of responding ports per hour, per day and overall."""
    return sketches.estimate_distinct_ports(
        read_table(spark, source, "counter_samples")
    )
