"""Traffic aggregations over the output of ``guarded_delta``. Each volume is attributed to its own row's slot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkmeter.functions.counters import octet_total
from linkmeter.functions.slots import billing_period, day_of
from linkmeter.operators.samples import slot_range_aggs


def daily_volume(volumes: DataFrame, tz: str = "UTC") -> DataFrame:
    return volumes.groupBy("port_name", day_of("slot", tz).alias("slot_date")).agg(
        F.count("*").alias("samples"),
        octet_total("in_volume").alias("input_day"),
        octet_total("out_volume").alias("output_day"),
    )


def period_volume(
    volumes: DataFrame, now: Column, start_day: int = 1, tz: str = "UTC"
) -> DataFrame:
    """Sum traffic per port and billing period. A period is ``closed`` once ``now`` falls in a later period."""
    totals = volumes.groupBy(
        "port_name", billing_period("slot", start_day, tz).alias("period_start")
    ).agg(
        octet_total("in_volume").alias("input_period"),
        octet_total("out_volume").alias("output_period"),
        *slot_range_aggs(),
    )
    return totals.withColumn(
        "closed", F.col("period_start") < billing_period(now, start_day, tz)
    )


def restate_daily_totals(booked: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Upsert recomputed daily totals into the booked totals, returning old and new values and each row's ``action``."""
    join_keys = ["port_name", "slot_date"]
    existing = booked.select(
        *join_keys,
        F.col("input_day").alias("booked_in"),
        F.col("output_day").alias("booked_out"),
    )
    has_changed = (F.col("input_day") != F.col("booked_in")) | (
        F.col("output_day") != F.col("booked_out")
    )
    action = (
        F.when(F.col("booked_in").isNull(), "inserted")
        .when(has_changed, "updated")
        .otherwise("unchanged")
    )
    return existing.join(recomputed, join_keys, "full").select(
        *existing.columns,
        F.coalesce("input_day", "booked_in").alias("input_day"),
        F.coalesce("output_day", "booked_out").alias("output_day"),
        action.alias("action"),
    )


def get_top_ports(daily_totals: DataFrame, ports: DataFrame, top_n: int) -> DataFrame:
    """Return each day's ``top_n`` ports by traffic. Spark applies the limit in every task before shuffling by day."""
    active_ports = daily_totals.withColumn(
        "octets", F.col("input_day") + F.col("output_day")
    ).filter(F.col("octets") > 0)
    rank = F.row_number().over(
        Window.partitionBy("slot_date").orderBy(F.desc("octets"), "port_name")
    )
    return (
        active_ports.withColumn("place", rank)
        .filter(F.col("place") <= top_n)
        .join(ports.select("port_name", "contract_speed"), "port_name", "left")
        .select("slot_date", "place", "port_name", "octets", "contract_speed")
    )


def rollup_router_volumes(volumes: DataFrame) -> DataFrame:
    """Sum traffic by router and day. A null router or day marks a total across that dimension."""
    volume_aggs = [
        octet_total(name).alias(name) for name in ("in_volume", "out_volume")
    ]
    port_days = volumes.groupBy(
        "port_name", "routerip", day_of("slot").alias("slot_date")
    ).agg(*volume_aggs)
    cubed = port_days.cube("routerip", "slot_date").agg(
        F.count_distinct("port_name").alias("ports"), *volume_aggs
    )
    # A cube over empty input has no grand total row, so add a row of zeros to guarantee one.
    zero_total = volumes.sparkSession.sql(
        "SELECT 0 AS ports, 0 AS in_volume, 0 AS out_volume"
    )
    grouped = cubed.unionByName(zero_total, allowMissingColumns=True).groupBy(
        "routerip", "slot_date"
    )
    return grouped.agg(F.sum("ports").alias("ports"), *volume_aggs)
