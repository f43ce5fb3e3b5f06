"""Router and link utilization metrics for capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkmeter.functions.columns import or_zero
from linkmeter.functions.counters import bit_rate
from linkmeter.functions.oids import IF_HIGH_SPEED, is_cell_of, is_under, last_arc
from linkmeter.functions.slots import HOUR_SECONDS, SLOT_SECONDS, day_of
from linkmeter.operators.skew import join_aggregated


def router_busy_hour(rates: DataFrame) -> DataFrame:
    """Return each router's busiest rolling hour (twelve slots) per day, dating each window by its last slot."""
    traffic = rates.groupBy("routerip", "slot").agg(
        (or_zero(F.sum("in_measured")) + or_zero(F.sum("out_measured"))).alias("octets")
    )
    router_window = Window.partitionBy("routerip").orderBy(F.unix_seconds("slot"))
    rolling_totals = traffic.withColumn(
        "total",
        F.sum("octets").over(
            router_window.rangeBetween(SLOT_SECONDS - HOUR_SECONDS, 0)
        ),
    )
    return rolling_totals.groupBy("routerip", day_of("slot").alias("slot_date")).agg(
        F.min_by("slot", F.struct(-F.col("total"), "slot")).alias("last_slot"),
        bit_rate(F.max("total"), HOUR_SECONDS).alias("mean_bps"),
    )


def link_speed_periods(snmp_values: DataFrame) -> DataFrame:
    """Return the periods during which an interface reported a constant positive speed, ``link_bps``.

    Consecutive snapshots with the same speed are merged, so most interfaces have one open-ended period.
    """
    speeds = (
        snmp_values.filter(
            is_under("oid", IF_HIGH_SPEED) & is_cell_of("oid", IF_HIGH_SPEED)
        )
        .groupBy(
            "routerip",
            last_arc("oid").alias("snmpid"),
            F.col("snap_ts").alias("valid_from"),
        )
        .agg(or_zero(F.max_by("num", "value_id")).alias("mbps"))
    )
    interface_window = Window.partitionBy("routerip", "snmpid").orderBy("valid_from")
    flagged_speeds = speeds.withColumn(
        "repeats", F.lag("mbps").over(interface_window).eqNullSafe(F.col("mbps"))
    )
    return (
        flagged_speeds.filter(~F.col("repeats"))
        .withColumn("valid_until", F.lead("valid_from").over(interface_window))
        .filter(F.col("mbps") > 0)
        .withColumn("link_bps", F.col("mbps").cast("double") * 1_000_000)
        .drop("mbps", "repeats")
    )


def link_utilization(
    loads: DataFrame, port_index: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compute mean and peak load per port and day, as a fraction of the link speed valid at each slot."""
    port_periods = join_aggregated(port_index, periods, ["routerip", "snmpid"])
    slot = F.col("slot")
    valid_until = F.col("valid_until")
    utilization = F.col("load_bps") / F.col("link_bps")
    return (
        loads.join(port_periods, "port_name")
        .filter(
            (slot >= F.col("valid_from"))
            & (valid_until.isNull() | (slot < valid_until))
        )
        .groupBy("port_name", day_of("slot").alias("slot_date"))
        .agg(
            F.count("*").alias("slots"),
            F.avg(utilization).alias("mean_utilization"),
            F.max(utilization).alias("peak_utilization"),
        )
    )
