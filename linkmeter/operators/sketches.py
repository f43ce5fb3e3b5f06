"""Fleet-wide estimates from fixed-size mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmeter.functions.slots import DAY_SECONDS, floor_time, floor_to_hour
from linkmeter.operators.samples import filter_complete_readings

# Gives a rank error of 0.05 percent.
_QUANTILE_ACCURACY = 2000
# 2^14 registers give a standard error of 0.8 percent.
_HLL_LOG_REGISTERS = 14
_SKETCH_PARTITIONS = 256


def estimate_load_quantiles(loads: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Estimate load percentiles per router and across all routers (the rows with a null ``routerip``)."""
    fractions = [percent / 100 for percent in percents]
    quantiles = loads.rollup("routerip").agg(
        F.count("*").alias("loads"),
        F.percentile_approx("load_bps", fractions, _QUANTILE_ACCURACY).alias(
            "load_bps"
        ),
    )
    percentile_pairs = F.arrays_zip(F.lit(list(percents)).alias("pct"), "load_bps")
    return quantiles.select("routerip", "loads", F.inline(percentile_pairs)).select(
        "routerip", "pct", "loads", "load_bps"
    )


def estimate_distinct_ports(readings: DataFrame) -> DataFrame:
    """Estimate the number of distinct ports with a nonzero reading per hour, per day and overall.

    HyperLogLog sketches are built in one pass at hourly grain, then merged for the daily and overall counts.
    """
    nonzero_readings = filter_complete_readings(readings).filter(
        (F.col("in_octets") > 0) | (F.col("out_octets") > 0)
    )
    # Hash the port name because the sketch ignores empty strings.
    hourly_sketches = nonzero_readings.groupBy(
        floor_to_hour("poll_ts").alias("hour")
    ).agg(F.hll_sketch_agg(F.xxhash64("port_name"), _HLL_LOG_REGISTERS).alias("sketch"))
    estimates = (
        hourly_sketches.withColumn("day", floor_time("hour", DAY_SECONDS))
        .rollup("day", "hour")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("ports"))
    )
    grain = (
        F.when(F.col("hour").isNotNull(), "hour")
        .when(F.col("day").isNotNull(), "day")
        .otherwise("all")
    )
    return estimates.select(
        grain.alias("grain"), F.coalesce("hour", "day").alias("period_start"), "ports"
    )


def find_frequent_senders(
    packets: DataFrame, share_denominator: int = 200
) -> DataFrame:
    """Find heavy hitters: all senders above a ``1 / share_denominator`` share of packets, and none below half of it.

    The input is sketched in buckets so that no single task merges every sketch. Each bucket reports
    senders with at least a tenth of the target share of its rows, which bounds the total error to a
    quarter of the target share. The filter threshold is therefore three quarters of that share.
    """
    top_k = F.call_function(
        "approx_top_k",
        F.col("device"),
        F.lit(10 * share_denominator),
        F.lit(30 * share_denominator),
    )
    top_k_per_bucket = packets.groupBy(F.spark_partition_id() % _SKETCH_PARTITIONS).agg(
        top_k.alias("frequent")
    )
    return (
        top_k_per_bucket.select(F.inline("frequent").alias("device", "estimate"))
        .groupBy("device")
        .agg(F.sum("estimate").alias("estimate"))
        .withColumn("total", packets.agg(F.count("device")).scalar())
        .filter(F.col("estimate") * 4 * share_denominator > F.col("total") * 3)
    )
