"""Percentile billing on the output of ``compute_slot_loads``.

A month has at most 8,928 slots, so one account's values for a month can be sorted as an array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkmeter.functions.columns import percentile_position, integer_divide
from linkmeter.functions.counters import bit_rate, exceeds
from linkmeter.functions.slots import day_of, month_of
from linkmeter.operators.groups import filter_group_members


def _percentile(octets_col: str, percent: int) -> Column:
    """Return an aggregate expression for the exact percentile that preserves the decimal type."""
    position = percentile_position(F.count(octets_col), percent).cast("int")
    return F.element_at(F.sort_array(F.collect_list(octets_col)), position)


def port_percentiles(
    loads: DataFrame, ports: DataFrame, percent: int = 95
) -> DataFrame:
    """Compute each port's monthly inbound, outbound and peak percentiles, flagging a peak above contract speed."""
    monthly_stats = loads.groupBy(
        "port_name", month_of("slot").alias("month_start")
    ).agg(
        F.count("*").alias("slots"),
        bit_rate(_percentile("in_measured", percent)).alias(f"in_p{percent}"),
        bit_rate(_percentile("out_measured", percent)).alias(f"out_p{percent}"),
        _percentile("load_octets", percent).alias("peak_octets"),
    )
    billing_cols = {
        f"peak_p{percent}": bit_rate("peak_octets"),
        "over_contract": exceeds("peak_octets", "contract_speed"),
    }
    with_speed = monthly_stats.join(
        ports.select("port_name", "contract_speed"), "port_name"
    )
    return with_speed.withColumns(billing_cols).drop("peak_octets", "contract_speed")


def group_percentiles(
    loads: DataFrame, ports: DataFrame, groups: DataFrame, percent: int = 95
) -> DataFrame:
    """Compute each group's monthly percentile from the combined rate of the members measured in each slot."""
    group_loads = (
        loads.join(
            filter_group_members(ports).select("port_name", "group_id"), "port_name"
        )
        .groupBy("group_id", "slot")
        .agg(F.greatest(F.sum("in_measured"), F.sum("out_measured")).alias("octets"))
    )
    monthly_stats = group_loads.groupBy(
        "group_id", month_of("slot").alias("month_start")
    ).agg(
        F.count("*").alias("slots"),
        bit_rate(_percentile("octets", percent)).alias(f"p{percent}_bps"),
        bit_rate(F.max("octets")).alias("max_bps"),
    )
    return monthly_stats.join(groups.select("group_id"), "group_id")


def daily_load_summaries(loads: DataFrame) -> DataFrame:
    """Summarize each port's daily loads as fewer than 100 weighted ``points`` (58 for a full day).

    The sorted loads are split into buckets, each represented by its middle value. The rank error
    is at most one percent of the day's row count. This bound is deterministic and remains one
    percent of the total row count when any number of days are merged.
    """
    daily_loads = loads.groupBy("port_name", day_of("slot").alias("slot_date")).agg(
        F.sort_array(F.collect_list("load_bps")).alias("loads")
    )
    count = F.size("loads")
    max_rank_error = integer_divide(count, 100).cast("int")
    bucket_size = 2 * max_rank_error + 1

    def summarize_bucket(start: Column) -> Column:
        middle_value = F.get("loads", F.least(start + max_rank_error, count - 1))
        return F.struct(
            middle_value.alias("load_bps"),
            F.least(bucket_size, count - start).alias("weight"),
        )

    points = F.transform(F.sequence(F.lit(0), count - 1, bucket_size), summarize_bucket)
    return daily_loads.select("port_name", "slot_date", points.alias("points"))


def percentile_from_summaries(summaries: DataFrame, percent: int = 95) -> DataFrame:
    """Estimate each port's monthly percentile from daily summaries, with at most one percent rank error."""
    points = summaries.select(
        "port_name",
        F.trunc("slot_date", "month").alias("month_start"),
        F.inline("points"),
    )
    rank_window = Window.partitionBy("port_name", "month_start").orderBy("load_bps")
    weight_sum = F.sum("weight")
    ranked = points.withColumns(
        {
            "reached": weight_sum.over(
                rank_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "slots": weight_sum.over(
                rank_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    return (
        ranked.filter(F.col("reached") >= percentile_position("slots", percent))
        .groupBy("port_name", "month_start", "slots")
        .agg(F.min("load_bps").alias(f"p{percent}_bps"))
    )
