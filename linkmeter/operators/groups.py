"""Contract group accounting: the combined speed of a group's ports and their shared burst budget.

Like the port operators, these resume from stored state; pass ``reset_state(groups)`` to start from scratch.
Members are aggregated per group and slot before any window, so window size is independent of group size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkmeter.functions.columns import or_zero, reusable
from linkmeter.functions.counters import (
    DIRECTIONS,
    bit_rate,
    octet_total,
    peak,
    stays_below,
)
from linkmeter.functions.slots import (
    SLOT_SECONDS,
    TimestampLike,
    day_of,
    to_utc_datetime,
    month_of,
)
from linkmeter.operators.samples import by_port
from linkmeter.operators.skew import (
    join_lookup,
    with_salted_aggregates,
    with_preceding_aggregate,
)
from linkmeter.operators.state import (
    blank_state,
    month_so_far,
    opening_balance,
    get_period_end_states,
    same_month,
)
from linkmeter.scratch import materialize, materialize_with_count
from linkmeter.sources.schemas import GROUP_STATE_FIELDS

# About ten years of cycles. Above this, there are enough distinct days to parallelize a shuffle join.
_MAX_BROADCAST_CYCLES = 2**20
_GROUP_CYCLES_PER_TASK = 2**18


def reset_state(groups: DataFrame) -> DataFrame:
    return blank_state(groups, GROUP_STATE_FIELDS)


def filter_group_members(rows: DataFrame) -> DataFrame:
    """Keep rows with a positive ``group_id``. ID 0 means "no group", even if it has a contract."""
    return rows.filter("group_id > 0")


@reusable
def _stored_delta(way: str) -> Column:
    return F.col(f"{way}put_last") - F.col(f"{way}put_p")


def _replacement_adjustments(
    way: str, new_delta: Column, old_delta: Column
) -> list[Column]:
    """Return the adjustments to a group's sum and contributor count when a member's delta is replaced."""
    return [
        (or_zero(new_delta) - or_zero(old_delta)).alias(f"{way}_sum"),
        (new_delta.isNotNull().cast("int") - old_delta.isNotNull().cast("int")).alias(
            f"{way}_members"
        ),
    ]


def _due_cycles(groups: DataFrame, cycles: DataFrame, cycle_count: int) -> DataFrame:
    """Pair each group with the cycles after its last update, using the day as the join key."""
    cycles = cycles.withColumn("day", day_of("slot"))
    date_range = cycles.agg(
        F.struct(F.min("day").alias("first"), F.max("day").alias("last"))
    ).scalar()
    group_ranges = groups.select("group_id", "last_upd", date_range.alias("span"))
    first_day = F.greatest("span.first", day_of("last_upd"))
    last_day = F.col("span.last")
    group_days = group_ranges.withColumn(
        "day", F.explode(F.when(first_day <= last_day, F.sequence(first_day, last_day)))
    )
    group_cycles = group_days.join(
        F.broadcast(cycles) if cycle_count <= _MAX_BROADCAST_CYCLES else cycles, "day"
    )
    due_cycles = group_cycles.filter(
        F.col("last_upd").isNull() | (F.col("slot") > F.col("last_upd"))
    )
    return due_cycles.select("group_id", "slot", F.lit(1).alias("due"))


def _with_speeds(sums: DataFrame) -> DataFrame:
    peak_octets = peak("in_sum", "out_sum")
    return sums.withColumns(
        {
            "peak_octets": peak_octets,
            "in_bps": bit_rate("in_sum"),
            "out_bps": bit_rate("out_sum"),
            "last_speed": bit_rate(peak_octets),
        }
    )


def _sum_by_slot(adjustments: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in adjustments.drop("group_id", "slot").columns
    )
    return adjustments.groupBy("group_id", "slot").agg(*sum_exprs)


def speeds_from_steps(
    adjustments: DataFrame, groups: DataFrame, cycles: DataFrame
) -> DataFrame:
    """Compute each group's speed at its due cycles from a running sum of per-``slot`` adjustments.

    Groups and cycles are small tables with a large Cartesian product, which Spark would compute in one task.
    Both are therefore counted, and the groups are repartitioned according to the size of that product.
    """
    groups, group_count = materialize_with_count(
        filter_group_members(groups).drop("last_speed")
    )
    cycles, cycle_count = materialize_with_count(cycles)
    parallelism = groups.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(group_count * cycle_count / _GROUP_CYCLES_PER_TASK)
    )
    due_cycles = _due_cycles(
        groups.repartition(num_partitions, "group_id"), cycles, cycle_count
    )
    adjustments = _sum_by_slot(filter_group_members(adjustments)).unionByName(
        due_cycles, allowMissingColumns=True
    )
    window = (
        Window.partitionBy("group_id")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.sum(name).over(window)
        for name in ("in_sum", "out_sum", "in_members", "out_members", "sampled")
    }
    totals = (
        _sum_by_slot(adjustments.repartition(num_partitions, "group_id"))
        .withColumns(running_sums)
        .filter(F.col("due") > 0)
    )
    sums_or_null = {
        f"{way}_sum": F.when(F.col(f"{way}_members") > 0, F.col(f"{way}_sum"))
        for way in DIRECTIONS
    }
    return _with_speeds(totals.join(groups, "group_id").withColumns(sums_or_null))


def group_speed(
    ledger: DataFrame,
    ports: DataFrame,
    groups: DataFrame,
    cycles: DataFrame,
    await_first_sample: bool = False,
) -> DataFrame:
    """Compute the speed of each non-empty group at every cycle after its last update.

    ``last_speed`` is the larger of the total inbound and total outbound rates. An unreachable
    member's latest deltas are forward-filled; ``carried`` counts these among the contributing
    ``members``. To avoid a row for every member in every cycle, each sample adds the
    change in its port's deltas to a running sum. With ``await_first_sample``, a group that has
    never been updated starts only when one of its members is sampled.
    """
    members = filter_group_members(ports)
    is_first_sample = F.lag("slot").over(by_port()).isNull()
    initial_cols, adjustment_cols = [], []
    for way in DIRECTIONS:
        delta = F.col(f"{way}_delta")
        prev_delta = F.when(is_first_sample, _stored_delta(way)).otherwise(
            F.lag(delta).over(by_port())
        )
        initial_cols += _replacement_adjustments(way, _stored_delta(way), F.lit(None))
        adjustment_cols += _replacement_adjustments(way, delta, prev_delta)
    sample_flags = [
        F.lit(1).alias("sampled"),
        F.col("in_delta").isNotNull().cast("int").alias("reached"),
    ]

    # The stored deltas have a null slot, so they sort before every cycle.
    adjustments = filter_group_members(ledger).select(
        "group_id", "slot", *adjustment_cols, *sample_flags
    )
    adjustments = adjustments.unionByName(
        members.select("group_id", *initial_cols), allowMissingColumns=True
    )
    speeds = speeds_from_steps(
        adjustments,
        groups.join(members.select("group_id").distinct(), "group_id"),
        cycles,
    )
    if await_first_sample:
        speeds = speeds.filter(F.col("last_upd").isNotNull() | (F.col("sampled") > 0))
    return speeds.withColumns(
        {
            "members": F.col("in_members"),
            "carried": F.col("in_members") - or_zero("reached"),
        }
    )


def stored_group_speed(
    ports: DataFrame, groups: DataFrame, run_time: TimestampLike
) -> DataFrame:
    """Compute group speeds for one cycle at ``run_time`` from the members' stored counters, even if stale."""
    sums = ports.groupBy("group_id").agg(
        *(F.sum(_stored_delta(way)).alias(f"{way}_sum") for way in DIRECTIONS)
    )
    group_totals = sums.join(
        filter_group_members(groups).drop("last_speed"), "group_id"
    )
    return _with_speeds(
        group_totals.withColumn("slot", F.lit(to_utc_datetime(run_time)))
    )


def group_burst_budget(speeds: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add the ``charged`` flag and the ``contract_remain`` balance after each cycle.

    A group is charged unless it is known to be below its contract speed. Unlike a port, it is also charged
    at exactly the contract speed, and when either speed is null. A month's first cycle is never charged.
    """
    prev_slot = F.coalesce(
        F.lag("slot").over(Window.partitionBy("group_id").orderBy("slot")), "last_upd"
    )
    is_charged = same_month(prev_slot, "slot", tz) & ~stays_below(
        "peak_octets", "contract_speed"
    )
    cycles = speeds.withColumns(
        {"month_start": month_of("slot", tz), "charged": is_charged}
    )
    charge_count = F.count_if("charged").over(month_so_far("group_id", "slot"))
    return cycles.withColumn(
        "contract_remain", opening_balance("last_upd", tz) - charge_count * SLOT_SECONDS
    )


def advance_groups(speeds: DataFrame, groups: DataFrame, tz: str = "UTC") -> DataFrame:
    """Return each group's final state, plus a month-end state marked ``closed`` for each completed month."""
    month_end_states = (
        group_burst_budget(speeds, tz)
        .withColumn("last_upd", F.col("slot"))
        .groupBy("group_id", "month_start")
        .agg(*(F.max_by(name, "slot").alias(name) for name in GROUP_STATE_FIELDS))
        .drop("month_start")
    )
    return get_period_end_states(
        groups, month_end_states, "group_id", "last_upd", lambda ts: month_of(ts, tz)
    )


def get_state_before_last_cycle(speeds: DataFrame, tz: str = "UTC") -> DataFrame:
    """Return each group's latest ``cycle`` with the ``contract_remain`` and ``last_upd`` from before it."""
    window = Window.partitionBy("group_id").orderBy("slot")
    budget = group_burst_budget(
        speeds.withColumn("stored", F.struct("contract_remain", "last_upd")), tz
    )
    prev_state = F.coalesce(
        F.lag(F.struct("contract_remain", F.col("slot").alias("last_upd"))).over(
            window
        ),
        "stored",
    )
    cycles = budget.withColumns(
        {"before": prev_state, "next": F.lead("slot").over(window)}
    )
    return cycles.filter("next is null").select(
        "group_id", F.col("slot").alias("cycle"), "before.*"
    )


def cycles_to_reopen(
    prev_states: DataFrame, groups: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Filter ``get_state_before_last_cycle`` rows to groups still at that cycle with late-arriving samples."""
    earliest_slots = ledger.groupBy("group_id").agg(F.min("slot").alias("earliest"))
    candidates = prev_states.join(
        groups.select("group_id", F.col("last_upd").alias("cycle")),
        ["group_id", "cycle"],
    )
    return (
        candidates.join(earliest_slots, "group_id")
        .filter("earliest <= cycle")
        .drop("earliest")
    )


def member_shares(volumes: DataFrame, ports: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute each member's share of its group's monthly traffic; ties get the same rank in ``place``."""
    month_key = ["group_id", "month_start"]
    port_groups = filter_group_members(ports).select("port_name", "group_id")
    members = join_lookup(
        port_groups, groups.select("group_id"), ["group_id"], "port_name"
    )
    monthly_volumes = materialize(
        volumes.groupBy("port_name", month_of("slot").alias("month_start"))
        .agg(octet_total(F.col("in_volume") + F.col("out_volume")).alias("octets"))
        .join(members, "port_name")
    )
    ties = monthly_volumes.groupBy(*month_key, "octets").agg(
        F.count("*").alias("ports"), F.sum("octets").alias("total")
    )
    ranked = with_preceding_aggregate(
        ties, month_key, [F.desc("octets")], F.sum, "ports", "ahead"
    )
    ranked_with_totals = with_salted_aggregates(
        ranked, month_key, "octets", group_octets=(F.sum, "total")
    )
    share = F.try_divide(
        F.col("octets").cast("double"), F.col("group_octets").cast("double")
    )
    rank = F.col("ahead") + 1
    return monthly_volumes.join(ranked_with_totals, [*month_key, "octets"]).select(
        "port_name",
        "month_start",
        "group_id",
        "octets",
        "group_octets",
        share.alias("share"),
        rank.alias("place"),
    )
