"""Billing from a contract terms log: the history of each port's contract speed and group.

Each log row has ``port_name``, ``valid_from``, ``contract_speed`` and ``group_id``, and is valid until the
port's next row. A null ``valid_from`` means no lower bound. A port has no terms before its first row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkmeter.functions.counters import DIRECTIONS, exceeds, peak
from linkmeter.functions.slots import SLOT_SECONDS, month_allowance, month_of
from linkmeter.operators.groups import (
    group_burst_budget,
    speeds_from_steps,
    reset_state,
)
from linkmeter.operators.samples import COUNTER_COLUMNS, counter_shift, slot_range_aggs
from linkmeter.operators.state import same_month


def build_current_terms_log(ports: DataFrame) -> DataFrame:
    """Build a terms log in which the inventory's current terms apply to all history."""
    return ports.select(
        "port_name",
        F.lit(None).cast("timestamp").alias("valid_from"),
        "contract_speed",
        "group_id",
    )


def _latest_terms_agg() -> Column:
    return F.max(F.struct("valid_from", "contract_speed", "group_id")).dropFields(
        "valid_from"
    )


def build_timeline(samples: DataFrame, terms: DataFrame) -> DataFrame:
    """Build a per-port timeline of samples and terms changes, with the state ``before`` and ``after`` each event.

    Terms take effect at the first slot starting at or after ``valid_from``. Within a slot the latest change
    wins, with ties broken by the greatest values. Samples and terms share one shuffle by port.
    """
    micros = F.unix_micros("valid_from")
    effective_slot = F.timestamp_micros(
        micros + F.pmod(-micros, F.lit(SLOT_SECONDS * 1_000_000))
    ).alias("slot")
    changes = terms.groupBy("port_name", effective_slot).agg(
        _latest_terms_agg().alias("terms")
    )
    events = (
        samples.select("port_name", "slot", *COUNTER_COLUMNS)
        .unionByName(changes, allowMissingColumns=True)
        .repartition("port_name")
        .withColumn("is_sample", F.col("terms").isNull())
    )
    port_window = Window.partitionBy("port_name").orderBy("slot", "is_sample")
    state_after = F.struct(
        *(
            F.last(name, ignorenulls=True).over(port_window).alias(name)
            for name in ("terms", "sample")
        )
    )
    return (
        counter_shift(
            events, series=Window.partitionBy("port_name", "is_sample").orderBy("slot")
        )
        .withColumn(
            "sample", F.when(F.col("is_sample"), F.struct("in_delta", "out_delta"))
        )
        .select(
            "port_name", "slot", "is_sample", "prev_slot", state_after.alias("after")
        )
        .withColumn("before", F.lag("after").over(port_window))
    )


def with_current_terms(events: DataFrame, ports: DataFrame) -> DataFrame:
    """Restrict the output of ``build_timeline`` to inventory ports and add their current terms as ``today``."""
    return events.join(
        build_current_terms_log(ports)
        .groupBy("port_name")
        .agg(_latest_terms_agg().alias("today")),
        "port_name",
    )


def backdate_current_terms(events: DataFrame) -> DataFrame:
    """Apply the current terms retroactively to the output of ``with_current_terms``, keeping only samples."""
    states = {
        name: F.col(name).withField("terms", F.col("today"))
        for name in ("before", "after")
    }
    return events.filter("is_sample").withColumns(states)


def _group_contribution(state: Column, sign: int) -> Column:
    """Return a port's signed contribution to its group on entering (+1) or leaving (-1) ``state``."""
    fields = {
        "group_id": state["terms"]["group_id"],
        "sampled": sign * state["sample"].isNotNull().cast("int"),
    }
    for direction in DIRECTIONS:
        delta = state["sample"][f"{direction}_delta"]
        fields |= {
            f"{direction}_sum": sign * delta,
            f"{direction}_members": sign * delta.isNotNull().cast("int"),
        }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def compute_monthly_balances(
    events: DataFrame, groups: DataFrame, cycles: DataFrame, tz: str = "UTC"
) -> DataFrame:
    """Compute monthly ``bursts`` and closing ``contract_remain`` per port and group from ``build_timeline`` output.

    A port's latest deltas carry over when it moves to a new group. A group skips cycles in which none of its
    members has been sampled yet. A change of terms does not reset any balance.
    """
    is_burst = exceeds(
        peak("after.sample.in_delta", "after.sample.out_delta"),
        "after.terms.contract_speed",
    )
    port_charges = events.filter("is_sample").withColumn(
        "charged", same_month("prev_slot", "slot", tz) & is_burst
    )
    contributions = F.inline(
        F.array(
            _group_contribution(F.col("before"), -1),
            _group_contribution(F.col("after"), 1),
        )
    )
    group_speeds = speeds_from_steps(
        events.select("slot", contributions), reset_state(groups), cycles
    )
    group_budgets = group_burst_budget(group_speeds.filter("sampled > 0"), tz)

    charges = port_charges.selectExpr(
        "'port' as kind", "port_name as account", "slot", "charged"
    ).union(group_budgets.selectExpr("'group'", "string(group_id)", "slot", "charged"))
    by_month = charges.groupBy(
        "kind", "account", month_of("slot", tz).alias("month_start")
    )
    balance = month_allowance("month_start") - F.col("bursts") * SLOT_SECONDS
    return by_month.agg(
        F.count_if("charged").alias("bursts"), *slot_range_aggs()
    ).withColumn("contract_remain", balance)
