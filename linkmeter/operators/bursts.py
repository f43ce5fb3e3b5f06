"""Reports on burst allowance usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmeter.functions.counters import bit_rate, exceeds, peak
from linkmeter.functions.slots import (
    SLOT_SECONDS,
    month_allowance,
    month_of,
    seconds_between,
)
from linkmeter.operators.groups import filter_group_members
from linkmeter.operators.samples import by_port


def false_burst_audit(ledger: DataFrame) -> DataFrame:
    """Count burst charges by cause for each port and month, and total the seconds charged for false bursts.

    A reading after a zero attributes the entire counter value to one slot, and a reading after
    missed polls attributes all traffic during the gap to one slot.
    """
    exceeds_contract = exceeds(
        peak("in_delta", "out_delta"),
        "contract_speed",
        seconds_between("prev_slot", "slot"),
    )
    cause = (
        F.when((F.col("prev_in") == 0) | (F.col("prev_out") == 0), "after_zero")
        .when(~exceeds_contract, "after_gap")
        .otherwise("genuine")
    )
    counts = (
        ledger.filter("charged")
        .withColumn("cause", cause)
        .groupBy("port_name", "month_start")
        .agg(
            *(
                F.count_if(F.col("cause") == name).alias(name)
                for name in ("after_zero", "after_gap", "genuine")
            )
        )
    )
    return counts.withColumn(
        "refund_s", (F.col("after_zero") + F.col("after_gap")) * SLOT_SECONDS
    )


def burst_episodes(loads: DataFrame, ports: DataFrame) -> DataFrame:
    """Return the runs of consecutive slots in which a port's measured load exceeded its contract speed."""
    burst_slots = loads.join(
        ports.select("port_name", "contract_speed"), "port_name"
    ).filter(exceeds("load_octets", "contract_speed"))
    # Gaps and islands: slot and row number increase together, so their difference is constant within a run.
    episode_id = (
        F.unix_seconds("slot")
        - F.row_number().over(by_port()).cast("bigint") * SLOT_SECONDS
    )
    return (
        burst_slots.withColumn("episode", episode_id)
        .groupBy("port_name", "episode")
        .agg(
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
            F.count("*").alias("slots"),
            bit_rate(F.max("load_octets")).alias("peak_bps"),
            bit_rate(F.sum("load_octets"), F.count("*") * SLOT_SECONDS).alias(
                "mean_bps"
            ),
        )
        .drop("episode")
    )


def budget_watchlist(
    ports: DataFrame, groups: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return the ports and groups whose stored balance is at most ``threshold_percent`` of their allowance."""

    def select_accounts(
        df: DataFrame, kind: str, key_col: str, timestamp_col: str
    ) -> DataFrame:
        month = month_of(timestamp_col)
        return df.select(
            F.lit(kind).alias("kind"),
            F.col(key_col).cast("string").alias("account"),
            month.alias("month_start"),
            month_allowance(month).alias("allowance_s"),
            "contract_remain",
        )

    balance = F.col("contract_remain")
    return (
        select_accounts(ports, "port", "port_name", "changed_mod")
        .unionByName(
            select_accounts(
                filter_group_members(groups), "group", "group_id", "last_upd"
            )
        )
        .filter(
            balance.cast("decimal(19,0)") * 100
            <= F.col("allowance_s") * threshold_percent
        )
        .withColumn("overdraft_s", F.greatest(-balance, F.lit(0)))
    )
