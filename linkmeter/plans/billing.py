"""Statements and billing metrics computed from the sample archive, without any stored state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmeter.concurrency import run_concurrently
from linkmeter.functions.columns import is_true
from linkmeter.functions.slots import (
    DAY_SECONDS,
    TimestampLike,
    collect_timestamp,
    floor_time,
    to_utc_datetime,
)
from linkmeter.operators import bursts, groups, percentiles, ports, samples, volumes
from linkmeter.operators.terms import (
    compute_monthly_balances,
    backdate_current_terms,
    build_timeline,
    build_current_terms_log,
    with_current_terms,
)
from linkmeter.plans.inputs import read_loads, read_samples, read_volumes
from linkmeter.scratch import discards_scratch, materialize, new_scratch_dir
from linkmeter.sources.partitioned import (
    overwrite_partitions,
    overwrite_period_partitions,
)
from linkmeter.sources.snapshots import SnapshotStore
from linkmeter.sources.tables import Source, read_table, read_tables

__all__ = [
    "monthly_port_statement",
    "port_rates",
    "port_burst_budget",
    "port_state_as_of",
    "daily_volume",
    "period_volume",
    "late_sample_restatement",
    "group_speed",
    "group_burst_budget",
    "group_member_shares",
    "contract_change_rebill",
    "false_burst_audit",
    "burst_episodes",
    "budget_watchlist",
    "percentile_billing",
    "group_percentile_billing",
    "approx_percentile_billing",
]


def _read_ports_without_state(spark: SparkSession, source: Source) -> DataFrame:
    return ports.without_state(read_table(spark, source, "port_sources"))


def _build_port_ledger(spark: SparkSession, source: Source, tz: str) -> DataFrame:
    return ports.port_ledger(
        read_samples(spark, source), _read_ports_without_state(spark, source), tz
    )


def _compute_group_speeds(spark: SparkSession, source: Source) -> DataFrame:
    contracts = groups.reset_state(read_table(spark, source, "group_contracts"))
    slot_samples = read_samples(spark, source, by_port=True)
    initial_ports = _read_ports_without_state(spark, source)
    # Listing the poll cycles does not require a shuffle by port.
    cycles = samples.get_poll_cycles(read_samples(spark, source))
    return groups.group_speed(
        ports.port_ledger(slot_samples, initial_ports),
        initial_ports,
        contracts,
        cycles,
        await_first_sample=True,
    )


@discards_scratch
def monthly_port_statement(
    spark: SparkSession, source: Source, output: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Compute each port's monthly traffic volume and remaining burst allowance.

    Writes to ``statements``, partitioned by month. A rerun overwrites the months that overlap its
    samples' time range.
    """
    inventory = read_table(spark, source, "port_sources", verify=True)
    statements = ports.monthly_statement(
        read_samples(spark, source, verify=True), inventory, tz
    )
    return overwrite_period_partitions(
        statements, f"{output or new_scratch_dir(spark)}/statements", "month_start"
    )


def port_rates(spark: SparkSession, source: Source, elapsed: bool = False) -> DataFrame:
    """Return each sample's counter deltas and bit rates as used for accounting, with a burst flag."""
    rates = samples.port_rate(
        samples.counter_shift(read_samples(spark, source)), elapsed
    )
    return samples.burst_detect(
        rates, read_table(spark, source, "port_sources")
    ).select(
        "port_name",
        "slot",
        "prev_slot",
        "in_delta",
        "out_delta",
        "in_bps",
        "out_bps",
        "peak_bps",
        "over_contract",
    )


def port_burst_budget(
    spark: SparkSession, source: Source, tz: str = "UTC"
) -> DataFrame:
    """Return each port's remaining burst allowance after every poll."""
    budget = ports.port_burst_budget(_build_port_ledger(spark, source, tz), tz)
    return budget.select("port_name", "slot", "charged", "contract_remain")


def port_state_as_of(
    spark: SparkSession,
    source: Source,
    as_of: TimestampLike = "2024-02-29 22:00:00",
    tz: str = "UTC",
) -> DataFrame:
    """Reconstruct each port's account state at ``as_of``, for resolving billing disputes."""
    readings = read_table(spark, source, "counter_samples").filter(
        F.col("poll_ts") <= to_utc_datetime(as_of)
    )
    return ports.source_state_latest(
        samples.get_slot_samples(readings), _read_ports_without_state(spark, source), tz
    ).drop("changed")


def daily_volume(spark: SparkSession, source: Source, tz: str = "UTC") -> DataFrame:
    """Return each port's inbound and outbound octets per day."""
    return volumes.daily_volume(read_volumes(spark, source), tz)


@discards_scratch
def period_volume(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    start_day: int = 28,
    tz: str = "+05:30",
) -> DataFrame:
    """Compute each port's total octets per billing period and write them to ``periods``.

    A rerun overwrites the periods that overlap its samples' time range, regardless of their start day
    and time zone.
    """
    latest_slot = samples.latest_slot_subquery(read_samples(spark, source))
    totals = volumes.period_volume(
        read_volumes(spark, source), latest_slot, start_day, tz
    )
    return overwrite_period_partitions(
        totals, f"{output or new_scratch_dir(spark)}/periods", "period_start"
    )


def late_sample_restatement(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    booked_at: TimestampLike = "2024-03-01 00:05:00",
) -> DataFrame:
    """Restate the totals stored in ``daily`` to include samples that arrived at or after ``booked_at``.

    The first run initializes the totals from earlier arrivals. Every run stores an arrival-time
    watermark, and samples at or after it count as late regardless of ``booked_at``. A late sample also
    changes the next sample's volume, which may fall on a later day, so all days from the earliest late
    sample onward are recomputed. Returns the daily totals before and after restatement.
    """

    def compute_daily_totals(slot_samples: DataFrame) -> DataFrame:
        return volumes.daily_volume(
            samples.guarded_delta(samples.counter_shift(slot_samples))
        ).drop("samples")

    readings = read_table(spark, source, "counter_samples", verify=True)
    is_late = F.col("landed_ts") >= to_utc_datetime(booked_at)
    on_time_totals = compute_daily_totals(
        samples.get_slot_samples(readings.filter(~is_late))
    )
    store = SnapshotStore(spark, f"{output or new_scratch_dir(spark)}/daily")
    if store.current() is None:
        store.publish(
            totals=on_time_totals,
            covered=spark.range(1).select(
                F.lit(to_utc_datetime(booked_at)).alias("landed_ts")
            ),
        )
    else:
        watermark = collect_timestamp(
            store.read("covered", "landed_ts timestamp"), F.max("landed_ts")
        )
        is_late |= ~is_true(F.col("landed_ts") < watermark)

    recomputed = on_time_totals.limit(0)
    if recompute_from := collect_timestamp(
        readings.filter(is_late), floor_time(F.min("poll_ts"), DAY_SECONDS)
    ):
        recomputed = compute_daily_totals(
            samples.get_slot_samples_since(readings, recompute_from)
        ).filter(F.col("slot_date") >= recompute_from.date())
    restated = materialize(
        volumes.restate_daily_totals(
            store.read("totals", on_time_totals.schema), recomputed
        )
    )
    store.publish(
        totals=restated.select(*on_time_totals.columns),
        corrections=restated.filter("action != 'unchanged'"),
        covered=readings.agg(F.max("landed_ts").alias("landed_ts")),
    )
    return restated


def group_speed(spark: SparkSession, source: Source) -> DataFrame:
    """Return each contract group's combined speed per cycle, forward-filling unreachable members."""
    speeds = _compute_group_speeds(spark, source)
    return speeds.select(
        "group_id", "slot", "in_bps", "out_bps", "last_speed", "members", "carried"
    )


def group_burst_budget(
    spark: SparkSession, source: Source, tz: str = "UTC"
) -> DataFrame:
    """Return each contract group's remaining burst allowance after every cycle."""
    budget = groups.group_burst_budget(_compute_group_speeds(spark, source), tz)
    return budget.select("group_id", "slot", "last_speed", "charged", "contract_remain")


def group_member_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Return each port's share of its contract group's monthly traffic."""
    inventory = read_tables(spark, source, "port_sources", "group_contracts")
    return groups.member_shares(read_volumes(spark, source), *inventory)


@discards_scratch
def contract_change_rebill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    terms: DataFrame | None = None,
    tz: str = "UTC",
) -> DataFrame:
    """Compute monthly port and group balances under both the terms in effect at each poll and current terms.

    ``terms`` is a change log with any number of entries per port and defaults to the source's
    ``port_terms``. Ports missing from the log use their current terms throughout. Writes to ``rebilled``,
    partitioned by month. A rerun overwrites the months that overlap its samples' time range.
    """
    inventory, contracts = read_tables(
        spark, source, "port_sources", "group_contracts", verify=True
    )
    terms = (
        read_table(spark, source, "port_terms", verify=True) if terms is None else terms
    )
    current_terms = build_current_terms_log(inventory)
    slot_samples = read_samples(spark, source, verify=True)
    terms_log = terms.select(*current_terms.columns).union(
        current_terms.join(terms, "port_name", "left_anti")
    )
    events, cycles = run_concurrently(
        spark,
        lambda: materialize(
            with_current_terms(build_timeline(slot_samples, terms_log), inventory)
        ),
        lambda: materialize(samples.get_poll_cycles(slot_samples)),
    )
    rebilled_balances, current_terms_balances = run_concurrently(
        spark,
        lambda: compute_monthly_balances(events, contracts, cycles, tz),
        lambda: compute_monthly_balances(
            backdate_current_terms(events), contracts, cycles, tz
        ),
    )
    join_keys = ["kind", "account", "month_start"]
    comparison = rebilled_balances.join(
        current_terms_balances.select(
            *join_keys, F.col("contract_remain").alias("remain_today")
        ),
        join_keys,
        "left",
    )
    return overwrite_period_partitions(
        comparison, f"{output or new_scratch_dir(spark)}/rebilled", "month_start"
    )


def false_burst_audit(
    spark: SparkSession, source: Source, tz: str = "UTC"
) -> DataFrame:
    """Report burst charges caused by zero readings or missed polls, and the seconds to refund."""
    return bursts.false_burst_audit(_build_port_ledger(spark, source, tz))


def burst_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the intervals during which a port stayed above its contract speed."""
    return bursts.burst_episodes(
        read_loads(spark, source), read_table(spark, source, "port_sources")
    )


def budget_watchlist(
    spark: SparkSession, source: Source, percent_left: int = 20
) -> DataFrame:
    """Return the ports and groups whose stored allowance is exhausted or nearly exhausted."""
    return bursts.budget_watchlist(
        *read_tables(spark, source, "port_sources", "group_contracts"), percent_left
    )


def percentile_billing(
    spark: SparkSession, source: Source, percent: int = 95
) -> DataFrame:
    """Return each port's monthly 95th-percentile rate, which corresponds to the 5% burst allowance."""
    return percentiles.port_percentiles(
        read_loads(spark, source), read_table(spark, source, "port_sources"), percent
    )


def group_percentile_billing(
    spark: SparkSession, source: Source, percent: int = 95
) -> DataFrame:
    """Return the monthly 95th percentile of each contract group's combined traffic."""
    inventory = read_tables(spark, source, "port_sources", "group_contracts")
    return percentiles.group_percentiles(read_loads(spark, source), *inventory, percent)


def approx_percentile_billing(
    spark: SparkSession, source: Source, output: str | None = None, percent: int = 95
) -> DataFrame:
    """Estimate each port's month-to-date 95th percentile from compact daily summaries.

    Writes a ``summaries`` partition for each day in the source, then computes the monthly estimates
    from all stored summaries.
    """
    summaries = percentiles.daily_load_summaries(read_loads(spark, source))
    stored_summaries = overwrite_partitions(
        summaries, f"{output or new_scratch_dir(spark)}/summaries", "slot_date"
    )
    return percentiles.percentile_from_summaries(stored_summaries, percent)
