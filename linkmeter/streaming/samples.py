"""Streaming jobs that maintain accounts, alerts and history from incoming counter samples.

Files should arrive in ``landed_ts`` order. A sample that lands more than ``lateness`` seconds
after its poll, or arrives after its slot was finalized, is written to ``late`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmeter.functions.slots import (
    HOUR_SECONDS,
    SLOT_SECONDS,
    add_seconds,
    day_of,
    floor_to_hour,
    month_of,
)
from linkmeter.operators import groups, history, ports, samples
from linkmeter.operators.replies import slot_align
from linkmeter.operators.skew import repartition_by_row_count
from linkmeter.operators.state import get_period_end_states
from linkmeter.plans.books import GROUPS, PORTS, Books, AccountUpdate
from linkmeter.scratch import materialize
from linkmeter.sources.partitioned import PartitionedTable
from linkmeter.sources.snapshots import SnapshotStore
from linkmeter.sources.tables import Source, read_table
from linkmeter.streaming.hourly import HourlyTable
from linkmeter.streaming.runner import DRAIN_TRIGGER, Pace, StreamRun
from linkmeter.streaming.settlement import ReadingLayout, FinalizeHandler, Settlement

__all__ = [
    "stream_port_accounting",
    "stream_group_accounting",
    "stream_budget_alerts",
    "stream_rate_history",
]

_SAMPLE_LAYOUT = ReadingLayout(
    ["port_name"], ["sample_id"], samples.COUNTER_COLUMNS, arrived="landed_ts"
)
_ALERT_SCHEMA = "port_name string, month_start date, used_percent int, slot timestamp, contract_remain bigint"
_ALERT_KEY = ["port_name", "month_start", "used_percent"]
_HOURLY_RATE_SCHEMA = """
    port_name string, hour_start timestamp, samples bigint, in_avg double, out_avg double, in_max double,
    out_max double"""
_COUNTER_SCHEMA = "port_name string, slot timestamp, in_octets decimal(20,0), out_octets decimal(20,0)"


def _finalize_samples(
    run: StreamRun, lateness: int, on_finalize: FinalizeHandler
) -> None:
    finalizer = Settlement(run, _SAMPLE_LAYOUT, lateness, on_finalize)
    run.execute(slot_align(run.follow("counter_samples")), finalizer.take)
    finalizer.finish()


def _read_current_ports(run: StreamRun, store: Books) -> DataFrame:
    """Return the ports with this stream's accounting state, ignoring any state stored in the inventory."""
    return store.current(
        PORTS, ports.without_state(read_table(run.spark, run.source, "port_sources"))
    )


def _build_port_ledger(finalized: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build the port ledger with bounded partition sizes, since an arbitrarily large backlog is finalized at once."""
    return ports.port_ledger(
        repartition_by_row_count(finalized, ["port_name"], finalized.count()), accounts
    )


def stream_port_accounting(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = DRAIN_TRIGGER,
    lateness: int = HOUR_SECONDS,
) -> DataFrame:
    """Maintain each port's counters, burst allowance and traffic totals.

    ``state`` has one row per port. When a port rolls over to a new day, its end-of-day state is
    inserted into ``days``. Returns the states for all days.
    """
    run = StreamRun(spark, source, output, pace)
    store = Books(spark, run.output)
    daily_table = PartitionedTable(
        spark,
        f"{run.output}/days",
        f"{PORTS.state_schema}, slot_date date",
        ["slot_date"],
    )

    def update_port_accounts(finalized: DataFrame) -> None:
        accounts = _read_current_ports(run, store)
        states = ports.day_end_states(_build_port_ledger(finalized, accounts), accounts)
        daily_states = materialize(
            get_period_end_states(accounts, states, "port_name", "changed_mod", day_of)
        )
        closed_days = daily_states.filter("closed").withColumn(
            "slot_date", day_of("changed_mod")
        )
        daily_table.insert_new(closed_days, ["port_name", "slot_date"])
        store.state.publish(
            port_sources=daily_states.filter("not closed").drop("closed")
        )

    _finalize_samples(run, lateness, update_port_accounts)
    open_days = (
        store.posted(PORTS)
        .withColumn("slot_date", day_of("changed_mod"))
        .dropna(subset="slot_date")
    )
    return (
        daily_table.read()
        .unionByName(open_days)
        .select(
            "port_name",
            "slot_date",
            "changed_mod",
            "input_last",
            "output_last",
            "contract_remain",
            "input_day",
            "output_day",
            "input_period",
            "output_period",
        )
    )


def stream_group_accounting(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = DRAIN_TRIGGER,
    lateness: int = HOUR_SECONDS,
) -> DataFrame:
    """Update each contract group's speed and burst allowance as poll cycles complete.

    Every cycle applies to every group, even if none of its members reported a sample. Returns each
    group's state at the last cycle of each month.
    """
    run = StreamRun(spark, source, output, pace)
    store = Books(spark, run.output)

    def update_group_accounts(finalized: DataFrame) -> None:
        members = _read_current_ports(run, store)
        contracts = store.current(
            GROUPS, groups.reset_state(read_table(spark, source, "group_contracts"))
        )
        ledger = _build_port_ledger(finalized, members)
        speeds = groups.group_speed(
            ledger,
            members,
            contracts,
            samples.get_poll_cycles(finalized),
            await_first_sample=True,
        )
        store.post(
            AccountUpdate(PORTS, members, ports.advance_ports(ledger, members)),
            AccountUpdate(GROUPS, contracts, groups.advance_groups(speeds, contracts)),
        )

    _finalize_samples(run, lateness, update_group_accounts)
    updated_groups = store.statement(GROUPS).dropna(subset="last_upd")
    return updated_groups.select(
        "group_id",
        month_of("last_upd").alias("month_start"),
        "last_upd",
        "last_speed",
        "contract_remain",
    )


def stream_budget_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = DRAIN_TRIGGER,
    lateness: int = HOUR_SECONDS,
    percents: tuple[int, ...] = (5, 25, 80, 100),
) -> DataFrame:
    """Insert one row into ``alerts`` when a port's monthly burst allowance usage reaches each of ``percents``."""
    run = StreamRun(spark, source, output, pace)
    store = Books(spark, run.output)
    alerts_table = PartitionedTable(
        spark, f"{run.output}/alerts", _ALERT_SCHEMA, ["month_start"]
    )

    def update_accounts_and_alerts(finalized: DataFrame) -> None:
        accounts = _read_current_ports(run, store)
        ledger = _build_port_ledger(finalized, accounts)
        store.post(
            AccountUpdate(PORTS, accounts, ports.advance_ports(ledger, accounts)),
            alongside=[
                lambda: alerts_table.insert_new(
                    ports.budget_alerts(ledger, percents), _ALERT_KEY
                )
            ],
        )

    _finalize_samples(run, lateness, update_accounts_and_alerts)
    return alerts_table.read()


def stream_rate_history(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = DRAIN_TRIGGER,
    lateness: int = HOUR_SECONDS,
) -> DataFrame:
    """Maintain each port's hourly average and peak rates in ``hours``.

    The current partial hour is also written, then overwritten as more samples arrive. To recompute
    it, ``state`` retains that hour's samples and those of the preceding slot.
    """
    run = StreamRun(spark, source, output, pace)
    state = SnapshotStore(spark, f"{run.output}/state")
    hourly_table = HourlyTable(
        spark, f"{run.output}/hours", _HOURLY_RATE_SCHEMA, "hour_start"
    )

    def update_hourly_rates(finalized: DataFrame) -> None:
        buffered = state.read("open_hour", _COUNTER_SCHEMA)
        last_slot = samples.latest_slot_subquery(buffered)
        new_samples = finalized.select(*buffered.columns).filter(
            last_slot.isNull() | (F.col("slot") > last_slot)
        )
        combined = buffered.union(new_samples)
        rates = samples.with_measured_rates(samples.counter_shift(combined))
        hourly_table.replace(
            history.hourly_rates(
                rates.filter(
                    last_slot.isNull() | (F.col("slot") >= floor_to_hour(last_slot))
                )
            )
        )
        retention_start = add_seconds(
            floor_to_hour(samples.latest_slot_subquery(combined)), -SLOT_SECONDS
        )
        state.publish(open_hour=combined.filter(F.col("slot") >= retention_start))

    _finalize_samples(run, lateness, update_hourly_rates)
    return hourly_table.read()
