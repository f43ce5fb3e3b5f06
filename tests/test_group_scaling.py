"""Tests that partition sizes stay bounded as the number of (group, cycle) pairs or samples grows."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from linkmeter.operators import groups, ports, samples, skew
from linkmeter.plans import billing, billing_sql
from linkmeter.streaming.samples import stream_group_accounting
from tests.support.handmade import DAY, port, sample
from tests.support.plans import written_plans
from tests.support.tables import (
    append_tables,
    assert_same_rows,
    utc_timestamp,
    collect_column,
    create_dataframe,
    query_rows,
    collect_tuples,
)

GROUPS, CYCLES, PER_TASK = 400, 40, 500
BALANCE_IF_ALWAYS_CHARGED = 31 * 4320 - (CYCLES - 1) * 300
PORTS, POLLS, SAMPLES_PER_TASK = 1000, 4, 100


@pytest.fixture
def many_groups(spark, tmp_path, monkeypatch) -> str:
    """Write groups with one 160 bit/s port each. All ports but the first stop reporting after two polls."""
    monkeypatch.setattr(groups, "_GROUP_CYCLES_PER_TASK", PER_TASK, raising=False)
    group_ids = range(1, GROUPS + 1)
    polls = [
        (group_id, cycle)
        for group_id in group_ids
        for cycle in range(CYCLES if group_id == 1 else 2)
    ]
    return append_tables(
        tmp_path,
        port_sources=[port(group_id, group_id=group_id) for group_id in group_ids],
        group_contracts=[
            {"group_id": group_id, "contract_speed": 160} for group_id in group_ids
        ],
        counter_samples=[
            sample(group_id, 300 * cycle, 1 + 6000 * cycle) for group_id, cycle in polls
        ],
    )


@pytest.fixture
def many_readings(monkeypatch) -> list[dict]:
    """Return enough readings to fill 40 tasks, with every port running at 160 bit/s."""
    monkeypatch.setattr(skew, "_ROWS_PER_TASK", SAMPLES_PER_TASK, raising=False)
    return [
        sample(port_id, 300 * poll, 1 + 6000 * poll)
        for port_id in range(PORTS)
        for poll in range(POLLS)
    ]


@pytest.fixture
def many_ports(spark, tmp_path, many_readings) -> str:
    """Write a single group of all ports, running at exactly its contract speed. One reading has 2,000 duplicates."""
    return append_tables(
        tmp_path,
        port_sources=[port(port_id) for port_id in range(PORTS)],
        group_contracts=[{"group_id": 1, "contract_speed": 160 * PORTS}],
        counter_samples=many_readings + many_readings[:1] * 2000,
    )


@pytest.fixture
def ledger_tasks(monkeypatch) -> list[int]:
    """Spy on `port_ledger` and record the row count of each output partition."""
    original_port_ledger = ports.port_ledger
    partition_sizes = []

    def record_partition_sizes(*args):
        ledger = original_port_ledger(*args)
        partition_sizes.extend(
            count_rows_per_partition(
                ledger.filter("prev_slot is null or prev_slot < slot")
            )
        )
        return ledger

    monkeypatch.setattr(ports, "port_ledger", record_partition_sizes)
    return partition_sizes


def count_rows_per_partition(df) -> list[int]:
    return collect_column(df.groupBy(F.spark_partition_id()).count(), "count")


def test_groups_are_repartitioned_before_exploding_cycles(spark, many_groups):
    speeds = billing.group_speed(spark, many_groups)
    assert max(count_rows_per_partition(speeds)) <= 2 * PER_TASK
    explode_input_plan = (
        speeds._jdf.queryExecution().simpleString().partition("Generate explode")[2]
    )
    assert re.search(
        r"Exchange hashpartitioning\(group_id#\d+L, \d+\), REPARTITION",
        explode_input_plan,
    )
    assert collect_tuples(
        speeds.groupBy("last_speed", "carried").count(),
        "last_speed",
        "carried",
        "count",
    ) == [
        (None, 0, GROUPS),
        (160, 0, GROUPS + CYCLES - 2),
        (160, 1, (GROUPS - 1) * (CYCLES - 2)),
    ]


def test_group_budgets_have_bounded_partition_size(spark, many_groups):
    budgets = billing.group_burst_budget(spark, many_groups)
    assert (
        max(count_rows_per_partition(budgets.filter("contract_remain > 0")))
        <= 2 * PER_TASK
    )
    final_budgets = budgets.filter(
        F.col("slot") == utc_timestamp(DAY, 300 * (CYCLES - 1))
    )
    assert (
        collect_column(final_budgets, "contract_remain")
        == [BALANCE_IF_ALWAYS_CHARGED] * GROUPS
    )


def test_group_cycle_backlog_is_processed_in_bounded_partitions(spark, many_groups):
    original_advance_groups = groups.advance_groups
    partition_sizes = []

    def record_partition_sizes(speeds, contracts):
        partition_sizes.extend(count_rows_per_partition(speeds))
        return original_advance_groups(speeds, contracts)

    with mock.patch.object(groups, "advance_groups", record_partition_sizes):
        accounts = stream_group_accounting(spark, many_groups)
    assert (
        sum(partition_sizes) == GROUPS * CYCLES and max(partition_sizes) <= 2 * PER_TASK
    )
    assert (
        collect_column(accounts, "contract_remain")
        == [BALANCE_IF_ALWAYS_CHARGED] * GROUPS
    )


def test_port_ledger_for_group_budgets_has_bounded_partition_size(
    spark, many_ports, ledger_tasks
):
    budgets = billing.group_burst_budget(spark, many_ports)
    assert (
        sum(ledger_tasks) == PORTS * POLLS and max(ledger_tasks) <= 2 * SAMPLES_PER_TASK
    )
    assert collect_column(budgets.orderBy("slot"), "contract_remain") == [
        31 * 4320 - 300 * poll for poll in range(POLLS)
    ]


def test_readings_are_shuffled_once_before_sorting(spark, many_readings):
    repartitioned = samples.repartition_readings_by_port(
        create_dataframe(spark, "counter_samples", many_readings)
    )
    plan = (
        samples.counter_shift(samples.get_slot_samples(repartitioned))
        ._jdf.queryExecution()
        .simpleString()
    )
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "Sort" in after_shuffle and "Sort" not in before_shuffle


def test_hot_port_does_not_cause_partition_skew(spark, many_readings):
    hot_readings = [sample(0, 7, i) | {"sample_id": 10**6 + i} for i in range(2000)]
    incomplete = sample(0, 8, 0) | {"sample_id": 10**7, "out_octets": None}
    readings = create_dataframe(
        spark,
        "counter_samples",
        [*many_readings, *hot_readings, *hot_readings, incomplete],
    )
    repartitioned = samples.repartition_readings_by_port(readings)
    assert max(count_rows_per_partition(repartitioned)) <= 2 * SAMPLES_PER_TASK
    assert_same_rows(
        samples.get_slot_samples(repartitioned), samples.get_slot_samples(readings)
    )


def test_group_budgets_match_reference_with_hot_ports_and_edge_cases(
    spread_spark, awkward, monkeypatch
):
    monkeypatch.setattr(skew, "_CROWDED_KEYS_PER_TASK", skew._ROWS_PER_TASK // 20)
    assert_same_rows(
        billing.group_burst_budget(spread_spark, awkward),
        query_rows(awkward, billing_sql.GROUP_BALANCES),
    )


def test_sample_backlog_is_deduplicated_and_paired_in_bounded_partitions(
    spark, many_ports, ledger_tasks
):
    with written_plans() as plans:
        accounts = stream_group_accounting(spark, many_ports)
    assert (
        sum(ledger_tasks) == PORTS * POLLS and max(ledger_tasks) <= 2 * SAMPLES_PER_TASK
    )
    (dedup_plan,) = (plan for plan in plans if "partial_max(struct(poll_ts" in plan)
    assert re.search(r"hashpartitioning\(port_name#\d+, 60\), REPARTITION", dedup_plan)
    assert collect_tuples(accounts, "last_speed", "contract_remain") == [
        (160 * PORTS, 31 * 4320 - 300 * (POLLS - 1))
    ]
