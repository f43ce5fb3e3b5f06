"""Test the billing rules against small, hand-calculated cases.

A contract of 8000 bit/s allows 300,000 octets per slot. The burst budget is 133,920 seconds
in January and 125,280 in February 2024.
"""

import pytest

from linkmeter.functions.slots import billing_period
from linkmeter.operators import groups, history, inventory, ports, replies, samples
from tests.support.fleet import IF_X
from tests.support.tables import (
    utc_timestamp,
    collect_column,
    create_dataframe,
    collect_rows,
)

PORT = {"port_name": "p", "contract_speed": 8000}

# Poll time and in/out counters, followed by the expected peak rate, in/out volumes and burst balance.
PORT_SCENARIO = [
    ("2024-01-31 23:40:05", 1000000, 500000, None, 0, 0, 133920),
    ("2024-01-31 23:45:07", 1300000, 600000, 8000, 300000, 100000, 133920),
    ("2024-01-31 23:50:02", 1400000, 1200000, 16000, 100000, 600000, 133620),
    ("2024-01-31 23:55:09", 30000, 15000, -31600, 0, 0, 133620),
    ("2024-02-01 00:00:04", 930000, 30000, 24000, 900000, 15000, 125280),
    ("2024-02-01 00:10:03", 1380000, 60000, 12000, 450000, 30000, 124980),
    ("2024-02-01 00:15:01", 0, 0, -1600, 0, 0, 124980),
    ("2024-02-01 00:20:06", 1500000, 90000, 40000, 0, 0, 124680),
]
_, _, _, PEAKS, IN_VOLUMES, OUT_VOLUMES, BALANCES = map(list, zip(*PORT_SCENARIO))


def build_slot_samples(spark, readings):
    rows = (
        {
            "sample_id": sample_id,
            "port_name": port_name,
            "poll_ts": poll_ts,
            "in_octets": in_octets,
            "out_octets": out_octets,
        }
        for sample_id, (port_name, poll_ts, in_octets, out_octets) in enumerate(
            readings
        )
    )
    return samples.get_slot_samples(create_dataframe(spark, "counter_samples", rows))


def build_scenario_samples(spark, offset: int = 0):
    return build_slot_samples(
        spark,
        [
            (
                "p",
                utc_timestamp(time),
                in_octets and in_octets + offset,
                out_octets and out_octets + offset,
            )
            for time, in_octets, out_octets, *_ in PORT_SCENARIO
        ],
    )


@pytest.mark.parametrize("offset", [0, 2**63], ids=["small", "beyond_signed_64_bits"])
def test_volumes_and_balance_handle_reset_month_end_gap_and_zero_counter(spark, offset):
    ledger_df = ports.port_ledger(
        build_scenario_samples(spark, offset),
        create_dataframe(spark, "port_sources", [PORT]),
    )
    budget_rows = collect_rows(ports.port_burst_budget(ledger_df).orderBy("slot"))
    assert [row["in_volume"] for row in budget_rows] == IN_VOLUMES
    assert [row["out_volume"] for row in budget_rows] == OUT_VOLUMES
    assert [row["contract_remain"] for row in budget_rows] == BALANCES


def test_missed_poll_doubles_rate_unless_elapsed_time_is_used(spark):
    shifted_df = samples.counter_shift(build_scenario_samples(spark))
    assert (
        collect_column(samples.port_rate(shifted_df).orderBy("slot"), "peak_bps")
        == PEAKS
    )
    burst_flags_df = samples.burst_detect(
        samples.port_rate(shifted_df, elapsed=True),
        create_dataframe(spark, "port_sources", [PORT]),
    )
    row_after_gap = collect_rows(burst_flags_df.orderBy("slot"))[5]
    assert (row_after_gap["peak_bps"], row_after_gap["over_contract"]) == (6000, False)


def test_months_begin_at_local_midnight(spark):
    statement_df = ports.monthly_statement(
        build_scenario_samples(spark),
        create_dataframe(spark, "port_sources", [PORT]),
        "Europe/Paris",
    )
    (february,) = collect_rows(statement_df)
    assert (
        str(february["month_start"]),
        february["bursts"],
        february["contract_remain"],
    ) == ("2024-02-01", 4, 124080)


def test_group_is_charged_at_contract_speed_and_forward_fills_missing_member_delta(
    spark,
):
    counters = {
        "a": [(1, 1), (225001, 1), (375001, 1), (600001, 1)],
        "b": [(1, 1), (1, 225001), (150001, 225001)],
    }
    samples_df = build_slot_samples(
        spark,
        [
            (name, utc_timestamp("2024-01-10", 300 * n), *pair)
            for name, pairs in counters.items()
            for n, pair in enumerate(pairs)
        ],
    )
    members_df = create_dataframe(
        spark, "port_sources", [{"port_name": name, "group_id": 1} for name in counters]
    )
    contracts_df = create_dataframe(
        spark, "group_contracts", [{"group_id": 1, "contract_speed": 8000}]
    )
    speeds_df = groups.group_speed(
        ports.port_ledger(samples_df, members_df),
        members_df,
        contracts_df,
        samples.get_poll_cycles(samples_df),
    )
    budget_rows = collect_rows(groups.group_burst_budget(speeds_df).orderBy("slot"))
    assert [row["last_speed"] for row in budget_rows] == [None, 6000, 8000, 10000]
    assert [row["carried"] for row in budget_rows] == [0, 0, 0, 1]
    assert [row["contract_remain"] for row in budget_rows] == [
        133920,
        133920,
        133620,
        133320,
    ]


@pytest.mark.parametrize(("drop_missing", "expected"), [(False, [0]), (True, [])])
def test_missing_counter_defaults_to_zero_unless_drop_missing_is_set(
    spark, drop_missing, expected
):
    varbinds = [
        {"oid": f"{IF_X}.6.1", "type_tag": 129},
        {"oid": f"{IF_X}.10.1", "type_tag": 70, "num": 5},
    ]
    reply = {
        "reply_id": 1,
        "routerip": 1,
        "poll_ts": utc_timestamp("2024-01-01"),
        "varbinds": varbinds,
    }
    port_index_df = spark.createDataFrame(
        [("p", 1, 1)], "port_name string, routerip bigint, snmpid bigint"
    )
    replies_df = replies.slot_align(create_dataframe(spark, "poll_replies", [reply]))
    assert (
        collect_column(
            replies.reply_samples(replies_df, port_index_df, drop_missing), "in_octets"
        )
        == expected
    )


def test_only_last_request_batch_per_router_is_partial(spark):
    port_index_df = spark.range(4).selectExpr(
        "1 as routerip", "string(id) as port_name", "id as snmpid"
    )
    requests_df = inventory.request_batches(
        inventory.counter_oid_expand(port_index_df), max_oids=3
    ).orderBy("batch")
    suffixes = [
        [oid.removeprefix(IF_X) for oid in oids]
        for oids in collect_column(requests_df, "oid_list")
    ]
    assert suffixes == [
        [".6.0", ".10.0", ".6.1"],
        [".10.1", ".6.2", ".10.2"],
        [".6.3", ".10.3"],
    ]


def test_report_line_pads_day_and_rates(spark):
    rates_df = spark.createDataFrame(
        [
            (utc_timestamp("2024-03-01 03:55"), 812.4, None),
            (utc_timestamp("2024-02-29 23:55"), 123456789.0267, 0.0),
        ],
        "slot timestamp, in_bps double, out_bps double",
    )
    assert collect_column(history.rate_report_csv(rates_df), "line") == [
        "Fri Mar  1 03:55:00 2024,  812.40,     nan ",
        "Thu Feb 29 23:55:00 2024,123456789.03,    0.00 ",
    ]


def test_large_rate_formatting_matches_c_printf(spark):
    rates = [(3**power + step) * 8 / 300 for power in range(41) for step in range(4)]
    rates_df = spark.createDataFrame(
        [(utc_timestamp("2024-01-01"), rate, rate) for rate in rates],
        ["slot", "in_bps", "out_bps"],
    )
    formatted_rates = [
        line.split(",")[1]
        for line in collect_column(history.rate_report_csv(rates_df), "line")
    ]
    assert formatted_rates == [f"{rate:8.2f}" for rate in rates]


def test_billing_period_rejects_start_day_above_28(spark):
    with pytest.raises(ValueError, match="1 to 28"):
        billing_period("slot", start_day=29)
