"""Tests that approximate aggregations stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from linkmeter.functions.slots import day_of
from linkmeter.operators import percentiles, sketches
from linkmeter.plans import billing, traffic, traps
from linkmeter.plans.inputs_sql import SAMPLE_CTES
from tests.support.tables import floor_to, collect_rows, query_rows, read_table_rows


def query_sorted_loads(
    source_dir: str, columns: str, group_by: str
) -> dict[tuple, list[float]]:
    query = f"WITH {SAMPLE_CTES} SELECT {columns}, list_sort(list(load_bps)) AS loads FROM loads GROUP BY {group_by}"
    return {
        tuple(row.values())[:-1]: row["loads"]
        for row in query_rows(source_dir, query)
        if row["loads"]
    }


def assert_within_quantile_bounds(
    estimate: float, loads: list[float], low_permille: int, high_permille: int
) -> None:
    min_rank = max(1, low_permille * len(loads) // 1000)
    max_rank = -(-high_permille * len(loads) // 1000)
    assert (
        loads[min_rank - 1] * (1 - 1e-9) <= estimate <= loads[max_rank - 1] * (1 + 1e-9)
    )


def test_monthly_percentile_rank_error_is_within_one_percent(on_every_fleet):
    def check(spark, source_dir):
        exact = query_sorted_loads(source_dir, "port_name, month_start", "ALL")
        estimates = collect_rows(billing.approx_percentile_billing(spark, source_dir))
        assert sorted(
            (row["port_name"], row["month_start"]) for row in estimates
        ) == sorted(exact)
        for row in estimates:
            loads = exact[row["port_name"], row["month_start"]]
            assert row["slots"] == len(loads)
            assert_within_quantile_bounds(row["p95_bps"], loads, 940, 960)

    on_every_fleet(check)


@pytest.mark.parametrize(
    "load", ["id", "id % 288 * 31 + id div 288", "pmod(xxhash64(id), 1000)"]
)
def test_daily_summaries_are_compact_and_accurate_over_full_month(spark, load):
    loads = spark.range(31 * 288).selectExpr(
        "'port' as port_name",
        "timestamp_seconds(id * 300) as slot",
        f"double({load}) as load_bps",
    )
    summaries = percentiles.daily_load_summaries(loads)
    assert [len(row["points"]) for row in collect_rows(summaries)] == [
        58
    ] * loads.select(day_of("slot")).distinct().count()
    (estimate,) = collect_rows(percentiles.percentile_from_summaries(summaries))
    assert_within_quantile_bounds(
        estimate["p95_bps"],
        sorted(row["load_bps"] for row in collect_rows(loads)),
        940,
        960,
    )


def test_load_quantile_rank_error_is_within_half_a_percent(on_every_fleet):
    def check(spark, source_dir):
        exact = query_sorted_loads(source_dir, "routerip", "ROLLUP (routerip)")
        estimates = collect_rows(traffic.approx_load_quantiles(spark, source_dir))
        key_counts = Counter((row["routerip"], row["pct"]) for row in estimates)
        assert key_counts == Counter(
            (router, percent) for (router,) in exact for percent in (50, 95, 99)
        )
        for row in estimates:
            loads = exact[(row["routerip"],)]
            assert row["loads"] == len(loads)
            assert_within_quantile_bounds(
                row["load_bps"], loads, 10 * row["pct"] - 5, 10 * row["pct"] + 5
            )

    on_every_fleet(check)


def test_distinct_port_estimate_is_within_five_percent(on_every_fleet):
    def check(spark, source_dir):
        exact = defaultdict(set)
        for row in read_table_rows(source_dir, "counter_samples"):
            counters = (row["in_octets"], row["out_octets"])
            poll_ts = row["poll_ts"]
            if None not in counters and max(counters) > 0:
                for period in (
                    ("hour", floor_to(poll_ts, 3600)),
                    ("day", floor_to(poll_ts, 86400)),
                    ("all", None),
                ):
                    exact[period].add(row["port_name"])
        estimates = collect_rows(traffic.approx_polled_ports(spark, source_dir))
        assert Counter(
            (row["grain"], row["period_start"]) for row in estimates
        ) == Counter(exact.keys())
        for row in estimates:
            port_count = len(exact[row["grain"], row["period_start"]])
            assert abs(row["ports"] - port_count) <= max(1, port_count / 20)

    on_every_fleet(check)


def test_distinct_port_estimate_is_accurate_at_high_cardinality(spark):
    readings = spark.range(400_000).selectExpr(
        "string(id) as port_name",
        "timestamp_seconds(id % 2 * 3600) as poll_ts",
        "1 as in_octets",
        "0 as out_octets",
    )
    for row in collect_rows(sketches.estimate_distinct_ports(readings)):
        assert row["ports"] == pytest.approx(
            200_000 if row["grain"] == "hour" else 400_000, rel=0.05
        )


def assert_heavy_senders(estimates: list[dict], exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {
        device for device, count in exact_counts.items() if count > total / 200
    } <= {row["device"] for row in estimates}
    for row in estimates:
        assert row["total"] == total
        assert exact_counts[row["device"]] >= total / 400
        assert abs(row["estimate"] - exact_counts[row["device"]]) <= total / 400


def test_top_trap_senders_include_all_heavy_hitters(on_every_fleet):
    def check(spark, source_dir):
        exact_counts = Counter(
            packet["device"]
            for packet in read_table_rows(source_dir, "packets")
            if packet["dst_port"] == 162
        )
        assert_heavy_senders(
            collect_rows(traps.approx_top_trap_senders(spark, source_dir)), exact_counts
        )

    on_every_fleet(check)


def test_finds_heavy_hitters_when_senders_exceed_sketch_capacity(spark):
    packets = spark.range(300_000).selectExpr(
        "string(if(id % 3 = 0, -int(sqrt(id div 30)), id)) as device"
    )
    estimates = collect_rows(sketches.find_frequent_senders(packets))
    assert len(estimates) > 20
    assert_heavy_senders(estimates, Counter(packets.toArrow()["device"].to_pylist()))
