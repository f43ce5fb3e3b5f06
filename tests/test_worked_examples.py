"""Tests that compare job output on small synthetic inputs with hand-calculated results."""

from datetime import date

from linkmeter.plans import billing, history, inventory, mib, traffic
from linkmeter.sources.snapshots import SnapshotStore
from linkmeter.sources.tables import Locations
from tests.support import handmade
from tests.support.fleet import IF_X
from tests.support.handmade import DAY, sample
from tests.support.tables import append_tables, utc_timestamp, collect_tuples

ONE_DAY = 86400
JANUARY = date(2024, 1, 1)
JANUARY_ALLOWANCE = 31 * 4320


def test_changing_timezone_or_start_day_overwrites_overlapping_periods(spark, tmp_path):
    output = str(tmp_path / "out")
    month_boundary = 22 * ONE_DAY
    november_samples = [sample(1, -60 * ONE_DAY, 1), sample(1, 300 - 60 * ONE_DAY, 8)]
    boundary_samples = [
        sample(1, month_boundary - 600, 10),
        sample(1, month_boundary - 300, 30),
        sample(1, month_boundary, 530),
    ]
    older_source = append_tables(
        tmp_path / "older", **handmade.inventory(), counter_samples=november_samples
    )
    newer_source = append_tables(
        tmp_path / "newer", **handmade.inventory(), counter_samples=boundary_samples
    )
    for source in (older_source, newer_source):
        billing.period_volume(spark, source, output, start_day=28, tz="+05:30")
        billing.monthly_port_statement(spark, source, output)
    periods_df = billing.period_volume(
        spark, newer_source, output, start_day=1, tz="UTC"
    )
    assert collect_tuples(periods_df, "period_start", "input_period") == [
        (date(2023, 10, 28), 7),
        (JANUARY, 20),
        (date(2024, 2, 1), 500),
    ]
    months_df = billing.monthly_port_statement(
        spark, newer_source, output, tz="America/New_York"
    )
    assert collect_tuples(months_df, "month_start", "input_period") == [
        (date(2023, 11, 1), 7),
        (JANUARY, 520),
    ]


def test_restatement_includes_all_samples_since_last_run_regardless_of_booking_time(
    spark, tmp_path
):
    output = str(tmp_path / "out")
    source = append_tables(
        tmp_path, counter_samples=[sample(1, 0, 1), sample(1, 300, 3)]
    )
    billing.late_sample_restatement(
        spark, source, output, booked_at=utc_timestamp(DAY, 100)
    )
    append_tables(
        tmp_path, counter_samples=[sample(1, ONE_DAY, 33), sample(1, 2 * ONE_DAY, 433)]
    )
    restated_df = billing.late_sample_restatement(
        spark, source, output, booked_at=utc_timestamp(DAY, 2 * ONE_DAY)
    )
    assert collect_tuples(restated_df, "input_day", "action") == [
        (2, "unchanged"),
        (30, "inserted"),
        (400, "inserted"),
    ]


def test_incremental_load_retains_previous_days_and_ports_without_new_samples(
    spark, tmp_path
):
    store = str(tmp_path / "store")
    first_day_samples = [sample(1, 0, 300), sample(1, 300, 600), sample(1, 600, 1500)]
    for day_index, samples in enumerate(
        [first_day_samples, [sample(2, ONE_DAY, 300), sample(2, ONE_DAY + 300, 3300)]]
    ):
        source = append_tables(tmp_path / str(day_index), counter_samples=samples)
        history.rate_history_write(spark, source, store)
        resampled_df = history.rate_resample(spark, source, store)
    assert collect_tuples(
        resampled_df.filter("resolution_s = 86400"), "port_name", "in_avg"
    ) == [("p1", 16), ("p2", 80)]

    recent_df = history.recent_history(
        spark, str(tmp_path / "no_samples"), store, lookback=300
    )
    assert collect_tuples(recent_df, "port_name", "slot", "in_bps") == [
        ("p1", utc_timestamp(DAY, 86700), None),
        ("p2", utc_timestamp(DAY, 86700), 80),
    ]

    paths_before_fetch = set(tmp_path.rglob("*"))
    fetched_df = history.rate_range_fetch(
        spark,
        store,
        utc_timestamp(DAY, 1700),
        utc_timestamp(DAY, 3600),
        resolution=4500,
    )
    assert collect_tuples(
        fetched_df, "port_name", "resolution_s", "bucket", "in_bps"
    ) == [
        ("p1", 1800, utc_timestamp(DAY), 16),
        ("p1", 1800, utc_timestamp(DAY, 1800), None),
        ("p2", 1800, utc_timestamp(DAY), None),
        ("p2", 1800, utc_timestamp(DAY, 1800), None),
    ]
    assert set(tmp_path.rglob("*")) == paths_before_fetch


def test_rebilling_applies_every_speed_and_group_change(spark, tmp_path):
    def make_terms(offset_s: int | None, speed: int, group_id: int) -> dict:
        return {
            "port_name": "p1",
            "valid_from": offset_s and utc_timestamp(DAY, offset_s),
            "contract_speed": speed,
            "group_id": group_id,
        }

    # p1 runs at 160 bit/s and has no sample at 1,500 s. p2 has no contract history and is first sampled
    # at 1,500 s, so its rate is unknown and its group is charged for that slot.
    samples = [sample(1, 300 * slot, 1 + 6000 * slot) for slot in range(5)] + [
        sample(2, 1500, 1)
    ]
    terms_history = [
        make_terms(None, 200, 1),
        make_terms(301, 100, 2),
        make_terms(900, 100, 0),
        make_terms(1200, 160, 0),
        make_terms(1400, 160, 2),
    ]
    source = append_tables(
        tmp_path,
        **handmade.inventory(),
        counter_samples=samples,
        port_terms=terms_history,
    )
    append_tables(tmp_path, group_contracts=[{"group_id": 2, "contract_speed": 100}])
    rebilled_df = billing.contract_change_rebill(spark, source)
    assert collect_tuples(
        rebilled_df, "account", "bursts", "contract_remain", "remain_today"
    ) == [
        ("1", 2, JANUARY_ALLOWANCE - 600, JANUARY_ALLOWANCE - 1500),
        ("2", 1, JANUARY_ALLOWANCE - 300, None),
        ("p1", 2, JANUARY_ALLOWANCE - 600, JANUARY_ALLOWANCE - 1200),
        ("p2", 0, JANUARY_ALLOWANCE, JANUARY_ALLOWANCE),
    ]


def test_unbilled_volume_distinguishes_zero_readings_wraps_and_resets(spark, tmp_path):
    counters = [100, 0, 160, 2**64 - 5, 20, 500, 7]
    source = append_tables(
        tmp_path,
        counter_samples=[
            sample(1, 300 * slot, octets) for slot, octets in enumerate(counters)
        ],
    )
    assert collect_tuples(
        traffic.unbilled_volume(spark, source),
        "after_zero",
        "after_wrap",
        "after_reset",
    ) == [(60, 25, 7)]


def make_snapshot_rows(values_by_oid: dict) -> list[dict]:
    def make_value_fields(value) -> dict:
        return (
            {"type_tag": 4, "raw_bytes": value}
            if isinstance(value, bytes)
            else {"type_tag": 2, "num": value}
        )

    common_fields = {"routerip": 1, "snap_ts": utc_timestamp(DAY)}
    return [
        common_fields
        | {"value_id": value_id, "oid": oid}
        | make_value_fields(values_by_oid[oid])
        for value_id, oid in enumerate(values_by_oid)
    ]


def test_refresh_creates_new_snapshot_and_deletes_objects_only_for_complete_walks(
    spark, tmp_path
):
    def make_walk_page(walk_id: int, root_oid: str, values_by_oid: dict) -> dict:
        varbinds = [
            {"oid": oid, "type_tag": 2 if num else 130, "num": num}
            for oid, num in values_by_oid.items()
        ]
        page = {
            "request_no": 1,
            "routerip": 1,
            "root_oid": root_oid,
            "request_oid": root_oid,
            "error_status": 0,
        }
        return page | {"walk_id": walk_id, "varbinds": varbinds}

    snapshot_rows = make_snapshot_rows(
        dict.fromkeys([".1.3.1", ".1.3.1.1", ".1.3.1.2", ".1.3.10.1", ".1.3.2.1"], 1)
    )
    incomplete_walks = [
        make_walk_page(1, ".1.3.1", {".1.3.1.3": 5}),
        make_walk_page(3, ".1.3.2", {".1.3.2.2": 7}),
    ]
    source = append_tables(
        tmp_path,
        mib_values=snapshot_rows,
        walk_pages=[
            *incomplete_walks,
            make_walk_page(2, "1.3.1", {".1.3.1.1": 6, ".1.3.1.9": None}),
        ],
    )
    output = str(tmp_path / "out")
    for _ in range(2):
        objects_df = mib.walk_snapshot_refresh(spark, source, output)
    assert collect_tuples(objects_df, "oid", "num", "walk_id") == [
        (".1.3.1", 1, None),
        (".1.3.1.1", 6, 2),
        (".1.3.10.1", 1, None),
        (".1.3.2.1", 1, None),
        (".1.3.2.2", 7, 3),
    ]
    assert collect_tuples(
        SnapshotStore(spark, f"{output}/incomplete_walks").read("walks"), "walk_id"
    ) == [(1,), (3,)]
    changes_df = mib.mib_snapshot_diff(spark, Locations(source, refreshed=output))
    assert collect_tuples(changes_df, "oid") == [
        (".1.3.1.1",),
        (".1.3.1.2",),
        (".1.3.2.2",),
    ]


def test_get_next_orders_oids_numerically(spark, tmp_path):
    probe = {
        "probe_id": 1,
        "routerip": 1,
        "snap_ts": utc_timestamp(DAY),
        "kind": "getnext",
        "oid_list": ["1.3", "1.3.2", "1.3.10"],
    }
    source = append_tables(
        tmp_path,
        mib_values=make_snapshot_rows({".1.3.10": 30, ".1.3.2": 10, ".1.3.9.1": 20}),
        mib_probes=[probe],
    )
    assert collect_tuples(
        mib.oid_get_next(spark, source), "pos", "type_tag", "num"
    ) == [(0, 2, 10), (1, 2, 20), (2, 130, None)]


def test_index_refresh_publishes_full_inventory_and_reflects_source_updates(
    spark, tmp_path
):
    output = str(tmp_path / "out")
    source = append_tables(
        tmp_path,
        **handmade.inventory(),
        mib_values=make_snapshot_rows({f"{IF_X}.1.7": b"ge"}),
    )
    inventory.interface_index_refresh(spark, source, output)
    append_tables(
        tmp_path,
        port_sources=[handmade.port(4)],
        router_interfaces=[{"routerip": 4, "ifname": "ge", "snmpid": 9}],
    )
    assert "updated" not in dict(
        collect_tuples(
            inventory.interface_index_refresh(spark, source, output),
            "action",
            "routerip",
        )
    )
    resolved_df = inventory.source_resolve(
        spark, SnapshotStore(spark, f"{output}/interfaces").current()
    )
    assert collect_tuples(resolved_df, "port_name", "snmpid") == [
        ("p1", 7),
        ("p2", 1),
        ("p3", 1),
        ("p4", 9),
    ]
