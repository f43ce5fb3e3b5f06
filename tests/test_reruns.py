"""Tests for batch job output, and that interrupted, repeated and incremental runs produce the same results."""

import csv
import json
from datetime import date
from itertools import groupby

from pyspark.sql import functions as F

from linkmeter.plans import (
    accounting,
    accounting_sql,
    billing,
    billing_sql,
    captures,
    history,
    history_sql,
    inventory,
    mib,
)
from linkmeter.plans.books import GROUPS, PORTS, Books
from linkmeter.plans.inputs_sql import REPLY_SAMPLES
from linkmeter.sources import files
from linkmeter.sources.partitioned import PartitionedTable
from linkmeter.sources.snapshots import SnapshotStore
from tests.support.capture_model import get_capture_model
from tests.support.fleet import to_archive_rows, get_inventory_tables
from tests.support.tables import (
    append_tables,
    assert_same_rows,
    utc_timestamp,
    collect_column,
    collect_rows,
    query_rows,
    stopping_at,
)


def test_poll_cycles_are_applied_exactly_once_across_failures_and_reruns(
    spark, awkward, awkward_rows, tmp_path
):
    output = str(tmp_path / "books")
    cutoff = utc_timestamp("2024-02-29 23:55")
    replies = awkward_rows["poll_replies"]
    first_batch = [r for r in replies if r["poll_ts"] < cutoff]
    second_batch = [r for r in replies if r["poll_ts"] >= cutoff]
    source = append_tables(
        tmp_path / "source",
        **get_inventory_tables(awkward_rows),
        poll_replies=first_batch,
    )
    state_before_failure = collect_rows(
        accounting.poll_cycle_run(spark, source, output)
    )

    append_tables(tmp_path / "source", poll_replies=second_batch)
    with stopping_at(files, "make_marker"):
        accounting.poll_cycle_run(spark, source, output)
    store = Books(spark, output)
    assert_same_rows(store.statement(PORTS).drop("changed"), state_before_failure)

    for _ in range(2):
        result = accounting.poll_cycle_run(spark, source, output)
        assert_same_rows(
            result, query_rows(awkward, accounting_sql.PORT_STATE_AFTER_REPLIES)
        )

    samples = to_archive_rows(
        query_rows(awkward, f"WITH {REPLY_SAMPLES} SELECT * FROM kept")
    )
    archive = append_tables(
        tmp_path / "archive",
        **get_inventory_tables(awkward_rows),
        counter_samples=samples,
    )
    assert_same_rows(
        store.statement(GROUPS),
        query_rows(archive, accounting_sql.GROUP_STATE_AFTER_ARCHIVE),
    )

    watermarks = {
        port["port_name"]: port["changed_mod"] or utc_timestamp("1970-01-01")
        for port in awkward_rows["port_sources"]
    }
    expected_keys = [
        (row["port_name"], row["slot"])
        for row in samples
        if row["slot"] > watermarks[row["port_name"]]
    ]
    assert sorted(
        (row["port_name"], row["slot"])
        for row in collect_rows(store.rates.history.read())
    ) == sorted(expected_keys)

    incidents = spark.read.parquet(f"{output}/incidents")
    assert {"timeout", "text_value"} <= set(collect_column(incidents, "incident"))
    assert incidents.count() == incidents.distinct().count()


def test_rerun_archives_months_closed_before_failure(spark, awkward, tmp_path):
    with stopping_at(PartitionedTable, "insert_new"):
        accounting.group_catch_up(spark, awkward, str(tmp_path))
    assert (
        Books(spark, str(tmp_path)).state.current()
        and not (tmp_path / "closed").exists()
    )
    result = accounting.group_catch_up(spark, awkward, str(tmp_path))
    assert_same_rows(
        result, query_rows(awkward, accounting_sql.GROUP_STATE_AFTER_ARCHIVE)
    )


def test_incremental_catch_up_matches_single_run(
    spark, awkward, awkward_rows, tmp_path
):
    output = str(tmp_path / "books")
    cutoff = utc_timestamp("2024-02-29 23:50")
    samples = awkward_rows["counter_samples"]
    source = append_tables(tmp_path / "source", **get_inventory_tables(awkward_rows))
    for batch in (
        [s for s in samples if s["poll_ts"] < cutoff],
        [s for s in samples if s["poll_ts"] >= cutoff],
        [],
    ):
        append_tables(tmp_path / "source", counter_samples=batch)
        groups = collect_rows(accounting.group_catch_up(spark, source, output))
        ports = collect_rows(accounting.accounting_catch_up(spark, source, output))
    assert_same_rows(
        ports, query_rows(awkward, accounting_sql.PORT_STATE_AFTER_ARCHIVE)
    )
    assert_same_rows(
        groups, query_rows(awkward, accounting_sql.GROUP_STATE_AFTER_ARCHIVE)
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/unknown_ports").drop("slot_date"),
        query_rows(
            awkward,
            "SELECT DISTINCT * FROM counter_samples ANTI JOIN port_sources USING (port_name)",
        ),
    )


def test_group_cycle_is_charged_exactly_once_across_reruns(spark, awkward, tmp_path):
    with stopping_at(files, "make_marker"):
        accounting.group_state_update(spark, awkward, str(tmp_path))
    for _ in range(2):
        result = accounting.group_state_update(spark, awkward, str(tmp_path))
        assert_same_rows(
            result, query_rows(awkward, accounting_sql.GROUP_STATE_AFTER_CYCLE)
        )


def test_rerun_overwrites_statements(spark, small_fleet, tmp_path):
    for _ in range(2):
        result = billing.monthly_port_statement(spark, small_fleet, str(tmp_path))
    assert_same_rows(result, query_rows(small_fleet, billing_sql.MONTHLY_STATEMENTS))
    assert (tmp_path / "statements" / "month_start=2024-02-01").is_dir()


def test_history_reload_overwrites_only_target_date_partition(
    spark, awkward, no_fleet, tmp_path
):
    def list_other_partition_files() -> set:
        return {
            file
            for file in tmp_path.glob("history/*/*.parquet")
            if "2024-03-01" not in file.parent.name
        }

    history.rate_history_write(spark, awkward, str(tmp_path))
    files_before = list_other_partition_files()
    full_history = query_rows(awkward, history_sql.RATE_HISTORY)
    after_empty_reload = history.rate_history_reload(
        spark, no_fleet, str(tmp_path), day="2024-03-01"
    )
    assert_same_rows(
        after_empty_reload,
        [row for row in full_history if row["slot_date"] != date(2024, 3, 1)],
    )
    assert_same_rows(
        history.rate_history_reload(
            spark, awkward, str(tmp_path), day=date(2024, 3, 1)
        ),
        full_history,
    )
    assert files_before and list_other_partition_files() == files_before


def test_report_lines_are_grouped_by_port_and_sorted_by_slot(
    spread_spark, awkward, tmp_path
):
    report = history.last_hour_report(
        spread_spark, awkward, str(tmp_path), end="2024-03-01 01:07+01:00", lookback=900
    )
    expected = collect_rows(report.orderBy("slot"))
    assert {row["slot"] for row in expected} == {
        utc_timestamp("2024-03-01", seconds) for seconds in (-300, 0, 300)
    }
    written_rows = []
    for file in tmp_path.glob("report/*/part-*"):
        with file.open(newline="") as handle:
            written_rows += csv.reader(handle, delimiter="\t")
    assert len(written_rows) == len(expected)
    for port, lines in groupby(written_rows, key=lambda fields: fields[0]):
        assert [line for _, line in lines] == [
            row["line"] for row in expected if row["port_name"] == port
        ]


def test_late_sample_restatement_is_idempotent(spark, awkward, tmp_path):
    first_run = billing.late_sample_restatement(spark, awkward, str(tmp_path))
    assert set(collect_column(first_run, "action")) == {
        "inserted",
        "updated",
        "unchanged",
    }
    second_run = billing.late_sample_restatement(spark, awkward, str(tmp_path))
    assert set(collect_column(second_run, "action")) == {"unchanged"}
    stored_totals = spark.read.parquet(
        f"{SnapshotStore(spark, str(tmp_path / 'daily')).current()}/totals.parquet"
    )
    assert_same_rows(
        stored_totals,
        query_rows(
            awkward, f"SELECT * EXCLUDE (samples) FROM ({billing_sql.DAILY_VOLUMES})"
        ),
    )


def test_interface_index_refresh_is_idempotent(spark, fleet, tmp_path):
    def refresh_and_get_actions() -> set[str]:
        return set(
            collect_column(
                inventory.interface_index_refresh(spark, fleet, str(tmp_path)), "action"
            )
        )

    assert {"inserted", "updated"} <= refresh_and_get_actions()
    assert refresh_and_get_actions() == {"unchanged", "unseen"}


def test_inventory_and_rejected_rows_are_published_atomically(
    spark, awkward, small_fleet, tmp_path
):
    inventory.inventory_load(spark, awkward, str(tmp_path))
    store = SnapshotStore(spark, str(tmp_path / "inventory"))
    version = store.current()
    with stopping_at(files, "make_marker"):
        inventory.inventory_load(spark, small_fleet, str(tmp_path))
    assert store.current() == version
    rejected = spark.read.parquet(f"{version}/rejected_port_sources.parquet")
    assert set(collect_column(rejected, "reason")) == {"bad_address", "negative_speed"}
    assert None not in collect_column(
        inventory.device_poll_list(spark, version), "device"
    )


def test_overlapping_captures_are_deduplicated(spark, awkward, awkward_rows, tmp_path):
    packets = awkward_rows["packets"]
    for batch_id, batch in enumerate((packets[:900], packets[400:])):
        source = append_tables(tmp_path / str(batch_id), packets=batch)
        result = captures.capture_ingest(spark, source, str(tmp_path / "out"))
    assert_same_rows(
        result, get_capture_model(awkward).result_of(captures.capture_ingest)
    )
    payloads = {packet["packet_id"]: packet["payload"] for packet in packets}
    quarantined = collect_rows(spark.read.parquet(str(tmp_path / "out" / "quarantine")))
    assert quarantined and all(
        row["payload"] == payloads[row["packet_id"]] for row in quarantined
    )


def test_capture_to_accounts_resumes_from_failed_stage(
    spark, awkward, awkward_rows, tmp_path, monkeypatch
):
    output = str(tmp_path / "books")
    model = get_capture_model(awkward)
    with stopping_at(Books, "post"):
        captures.capture_to_accounts(spark, awkward, output, run_id="night")
    monkeypatch.delattr(captures, "decode_packets")
    result = captures.capture_to_accounts(spark, awkward, output, run_id="night")

    samples = to_archive_rows(model.result_of(captures.capture_to_samples))
    archive = append_tables(
        tmp_path / "archive",
        **get_inventory_tables(awkward_rows),
        counter_samples=samples,
    )
    expected = query_rows(
        archive,
        f"SELECT * EXCLUDE (changed) FROM ({accounting_sql.PORT_STATE_AFTER_ARCHIVE})",
    )
    assert_same_rows(result.drop("changed"), expected)
    unanswered = collect_column(spark.read.parquet(f"{output}/unanswered"), "call_id")
    assert sorted(unanswered) == sorted(
        call["call_id"] for call in model.calls if call["timed_out"]
    )


def test_walk_export_is_sorted_and_quarantines_invalid_roots(
    spread_spark, awkward, tmp_path
):
    lines = mib.mib_walk_export(spread_spark, awkward, str(tmp_path))
    part_files = sorted(tmp_path.glob("walks/*/part-*"))
    written_rows = [
        json.loads(line)
        for file in part_files
        for line in file.read_bytes().splitlines()
    ]
    assert written_rows == collect_rows(lines.orderBy("probe_id", "seq"))
    invalid_probe_ids = set(
        collect_column(
            spread_spark.read.json(f"{tmp_path}/invalid_probes/0*"), "probe_id"
        )
    )
    assert invalid_probe_ids and not invalid_probe_ids & {
        line["probe_id"] for line in written_rows
    }


def test_walk_validation_stores_accepted_varbinds_with_loop_check_disabled(
    spark, awkward, tmp_path
):
    walk_results = mib.walk_validate(
        spark, awkward, str(tmp_path), check_increasing=False
    )
    assert "not_increasing" not in collect_column(walk_results, "status")
    varbinds_by_walk = (
        SnapshotStore(spark, f"{tmp_path}/validated_walks")
        .read("varbinds")
        .groupBy("walk_id")
    )
    assert_same_rows(
        varbinds_by_walk.agg(
            F.count("*").alias("accepted"),
            F.max_by("oid", F.struct("request_no", "pos")).alias("last_oid"),
        ),
        walk_results.filter("accepted > 0").select("walk_id", "accepted", "last_oid"),
    )
