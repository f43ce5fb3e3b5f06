"""Tests that streaming results match batch results regardless of micro-batch boundaries and failures."""

import time
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest

from linkmeter.plans import accounting_sql
from linkmeter.plans.books import GROUPS, Books
from linkmeter.sources import files
from linkmeter.sources.partitioned import PartitionedTable
from linkmeter.sources.snapshots import SnapshotStore
from linkmeter.streaming import (
    monitors,
    monitors_sql,
    polling,
    samples,
    samples_sql,
    traps,
)
from linkmeter.streaming.hourly import HourlyTable
from linkmeter.streaming.runner import Pace
from linkmeter.streaming.settlement import Settlement
from tests.support import wire
from tests.support.capture_model import get_capture_model
from tests.support.fleet import ROUTER_NAMES, to_archive_rows, get_inventory_tables
from tests.support.tables import (
    append_tables,
    assert_same_rows,
    utc_timestamp,
    collect_column,
    query_rows,
    stopping_at,
)

NON_FINAL_PACE = Pace()
SINGLE_FILE_PACE = Pace(files_per_batch=1)
FINAL_SINGLE_FILE_PACE = Pace(files_per_batch=1, final=True)

SAMPLE_STREAMS = {
    samples.stream_port_accounting: samples_sql.PORT_DAY_END_STATES,
    samples.stream_group_accounting: samples_sql.GROUP_MONTH_END_STATES,
    samples.stream_budget_alerts: samples_sql.BUDGET_ALERTS,
    samples.stream_rate_history: samples_sql.HOURLY_RATES,
}


def split_at_timestamp(
    rows: list[dict], ts_col: str, cutoff: str
) -> tuple[list[dict], list[dict]]:
    return [row for row in rows if row[ts_col] < utc_timestamp(cutoff)], [
        row for row in rows if row[ts_col] >= utc_timestamp(cutoff)
    ]


@pytest.mark.parametrize("job", SAMPLE_STREAMS, ids=lambda job: job.__name__)
def test_sample_stream_resumes_after_stop_and_failure(
    spread_spark, awkward, awkward_rows, tmp_path, job
):
    output = str(tmp_path / "out")
    earlier_rows, later_rows = split_at_timestamp(
        awkward_rows["counter_samples"], "landed_ts", "2024-02-29 23:31:00"
    )
    source = append_tables(
        tmp_path, **get_inventory_tables(awkward_rows), counter_samples=earlier_rows
    )
    job(spread_spark, source, output, SINGLE_FILE_PACE)

    append_tables(tmp_path, counter_samples=later_rows)
    for commits_before_failure in (0, 1):
        with stopping_at(files, "make_marker", after_calls=commits_before_failure):
            job(spread_spark, source, output, SINGLE_FILE_PACE)
    expected = query_rows(awkward, SAMPLE_STREAMS[job])
    assert expected
    assert_same_rows(
        job(spread_spark, source, output, FINAL_SINGLE_FILE_PACE), expected
    )

    assert_same_rows(
        spread_spark.read.parquet(f"{output}/late").drop("slot", "slot_date"),
        query_rows(
            awkward,
            "SELECT DISTINCT * FROM counter_samples WHERE landed_ts > poll_ts + INTERVAL 1 HOUR",
        ),
    )


def test_slot_accepts_samples_within_allowed_lateness_and_state_is_bounded(
    spread_spark, tmp_path
):
    def make_sample(
        sample_id: int, poll_offset: int, octets: int, delay: int = 1
    ) -> dict:
        timestamps = {
            "poll_ts": utc_timestamp("2024-01-01", poll_offset),
            "landed_ts": utc_timestamp("2024-01-01", poll_offset + delay),
        }
        return {
            "sample_id": sample_id,
            "port_name": "p",
            "in_octets": octets,
            "out_octets": 1,
        } | timestamps

    output = str(tmp_path / "out")
    source = append_tables(
        tmp_path,
        counter_samples=[make_sample(slot, 300 * slot, 1) for slot in range(51)],
    )
    partial_df = samples.stream_rate_history(
        spread_spark, source, output, NON_FINAL_PACE
    )
    assert collect_column(partial_df.orderBy("hour_start"), "samples") == [
        12,
        12,
        12,
        2,
    ]
    assert (
        SnapshotStore(spread_spark, f"{output}/state")
        .read("open_hour", "slot timestamp")
        .count()
        == 3
    )
    assert SnapshotStore(spread_spark, f"{output}/held").read("readings").count() == 13

    boundary_sample = make_sample(98, 300 * 38, 301, delay=3600)
    late_sample = make_sample(99, 300 * 37, 301)
    append_tables(tmp_path, counter_samples=[boundary_sample, late_sample])
    final_df = samples.stream_rate_history(
        spread_spark, source, output, FINAL_SINGLE_FILE_PACE
    ).orderBy("hour_start")
    assert collect_column(final_df, "in_max") == [0, 0, 0, 8, 0]
    assert collect_column(spread_spark.read.parquet(f"{output}/late"), "sample_id") == [
        99
    ]


def test_batch_replayed_after_finalization_is_not_marked_late(
    spread_spark, awkward, tmp_path
):
    original_take = Settlement.take

    def take_then_fail(*args) -> None:
        original_take(*args)
        raise RuntimeError("lost before the commit")

    with mock.patch.object(Settlement, "take", take_then_fail), pytest.raises(
        Exception, match="lost before"
    ):
        samples.stream_budget_alerts(spread_spark, awkward, str(tmp_path))
    alerts_df = samples.stream_budget_alerts(
        spread_spark, awkward, str(tmp_path), FINAL_SINGLE_FILE_PACE
    )
    assert_same_rows(alerts_df, query_rows(awkward, samples_sql.BUDGET_ALERTS))
    assert (
        spread_spark.read.parquet(f"{tmp_path}/late")
        .filter("landed_ts <= poll_ts + interval 1 hour")
        .isEmpty()
    )


def test_arrival_counts_are_correct_after_out_of_order_batches_and_failure(
    spread_spark, awkward, awkward_rows, tmp_path
):
    output = str(tmp_path / "out")
    for batch in reversed(
        split_at_timestamp(
            awkward_rows["counter_samples"], "landed_ts", "2024-02-29 23:31:00"
        )
    ):
        source = append_tables(tmp_path, counter_samples=batch)
    with stopping_at(PartitionedTable, "append", after_calls=1):
        monitors.stream_landing_health(spread_spark, source, output, SINGLE_FILE_PACE)
    result_df = monitors.stream_landing_health(
        spread_spark, source, output, SINGLE_FILE_PACE
    )
    assert_same_rows(result_df, query_rows(awkward, monitors_sql.ARRIVAL_STATS))


@pytest.mark.parametrize(
    "job",
    [
        polling.stream_counter_ingest,
        traps.stream_trap_counts,
        monitors.stream_link_status,
    ],
    ids=lambda job: job.__name__,
)
def test_handles_out_of_order_packets_and_late_duplicates(
    spread_spark, awkward, awkward_rows, tmp_path, job
):
    output = str(tmp_path / "out")
    packets = awkward_rows["packets"]
    source = append_tables(tmp_path, **get_inventory_tables(awkward_rows))
    for batch in (packets[:500], packets[500:1000], packets[1000:] + packets[:200]):
        append_tables(tmp_path, packets=batch)
    with stopping_at(PartitionedTable, "upsert", after_calls=1):
        job(spread_spark, source, output, SINGLE_FILE_PACE)
    assert_same_rows(
        job(spread_spark, source, output, SINGLE_FILE_PACE),
        get_capture_model(awkward).result_of(job),
    )


@pytest.mark.parametrize(
    "job",
    [traps.stream_trap_listener, traps.stream_secure_traps],
    ids=lambda job: job.__name__,
)
def test_each_trap_is_delivered_in_one_batch_despite_handler_failure(
    spread_spark, awkward, awkward_rows, tmp_path, job
):
    output = str(tmp_path / "out")
    packets = awkward_rows["packets"]
    handler_calls = []
    source = append_tables(
        tmp_path, usm_users=awkward_rows["usm_users"], packets=packets[:800]
    )
    append_tables(tmp_path, packets=packets[600:])

    def handler(batch_df, batch_id: int) -> None:
        handler_calls.append((batch_id, sorted(collect_column(batch_df, "packet_id"))))
        if len(handler_calls) == 2:
            raise RuntimeError("handler failed")

    with pytest.raises(Exception, match="handler failed"):
        job(spread_spark, source, output, SINGLE_FILE_PACE, handler)
    expected = get_capture_model(awkward).result_of(job)
    assert_same_rows(
        job(spread_spark, source, output, SINGLE_FILE_PACE, handler), expected
    )

    (_, first_packet_ids), failed_call, retried_call = handler_calls
    assert retried_call == failed_call
    assert sorted(first_packet_ids + failed_call[1]) == sorted(
        trap["packet_id"] for trap in expected
    )


@pytest.mark.parametrize(
    ("ahead", "behind"), [("poll_attempts", "packets"), ("packets", "poll_attempts")]
)
def test_matches_calls_to_responses_when_either_stream_lags(
    spread_spark, awkward, awkward_rows, tmp_path, ahead, behind
):
    output = str(tmp_path / "out")
    midpoint = len(awkward_rows[behind]) // 2
    source = append_tables(
        tmp_path,
        **{ahead: awkward_rows[ahead], behind: awkward_rows[behind][:midpoint]},
    )
    polling.stream_response_match(spread_spark, source, output, NON_FINAL_PACE)
    append_tables(tmp_path, **{behind: awkward_rows[behind][midpoint:]})
    with stopping_at(HourlyTable, "upsert"):
        polling.stream_response_match(spread_spark, source, output, NON_FINAL_PACE)
    result_df = polling.stream_response_match(
        spread_spark, source, output, FINAL_SINGLE_FILE_PACE
    )
    assert_same_rows(
        result_df, get_capture_model(awkward).result_of(polling.stream_response_match)
    )


def test_timeout_is_reported_only_after_both_streams_pass_deadline(
    spread_spark, tmp_path
):
    def make_attempt(call_id: int, sent_offset: int) -> dict:
        return {
            "call_id": call_id,
            "attempt": 0,
            "device": "r",
            "request_id": call_id,
            "sent_ts": utc_timestamp("2024-01-01", sent_offset),
        }

    def make_response(call_id: int, recv_offset: int) -> dict:
        payload = wire.encode_message(
            wire.encode_pdu(162, [(".1.3", wire.integer(1))], request_id=call_id)
        )
        envelope = {
            "packet_id": call_id,
            "device": "r",
            "dst_port": 4000,
            "recv_ts": utc_timestamp("2024-01-01", recv_offset),
        }
        return envelope | {"payload": payload}

    def ingest_and_get_timeouts(**tables) -> list[bool]:
        source = append_tables(tmp_path, **tables)
        result_df = polling.stream_response_match(
            spread_spark, source, f"{tmp_path}/out", NON_FINAL_PACE
        )
        return collect_column(result_df.orderBy("call_id"), "timed_out")

    attempts = [make_attempt(1, 0), make_attempt(2, 100), make_attempt(3, 20000)]
    assert (
        ingest_and_get_timeouts(poll_attempts=attempts, packets=[make_response(1, 1)])
        == []
    )
    assert ingest_and_get_timeouts(packets=[make_response(3, 20001)]) == [False, True]


def test_call_moves_to_previous_day_when_first_attempt_arrives_last(
    spread_spark, tmp_path
):
    call = {"call_id": 1, "device": "10.0.0.1", "request_id": 5}
    source = append_tables(tmp_path, packets=[])
    for attempt, seconds in ((1, 0.5), (0, -0.5)):
        append_tables(
            tmp_path,
            poll_attempts=[
                call
                | {"attempt": attempt, "sent_ts": utc_timestamp("2024-01-02", seconds)}
            ],
        )
        result_df = polling.stream_response_match(
            spread_spark, source, str(tmp_path / "out"), FINAL_SINGLE_FILE_PACE
        )
        assert collect_column(result_df, "sent_ts") == [
            utc_timestamp("2024-01-02", seconds)
        ]


def test_poll_service_account_state_matches_batch_backfill(
    spread_spark, awkward, awkward_rows, tmp_path
):
    output = str(tmp_path / "out")
    earlier_rows, later_rows = split_at_timestamp(
        awkward_rows["packets"], "recv_ts", "2024-02-29 23:56"
    )
    source = append_tables(
        tmp_path / "source", **get_inventory_tables(awkward_rows), packets=earlier_rows
    )
    with stopping_at(files, "make_marker"):
        polling.stream_poll_service(spread_spark, source, output)
    append_tables(tmp_path / "source", packets=later_rows)
    result_df = polling.stream_poll_service(
        spread_spark, source, output, Pace(final=True)
    )

    model = get_capture_model(awkward)
    sample_rows = to_archive_rows(model.result_of(polling.stream_counter_ingest))
    polled_slots = {
        response["slot"]
        for response in model.responses()
        if response["varbinds"] and response["device"] in ROUTER_NAMES
    }
    placeholder_rows = to_archive_rows(
        [
            {"port_name": "none", "slot": slot, "in_octets": 0, "out_octets": 0}
            for slot in polled_slots
        ]
    )
    archive = append_tables(
        tmp_path / "archive",
        **get_inventory_tables(awkward_rows),
        counter_samples=sample_rows + placeholder_rows,
    )
    expected_ports = query_rows(
        archive,
        f"SELECT * EXCLUDE (changed) FROM ({accounting_sql.PORT_STATE_AFTER_ARCHIVE})",
    )
    assert_same_rows(result_df.drop("changed"), expected_ports)
    expected_groups = query_rows(archive, accounting_sql.GROUP_STATE_AFTER_ARCHIVE)
    assert_same_rows(Books(spread_spark, output).statement(GROUPS), expected_groups)


def test_job_with_trigger_interval_runs_until_stopped(spread_spark, tmp_path):
    received_ids = []

    def send_and_await(packet_id: int) -> None:
        envelope = {
            "packet_id": packet_id,
            "device": "10.0.0.1",
            "dst_port": 162,
            "recv_ts": utc_timestamp("2024-01-01"),
        }
        append_tables(
            tmp_path,
            packets=[
                envelope
                | {"payload": wire.encode_message(wire.encode_v1_trap(0), version=0)}
            ],
        )
        deadline = time.monotonic() + 60
        while packet_id not in received_ids and time.monotonic() < deadline:
            time.sleep(0.1)

    source = append_tables(tmp_path, packets=[])
    with ThreadPoolExecutor(1) as pool:
        listener = pool.submit(
            traps.stream_trap_listener,
            spread_spark,
            source,
            str(tmp_path / "out"),
            Pace(interval="200 milliseconds"),
            lambda batch_df, _: received_ids.extend(
                collect_column(batch_df, "packet_id")
            ),
        )
        send_and_await(1)
        send_and_await(2)
        for query in spread_spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert (
        received_ids == sorted(collect_column(listener.result(), "packet_id")) == [1, 2]
    )
