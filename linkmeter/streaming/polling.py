"""Streaming jobs that convert captured poll replies to samples, match them to calls and update accounts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmeter.concurrency import run_concurrently
from linkmeter.functions import snmp
from linkmeter.functions.columns import is_true
from linkmeter.functions.slots import add_seconds
from linkmeter.operators import calls, messages, replies
from linkmeter.operators.samples import get_poll_cycles
from linkmeter.plans.books import GROUPS, PORTS, Books
from linkmeter.plans.captures import quarantine
from linkmeter.plans.inputs import read_port_index
from linkmeter.scratch import materialize, scratch_scope
from linkmeter.sources.capture import decode_packets
from linkmeter.sources.snapshots import SnapshotStore
from linkmeter.sources.tables import Source, read_tables
from linkmeter.streaming.hourly import (
    EventLog,
    HourlyTable,
    Slots,
    collect_affected_slots,
    include_adjacent_slots,
    filter_by_slots,
)
from linkmeter.streaming.runner import (
    DRAIN_TRIGGER,
    BatchHandler,
    Pace,
    StreamRun,
    computed_once,
)
from linkmeter.streaming.settlement import QuorumSlotFinalizer, ReadingLayout

__all__ = ["stream_counter_ingest", "stream_poll_service", "stream_response_match"]

_READING_SCHEMA = """
    routerip bigint, slot timestamp, snmpid bigint, direction string, poll_ts timestamp, reply_id bigint, pos int,
    value decimal(20,0), coerced boolean"""
_READING_LAYOUT = ReadingLayout(
    ["routerip", "snmpid", "direction"],
    ["reply_id", "pos"],
    ["value", "coerced"],
    arrived="poll_ts",
)
_SAMPLE_SCHEMA = "port_name string, slot timestamp, in_octets decimal(20,0), out_octets decimal(20,0)"
_EXCHANGE_SCHEMA = "device string, request_id bigint, ts timestamp, call_id bigint, attempt int, packet_id bigint"
_CLOCK_SCHEMA = "replies boolean, ts timestamp"
_OUTCOME_SCHEMA = "call_id bigint, device string, sent_ts timestamp, packet_id bigint, recv_ts timestamp, timed_out boolean"


def _process_reading_stream(run: StreamRun, handler: BatchHandler) -> None:
    """Pass the counter readings from incoming replies to ``handler`` and quarantine malformed packets."""

    @computed_once
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            run.spark,
            lambda: quarantine(messages.packet_quarantine(batch), run.output),
            lambda: handler(
                replies.counter_readings(calls.unmatched_replies(batch)), batch_id
            ),
        )

    decoded = decode_packets(
        run.follow("packets"), "payload", "version", "pdu_type", "varbinds"
    )
    replies_and_faults = decoded.filter(
        F.col("fault").isNotNull() | (F.col("pdu_type") == snmp.RESPONSE)
    )
    run.execute(messages.clear_valid_payloads(replies_and_faults), process_batch)


def stream_counter_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = DRAIN_TRIGGER,
) -> DataFrame:
    """Upsert poll replies into ``samples``, one row per port and slot, with no limit on lateness.

    A port's two counters may arrive in different packets, so every counter is first logged under
    ``readings``. A packet inserts or updates only the samples whose counters it contains, so inventory
    changes do not affect existing samples. Malformed packets are written to ``quarantine``.
    """
    run = StreamRun(spark, source, output, pace)
    reading_log = EventLog(spark, f"{run.output}/readings", _READING_SCHEMA, "slot")
    samples_table = HourlyTable(spark, f"{run.output}/samples", _SAMPLE_SCHEMA, "slot")

    def upsert_samples(readings: DataFrame, _: int) -> None:
        reading_log.append(readings)
        slots = collect_affected_slots(readings, "slot")
        join_keys = ["routerip", "snmpid", "slot"]
        affected = reading_log.read(slots).join(
            readings.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        samples_table.upsert(
            replies.counter_pairs(affected, read_port_index(spark, source)),
            ["port_name", "slot"],
            slots,
        )

    _process_reading_stream(run, upsert_samples)
    return samples_table.read()


def stream_poll_service(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = DRAIN_TRIGGER,
    lateness: int = 600,
    quorum_percent: int = 50,
    tz: str = "UTC",
) -> DataFrame:
    """Run the poll cycle as a service, updating port accounts, group accounts and history from incoming packets.

    A cycle is posted ``lateness`` seconds after it ends. Readings that arrive after that are written
    to ``late``; counters are cumulative, so their traffic is included in the port's next sample.
    Event time advances only when ``quorum_percent`` of the inventory's routers confirm it, so clock skew
    cannot close cycles early. Replies from other senders are ignored. A final run also posts subsequent
    cycles that lack a quorum, up to the first large time gap, and reports any readings left unposted.
    Returns the current state of every port along with the closed months.
    """
    run = StreamRun(spark, source, output, pace)
    store = Books(spark, run.output, tz)

    def post_readings(readings: DataFrame) -> None:
        ports, groups = read_tables(spark, source, "port_sources", "group_contracts")
        samples = replies.counter_pairs(readings, read_port_index(spark, source))
        store.post_cycles(
            store.current(PORTS, ports),
            store.current(GROUPS, groups),
            samples,
            get_poll_cycles(readings),
        )

    def get_accounted_through() -> int | None:
        (ports,) = read_tables(spark, source, "port_sources")
        # Use the median so that a few ports with bad timestamps cannot skew the result.
        return ports.agg(F.median(F.unix_seconds("changed_mod")).cast("long")).first()[
            0
        ]

    read_routers = partial(read_port_index, spark, source)
    finalizer = QuorumSlotFinalizer(
        run,
        _READING_LAYOUT,
        lateness,
        post_readings,
        read_routers,
        quorum_percent,
        get_accounted_through,
    )
    _process_reading_stream(run, finalizer.take)
    finalizer.finish()
    return store.statement(PORTS)


def _read_exchange_stream(run: StreamRun) -> DataFrame:
    """Union poll attempts and candidate replies into one stream. Only attempts have a ``call_id``."""
    decoded = decode_packets(
        run.follow("packets").filter(calls.is_for_poller()), *calls.REPLY_FIELDS
    )
    candidate_replies = (
        calls.reply_candidates(decoded)
        .drop("varbinds")
        .withColumnRenamed("recv_ts", "ts")
    )
    attempts = run.follow("poll_attempts").withColumnRenamed("sent_ts", "ts")
    return attempts.unionByName(candidate_replies, allowMissingColumns=True)


def _match_calls_in_slots(exchange_log: EventLog, slots: Slots) -> DataFrame:
    exchanges = exchange_log.read(include_adjacent_slots(slots))
    matched = calls.response_match(
        exchanges.dropna(subset="call_id").withColumnRenamed("ts", "sent_ts"),
        exchanges.dropna(subset="packet_id").withColumnRenamed("ts", "recv_ts"),
    )
    return filter_by_slots(matched, "sent_ts", slots).withColumn(
        "timed_out", F.col("packet_id").isNull()
    )


def stream_response_match(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = DRAIN_TRIGGER,
) -> DataFrame:
    """Record each call's reply or timeout in ``calls`` as requests and replies arrive.

    A call is buffered under ``waiting`` until both streams have passed its deadline, so lag between
    them causes no false timeouts. Both streams are logged under ``exchanges``, so a late row still
    corrects the outcome without changing any other existing row. The poller must not retry a call
    after its deadline.
    """
    run = StreamRun(spark, source, output, pace)
    exchange_log = EventLog(spark, f"{run.output}/exchanges", _EXCHANGE_SCHEMA, "ts")
    outcomes_table = HourlyTable(
        spark, f"{run.output}/calls", _OUTCOME_SCHEMA, "sent_ts"
    )
    state = SnapshotStore(spark, f"{run.output}/waiting")
    timeout_seconds = calls.MAX_WAIT_SECONDS

    @computed_once
    def resolve_calls(exchanges: DataFrame, _: int) -> None:
        exchange_log.append(exchanges)
        # A row may be a reply to or retry of an earlier call, or the first attempt of a call stored with a later time.
        timestamps = exchanges.select("ts").union(
            state.read("open_calls", _OUTCOME_SCHEMA).select("sent_ts")
        )
        slots = collect_affected_slots(
            timestamps, "ts", before=timeout_seconds, after=timeout_seconds
        )
        matched = materialize(_match_calls_in_slots(exchange_log, slots))
        event_times = exchanges.selectExpr("call_id is null as replies", "ts").union(
            state.read("clocks", _CLOCK_SCHEMA)
        )
        max_event_times = event_times.groupBy("replies").agg(F.max("ts").alias("ts"))
        watermark = max_event_times.agg(F.when(F.count("*") == 2, F.min("ts"))).scalar()
        is_past_deadline = is_true(add_seconds("sent_ts", timeout_seconds) < watermark)
        outcomes_table.upsert(matched.filter(is_past_deadline), ["call_id"], slots)
        state.publish(
            open_calls=matched.filter(~is_past_deadline), clocks=max_event_times
        )

    run.execute(_read_exchange_stream(run), resolve_calls)
    if run.final:
        open_calls = state.read("open_calls", _OUTCOME_SCHEMA)
        with scratch_scope(spark):
            outcomes_table.upsert(
                open_calls,
                ["call_id"],
                collect_affected_slots(open_calls, "sent_ts", after=timeout_seconds),
            )
    return outcomes_table.read()
