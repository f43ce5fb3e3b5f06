"""Packet capture jobs, from decoding raw payloads to the end-to-end accounting pipeline."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmeter.concurrency import run_concurrently
from linkmeter.functions.columns import or_zero
from linkmeter.functions.slots import day_of, floor_to_slot
from linkmeter.operators import calls, messages
from linkmeter.operators.replies import reply_samples, varbind_explode
from linkmeter.plans.books import GROUPS, PORTS, Books
from linkmeter.plans.inputs import read_messages, read_port_index
from linkmeter.scratch import discards_scratch, materialize, new_scratch_dir
from linkmeter.sources import files
from linkmeter.sources.capture import MESSAGE_FIELDS, decode_packets
from linkmeter.sources.exports import export_json_lines
from linkmeter.sources.partitioned import PartitionedTable, collect_partition_values
from linkmeter.sources.tables import Source, read_table, read_tables

__all__ = [
    "capture_ingest",
    "packet_quarantine",
    "packet_decode",
    "packet_varbinds",
    "varbind_render",
    "set_request_audit",
    "capture_to_samples",
    "capture_to_accounts",
]

_ENVELOPE_SCHEMA = (
    "packet_id bigint, device string, recv_ts timestamp, dst_port int, recv_date date"
)
_SAMPLE_SCHEMA = """
    port_name string, slot timestamp, poll_ts timestamp, in_octets decimal(20,0), out_octets decimal(20,0),
    slot_date date"""
_UNANSWERED_CALL_SCHEMA = (
    "call_id bigint, device string, sent_ts timestamp, attempts int, slot_date date"
)


def _message_table(spark: SparkSession, output: str) -> PartitionedTable:
    schema = ", ".join([_ENVELOPE_SCHEMA, *map(" ".join, MESSAGE_FIELDS.items())])
    return PartitionedTable(spark, f"{output}/messages", schema, ["recv_date"])


def _sample_table(spark: SparkSession, output: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{output}/samples", _SAMPLE_SCHEMA, ["slot_date"])


def _quarantine_table(spark: SparkSession, output: str) -> PartitionedTable:
    schema = f"{_ENVELOPE_SCHEMA}, payload binary, reason string"
    return PartitionedTable(
        spark, f"{output}/quarantine", schema, ["recv_date", "reason"]
    )


def quarantine(rejected_packets: DataFrame, output: str) -> PartitionedTable:
    """Insert new packets with their payloads into ``quarantine``, partitioned by day and ``reason``."""
    table = _quarantine_table(rejected_packets.sparkSession, output)
    table.insert_new(
        rejected_packets.withColumn("recv_date", day_of("recv_ts")), messages.PACKET_KEY
    )
    return table


@discards_scratch
def capture_ingest(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Decode a capture into ``messages``, partitioned by day, and write malformed packets to ``quarantine``.

    Packets already in either table are not decoded again. Returns the headers of all packets;
    community strings are only available in the message table.
    """
    output = output or new_scratch_dir(spark)
    message_table = _message_table(spark, output)
    rejects = _quarantine_table(spark, output)
    key = [*messages.PACKET_KEY, "recv_date"]
    packets = read_table(spark, source, "packets", verify=True).withColumn(
        "recv_date", day_of("recv_ts")
    )
    new = packets.dropDuplicates(key)
    if message_table.exists() or rejects.exists():
        days = collect_partition_values(packets, "recv_date")
        new = new.join(
            message_table.read(days)
            .select(*key)
            .union(rejects.read(days).select(*key)),
            key,
            "left_anti",
        )
    decoded = materialize(
        messages.clear_valid_payloads(decode_packets(new, "payload", *MESSAGE_FIELDS))
    )
    malformed = decoded.filter("fault is not null").withColumnRenamed("fault", "reason")
    run_concurrently(
        spark,
        lambda: message_table.append(decoded.filter("fault is null")),
        lambda: rejects.append(
            malformed.select(*rejects.schema.names).hint(
                "rebalance", "recv_date", "reason"
            )
        ),
    )
    return messages.message_overview(message_table.read()).unionByName(
        rejects.read().select("packet_id", F.lit(False).alias("well_formed")),
        allowMissingColumns=True,
    )


@discards_scratch
def packet_quarantine(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write packets that fail to decode to ``quarantine``, and return the quarantined packets with their reasons."""
    malformed = materialize(
        messages.packet_quarantine(read_messages(spark, source, "payload"))
    )
    quarantined = quarantine(malformed, output or new_scratch_dir(spark)).read()
    return quarantined.select(
        *messages.ENVELOPE_COLUMNS,
        or_zero(F.length("payload")).alias("payload_size"),
        "reason",
    )


def packet_decode(spark: SparkSession, source: Source) -> DataFrame:
    """Decode each captured packet into its headers and varbinds, or a ``fault``. Community strings are omitted."""
    fields = (name for name in MESSAGE_FIELDS if name != "community")
    return decode_packets(read_table(spark, source, "packets").distinct(), *fields)


def _varbinds(spark: SparkSession, source: Source, *fields: str) -> DataFrame:
    """Decode and explode varbinds. Deduplicates first, since a payload is smaller than its exploded rows."""
    payloads = (
        read_table(spark, source, "packets").select("packet_id", "payload").distinct()
    )
    return varbind_explode(decode_packets(payloads, *fields, "varbinds").drop("fault"))


def packet_varbinds(spark: SparkSession, source: Source) -> DataFrame:
    """Return one typed row per varbind in a capture."""
    return _varbinds(spark, source)


def varbind_render(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export a capture's varbind values in human-readable form, as JSON lines under ``varbinds``."""
    rendered = messages.varbind_render(
        _varbinds(spark, source, "version", "error_status")
    )
    return export_json_lines(rendered, f"{output or new_scratch_dir(spark)}/varbinds")


def set_request_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report the senders of SNMP SET requests and the objects they tried to write."""
    return messages.set_request_audit(
        read_messages(spark, source, "pdu_type", "varbinds")
    )


def _store_samples(spark: SparkSession, source: Source, output: str) -> None:
    """Match the request log to the stored messages, then write ``samples`` and ``unanswered``.

    Also reads the next day's messages, since a call sent just before midnight can be answered after it.
    """
    attempts = read_table(spark, source, "poll_attempts", verify=True)
    sent_days = collect_partition_values(attempts, day_of("sent_ts"))
    captured = _message_table(spark, output).read(
        [*sent_days, *(day + timedelta(days=1) for day in sent_days)]
    )
    candidates = calls.reply_candidates(captured)
    matched = materialize(calls.response_match(attempts, candidates))
    partitions = [[day] for day in collect_partition_values(matched, day_of("slot"))]
    date_column = {"slot_date": day_of("slot")}
    unanswered = PartitionedTable(
        spark, f"{output}/unanswered", _UNANSWERED_CALL_SCHEMA, ["slot_date"]
    )
    samples = reply_samples(
        calls.call_replies(matched, candidates), read_port_index(spark, source)
    )
    run_concurrently(
        spark,
        lambda: unanswered.replace(
            matched.filter("packet_id is null").withColumns(date_column),
            covering=partitions,
        ),
        lambda: _sample_table(spark, output).replace(
            samples.withColumns(date_column), covering=partitions
        ),
    )


@discards_scratch
def capture_to_samples(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build counter ``samples``, partitioned by day, from captured replies and the request log.

    The capture is ingested first, decoding only new packets. A call without a reply is written to
    ``unanswered`` and invalidates its router's poll cycle. The partition for each day in the request
    log is overwritten, so the input must contain complete days.
    """
    output = output or new_scratch_dir(spark)
    capture_ingest(spark, source, output)
    _store_samples(spark, source, output)
    return _sample_table(spark, output).read().drop("poll_ts", "slot_date")


@discards_scratch
def capture_to_accounts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_id: str | None = None,
    tz: str = "UTC",
) -> DataFrame:
    """Run the accounting pipeline on a capture: decode packets, match replies to calls and post poll cycles.

    Each stage reads the previous stage's output and is idempotent. With a ``run_id``, a restart
    also skips the stages that the run has completed. Returns the state of every port and the
    closed months.
    """
    output = output or new_scratch_dir(spark)
    store = Books(spark, output, tz)
    ports, groups, attempts = read_tables(
        spark, source, "port_sources", "group_contracts", "poll_attempts", verify=True
    )
    cycles = (
        attempts.groupBy("call_id")
        .agg(F.min(floor_to_slot("sent_ts")).alias("slot"))
        .select("slot")
        .distinct()
    )
    days = collect_partition_values(cycles, day_of("slot"))

    def decode() -> None:
        capture_ingest(spark, source, output)

    def match() -> None:
        _store_samples(spark, source, output)

    def post() -> None:
        samples = _sample_table(spark, output).read(days).drop("slot_date")
        store.post_cycles(
            store.current(PORTS, ports), store.current(GROUPS, groups), samples, cycles
        )

    for stage in (decode, match, post):
        marker = f"{output}/_finished/{run_id}/{stage.__name__}"
        if run_id is None:
            stage()
        elif not files.exists(spark, marker):
            stage()
            files.make_marker(spark, marker)
    return store.statement(PORTS)
