"""Streaming SNMP trap receivers. Late or duplicate packets are delivered and stored only once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmeter.concurrency import run_concurrently
from linkmeter.functions import snmp
from linkmeter.functions.slots import day_of
from linkmeter.operators import messages, traps, usm
from linkmeter.plans.captures import quarantine
from linkmeter.scratch import materialize
from linkmeter.sources.capture import decode_packets
from linkmeter.sources.partitioned import PartitionedTable, collect_partition_values
from linkmeter.sources.schemas import TRAP_FEED_SCHEMA, VARBIND_TYPE
from linkmeter.sources.tables import Source, read_table
from linkmeter.streaming.hourly import EventLog, HourlyTable, collect_affected_slots
from linkmeter.streaming.runner import DRAIN_TRIGGER, Pace, StreamRun, computed_once

__all__ = [
    "stream_traps",
    "stream_trap_listener",
    "stream_secure_traps",
    "stream_trap_feed",
    "stream_trap_counts",
]

# Called with the new traps of a micro-batch and the batch ID. After a failure it is called again with
# the same batch ID and the same traps, so it can detect the retry.
TrapHandler = Callable[[DataFrame, int], None]

_EVENT_SCHEMA = "packet_id bigint, device string, recv_ts timestamp, trap_oid string"
_NORMALIZED_TRAP_SCHEMA = """
    version int, pdu_type int, enterprise string, agent_address string, generic_trap bigint, specific_trap bigint,
    uptime bigint, incomplete boolean"""
_TRAP_COUNT_SCHEMA = (
    "window_start timestamp, device string, trap_oid string, traps bigint"
)


def _trap_table(run: StreamRun, extra_columns_ddl: str) -> PartitionedTable:
    schema = f"{_EVENT_SCHEMA}, {extra_columns_ddl}, varbinds array<{VARBIND_TYPE}>, batch_id bigint, recv_date date"
    return PartitionedTable(run.spark, f"{run.output}/traps", schema, ["recv_date"])


def _store_and_dispatch_traps(
    traps_df: DataFrame,
    batch_id: int,
    table: PartitionedTable,
    handler: TrapHandler | None,
) -> None:
    batch_df = traps_df.withColumns(
        {"batch_id": F.lit(batch_id).cast("bigint"), "recv_date": day_of("recv_ts")}
    )
    table.insert_new(batch_df, messages.PACKET_KEY)
    if handler:
        inserted_df = table.read(
            collect_partition_values(batch_df, "recv_date")
        ).filter(F.col("batch_id") == batch_id)
        handler(inserted_df.drop("batch_id", "recv_date"), batch_id)


def _read_trap_packet_stream(run: StreamRun, *fields: str) -> DataFrame:
    return decode_packets(
        run.follow("packets").filter(F.col("dst_port") == snmp.TRAP_PORT), *fields
    )


def _receive_unencrypted(
    run: StreamRun,
    normalize: Callable[[DataFrame], DataFrame],
    handler: TrapHandler | None,
) -> DataFrame:
    table = _trap_table(run, _NORMALIZED_TRAP_SCHEMA)

    @computed_once
    def process_batch(decoded_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            run.spark,
            lambda: quarantine(messages.packet_quarantine(decoded_df), run.output),
            lambda: _store_and_dispatch_traps(
                messages.deduplicate_packets(normalize(decoded_df)),
                batch_id,
                table,
                handler,
            ),
        )

    run.execute(
        messages.clear_valid_payloads(
            _read_trap_packet_stream(run, "payload", *traps.TRAP_FIELDS)
        ),
        process_batch,
    )
    return table.read()


def _validate_v3_messages(
    run: StreamRun, decoded_df: DataFrame, with_des: bool
) -> tuple[DataFrame, DataFrame]:
    """Return a batch's valid v3 messages, and all of its malformed or rejected packets with the reason."""
    account_keys_df = decoded_df.select(*usm.ACCOUNT_KEY).distinct()
    users_df = read_table(run.spark, run.source, "usm_users").join(
        account_keys_df, usm.ACCOUNT_KEY, "left_semi"
    )
    checked_df = materialize(
        usm.v3_decrypt(decoded_df, usm.current_accounts(users_df), with_des)
    )
    malformed_df = messages.packet_quarantine(decoded_df)
    rejected_df = (
        checked_df.filter("status != 'ok'")
        .withColumn("reason", F.col("status"))
        .select(*malformed_df.columns)
    )
    return checked_df.filter("status = 'ok'"), malformed_df.union(rejected_df)


def stream_traps(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = DRAIN_TRIGGER,
    handler: TrapHandler | None = None,
) -> DataFrame:
    """Ingest all traps on a trusted network: like ``stream_trap_listener``, but also accept v3 without authentication.

    Returns the stored traps with all header fields and varbinds.
    """
    stored_df = _receive_unencrypted(
        StreamRun(spark, source, output, pace), traps.trap_normalize, handler
    )
    return stored_df.drop("batch_id", "recv_date")


def stream_trap_listener(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = DRAIN_TRIGGER,
    handler: TrapHandler | None = None,
) -> DataFrame:
    """Decode incoming v1 and v2c traps, store them under ``traps`` and pass them to ``handler``.

    Malformed packets go to ``quarantine``. Returns the stored traps.
    """
    stored_df = _receive_unencrypted(
        StreamRun(spark, source, output, pace), traps.community_traps, handler
    )
    return stored_df.select(
        *messages.ENVELOPE_COLUMNS,
        "version",
        "pdu_type",
        "trap_oid",
        "uptime",
        F.col("varbinds.oid").alias("oid_list"),
    )


def stream_secure_traps(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = DRAIN_TRIGGER,
    handler: TrapHandler | None = None,
) -> DataFrame:
    """Authenticate and decrypt incoming v3 traps, then store the valid ones and pass them to ``handler``.

    Each batch derives keys for only the accounts it references, so a passphrase change takes effect
    immediately. Malformed, rejected and DES-encrypted packets go to ``quarantine``.
    Returns the stored traps.
    """
    run = StreamRun(spark, source, output, pace)
    table = _trap_table(run, "engine_id binary, user_name string, pdu_type int")

    @computed_once
    def process_batch(decoded_df: DataFrame, batch_id: int) -> None:
        valid_df, invalid_df = _validate_v3_messages(run, decoded_df, with_des=False)
        traps_df = valid_df.filter(F.col("pdu_type").isin(snmp.INFORM, snmp.V2_TRAP))
        run_concurrently(
            spark,
            lambda: quarantine(invalid_df, run.output),
            lambda: _store_and_dispatch_traps(
                traps_df.withColumn("trap_oid", traps.extract_trap_oid()),
                batch_id,
                table,
                handler,
            ),
        )

    decoded_df = _read_trap_packet_stream(
        run, *usm.SECURITY_FIELDS, *usm.PRIVACY_FIELDS, "pdu_type", "varbinds"
    )
    run.execute(
        decoded_df.filter(F.col("fault").isNotNull() | (F.col("version") == snmp.V3)),
        process_batch,
    )
    return table.read().select(*messages.ENVELOPE_COLUMNS, "user_name", "trap_oid")


def stream_trap_feed(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = DRAIN_TRIGGER,
    handler: TrapHandler | None = None,
) -> DataFrame:
    """Ingest traps of all versions and security levels, store them under ``traps`` and pass them to ``handler``.

    A v3 trap must pass authentication and AES or DES decryption. ``protection`` records how a trap was secured:
    ``community``, ``none``, ``auth`` or its cipher. Malformed and rejected packets go to ``quarantine``.
    Returns one row per varbind of each stored trap, or a single row for a trap without varbinds.
    """
    run = StreamRun(spark, source, output, pace)
    table = PartitionedTable(
        spark, f"{run.output}/traps", TRAP_FEED_SCHEMA, ["recv_date"]
    )
    protection = (
        F.when(F.col("ciphertext").isNotNull(), F.col("priv_proto"))
        .when(F.col("verdict") == "authentic", "auth")
        .otherwise("none")
    )

    @computed_once
    def process_batch(decoded_df: DataFrame, batch_id: int) -> None:
        valid_df, invalid_df = _validate_v3_messages(run, decoded_df, with_des=True)
        fields = [*messages.ENVELOPE_COLUMNS, "user_name", *traps.TRAP_FIELDS]
        community_df = decoded_df.filter(F.col("version") != snmp.V3).select(
            *fields, F.lit("community").alias("protection")
        )
        accepted_df = messages.deduplicate_packets(community_df).union(
            valid_df.select(*fields, protection)
        )
        run_concurrently(
            spark,
            lambda: quarantine(invalid_df, run.output),
            lambda: _store_and_dispatch_traps(
                traps.trap_normalize(accepted_df), batch_id, table, handler
            ),
        )

    run.execute(
        _read_trap_packet_stream(
            run,
            *dict.fromkeys(
                [*usm.SECURITY_FIELDS, *usm.PRIVACY_FIELDS, *traps.TRAP_FIELDS]
            ),
        ),
        process_batch,
    )
    stored_df = table.read().drop("batch_id", "recv_date")
    header_columns = stored_df.drop("packet_id", "varbinds").columns
    return stored_df.select("*", F.posexplode_outer("varbinds")).select(
        "packet_id", "pos", *header_columns, "col.*"
    )


def stream_trap_counts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = DRAIN_TRIGGER,
    length: int = 900,
    step: int = 300,
) -> DataFrame:
    """Maintain ``counts`` per device and trap OID, in windows of ``length`` seconds that slide by ``step`` seconds.

    Each batch recomputes only the windows that contain its traps, for the affected devices and trap OIDs.
    """
    run = StreamRun(spark, source, output, pace)
    event_log = EventLog(spark, f"{run.output}/events", _EVENT_SCHEMA, "recv_ts")
    counts_table = HourlyTable(
        spark, f"{run.output}/counts", _TRAP_COUNT_SCHEMA, "window_start", quarters=True
    )
    key_columns = ["window_start", "device", "trap_oid"]

    @computed_once
    def update_counts(events_df: DataFrame, _: int) -> None:
        event_log.append(events_df)
        slots = collect_affected_slots(
            events_df, "recv_ts", before=length, after=length
        )
        recomputed_df = traps.count_traps_in_sliding_windows(
            traps.extract_trap_events(event_log.read(slots)), length, step
        )
        counts_table.upsert(
            recomputed_df.join(
                traps.count_traps_in_sliding_windows(events_df, length, step),
                key_columns,
                "left_semi",
            ),
            key_columns,
            slots,
        )

    traps_df = traps.community_traps(
        decode_packets(run.follow("packets"), *traps.TRAP_FIELDS)
    )
    run.execute(traps_df.select(*messages.ENVELOPE_COLUMNS, "trap_oid"), update_counts)
    return counts_table.read()
