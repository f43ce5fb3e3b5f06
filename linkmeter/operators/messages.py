"""Reports on decoded SNMP messages of any type.

A capture may contain duplicate packets. The message operators filter rows and prune
columns before deduplicating, to avoid shuffling payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmeter.functions import snmp
from linkmeter.functions.columns import or_zero, reusable
from linkmeter.functions.oids import USM_STATS
from linkmeter.operators.replies import varbind_explode

ENVELOPE_COLUMNS = ("packet_id", "device", "recv_ts")
# Duplicates of a packet share a timestamp, which narrows the scan when looking them up in a stored table.
PACKET_KEY = ["recv_ts", "packet_id"]

# The six RFC 3414 counters that an agent reports when it rejects an SNMPv3 message.
_REPORT_OIDS = [f"{USM_STATS}.{code}.0" for code in range(1, 7)]
_NOT_IN_TIME_WINDOW = 2
_UNKNOWN_ENGINE = 4


def deduplicate_packets(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(PACKET_KEY)


def clear_valid_payloads(messages: DataFrame) -> DataFrame:
    """Null out the payload of valid messages; only malformed ones need it for quarantine."""
    return messages.withColumn(
        "payload", F.when(F.col("fault").isNotNull(), F.col("payload"))
    )


def packet_quarantine(messages: DataFrame) -> DataFrame:
    """Return the deduplicated malformed packets, with their ``reason`` and raw payload."""
    malformed = messages.filter(F.col("fault").isNotNull())
    return deduplicate_packets(
        malformed.select(
            *ENVELOPE_COLUMNS, "dst_port", "payload", F.col("fault").alias("reason")
        )
    )


def message_overview(messages: DataFrame) -> DataFrame:
    """Select the header fields of well-formed messages, excluding communities, digests and values."""

    def try_cast_to_int(*col_names: str) -> list[Column]:
        return [F.col(name).try_cast("int").alias(name) for name in col_names]

    return messages.select(
        "packet_id",
        F.lit(True).alias("well_formed"),
        *try_cast_to_int("version"),
        F.col("pdu_type").isNull().alias("encrypted"),
        "engine_id",
        "boots",
        "engine_time",
        "user_name",
        "pdu_type",
        F.array_size("varbinds.type_tag").alias("varbind_count"),
        "request_id",
        *try_cast_to_int(
            "error_status", "error_index", "non_repeaters", "max_repetitions"
        ),
    )


def varbind_render(varbinds: DataFrame) -> DataFrame:
    """Map each varbind's version, error and type codes to names, and format its value as ``display`` text."""
    type_tag = F.col("type_tag")
    formatted_value = (
        F.when(type_tag == snmp.OCTET_STRING, snmp.format_bytes("raw_bytes"))
        .when(type_tag == snmp.OBJECT_IDENTIFIER, F.col("txt"))
        .when(type_tag == snmp.NULL, "")
        .otherwise(or_zero("num").cast("string"))
    )
    return varbinds.select(
        "packet_id",
        "pos",
        "oid",
        snmp.version_name("version").alias("version_name"),
        snmp.error_name("error_status").alias("error_name"),
        snmp.type_name(type_tag).alias("type_name"),
        formatted_value.alias("display"),
    )


def set_request_audit(messages: DataFrame) -> DataFrame:
    """Summarize SetRequests per sender and OID: the request count, time range and latest requested value."""
    requests = messages.filter(F.col("pdu_type") == snmp.SET_REQUEST).select(
        *ENVELOPE_COLUMNS, "varbinds"
    )
    packet_values = (
        varbind_explode(requests)
        .groupBy("device", "oid", "packet_id", "recv_ts")
        .agg(F.max_by(F.struct(*snmp.VALUE_FIELDS), "pos").alias("value"))
    )
    summary = packet_values.groupBy("device", "oid").agg(
        F.count("*").alias("requests"),
        F.min("recv_ts").alias("first_ts"),
        F.max("recv_ts").alias("last_ts"),
        F.max_by("value", F.struct("recv_ts", "packet_id")).alias("value"),
    )
    return summary.select("*", "value.*").drop("value")


@reusable
def report_code() -> Column:
    """Return the code (1 to 6) of an SNMPv3 Report whose only varbind is a USM counter, otherwise null."""
    is_report = (
        (F.col("version") == snmp.V3)
        & (F.col("pdu_type") == snmp.REPORT)
        & (F.size("varbinds") == 1)
    )
    code = F.array_position(F.lit(_REPORT_OIDS), snmp.first_varbind("varbinds")["oid"])
    return F.when(is_report & (code > 0), code.cast("int"))


def usm_report_filter(messages: DataFrame) -> DataFrame:
    """Return the SNMPv3 USM reports, flagging time window and unknown engine ID errors as ``retryable``."""
    reports = messages.select(
        *ENVELOPE_COLUMNS,
        "engine_id",
        "user_name",
        report_code().alias("report_code"),
        snmp.first_varbind("varbinds")["num"].alias("counter"),
    ).dropna(subset="report_code")
    is_retryable = F.col("report_code").isin(_NOT_IN_TIME_WINDOW, _UNKNOWN_ENGINE)
    return deduplicate_packets(reports).withColumn("retryable", is_retryable)
