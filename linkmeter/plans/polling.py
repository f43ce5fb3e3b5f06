"""Reports on SNMP polling results and health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkmeter.operators import calls, replies
from linkmeter.plans.inputs import read_port_index, read_replies
from linkmeter.sources.capture import decode_packets
from linkmeter.sources.tables import Source, read_table, read_tables

__all__ = [
    "reply_counter_pairs",
    "poll_outcome_summary",
    "poll_cycle_health",
    "response_match",
    "device_response_health",
    "collector_clock_audit",
]


def _read_matched_calls(
    spark: SparkSession, source: Source, max_wait: int
) -> DataFrame:
    attempts, packets = read_tables(spark, source, "poll_attempts", "packets")
    messages = decode_packets(
        packets.filter(calls.is_for_poller()), *calls.REPLY_FIELDS
    )
    return calls.response_match(attempts, calls.reply_candidates(messages), max_wait)


def reply_counter_pairs(
    spark: SparkSession, source: Source, drop_missing: bool = False
) -> DataFrame:
    """Extract one sample per port and cycle from poll replies, flagging values coerced to zero."""
    samples = replies.reply_samples(
        read_replies(spark, source), read_port_index(spark, source), drop_missing
    )
    return samples.drop("poll_ts")


def poll_outcome_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count calls, failures and type mismatches per router and cycle."""
    return replies.poll_outcome_summary(read_replies(spark, source))


def poll_cycle_health(spark: SparkSession, source: Source) -> DataFrame:
    """Report the duration and fleet coverage of each poll cycle."""
    return replies.poll_cycle_health(
        read_replies(spark, source), read_table(spark, source, "port_sources")
    )


def response_match(
    spark: SparkSession, source: Source, max_wait: int = calls.MAX_WAIT_SECONDS
) -> DataFrame:
    """Match each logged call to its captured reply, handling retries, duplicates and stale replies."""
    return _read_matched_calls(spark, source, max_wait).drop("sent_ts", "recv_ts")


def device_response_health(
    spark: SparkSession, source: Source, max_wait: int = calls.MAX_WAIT_SECONDS
) -> DataFrame:
    """Report response latency, retries and timeouts per router."""
    return calls.device_response_health(_read_matched_calls(spark, source, max_wait))


def collector_clock_audit(
    spark: SparkSession, source: Source, tolerance: int = 600
) -> DataFrame:
    """Detect clock skew by comparing receive and landing timestamps for each sender."""
    return calls.clock_audit(read_table(spark, source, "landed_packets"), tolerance)
