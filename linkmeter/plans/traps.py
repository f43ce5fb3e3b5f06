"""Reports on captured SNMP traps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmeter.functions.snmp import TRAP_PORT
from linkmeter.operators import sketches, traps
from linkmeter.operators.messages import ENVELOPE_COLUMNS
from linkmeter.plans.inputs import read_messages, read_port_index, read_traps
from linkmeter.sources.tables import Source, resolve_locations, read_table

__all__ = [
    "trap_normalize",
    "link_outages",
    "port_downtime",
    "trap_storms",
    "approx_top_trap_senders",
]


def trap_normalize(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize traps and informs from all SNMP versions into one event table, flagging incomplete events."""
    events = traps.trap_normalize(read_messages(spark, source, *traps.TRAP_FIELDS))
    return events.select(
        *ENVELOPE_COLUMNS,
        "version",
        "pdu_type",
        *traps.V1_HEADER_FIELDS,
        "trap_oid",
        "uptime",
        "incomplete",
    ).distinct()


def link_outages(spark: SparkSession, source: Source) -> DataFrame:
    """Derive outage periods per interface from link-down and link-up traps."""
    return traps.link_outages(traps.extract_link_events(read_traps(spark, source)))


def port_downtime(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily downtime per billed port, up to the end of the capture or trap feed."""
    events = (
        read_traps(spark, source)
        if resolve_locations(source).trap_feed
        else read_table(spark, source, "packets")
    )
    end_of_capture = events.agg(F.max("recv_ts")).scalar()
    return traps.port_downtime(
        link_outages(spark, source), read_port_index(spark, source), end_of_capture
    )


def trap_storms(
    spark: SparkSession, source: Source, max_gap: int = 60, min_traps: int = 20
) -> DataFrame:
    """Detect bursts of the same trap from a single sender."""
    return traps.trap_storms(
        traps.extract_trap_events(read_traps(spark, source)), max_gap, min_traps
    )


def approx_top_trap_senders(
    spark: SparkSession, source: Source, one_in: int = 200
) -> DataFrame:
    """Find the most frequent senders to the trap port, regardless of packet content."""
    trap_packets = read_table(spark, source, "packets").filter(
        F.col("dst_port") == TRAP_PORT
    )
    return sketches.find_frequent_senders(trap_packets, one_in)
