"""Normalize SNMP traps and informs into events, and derive restarts, outages and trap storms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkmeter.functions import oids, snmp
from linkmeter.functions.addresses import router_address
from linkmeter.functions.columns import is_true, integer_divide
from linkmeter.functions.slots import DAY_SECONDS, add_seconds, day_of, floor_time
from linkmeter.operators.messages import ENVELOPE_COLUMNS
from linkmeter.operators.skew import with_preceding_aggregate

V1_HEADER_FIELDS = ("enterprise", "agent_address", "generic_trap", "specific_trap")
# Message fields required by ``trap_normalize``.
TRAP_FIELDS = ("version", "pdu_type", *V1_HEADER_FIELDS, "trap_ticks", "varbinds")


def extract_trap_oid() -> Column:
    """Extract the trap OID from the varbinds of a v2c or v3 notification."""
    trap_varbind = snmp.first_varbind(
        F.filter("varbinds", lambda varbind: varbind["oid"] == oids.TRAP_OID)
    )
    return F.when(
        trap_varbind["type_tag"] == snmp.OBJECT_IDENTIFIER, trap_varbind["txt"]
    )


def trap_normalize(messages: DataFrame) -> DataFrame:
    """Normalize notifications of all SNMP versions to common ``trap_oid`` and ``uptime`` columns.

    v1 trap types are translated per RFC 3584. Traps that a strict sender would reject are
    kept and flagged ``incomplete``. Duplicate packets are not removed.
    """
    is_v1 = F.col("pdu_type") == snmp.V1_TRAP
    generic_trap = F.col("generic_trap")
    v1_oid = F.when(
        generic_trap.between(0, 5),
        F.concat_ws(".", F.lit(oids.STANDARD_TRAPS), generic_trap + 1),
    ).otherwise(F.concat_ws(".0.", "enterprise", "specific_trap"))
    first_varbind = snmp.first_varbind("varbinds")
    uptime_ticks = F.when(
        first_varbind["type_tag"] == snmp.TIME_TICKS,
        first_varbind["num"].try_cast("bigint"),
    )
    is_missing_source = is_v1 & (
        (F.col("enterprise") == ".0") | F.col("agent_address").isNull()
    )
    return messages.filter(
        F.col("pdu_type").isin(snmp.V1_TRAP, snmp.INFORM, snmp.V2_TRAP)
    ).withColumns(
        {
            "version": F.col("version").try_cast("int"),
            "trap_oid": F.when(is_v1, v1_oid).otherwise(extract_trap_oid()),
            "uptime": F.when(is_v1, F.col("trap_ticks")).otherwise(uptime_ticks),
            "incomplete": (F.size("varbinds") == 0) | is_missing_source,
        }
    )


def community_traps(messages: DataFrame) -> DataFrame:
    """Return normalized v1 and v2c traps. v3 traps are excluded because they must be authenticated first."""
    return trap_normalize(messages.filter(F.col("version").isin(snmp.V1, snmp.V2C)))


def extract_trap_events(traps: DataFrame) -> DataFrame:
    """Return the sender, time and type of each trap with a non-null ``trap_oid``, deduplicated per packet."""
    return (
        traps.select(*ENVELOPE_COLUMNS, "trap_oid").dropna(subset="trap_oid").distinct()
    )


def extract_router_restarts(traps: DataFrame) -> DataFrame:
    restart_traps = traps.filter(
        F.col("trap_oid").isin(oids.COLD_START, oids.WARM_START)
    )
    restarts = restart_traps.select(
        router_address("device").alias("routerip"), F.col("recv_ts").alias("restart_ts")
    )
    return restarts.dropna().distinct()


def extract_link_events(traps: DataFrame) -> DataFrame:
    """Return the link-down and link-up traps that include an interface index."""
    if_index = snmp.first_varbind(
        F.filter(
            "varbinds", lambda varbind: oids.is_under(varbind["oid"], oids.IF_INDEX)
        )
    )
    events = traps.filter(F.col("trap_oid").isin(oids.LINK_DOWN, oids.LINK_UP)).select(
        *ENVELOPE_COLUMNS,
        F.when(if_index["type_tag"] == snmp.INTEGER, if_index["num"])
        .cast("bigint")
        .alias("snmpid"),
        (F.col("trap_oid") == oids.LINK_UP).alias("is_up"),
    )
    return events.dropna(subset="snmpid")


def link_outages(events: DataFrame) -> DataFrame:
    """Return outage periods per interface, from the first link-down to the next link-up, if any.

    Traps are grouped by their count of preceding link-ups, so a group has link-downs and at most one closing link-up.
    """
    is_up = F.col("is_up")
    link_keys = ["device", "snmpid"]
    with_up_count = with_preceding_aggregate(
        events.distinct(),
        link_keys,
        ["recv_ts", "packet_id"],
        F.sum,
        is_up.cast("int"),
        "ups",
    )
    periods = with_up_count.groupBy(*link_keys, "ups").agg(
        F.min(F.struct("recv_ts", "packet_id")).alias("opening"),
        F.max(F.when(is_up, F.col("recv_ts"))).alias("up_ts"),
        F.count_if(~is_up).alias("down_traps"),
    )
    return periods.filter(F.col("down_traps") > 0).select(
        "opening.packet_id",
        *link_keys,
        F.col("opening.recv_ts").alias("down_ts"),
        "up_ts",
        "down_traps",
    )


def port_downtime(outages: DataFrame, port_index: DataFrame, now: Column) -> DataFrame:
    """Count outages and whole seconds of downtime per port and UTC day. An open outage lasts until ``now``."""
    start, end = F.col("start"), F.col("end")
    day_micros = DAY_SECONDS * 1_000_000
    days = F.sequence(
        day_of("down_ts"), day_of(F.timestamp_micros(F.greatest(start, end - 1)))
    )
    day_start = F.unix_date("slot_date").cast("bigint") * day_micros
    downtime_micros = F.least(end, day_start + day_micros) - F.greatest(
        start, day_start
    )
    return (
        outages.withColumns(
            {
                "start": F.unix_micros("down_ts"),
                "end": F.unix_micros(F.coalesce("up_ts", now)),
            }
        )
        .withColumn("slot_date", F.explode(days))
        .groupBy(router_address("device").alias("routerip"), "snmpid", "slot_date")
        .agg(
            F.count("*").alias("outages"),
            integer_divide(F.sum(downtime_micros), 1_000_000).alias("down_s"),
        )
        .join(port_index, ["routerip", "snmpid"])
        .select("port_name", "slot_date", "outages", "down_s")
    )


def trap_storms(events: DataFrame, max_gap: int, min_traps: int) -> DataFrame:
    """Find sessions of at least ``min_traps`` traps per sender and type, with gaps of at most ``max_gap`` seconds.

    Traps in the same ``max_gap``-second bucket always share a session, so they are pre-aggregated and
    only the buckets are sessionized. This reduces a storm to a few rows regardless of its trap rate.
    """
    keys = ["device", "trap_oid"]
    buckets = events.groupBy(*keys, floor_time("recv_ts", max_gap)).agg(
        F.min("recv_ts").alias("first_ts"),
        F.max("recv_ts").alias("last_ts"),
        F.count("*").alias("traps"),
    )
    window = Window.partitionBy(*keys).orderBy("first_ts")
    is_same_session = is_true(
        F.col("first_ts") <= add_seconds(F.lag("last_ts").over(window), max_gap)
    )
    return (
        buckets.withColumn("opens", ~is_same_session)
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("traps").alias("traps"),
        )
        .filter(F.col("traps") >= min_traps)
        .drop("run")
    )


def count_traps_in_sliding_windows(
    events: DataFrame, window_seconds: int, slide_seconds: int
) -> DataFrame:
    """Count traps per sender and type in windows of ``window_seconds`` that start every ``slide_seconds``."""
    window = F.window(
        "recv_ts", f"{window_seconds} seconds", f"{slide_seconds} seconds"
    )
    counts = events.groupBy(window, "device", "trap_oid").agg(
        F.count("*").alias("traps")
    )
    return counts.select(
        F.col("window.start").alias("window_start"), "device", "trap_oid", "traps"
    )
