"""Individual accounting steps for tracing a billed figure back to its inputs. No results are persisted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmeter.functions import slots
from linkmeter.functions.addresses import ipv4_text
from linkmeter.operators import inventory, ports, replies, samples, state
from linkmeter.plans.inputs import (
    read_port_index,
    read_replies,
    read_samples,
    read_volumes,
)
from linkmeter.scratch import materialize
from linkmeter.sources.tables import Source, read_table, read_tables

__all__ = [
    "inventory_scan",
    "ipv4_convert",
    "resolve_by_ifname",
    "resolve_by_ifip",
    "counter_oid_expand",
    "request_batches",
    "failed_device_exclude",
    "varbind_explode",
    "numeric_varbinds",
    "counter_pairs",
    "slot_align",
    "counter_shift",
    "guarded_delta",
    "port_rate",
    "burst_detect",
    "month_allowance",
    "source_state_latest",
    "state_update",
]


def inventory_scan(
    spark: SparkSession, source: Source, table: str = "port_sources"
) -> DataFrame:
    """Read an inventory table and validate it against its declared schema."""
    return read_table(spark, source, table, verify=True)


def ipv4_convert(spark: SparkSession, source: Source) -> DataFrame:
    """Return interfaces with router and interface addresses in dotted-decimal notation."""
    interfaces = read_table(spark, source, "router_interfaces")
    return interfaces.withColumns(
        {"device": ipv4_text("routerip"), "address": ipv4_text("ifip")}
    )


def resolve_by_ifname(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve interface indexes for ports referenced by interface name."""
    return inventory.resolve_ports_by(
        "ifname", *read_tables(spark, source, "port_sources", "router_interfaces")
    )


def resolve_by_ifip(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve interface indexes for ports referenced by interface IP address."""
    return inventory.resolve_ports_by(
        "ifip", *read_tables(spark, source, "port_sources", "router_interfaces")
    )


def counter_oid_expand(spark: SparkSession, source: Source) -> DataFrame:
    """Return the inbound and outbound counter OIDs polled for each port."""
    resolved_ports = inventory.source_resolve(
        *read_tables(spark, source, "port_sources", "router_interfaces")
    )
    return inventory.counter_oid_expand(resolved_ports)


def request_batches(
    spark: SparkSession, source: Source, max_oids: int = inventory.OIDS_PER_REQUEST
) -> DataFrame:
    """Batch counter OIDs into requests. Unlike the poll plan, the result omits community strings."""
    return inventory.request_batches(counter_oid_expand(spark, source), max_oids)


def failed_device_exclude(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated replies from routers with no failed requests in the cycle."""
    return (
        replies.failed_device_exclude(read_replies(spark, source))
        .dropDuplicates(["reply_id"])
        .drop("failure")
    )


def varbind_explode(spark: SparkSession, source: Source) -> DataFrame:
    """Explode deduplicated poll replies into one row per varbind."""
    poll_replies = read_replies(spark, source).select(
        "reply_id", "routerip", "slot", "varbinds"
    )
    return replies.varbind_explode(poll_replies.dropDuplicates(["reply_id"]))


def numeric_varbinds(
    spark: SparkSession, source: Source, drop_missing: bool = False
) -> DataFrame:
    """Coerce received varbinds to the numeric values used for accounting."""
    numeric_values = replies.numeric_varbinds(
        varbind_explode(spark, source), drop_missing
    )
    return numeric_values.select(
        "reply_id", "routerip", "slot", "pos", "oid", "value", "coerced"
    )


def counter_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return all polled counter pairs, including those later excluded because of a failed request."""
    return replies.counter_pairs(
        replies.counter_readings(read_replies(spark, source)),
        read_port_index(spark, source),
    )


def slot_align(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each archived reading to its poll cycle's slot."""
    return replies.slot_align(read_table(spark, source, "counter_samples"))


def counter_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Return each slot's deduplicated reading alongside the port's previous reading."""
    lagged_samples = samples.counter_shift(read_samples(spark, source))
    return lagged_samples.select(
        "port_name",
        "slot",
        *samples.COUNTER_COLUMNS,
        "prev_slot",
        "prev_in",
        "prev_out",
    )


def guarded_delta(spark: SparkSession, source: Source) -> DataFrame:
    """Return counter deltas and billable volumes per port and slot."""
    return read_volumes(spark, source).select(
        "port_name", "slot", "in_delta", "out_delta", "in_volume", "out_volume"
    )


def port_rate(spark: SparkSession, source: Source, elapsed: bool = False) -> DataFrame:
    """Return each slot's bit rates, with the averaging interval in ``seconds``."""
    rates = samples.port_rate(
        samples.counter_shift(read_samples(spark, source)), elapsed
    )
    return rates.select(
        "port_name",
        "slot",
        F.col("seconds").cast("bigint"),
        "in_bps",
        "out_bps",
        "peak_bps",
    )


def burst_detect(
    spark: SparkSession, source: Source, elapsed: bool = False
) -> DataFrame:
    """Return slots where a port's peak rate exceeded its contract speed, with both values."""
    rates = samples.port_rate(
        samples.counter_shift(read_samples(spark, source)), elapsed
    )
    bursts = samples.burst_detect(
        rates, read_table(spark, source, "port_sources")
    ).filter("over_contract")
    return bursts.select("port_name", "slot", "peak_bps", "contract_speed")


def month_allowance(spark: SparkSession, source: Source, tz: str = "UTC") -> DataFrame:
    """Return each port's stored balance and that month's initial allowance."""
    month = slots.month_of("changed_mod", tz)
    return read_table(spark, source, "port_sources").select(
        "port_name",
        month.alias("month_start"),
        slots.month_allowance(month).alias("allowance_s"),
        "contract_remain",
    )


def source_state_latest(
    spark: SparkSession, source: Source, tz: str = "UTC"
) -> DataFrame:
    """Preview each port's state after applying new archived readings, excluding ports that were never polled."""
    port_df, readings = read_tables(spark, source, "port_sources", "counter_samples")
    return ports.source_state_latest(
        samples.get_slot_samples(ports.prefilter_new_readings(readings, port_df)),
        port_df,
        tz,
    )


def state_update(spark: SparkSession, source: Source, tz: str = "UTC") -> DataFrame:
    """Preview the full port table after applying pending replies."""
    port_df = read_table(spark, source, "port_sources")
    pending = replies.pending_samples(
        read_replies(spark, source),
        materialize(read_port_index(spark, source)),
        port_df,
    )
    return state.state_update(
        port_df, ports.source_state_latest(pending, port_df, tz), "port_name"
    )
