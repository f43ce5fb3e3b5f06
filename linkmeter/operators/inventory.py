"""Inventory operators: map ports to interface counters and build the poll requests for each router."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmeter.functions.addresses import ipv4_number, ipv4_text, is_ipv4
from linkmeter.functions.columns import is_true, integer_divide
from linkmeter.functions.oids import COUNTER_COLUMNS
from linkmeter.operators.skew import (
    join_lookup,
    join_aggregated,
    with_row_number,
    with_salted_aggregates,
)

# The read community for routers with none configured, and the maximum number of OIDs per poll request.
DEFAULT_COMMUNITY = "load"
OIDS_PER_REQUEST = 20
# The columns that a port can use to reference its interface.
MATCH_COLUMNS = ("ifname", "ifip")

_MATCH_KEY = ["routerip", "ref_type", "ref"]


def _port_refs(ports: DataFrame) -> DataFrame:
    """Add the ``ref`` join key: each port's value in the column named by ``ref_type``."""
    ref_exprs = (
        F.when(F.col("ref_type") == name, F.col(name).cast("string"))
        for name in MATCH_COLUMNS
    )
    return ports.withColumn("ref", F.coalesce(*ref_exprs))


def _interface_refs(interfaces: DataFrame) -> DataFrame:
    """Unpivot interface names and addresses so that one equi-join handles both reference types."""
    normalized = interfaces.withColumn("ifip", F.col("ifip").cast("string"))
    return normalized.unpivot(
        ["routerip", "snmpid"], list(MATCH_COLUMNS), "ref_type", "ref"
    ).dropna()


def _index_ranges(interfaces: DataFrame) -> DataFrame:
    grouped_refs = _interface_refs(interfaces).groupBy(*_MATCH_KEY)
    return grouped_refs.agg(
        F.min("snmpid").alias("lowest"), F.max("snmpid").alias("highest")
    )


def port_index(ports: DataFrame, interfaces: DataFrame) -> DataFrame:
    """Return each port's lowest matching interface index, which is the one used for accounting."""
    matched = join_aggregated(_port_refs(ports), _index_ranges(interfaces), _MATCH_KEY)
    return matched.select("port_name", "routerip", F.col("lowest").alias("snmpid"))


def source_resolve(ports: DataFrame, interfaces: DataFrame) -> DataFrame:
    """Resolve each port to all matching interface indexes, by name or by address."""
    indexes = join_aggregated(
        _interface_refs(interfaces).distinct(), _index_ranges(interfaces), _MATCH_KEY
    )
    return join_aggregated(_port_refs(ports), indexes, _MATCH_KEY).select(
        "port_name",
        "snmpid",
        "routerip",
        "ref_type",
        (F.col("snmpid") == F.col("lowest")).alias("is_lowest"),
    )


def resolve_ports_by(
    match_col: str, ports: DataFrame, interfaces: DataFrame
) -> DataFrame:
    """Resolve interface indexes for ports whose ``ref_type`` is ``match_col`` (``ifname`` or ``ifip``)."""
    indexes = interfaces.select("routerip", match_col, "snmpid").dropna().distinct()
    matched = ports.filter(F.col("ref_type") == match_col).join(
        indexes, ["routerip", match_col]
    )
    return matched.select("port_name", "snmpid", "routerip", match_col)


def ports_per_router(ports: DataFrame) -> DataFrame:
    return (
        ports.dropna(subset="routerip")
        .groupBy("routerip")
        .agg(F.count("*").alias("ports"))
    )


def device_poll_list(
    ports: DataFrame, devices: DataFrame, default_community: str = DEFAULT_COMMUNITY
) -> DataFrame:
    """Return the routers that have ports, with their dotted-quad address and read community."""
    communities = devices.groupBy(F.col("ip").alias("routerip")).agg(
        F.min("snmp_ro").alias("listed")
    )
    return (
        ports_per_router(ports)
        .join(communities, "routerip", "left")
        .select(
            "routerip",
            ipv4_text("routerip").alias("device"),
            F.coalesce("listed", F.lit(default_community)).alias("snmp_ro"),
            F.col("listed").isNull().alias("defaulted"),
            "ports",
        )
    )


def counter_oid_expand(resolved_ports: DataFrame) -> DataFrame:
    """Explode each port and interface index into its inbound and outbound counter OIDs."""
    counter_oids = (
        F.struct(
            F.lit(direction).alias("direction"),
            F.concat_ws(".", F.lit(column_oid), "snmpid").alias("oid"),
        )
        for direction, column_oid in COUNTER_COLUMNS.items()
    )
    return resolved_ports.select(
        "routerip", "port_name", "snmpid", F.inline(F.array(*counter_oids))
    )


def request_batches(
    port_oids: DataFrame, max_oids: int = OIDS_PER_REQUEST
) -> DataFrame:
    """Batch each router's OIDs into numbered requests, ordered by port, index and direction."""
    numbered_oids = with_row_number(
        port_oids, ["routerip"], ["port_name", "snmpid", "direction"], "position"
    )
    batches = numbered_oids.groupBy(
        "routerip", integer_divide("position", max_oids).cast("int").alias("batch")
    )
    return batches.agg(
        F.sort_array(F.collect_list(F.struct("position", "oid")))["oid"].alias(
            "oid_list"
        )
    )


def poll_plan(
    ports: DataFrame,
    interfaces: DataFrame,
    devices: DataFrame,
    max_oids: int = OIDS_PER_REQUEST,
) -> DataFrame:
    """Build all requests for a poll cycle, each with its target address and read community."""
    requests = request_batches(
        counter_oid_expand(source_resolve(ports, interfaces)), max_oids
    )
    device_requests = join_aggregated(
        requests, device_poll_list(ports, devices), "routerip"
    )
    return device_requests.select("routerip", "batch", "device", "snmp_ro", "oid_list")


def inventory_audit(
    ports: DataFrame, interfaces: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return one row per port and problem that would make accounting skip, double-count or never charge it."""
    matched = join_aggregated(
        _port_refs(ports), _index_ranges(interfaces), _MATCH_KEY, "left"
    )
    keyed_ports = matched.withColumn("interface", F.struct("routerip", "lowest"))
    with_port_counts = with_salted_aggregates(
        keyed_ports, ["interface"], "port_name", users=(F.sum, F.lit(1))
    )
    known_groups = groups.select("group_id", F.lit(True).alias("group_known"))
    enriched_ports = join_lookup(
        with_port_counts, known_groups, ["group_id"], "port_name", "left"
    )
    no_router = F.col("routerip").isNull()
    bad_ref = ~is_true(F.col("ref_type").isin(*MATCH_COLUMNS))
    checks = {
        "no_router": no_router,
        "bad_ref": bad_ref,
        "no_interface": ~no_router & ~bad_ref & F.col("lowest").isNull(),
        "ambiguous": F.col("lowest") != F.col("highest"),
        "shared_interface": F.col("lowest").isNotNull() & (F.col("users") > 1),
        "unknown_group": (F.col("group_id") > 0) & F.col("group_known").isNull(),
        "no_speed": ~is_true(F.col("contract_speed") > 0),
    }
    problems = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return enriched_ports.select(
        "port_name", F.explode(problems).alias("problem"), "routerip"
    )


def _rejection_reason(columns: list[str]) -> Column:
    rules = {
        "routerip": F.when(~is_ipv4("routerip"), "bad_address"),
        "ip": F.when(~is_ipv4("ip"), "bad_address"),
        "snmpid": F.when(F.col("snmpid").isNull(), "no_index"),
        "contract_speed": F.when(F.col("contract_speed") < 0, "negative_speed"),
    }
    return F.coalesce(
        *(reason for column, reason in rules.items() if column in columns)
    )


def validate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate an inventory table, adding a ``copies`` count and a rejection ``reason`` (null if valid)."""
    deduplicated = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    return deduplicated.withColumn("reason", _rejection_reason(df.columns))


def sender_inventory_match(
    packets: DataFrame, devices: DataFrame, ports: DataFrame
) -> DataFrame:
    """Summarize each sender in a capture and join it to the inventory by IP address."""
    senders = packets.groupBy("device").agg(
        F.count_distinct("packet_id").alias("packet_count"),
        F.min("recv_ts").alias("first_ts"),
        F.max("recv_ts").alias("last_ts"),
    )
    known_devices = devices.select(
        F.col("ip").alias("routerip"), F.lit(True).alias("in_devices")
    ).distinct()
    return (
        senders.withColumn("routerip", ipv4_number("device"))
        .join(
            known_devices.join(ports_per_router(ports), "routerip", "full"),
            "routerip",
            "left",
        )
        .fillna({"in_devices": False, "ports": 0})
        .select(
            "device",
            "routerip",
            "packet_count",
            "first_ts",
            "last_ts",
            "in_devices",
            "ports",
        )
    )


def upsert_indexes(interfaces: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert router-reported indexes into the interface table, keyed on ``routerip`` and ``ifname``."""
    existing = interfaces.distinct().select(
        "routerip",
        "ifname",
        "ifip",
        F.col("snmpid").alias("old_snmpid"),
        F.lit(True).alias("stored"),
    )
    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("snmpid").isNull(), "unseen")
        .when(F.col("snmpid") == F.col("old_snmpid"), "unchanged")
        .otherwise("updated")
    )
    # Use a left join plus an anti join, because AQE cannot split a skewed key in a full outer join.
    join_key = ["routerip", "ifname"]
    inserts = updates.join(
        interfaces.select(*join_key).distinct(), join_key, "left_anti"
    )
    merged = join_aggregated(existing, updates, join_key, "left").unionByName(
        inserts, allowMissingColumns=True
    )
    return merged.select(
        *join_key,
        "ifip",
        "old_snmpid",
        F.coalesce("snmpid", "old_snmpid").alias("snmpid"),
        action.alias("action"),
    )
