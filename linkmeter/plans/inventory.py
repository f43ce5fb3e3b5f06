"""Jobs that load and validate the inventory, and derive poll plans and topology from it."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmeter.concurrency import run_concurrently
from linkmeter.functions.columns import or_zero
from linkmeter.operators import inventory, mib, topology
from linkmeter.scratch import discards_scratch, materialize, new_scratch_dir
from linkmeter.sources.schemas import INVENTORY_TABLES, SCHEMAS
from linkmeter.sources.snapshots import SnapshotStore
from linkmeter.sources.tables import Source, read_table, read_tables

__all__ = [
    "inventory_load",
    "inventory_audit",
    "source_resolve",
    "device_poll_list",
    "poll_plan_build",
    "interface_index_refresh",
    "sender_inventory_match",
    "poll_shards",
    "router_hop_distance",
]


def _compute_load_counts(
    table_name: str, validated: DataFrame, loaded: DataFrame
) -> DataFrame:
    copies = F.col("copies")
    counts = validated.select(
        copies.alias("rows_read"),
        (copies - 1).alias("rows_repeated"),
        F.col("reason").isNotNull().cast("int").alias("rows_rejected"),
    ).unionByName(
        loaded.select(F.lit(1).alias("rows_loaded")), allowMissingColumns=True
    )
    totals = (or_zero(F.sum(column)).alias(column) for column in counts.columns)
    return counts.agg(F.lit(table_name).alias("table_name"), *totals)


def inventory_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate the four inventory tables and publish them as one snapshot under ``inventory``.

    Rejected rows are written with their reason to ``rejected_<table>`` in the same snapshot, which
    other jobs can use as their inventory. Returns the row counts of each table.
    """

    def validate_table(name: str) -> tuple[str, DataFrame]:
        return name, materialize(
            inventory.validate_rows(read_table(spark, source, name, verify=True))
        )

    validated = dict(
        run_concurrently(
            spark,
            *(functools.partial(validate_table, name) for name in INVENTORY_TABLES),
        )
    )
    is_valid = F.col("reason").isNull()
    store = SnapshotStore(spark, f"{output or new_scratch_dir(spark)}/inventory")
    store.publish(
        **{
            name: df.filter(is_valid).drop("copies", "reason")
            for name, df in validated.items()
        },
        **{f"rejected_{name}": df.filter(~is_valid) for name, df in validated.items()},
    )
    counts = (
        _compute_load_counts(name, df, store.read(name, SCHEMAS[name]))
        for name, df in validated.items()
    )
    return functools.reduce(DataFrame.union, counts)


def inventory_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report the ports that accounting would silently skip, double-count or never charge."""
    tables = read_tables(
        spark, source, "port_sources", "router_interfaces", "group_contracts"
    )
    return inventory.inventory_audit(*tables)


def source_resolve(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each billed port to its interface indexes by interface name or IP address."""
    return inventory.source_resolve(
        *read_tables(spark, source, "port_sources", "router_interfaces")
    )


def device_poll_list(spark: SparkSession, source: Source) -> DataFrame:
    """List the routers to poll, with their dotted IP address and read community string."""
    return inventory.device_poll_list(
        *read_tables(spark, source, "port_sources", "devices")
    )


@discards_scratch
def poll_plan_build(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    max_oids: int = inventory.OIDS_PER_REQUEST,
) -> DataFrame:
    """Publish the requests for one poll cycle under ``poll_plan``, replacing the previous plan."""
    tables = read_tables(
        spark, source, "port_sources", "router_interfaces", "devices", verify=True
    )
    plan = inventory.poll_plan(*tables, max_oids)
    store = SnapshotStore(spark, f"{output or new_scratch_dir(spark)}/poll_plan")
    store.publish(requests=plan)
    return store.read("requests", plan.schema)


def interface_index_refresh(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert the interface indexes from the latest MIB snapshots into a copy of the inventory.

    Routers renumber their interfaces, after which a port would be billed on another interface's
    counters. All four tables are published under ``interfaces``, for other jobs to use as their
    inventory. Later runs upsert into that copy, except that a router whose rows changed in the
    source is first reset to those rows. Returns each row with the action applied to it.
    """
    tables = dict(
        zip(
            INVENTORY_TABLES, read_tables(spark, source, *INVENTORY_TABLES, verify=True)
        )
    )
    interfaces = tables["router_interfaces"]
    row_hash = F.xxhash64(F.to_json(F.struct("*")))
    checksums = (
        interfaces.distinct()
        .groupBy("routerip")
        .agg(F.bit_xor(row_hash).alias("edition"))
    )
    store = SnapshotStore(spark, f"{output or new_scratch_dir(spark)}/interfaces")
    if store.current():
        unchanged_routers = checksums.intersect(
            store.read("source_editions", checksums.schema)
        )
        refreshed = store.read("router_interfaces", interfaces.schema).join(
            unchanged_routers, "routerip", "left_semi"
        )
        interfaces = interfaces.join(unchanged_routers, "routerip", "left_anti").union(
            refreshed
        )
    reported = mib.reported_indexes(
        read_table(spark, source, "mib_values", verify=True)
    )
    merged = materialize(inventory.upsert_indexes(interfaces, reported))
    tables["router_interfaces"] = merged.select(*interfaces.columns).distinct()
    store.publish(**tables, source_editions=checksums)
    return merged


def sender_inventory_match(spark: SparkSession, source: Source) -> DataFrame:
    """Match the senders in a capture against the inventory to identify unknown devices."""
    return inventory.sender_inventory_match(
        *read_tables(spark, source, "packets", "devices", "port_sources")
    )


def poll_shards(spark: SparkSession, source: Source) -> DataFrame:
    """Group routers into the smallest shards that can be accounted separately without splitting a contract group."""
    return topology.poll_shards(
        *read_tables(spark, source, "port_sources", "group_contracts")
    )


def router_hop_distance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each router's hop count and next hop to the core, to help explain correlated outages."""
    return topology.router_hop_distance(read_table(spark, source, "router_interfaces"))
