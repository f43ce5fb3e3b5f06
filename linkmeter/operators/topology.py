"""Router connectivity through shared contract groups and network links.

Both graphs are stored as router memberships in a group or subnet. A large group or subnet
therefore needs one row per member rather than one per pair of routers.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmeter.functions.columns import or_zero
from linkmeter.operators.graph import component_labels
from linkmeter.operators.groups import filter_group_members
from linkmeter.operators.inventory import ports_per_router
from linkmeter.operators.skew import join_aggregated, with_salted_aggregates
from linkmeter.scratch import materialize, new_scratch_table_path
from linkmeter.sources.partitioned import PartitionedTable

# A /30 has four addresses. An oversized subnet, with more routers than that, implies a default or duplicate address.
_SUBNET_ADDRESSES = 4
# Visited subnets cannot reach new routers, so the search prunes them at this interval.
_HOPS_PER_SHRINK = 8


def poll_shards(ports: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign routers to shards, the connected components formed by shared contract groups."""
    memberships = (
        filter_group_members(ports)
        .select("group_id", F.col("routerip").alias("node"))
        .dropna()
        .distinct()
    )
    edges = with_salted_aggregates(
        memberships, ["group_id"], "node", other=(F.min, "node")
    ).join(groups, "group_id")
    routers = materialize(
        ports_per_router(ports)
        .join(
            component_labels(edges.select("node", "other")).toDF("routerip", "label"),
            "routerip",
            "left",
        )
        .withColumn("label", F.coalesce("label", "routerip"))
    )
    shard_aggs = {
        "shard": (F.min, "routerip"),
        "shard_routers": (F.sum, F.lit(1)),
        "shard_ports": (F.sum, "ports"),
    }
    return with_salted_aggregates(routers, ["label"], "routerip", **shard_aggs).drop(
        "label", "ports"
    )


def find_shared_subnets(interfaces: DataFrame) -> DataFrame:
    """Return the /30 subnets each router shares with another router, with the router count as ``routers``."""
    subnet = F.shiftright("ifip", 2).alias("subnet")
    memberships = interfaces.select("routerip", subnet).dropna().distinct()
    return with_salted_aggregates(
        memberships, ["subnet"], "routerip", routers=(F.sum, F.lit(1))
    ).filter("routers > 1")


def count_neighbours(links: DataFrame) -> DataFrame:
    """Count the distinct routers that share a subnet with each router.

    Neighbours in regular subnets are enumerated, at most three per interface. Those in oversized subnets are
    counted by equivalence class: routers with the same oversized subnets, identified by a hash of those subnets.
    A class's largest (primary) subnet contributes its size; only its other subnets are searched for more classes.
    """
    is_oversized = F.col("routers") > _SUBNET_ADDRESSES
    largest_subnet = F.max(F.struct("routers", "subnet"))
    routers = materialize(
        links.filter(is_oversized)
        .groupBy("routerip")
        .agg(
            F.bit_xor(F.xxhash64("subnet")).alias("own"),
            largest_subnet["subnet"].alias("home"),
            largest_subnet["routers"].alias("size"),
        )
    )
    classes = routers.groupBy("own", "home").agg(
        F.min("routerip").alias("routerip"), F.count("*").alias("members")
    )
    class_subnets = materialize(
        classes.join(links.filter(is_oversized), "routerip").select(
            "own", "home", "subnet", "members"
        )
    )
    primary_members = class_subnets.select(
        F.col("subnet").alias("home"), F.col("own").alias("other")
    )
    secondary_subnets = class_subnets.filter("subnet != home").drop("members")
    external_classes = (
        secondary_subnets.select("home", "subnet")
        .distinct()
        .join(
            class_subnets.select("subnet", F.col("own").alias("other"), "members"),
            "subnet",
        )
        .join(primary_members, ["home", "other"], "left_anti")
    )
    extra_classes = materialize(
        secondary_subnets.join(external_classes, ["home", "subnet"])
        .select("own", "other", "members")
        .distinct()
    )
    router_totals = join_aggregated(
        routers,
        extra_classes.groupBy("own").agg(F.sum("members").alias("further")),
        "own",
        "left",
    )
    oversized_counts = router_totals.select(
        "routerip", (F.col("size") - 1 + or_zero("further")).alias("found")
    )

    # A router in no oversized subnet forms its own class, so the join keys below are never all null.
    class_id = F.coalesce("own", "routerip").alias("own")
    endpoints = (
        links.filter(~is_oversized)
        .join(routers, "routerip", "left")
        .select("subnet", "routerip", class_id, "home")
    )
    regular_counts = (
        endpoints.join(
            endpoints.drop("home").toDF("subnet", "neighbour", "other"), "subnet"
        )
        .filter("routerip != neighbour")
        .join(primary_members, ["home", "other"], "left_anti")
        .join(extra_classes, ["own", "other"], "left_anti")
        .groupBy("routerip")
        .agg(F.count_distinct("neighbour").alias("found"))
    )
    return (
        oversized_counts.unionByName(regular_counts)
        .groupBy("routerip")
        .agg(F.sum("found").alias("neighbours"))
    )


def _compute_hop_distances(links: DataFrame, core: DataFrame) -> DataFrame:
    """Run a breadth-first search from the core and return each reachable router's ``hops`` and ``next_hop``.

    Each level is a partition of one table. Links are joined only to materialized tables, whose actual sizes
    Spark knows, so the links are not shuffled while the levels are small.
    """
    spark = links.sparkSession
    levels = PartitionedTable(
        spark,
        new_scratch_table_path(spark),
        "routerip bigint, next_hop bigint, hops int",
        ["hops"],
    )
    levels.append(core.selectExpr("routerip", "bigint(null) as next_hop", "0 as hops"))
    for hops in itertools.count(1):
        frontier_subnets = links.join(levels.read([hops - 1]), "routerip").groupBy(
            "subnet"
        )
        neighbours = links.join(
            materialize(frontier_subnets.agg(F.min("routerip").alias("next_hop"))),
            "subnet",
        )
        # Any already visited neighbour of the frontier is in one of the last two levels.
        candidates = levels.read([hops - 2, hops - 1]).union(
            neighbours.select("routerip", "next_hop", F.lit(hops))
        )
        shortest_paths = candidates.groupBy("routerip").agg(
            F.min("next_hop").alias("next_hop"), F.min("hops").alias("hops")
        )
        levels.append(shortest_paths.filter(F.col("hops") == hops))
        if str(hops) not in levels.folders():
            return levels.read()
        if hops % _HOPS_PER_SHRINK == 0:
            visited_routers = levels.read(range(hops - _HOPS_PER_SHRINK, hops))
            visited_subnets = (
                links.join(visited_routers, "routerip").select("subnet").distinct()
            )
            links = materialize(
                join_aggregated(links, visited_subnets, "subnet", "left_anti")
            )


def router_hop_distance(interfaces: DataFrame) -> DataFrame:
    """Return each router's hop count and next hop to the core, the router with the most neighbours."""
    links = materialize(find_shared_subnets(interfaces))
    routers = materialize(
        interfaces.select("routerip")
        .distinct()
        .join(count_neighbours(links), "routerip", "left")
        .fillna({"neighbours": 0})
    )
    core = routers.orderBy(F.desc("neighbours"), "routerip").limit(1)
    return routers.join(
        _compute_hop_distances(links, core).select("routerip", "hops", "next_hop"),
        "routerip",
        "left",
    )
