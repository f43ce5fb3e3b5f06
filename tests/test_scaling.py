"""Scalability tests for query plan properties that results on small datasets would not reveal."""

import re
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linkmeter.operators import skew, topology
from linkmeter.plans import billing, captures, history, inventory, traffic, traps
from linkmeter.sources.tables import Locations
from tests.support.tables import (
    assert_same_rows,
    collect_column,
    collect_rows,
    settings,
    collect_tuples,
)


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rpartition("== Initial Plan ==")[0]
    )


@pytest.fixture
def lopsided(spread_spark):
    """Yield a skewed DataFrame where two thirds of the rows share a key and some keys and values are null."""
    with settings(spread_spark, {"spark.sql.shuffle.partitions": "12"}):
        yield spread_spark.range(0, 6000, numPartitions=8).selectExpr(
            "id",
            "if(id % 3 > 0, 1, nullif(id % 50, 7)) as key",
            "nullif(pmod(xxhash64(id), 500), 9) as value",
        )


@pytest.mark.parametrize("aggregate", [F.sum, F.max, F.min])
def test_preceding_aggregate_matches_window_function(lopsided, aggregate):
    window = Window.partitionBy("key").orderBy("id")
    preceding = aggregate("value").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = lopsided.withColumn(
        "result", F.coalesce(preceding, F.lit(0)) if aggregate is F.sum else preceding
    )
    assert_same_rows(
        skew.with_preceding_aggregate(
            lopsided, ["key"], ["id"], aggregate, "value", "result"
        ),
        expected,
    )


def test_hot_key_is_split_into_balanced_chunks(lopsided):
    materialized_df = lopsided.sparkSession.read.parquet(
        *skew.with_row_number(lopsided, ["key"], ["id"], "n").inputFiles()
    )
    assert (
        max(collect_column(materialized_df.groupBy("_chunk").count(), "count"))
        < 6000 / 8
    )


def test_salted_aggregates_match_window_function(lopsided):
    keyed_df = lopsided.dropna(subset="key")
    expected = keyed_df.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert_same_rows(
        skew.with_salted_aggregates(keyed_df, ["key"], "id", total=(F.sum, "value")),
        expected,
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_brute_force_search(lopsided, forward):
    left_df = lopsided.dropna().filter("id < 600")
    events_df = (
        lopsided.dropna().filter("id > 5700").toDF("event_id", "key", "happened")
    )
    events = collect_rows(events_df)
    select_nearest = min if forward else max
    for row in collect_rows(
        skew.join_asof(left_df, events_df, ["key"], "value", "happened", forward)
    ):
        key_events = [
            (event["happened"], event["event_id"])
            for event in events
            if event["key"] == row["key"]
        ]
        eligible = [
            event
            for event in key_events
            if (event[0] >= row["value"] if forward else event[0] <= row["value"])
        ]
        assert (row["happened"], row["event_id"]) == select_nearest(
            eligible, default=(None, None)
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_broadcasts_below_size_limit_and_salts_above_it(lopsided, how):
    lookup_df = lopsided.sparkSession.range(20).selectExpr(
        "id as key", "repeat('x', 100) as label"
    )
    expected = collect_rows(lopsided.join(lookup_df, "key", how))
    for limit in (4000, 2000):
        with mock.patch.object(skew, "_MAX_BROADCAST_BYTES", limit):
            joined_df = skew.join_lookup(lopsided, lookup_df, ["key"], "id", how)
        assert ("Broadcast" in get_executed_plan(joined_df)) == (limit == 4000)
        assert_same_rows(joined_df, expected)


def test_aqe_splits_skewed_partition_in_aggregated_join(lopsided):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(lopsided.sparkSession, small_partition_conf):
        assert "skew=true" in get_executed_plan(
            skew.join_aggregated(lopsided, lopsided.groupBy("key").count(), "key")
        )


def test_daily_volume_partially_aggregates_before_first_of_two_shuffles(
    spread_spark, small_fleet
):
    plan = get_executed_plan(billing.daily_volume(spread_spark, small_fleet))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2
    map_side = plan.rpartition("Exchange hashpartitioning")[2]
    assert "partial_max" in map_side and "IsNotNull(in_octets)" in map_side
    assert "landed_ts" not in plan and "routerip" not in plan


def test_reports_on_compacted_samples_need_no_shuffle(spread_spark, awkward, tmp_path):
    history.sample_compact(
        spread_spark, awkward, str(tmp_path), table="compacted_samples"
    )
    compacted = Locations(awkward, compacted="compacted_samples")
    assert (
        "Exchange"
        not in billing.daily_volume(spread_spark, compacted)
        ._jdf.queryExecution()
        .simpleString()
    )
    for job in (billing.daily_volume, billing.group_burst_budget, traffic.sample_gaps):
        assert_same_rows(job(spread_spark, compacted), job(spread_spark, awkward))


def test_top_ports_applies_window_group_limit_before_shuffle(spread_spark, small_fleet):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_executed_plan(traffic.top_ports_daily(spread_spark, small_fleet)),
    )


def test_counts_neighbours_in_large_overlapping_subnets_without_enumerating_pairs(
    spark,
):
    routers_df = spark.range(90_000).toDF("routerip")
    addresses_expr = "array(if(routerip < 60000, 1, null), if(routerip >= 30000, 5, null), 100 + routerip % 45000 * 4)"
    links_df = topology.find_shared_subnets(
        routers_df.selectExpr("routerip", f"explode({addresses_expr}) as ifip")
    )
    counts_df = topology.count_neighbours(links_df).groupBy("neighbours").count()
    assert {row["neighbours"]: row["count"] for row in collect_rows(counts_df)} == {
        59999: 30000,
        60000: 30000,
        89999: 30000,
    }


def test_long_group_chain_converges_to_one_shard_in_few_iterations(spark):
    ports_df = spark.range(4000).selectExpr(
        "id div 2 + 10 as routerip", "(id + 1) div 2 + 1 as group_id"
    )
    shards_df = (
        topology.poll_shards(ports_df, ports_df.select("group_id").distinct())
        .drop("routerip")
        .distinct()
    )
    assert collect_rows(shards_df) == [
        {"shard": 10, "shard_routers": 2000, "shard_ports": 4000}
    ]


def test_counts_neighbours_of_hub_router_in_linear_time(spark):
    spokes_df = spark.range(1, 25_001).selectExpr(
        "id as routerip", "(id - 1) div 5 * 4 as ifip"
    )
    links_df = topology.find_shared_subnets(
        spokes_df.union(spokes_df.selectExpr("0L", "ifip"))
    )
    counts_df = topology.count_neighbours(links_df).groupBy("neighbours").count()
    assert collect_tuples(counts_df, "neighbours", "count") == [
        (5, 25_000),
        (25_000, 1),
    ]


def test_chain_hop_distances_are_exact_and_plan_size_is_constant(spark):
    chain_df = spark.range(2 * 24).selectExpr(
        "(id + 1) div 2 as routerip", "id div 2 * 4 + id % 2 as ifip"
    )
    distances_df = topology.router_hop_distance(chain_df)
    expected = [
        (0, 1, 1),
        (1, 0, None),
        *((router, router - 1, router - 1) for router in range(2, 25)),
    ]
    assert collect_tuples(distances_df, "routerip", "hops", "next_hop") == expected
    assert get_executed_plan(distances_df).count("FileScan") == 2


def test_capture_is_decoded_once_across_runs(spark, small_fleet, tmp_path):
    original_decode = captures.decode_packets
    decoded_counts = []

    def decode_spy(packets_df, *fields):
        decoded_counts.append(packets_df.count())
        return original_decode(packets_df, *fields)

    with mock.patch.object(captures, "decode_packets", decode_spy):
        stored_count = captures.capture_ingest(
            spark, small_fleet, str(tmp_path)
        ).count()
        captures.capture_to_samples(spark, small_fleet, str(tmp_path))
    assert decoded_counts == [stored_count, 0]
