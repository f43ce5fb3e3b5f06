"""Live monitoring views for operators. Results do not depend on file arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmeter.functions.slots import (
    HOUR_SECONDS,
    add_seconds,
    day_of,
    seconds_between,
    floor_to_slot,
)
from linkmeter.operators import traps
from linkmeter.scratch import materialize
from linkmeter.sources.capture import decode_packets
from linkmeter.sources.partitioned import PartitionedTable, collect_partition_values
from linkmeter.sources.schemas import TRAP_FEED_SCHEMA
from linkmeter.sources.tables import Source, resolve_locations
from linkmeter.streaming.runner import DRAIN_TRIGGER, Pace, StreamRun, computed_once

__all__ = ["stream_landing_health", "stream_link_status"]

_ARRIVAL_STATS_SCHEMA = """
    window_start timestamp, batch_id bigint, readings bigint, incomplete bigint, late bigint, max_delay_s bigint,
    day date"""
_LINK_BUCKETS = 64


def stream_landing_health(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = DRAIN_TRIGGER,
    lateness: int = HOUR_SECONDS,
) -> DataFrame:
    """Count total, incomplete and late readings per five-minute arrival window.

    This reveals a lagging collector before its samples become too late for accounting. Each
    micro-batch writes its counts to ``landings`` exactly once, and the result is their sum.
    Duplicates are counted because they contribute to the load on the archive.
    """
    run = StreamRun(spark, source, output, pace)
    stats_table = PartitionedTable(
        spark, f"{run.output}/landings", _ARRIVAL_STATS_SCHEMA, ["day"]
    )

    def write_batch_stats(readings: DataFrame, batch_id: int) -> None:
        counts = readings.groupBy(floor_to_slot("landed_ts").alias("window_start")).agg(
            F.count("*").alias("readings"),
            F.count_if(
                F.col("in_octets").isNull() | F.col("out_octets").isNull()
            ).alias("incomplete"),
            F.count_if(F.col("landed_ts") > add_seconds("poll_ts", lateness)).alias(
                "late"
            ),
            F.max(seconds_between("poll_ts", "landed_ts")).alias("max_delay_s"),
        )
        batch_stats = counts.withColumns(
            {"batch_id": F.lit(batch_id).cast("bigint"), "day": day_of("window_start")}
        )
        stats_table.insert_new(materialize(batch_stats), ["batch_id", "window_start"])

    run.execute(run.follow("counter_samples"), write_batch_stats)
    totals = (F.sum(name).alias(name) for name in ("readings", "incomplete", "late"))
    return (
        stats_table.read()
        .groupBy("window_start")
        .agg(*totals, F.max("max_delay_s").alias("max_delay_s"))
    )


def _read_trap_stream(run: StreamRun) -> DataFrame:
    """Stream the source's trap feed if configured; otherwise decode v1 and v2c traps from its packet capture."""
    if feed_path := resolve_locations(run.source).trap_feed:
        return run.spark.readStream.schema(TRAP_FEED_SCHEMA).parquet(
            f"{feed_path}/traps", recursiveFileLookup=True
        )
    return traps.community_traps(
        decode_packets(run.follow("packets"), *traps.TRAP_FIELDS)
    )


def stream_link_status(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: Pace = DRAIN_TRIGGER,
) -> DataFrame:
    """Maintain each interface's up/down status in ``links``, based on its latest link trap.

    The state store holds one small row per interface. The table is hash-partitioned by device, and
    each batch rewrites only the partitions in which a status changed.
    """
    run = StreamRun(spark, source, output, pace)
    events = traps.extract_link_events(_read_trap_stream(run))
    link_key = ["device", "snmpid"]
    bucket = F.pmod(F.hash("device"), F.lit(_LINK_BUCKETS)).alias("bucket")
    latest_traps = events.groupBy(*link_key).agg(
        F.max(F.struct("recv_ts", "packet_id", "is_up")).alias("trap")
    )
    statuses = latest_traps.select(*link_key, "trap.*", bucket)
    links_table = PartitionedTable(
        spark, f"{run.output}/links", statuses.schema, ["bucket"]
    )

    @computed_once
    def upsert_statuses(updates: DataFrame, _: int) -> None:
        links_table.upsert(
            updates,
            link_key,
            [[value] for value in collect_partition_values(updates, "bucket")],
        )

    run.execute(statuses, upsert_statuses, output_mode="update")
    return links_table.read().drop("bucket")
