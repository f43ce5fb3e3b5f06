"""Readers for the preprocessed inputs shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkmeter.operators import samples
from linkmeter.operators.inventory import port_index
from linkmeter.operators.replies import slot_align
from linkmeter.operators.traps import TRAP_FIELDS, community_traps
from linkmeter.sources.capture import decode_packets
from linkmeter.sources.schemas import TRAP_FEED_SCHEMA
from linkmeter.sources.tables import Source, resolve_locations, read_table, read_tables


def read_samples(
    spark: SparkSession,
    source: Source,
    *extra_cols: str,
    verify: bool = False,
    by_port: bool = False,
) -> DataFrame:
    """Read one sample per port and slot.

    With ``by_port``, a raw archive is counted first and repartitioned by port to bound the size of each task.
    """
    if compacted := resolve_locations(source).compacted:
        return spark.table(compacted).select(
            "port_name", "slot", "poll_ts", *samples.COUNTER_COLUMNS, *extra_cols
        )
    readings = read_table(spark, source, "counter_samples", verify)
    return samples.get_slot_samples(
        (
            samples.repartition_readings_by_port(readings, *extra_cols)
            if by_port
            else readings
        ),
        *extra_cols,
    )


def read_volumes(spark: SparkSession, source: Source, *extra_cols: str) -> DataFrame:
    return samples.guarded_delta(
        samples.counter_shift(read_samples(spark, source, *extra_cols))
    )


def read_rates(spark: SparkSession, source: Source, *extra_cols: str) -> DataFrame:
    return samples.with_measured_rates(
        samples.counter_shift(read_samples(spark, source, *extra_cols))
    )


def read_loads(spark: SparkSession, source: Source, *extra_cols: str) -> DataFrame:
    return samples.compute_slot_loads(read_rates(spark, source, *extra_cols))


def read_port_index(spark: SparkSession, source: Source) -> DataFrame:
    return port_index(*read_tables(spark, source, "port_sources", "router_interfaces"))


def read_replies(spark: SparkSession, source: Source) -> DataFrame:
    return slot_align(read_table(spark, source, "poll_replies"))


def read_messages(spark: SparkSession, source: Source, *fields: str) -> DataFrame:
    """Read the capture and decode the given message fields. Packets are not deduplicated."""
    return decode_packets(read_table(spark, source, "packets"), *fields)


def read_traps(spark: SparkSession, source: Source) -> DataFrame:
    """Read traps from the source's trap feed if it has one, or else the v1 and v2c traps in its capture."""
    if feed := resolve_locations(source).trap_feed:
        return spark.read.schema(TRAP_FEED_SCHEMA).parquet(f"{feed}/traps")
    return community_traps(read_messages(spark, source, *TRAP_FIELDS))
