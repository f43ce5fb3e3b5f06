"""OID lookups on router MIB snapshots, and reports on snapshots and recorded SNMP walks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmeter.concurrency import run_concurrently
from linkmeter.functions.slots import TimestampLike, add_seconds, to_utc_datetime
from linkmeter.operators import lookups, mib, walks
from linkmeter.operators.replies import varbind_explode
from linkmeter.plans.inputs import read_port_index
from linkmeter.scratch import discards_scratch, materialize, new_scratch_dir
from linkmeter.sources.exports import export_json_lines
from linkmeter.sources.snapshots import SnapshotStore
from linkmeter.sources.tables import (
    Source,
    read_table,
    read_tables,
    refreshed_snapshot_table,
)

__all__ = [
    "oid_normalize",
    "oid_get",
    "oid_get_next",
    "oid_get_bulk",
    "subtree_walk",
    "mib_walk_export",
    "walk_validate",
    "walk_snapshot_refresh",
    "mib_interface_table",
    "mib_snapshot_diff",
    "unaccounted_interfaces",
]


def _read_values_and_probes(
    spark: SparkSession, source: Source, kind: str
) -> tuple[DataFrame, DataFrame]:
    values, probes = read_tables(spark, source, "mib_values", "mib_probes")
    return values, probes.filter(F.col("kind") == kind)


def oid_normalize(spark: SparkSession, source: Source) -> DataFrame:
    """Validate user-entered OIDs and normalize them to canonical form."""
    return lookups.oid_normalize(read_table(spark, source, "mib_probes"))


def oid_get(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the values for ``get`` probes by exact OID match."""
    return lookups.oid_get(*_read_values_and_probes(spark, source, "get"))


def oid_get_next(spark: SparkSession, source: Source) -> DataFrame:
    """Return the next object after each OID in the ``getnext`` probes."""
    return lookups.oid_get_next(*_read_values_and_probes(spark, source, "getnext"))


def oid_get_bulk(spark: SparkSession, source: Source) -> DataFrame:
    """Return consecutive objects after each OID in the ``getbulk`` probes."""
    return lookups.oid_get_bulk(*_read_values_and_probes(spark, source, "getbulk"))


def subtree_walk(spark: SparkSession, source: Source) -> DataFrame:
    """Return the typed values under each ``walk`` probe's root OID."""
    values, probes = _read_values_and_probes(spark, source, "walk")
    return lookups.subtree_walk(values, lookups.with_walk_root(probes))


@discards_scratch
def mib_walk_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Format ``walk`` probe results as text lines and export them in order to ``walks``.

    Probes with a missing or invalid root OID are quarantined in ``invalid_probes``.
    """
    output = output or new_scratch_dir(spark)
    values, probes = _read_values_and_probes(spark, source, "walk")
    roots = lookups.with_walk_root(probes)
    export_json_lines(roots.filter(F.col("root").isNull()), f"{output}/invalid_probes")
    lines = materialize(lookups.format_walk_lines(lookups.subtree_walk(values, roots)))
    return export_json_lines(lines.orderBy("probe_id", "seq"), f"{output}/walks")


def walk_validate(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    check_increasing: bool = True,
) -> DataFrame:
    """Truncate each recorded walk at its first stop condition and report the termination reason.

    Accepted varbinds are published in order to ``validated_walks``.
    """
    validated_pages = materialize(
        walks.walk_validate(read_table(spark, source, "walk_pages"), check_increasing)
    )
    accepted_varbinds = varbind_explode(
        validated_pages.select("walk_id", "request_no", "varbinds")
    ).orderBy("walk_id", "request_no", "pos")
    SnapshotStore(spark, f"{output or new_scratch_dir(spark)}/validated_walks").publish(
        varbinds=accepted_varbinds
    )
    return walks.summarize_walks(validated_pages)


def walk_snapshot_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    snap_ts: TimestampLike | None = None,
) -> DataFrame:
    """Merge recorded walks into each router's latest snapshot, deleting objects that no longer exist.

    The result is added to ``mib_values.parquet`` under ``output`` as a snapshot at ``snap_ts``, which defaults
    to one second after the latest source snapshot. Other jobs read it alongside older snapshots when their
    source's ``refreshed`` location points to ``output``. Incomplete walks delete no objects and are listed in
    ``incomplete_walks``. Returns the merged objects.
    """
    output = output or new_scratch_dir(spark)
    values, pages = read_tables(spark, source, "mib_values", "walk_pages", verify=True)
    validated_pages = materialize(walks.walk_validate(pages))
    objects = materialize(
        walks.apply_walks(mib.get_latest_objects(values), validated_pages)
    )

    snap_ts_col = (
        F.lit(to_utc_datetime(snap_ts))
        if snap_ts
        else values.agg(add_seconds(F.max("snap_ts"), 1)).scalar()
    )
    snapshot = objects.withColumn(
        "snap_ts", F.coalesce(snap_ts_col, F.timestamp_seconds(F.lit(0)))
    ).withColumns(
        {
            "value_id": F.xxhash64(*mib.SNAPSHOT_KEY, "oid"),
            "snap_epoch": F.unix_seconds("snap_ts"),
        }
    )
    incomplete = walks.summarize_walks(validated_pages).join(
        validated_pages.filter("completes"), "walk_id", "left_anti"
    )
    run_concurrently(
        spark,
        lambda: refreshed_snapshot_table(spark, output).replace(snapshot),
        lambda: SnapshotStore(spark, f"{output}/incomplete_walks").publish(
            walks=incomplete
        ),
    )
    return objects


def mib_interface_table(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot each snapshot's interface objects into one row per interface."""
    return mib.interface_table(read_table(spark, source, "mib_values"))


def mib_snapshot_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return objects added, removed or changed between consecutive snapshots of each router."""
    return mib.snapshot_diff(read_table(spark, source, "mib_values"))


def unaccounted_interfaces(spark: SparkSession, source: Source) -> DataFrame:
    """Return interfaces that carry traffic but are not mapped to a billed port."""
    return mib.unaccounted_interfaces(
        read_table(spark, source, "mib_values"), read_port_index(spark, source)
    )
