"""Evaluate SNMP Get, GetNext, GetBulk and Walk against stored snapshots for many routers at once.

The ordered lookups share one query plan. Probes become marker rows sorted with their snapshot's objects.
A running count then ranks the objects and gives each marker the number of objects preceding it. Every
result is a range of those ranks, fetched with an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmeter.functions import snmp
from linkmeter.functions.columns import or_zero, integer_divide
from linkmeter.functions.oids import (
    MIB_2,
    oid_sort_key,
    format_oid,
    subtree_end_key,
    typed_arcs,
)
from linkmeter.operators.mib import SNAPSHOT_KEY, deduplicate_snapshot_objects
from linkmeter.operators.skew import (
    join_lookup,
    join_aggregated,
    with_preceding_aggregate,
)

# The maximum number of OIDs per request, and the default max_repetitions for GetBulk.
MAX_OIDS = 60
DEFAULT_REPETITIONS = 50

# Ranges are joined in blocks of this size, so that a large range is distributed across many tasks.
_BLOCK_OBJECTS = 128
# Tie-breaker for sorting a marker relative to an object with the same OID.
_BEFORE, _OBJECT, _AFTER = -1, 0, 1


def oid_normalize(probes: DataFrame) -> DataFrame:
    """Parse each raw probe OID into a validity flag, its canonical form and its numeric arcs."""
    parsed_oids = probes.select(
        "probe_id",
        F.posexplode(F.transform("oid_list", typed_arcs)).alias("pos", "arcs"),
    )
    return parsed_oids.select(
        "probe_id",
        "pos",
        F.col("arcs").isNotNull().alias("valid"),
        format_oid("arcs").alias("oid"),
        "arcs",
    )


def _valid_probe_oids(probes: DataFrame) -> DataFrame:
    """Explode probes into canonical OIDs, dropping probes that exceed ``MAX_OIDS`` or have an invalid OID."""
    parsed = probes.filter(F.size("oid_list") <= MAX_OIDS).withColumn(
        "oid_list",
        F.transform("oid_list", lambda raw_oid: format_oid(typed_arcs(raw_oid))),
    )
    valid_oid_list = F.when(
        F.forall("oid_list", lambda oid: oid.isNotNull()), F.col("oid_list")
    )
    return parsed.select("*", F.posexplode(valid_oid_list).alias("pos", "oid")).drop(
        "oid_list", "kind"
    )


def _rank_objects_and_markers(
    values: DataFrame, markers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the probed snapshots' objects and the markers, with the count of preceding objects in ``before``."""
    probed_values = join_lookup(
        values,
        markers.select(*SNAPSHOT_KEY).distinct(),
        SNAPSHOT_KEY,
        "value_id",
        "left_semi",
    )
    objects = deduplicate_snapshot_objects(probed_values).withColumns(
        {"key": oid_sort_key("oid"), "side": F.lit(_OBJECT)}
    )
    is_object = F.col("side") == _OBJECT
    combined = objects.unionByName(markers, allowMissingColumns=True)
    ranked = with_preceding_aggregate(
        combined,
        SNAPSHOT_KEY,
        ["key", "side", "probe_id"],
        F.sum,
        is_object.cast("int"),
        "before",
    )
    return (
        ranked.filter(is_object).select(
            *SNAPSHOT_KEY, "before", "oid", *snmp.VALUE_FIELDS
        ),
        ranked.filter(~is_object).select(
            *markers.drop("key", "side").columns, "before"
        ),
    )


def _fetch_object_ranges(ranges: DataFrame, objects: DataFrame) -> DataFrame:
    """Fetch the objects ranked in ``[start, stop)``, with their 1-based position in the range as ``seq``."""
    start = F.col("start")
    stop = F.col("stop")
    rank = F.col("before")
    blocks = F.sequence(
        integer_divide(start, _BLOCK_OBJECTS), integer_divide(stop - 1, _BLOCK_OBJECTS)
    )
    return (
        ranges.withColumn("block", F.explode(F.when(stop > start, blocks)))
        .join(
            objects.withColumn("block", integer_divide(rank, _BLOCK_OBJECTS)),
            [*SNAPSHOT_KEY, "block"],
        )
        .filter((rank >= start) & (rank < stop))
        .withColumn("seq", rank - start + 1)
    )


def oid_get(values: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the value of each probed OID, or NoSuchInstance if it is missing."""
    probe_oids = _valid_probe_oids(probes)
    join_key = [*SNAPSHOT_KEY, "oid"]
    results = join_aggregated(
        probe_oids, deduplicate_snapshot_objects(values), join_key, "left"
    )
    return results.fillna({"type_tag": snmp.NO_SUCH_INSTANCE}).select(
        "probe_id", "pos", "oid", *snmp.VALUE_FIELDS
    )


def _successors(
    values: DataFrame, probe_oids: DataFrame, requested_count: Column
) -> DataFrame:
    markers = probe_oids.select(
        *SNAPSHOT_KEY,
        "probe_id",
        "pos",
        F.col("oid").alias("entry"),
        requested_count.alias("wanted"),
        oid_sort_key("oid").alias("key"),
        F.lit(_AFTER).alias("side"),
    )
    objects, ranked_markers = _rank_objects_and_markers(
        values, markers.filter(F.col("wanted") > 0)
    )
    stats = objects.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("size"), F.max_by("oid", "before").alias("last_oid")
    )
    available_count = or_zero("size") - F.col("start")
    starts = join_lookup(
        ranked_markers.withColumnRenamed("before", "start"),
        stats,
        SNAPSHOT_KEY,
        "probe_id",
        "left",
    )
    ranges = starts.withColumn(
        "stop", F.col("start") + F.least("wanted", available_count)
    )
    end_of_mib_rows = ranges.filter(F.col("wanted") > available_count).withColumns(
        {
            "seq": available_count + 1,
            "oid": F.when(available_count > 0, F.col("last_oid")).otherwise(
                F.col("entry")
            ),
            "type_tag": F.lit(snmp.END_OF_MIB_VIEW),
        }
    )
    results = _fetch_object_ranges(ranges, objects).unionByName(
        end_of_mib_rows, allowMissingColumns=True
    )
    return results.select(
        "probe_id",
        "pos",
        F.col("seq").cast("int").alias("repetition"),
        "oid",
        *snmp.VALUE_FIELDS,
    )


def oid_get_next(values: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the object that follows each probed OID, or EndOfMibView if there is none."""
    return _successors(values, _valid_probe_oids(probes), F.lit(1)).drop("repetition")


def oid_get_bulk(values: DataFrame, probes: DataFrame) -> DataFrame:
    """Return one successor for each of a probe's first ``non_repeaters`` OIDs, ``max_repetitions`` for the rest.

    A sequence that runs past the end of the snapshot is terminated by a single EndOfMibView.
    """
    repetitions = F.coalesce("max_repetitions", F.lit(DEFAULT_REPETITIONS))
    requested_count = F.when(F.col("pos") < F.col("non_repeaters"), 1).otherwise(
        repetitions
    )
    return _successors(values, _valid_probe_oids(probes), requested_count)


def with_walk_root(probes: DataFrame) -> DataFrame:
    """Add each probe's canonical ``root``: MIB-2 if left blank, null if missing or invalid."""
    raw_oid = F.get("oid_list", 0)
    return probes.withColumn(
        "root",
        F.when(raw_oid.isin("", "."), MIB_2).otherwise(format_oid(typed_arcs(raw_oid))),
    )


def subtree_walk(values: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each root's descendants, numbered in OID order by ``seq``, or its own value if it has none."""
    boundaries = {
        "at_root": (oid_sort_key("root"), _BEFORE),
        "past_root": (oid_sort_key("root"), _AFTER),
        "stop": (subtree_end_key("root"), _AFTER),
    }
    marker_structs = (
        F.struct(
            F.lit(name).alias("edge"), sort_key.alias("key"), F.lit(side).alias("side")
        )
        for name, (sort_key, side) in boundaries.items()
    )
    markers = roots.dropna(subset="root").select(
        *SNAPSHOT_KEY, "probe_id", F.inline(F.array(*marker_structs))
    )
    objects, ranked_markers = _rank_objects_and_markers(values, markers)
    ranges = ranked_markers.groupBy(*SNAPSHOT_KEY, "probe_id").agg(
        *(
            F.max(F.when(F.col("edge") == name, F.col("before"))).alias(name)
            for name in boundaries
        )
    )
    start = F.when(F.col("stop") > F.col("past_root"), F.col("past_root")).otherwise(
        F.col("at_root")
    )
    return _fetch_object_ranges(ranges.withColumn("start", start), objects).select(
        "probe_id", "seq", "oid", *snmp.VALUE_FIELDS
    )


def format_walk_lines(walk_results: DataFrame) -> DataFrame:
    """Format each walk result as a line of text."""
    formatted_value = F.when(
        F.col("type_tag") == snmp.OCTET_STRING,
        F.concat(F.lit("STRING: "), snmp.format_bytes("raw_bytes")),
    ).otherwise(F.concat(F.lit("TYPE "), "type_tag", F.lit(": "), or_zero("num")))
    return walk_results.select(
        "probe_id",
        "seq",
        "oid",
        F.concat_ws(" = ", "oid", formatted_value).alias("line"),
    )
