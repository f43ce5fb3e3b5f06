"""Extract router and interface data from the nightly MIB snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkmeter.functions import oids, snmp
from linkmeter.functions.columns import present
from linkmeter.functions.counters import DIRECTIONS, counted_volume
from linkmeter.operators.skew import join_lookup

SNAPSHOT_KEY = ["routerip", "snap_ts"]

# Maps each interface attribute to its (MIB column OID, varbind field, optional converter).
_INTERFACE_OBJECTS = {
    "ifname": (oids.IF_NAME, "raw_bytes", snmp.utf8_text),
    "ifalias": (oids.IF_ALIAS, "raw_bytes", snmp.utf8_text),
    "in_octets": (oids.IF_IN_OCTETS, "num", None),
    "out_octets": (oids.IF_OUT_OCTETS, "num", None),
    "speed_mbps": (oids.IF_HIGH_SPEED, "num", None),
    "oper_status": (oids.IF_OPER_STATUS, "num", None),
    "mac": (oids.IF_PHYS_ADDRESS, "raw_bytes", snmp.mac_text),
}
# Values of these types change during normal operation, so a new value is not a configuration change.
_VOLATILE_TAGS = (
    snmp.COUNTER32,
    snmp.TIME_TICKS,
    snmp.COUNTER64,
    snmp.FLOAT,
    snmp.DOUBLE,
)


def deduplicate_snapshot_objects(values: DataFrame) -> DataFrame:
    """Deduplicate by snapshot and OID, keeping the most recently read value."""
    latest_value = F.max_by(F.struct(*snmp.VALUE_FIELDS), "value_id").alias("value")
    return (
        values.groupBy(*SNAPSHOT_KEY, "oid")
        .agg(latest_value)
        .select(*SNAPSHOT_KEY, "oid", "value.*")
    )


def snapshot_sequence(values: DataFrame) -> DataFrame:
    """Return each snapshot with the timestamps of its router's previous and next snapshots."""
    window = Window.partitionBy("routerip").orderBy("snap_ts")
    adjacent_ts_cols = {
        "prev_ts": F.lag("snap_ts").over(window),
        "next_ts": F.lead("snap_ts").over(window),
    }
    return values.select(*SNAPSHOT_KEY).distinct().withColumns(adjacent_ts_cols)


def get_latest_objects(values: DataFrame) -> DataFrame:
    """Return the deduplicated objects in each router's latest snapshot."""
    latest_snapshots = values.groupBy("routerip").agg(F.max("snap_ts").alias("snap_ts"))
    return deduplicate_snapshot_objects(
        join_lookup(values, latest_snapshots, SNAPSHOT_KEY, "oid", "left_semi")
    )


def _get_latest_snapshots(values: DataFrame) -> DataFrame:
    return snapshot_sequence(values).filter(F.col("next_ts").isNull()).drop("next_ts")


def interface_table(values: DataFrame, *attributes: str) -> DataFrame:
    """Pivot to one row per snapshot and interface index, with the given attributes (all seven by default)."""
    specs = {
        name: _INTERFACE_OBJECTS[name] for name in attributes or _INTERFACE_OBJECTS
    }

    def extract_attribute(column_oid: str, field: str, converter) -> Column:
        latest_value = F.max_by(
            field, F.when(oids.is_under("oid", column_oid), F.col("value_id"))
        )
        return converter(latest_value) if converter else latest_value

    cells = values.filter(
        oids.is_cell_of("oid", *(column_oid for column_oid, _, _ in specs.values()))
    )
    return cells.groupBy(*SNAPSHOT_KEY, oids.last_arc("oid").alias("snmpid")).agg(
        *(extract_attribute(*spec).alias(name) for name, spec in specs.items())
    )


def reported_indexes(values: DataFrame) -> DataFrame:
    """Return the lowest index for each interface name in its router's latest snapshot."""
    names = join_lookup(
        interface_table(values, "ifname"),
        _get_latest_snapshots(values),
        SNAPSHOT_KEY,
        "snmpid",
        "left_semi",
    )
    return (
        names.filter(present("ifname"))
        .groupBy("routerip", "ifname")
        .agg(F.min("snmpid").alias("snmpid"))
    )


def unaccounted_interfaces(values: DataFrame, port_index: DataFrame) -> DataFrame:
    """Find interfaces that carried traffic between a router's last two snapshots but are not mapped to a port."""
    intervals = _get_latest_snapshots(values).toDF("routerip", "to_ts", "from_ts")
    counters = join_lookup(
        interface_table(values, "in_octets", "out_octets"),
        intervals,
        ["routerip"],
        "snmpid",
    )

    def get_counter_at(direction: str, ts_col: str) -> Column:
        return F.max(
            F.when(F.col("snap_ts") == F.col(ts_col), F.col(f"{direction}_octets"))
        )

    volumes = (
        counters.filter(F.col("snap_ts") >= F.col("from_ts"))
        .groupBy("routerip", "snmpid", "from_ts", "to_ts")
        .agg(
            *(
                counted_volume(
                    get_counter_at(direction, "to_ts"),
                    get_counter_at(direction, "from_ts"),
                ).alias(f"{direction}_volume")
                for direction in DIRECTIONS
            )
        )
    )
    billed_interfaces = port_index.select("routerip", "snmpid").distinct()
    active_interfaces = volumes.filter(
        (F.col("in_volume") > 0) | (F.col("out_volume") > 0)
    )
    return active_interfaces.join(
        billed_interfaces, ["routerip", "snmpid"], "left_anti"
    )


def snapshot_diff(values: DataFrame) -> DataFrame:
    """Return the objects that were added, removed or changed between each router's consecutive snapshots.

    Each value is emitted twice, as the new side of its own snapshot's diff and the old side of
    the next, so that one aggregation both deduplicates repeated reads and pairs old with new values.
    """

    def build_diff_side(is_new: bool, ts_col: str, prev_ts_col: str) -> Column:
        return F.struct(
            F.lit(is_new).alias("is_new"),
            F.col(ts_col).alias("snap_ts"),
            F.col(prev_ts_col).alias("prev_snap_ts"),
        )

    def get_latest_value(condition: Column) -> Column:
        return F.max_by("value", F.when(condition, F.col("value_id")))

    diff_sides = join_lookup(
        values, snapshot_sequence(values), SNAPSHOT_KEY, "value_id"
    ).select(
        "routerip",
        "oid",
        "value_id",
        F.struct(*snmp.VALUE_FIELDS).alias("value"),
        F.inline(
            F.array(
                build_diff_side(True, "snap_ts", "prev_ts"),
                build_diff_side(False, "next_ts", "snap_ts"),
            )
        ),
    )
    value_pairs = (
        diff_sides.dropna(subset=["snap_ts", "prev_snap_ts"])
        .groupBy(*SNAPSHOT_KEY, "oid", "prev_snap_ts")
        .agg(
            get_latest_value(~F.col("is_new")).alias("old"),
            get_latest_value(F.col("is_new")).alias("new"),
        )
    )
    old, new = F.col("old"), F.col("new")
    is_changed = (old["type_tag"] != new["type_tag"]) | (
        (old != new) & ~new["type_tag"].isin(*_VOLATILE_TAGS)
    )
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(is_changed, "changed")
    )
    diff = value_pairs.withColumns(
        {"change": change_type, "old_tag": old["type_tag"], "new_tag": new["type_tag"]}
    )
    return diff.dropna(subset="change").drop("old", "new")
