"""Convert poll replies to counter samples and compute polling health metrics.

A reply has ``routerip``, ``slot``, ``poll_ts``, ``reply_id``, ``failure`` and ``varbinds``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmeter.functions.columns import or_zero
from linkmeter.functions.oids import COUNTER_COLUMNS, is_cell_of, is_under, last_arc
from linkmeter.functions.slots import seconds_between, floor_to_slot
from linkmeter.functions.snmp import EXCEPTIONS, NULL, OCTET_STRING
from linkmeter.operators.inventory import ports_per_router
from linkmeter.operators.ports import prefilter_new_readings
from linkmeter.operators.skew import join_lookup

_ROUTER_CYCLE_KEY = ["routerip", "slot"]
# Sort key for deduplicating a counter's readings within a cycle; the highest is kept.
_READING_ORDER = ("poll_ts", "reply_id", "pos")


def slot_align(df: DataFrame, timestamp_col: str = "poll_ts") -> DataFrame:
    return df.withColumn("slot", floor_to_slot(timestamp_col))


def failed_device_exclude(replies: DataFrame) -> DataFrame:
    """Drop all of a router's replies for any cycle in which one of its requests failed."""
    failed_cycles = (
        replies.filter(F.col("failure").isNotNull())
        .select(*_ROUTER_CYCLE_KEY)
        .distinct()
    )
    return join_lookup(
        replies, failed_cycles, _ROUTER_CYCLE_KEY, "reply_id", "left_anti"
    ).select(*replies.columns)


def varbind_explode(df: DataFrame) -> DataFrame:
    """Explode to one row per varbind, with its position ``pos`` and its fields as columns."""
    other_cols = df.drop("varbinds").columns
    return df.select(*other_cols, F.posexplode("varbinds")).select(
        *other_cols, "pos", "col.*"
    )


def numeric_varbinds(varbinds: DataFrame, drop_missing: bool = False) -> DataFrame:
    """Drop text varbinds and add a counter ``value`` to the rest.

    Other non-integer values default to 0 and are flagged as ``coerced``. This makes the next valid
    reading look like a burst; set ``drop_missing`` to drop those rows instead.
    """
    numeric = varbinds.filter(~F.col("type_tag").eqNullSafe(OCTET_STRING))
    if drop_missing:
        numeric = numeric.dropna(subset="num")
    return numeric.withColumns(
        {"value": or_zero("num"), "coerced": F.col("num").isNull()}
    )


def counter_readings(replies: DataFrame, drop_missing: bool = False) -> DataFrame:
    """Extract the octet counters from replies, with their interface index and direction."""
    varbinds = varbind_explode(
        replies.select(*_ROUTER_CYCLE_KEY, "poll_ts", "reply_id", "varbinds")
    )
    counters = numeric_varbinds(varbinds, drop_missing).filter(
        is_cell_of("oid", *COUNTER_COLUMNS.values())
    )
    direction = F.when(is_under("oid", COUNTER_COLUMNS["in"]), "in").otherwise("out")
    return counters.select(
        *_ROUTER_CYCLE_KEY,
        last_arc("oid").alias("snmpid"),
        direction.alias("direction"),
        *_READING_ORDER,
        "value",
        "coerced",
    )


def counter_pairs(readings: DataFrame, port_index: DataFrame) -> DataFrame:
    """Return the latest inbound and outbound counter values for each port and slot that has both."""
    reading = F.struct(*_READING_ORDER, "value", "coerced")
    latest_readings = readings.groupBy("routerip", "snmpid", "slot").agg(
        *(
            F.max(F.when(F.col("direction") == direction, reading)).alias(
                f"{direction}bound"
            )
            for direction in COUNTER_COLUMNS
        )
    )
    return (
        latest_readings.dropna(subset=["inbound", "outbound"])
        .join(port_index, ["routerip", "snmpid"])
        .select(
            "port_name",
            "slot",
            F.greatest("inbound.poll_ts", "outbound.poll_ts").alias("poll_ts"),
            F.col("inbound.value").alias("in_octets"),
            F.col("outbound.value").alias("out_octets"),
            (F.col("inbound.coerced") | F.col("outbound.coerced")).alias("coerced"),
        )
    )


def reply_samples(
    replies: DataFrame, port_index: DataFrame, drop_missing: bool = False
) -> DataFrame:
    """Build samples for the routers that answered every request in a cycle."""
    return counter_pairs(
        counter_readings(failed_device_exclude(replies), drop_missing), port_index
    )


def pending_samples(
    replies: DataFrame,
    port_index: DataFrame,
    ports: DataFrame,
    drop_missing: bool = False,
) -> DataFrame:
    """Run ``reply_samples``, first dropping most already processed replies to avoid exploding them."""
    watermarks = port_index.join(ports.select("port_name", "changed_mod"), "port_name")
    return reply_samples(
        prefilter_new_readings(replies, watermarks, "routerip", "reply_id"),
        port_index,
        drop_missing,
    )


def extract_poll_incidents(replies: DataFrame) -> DataFrame:
    """Return failed calls and OIDs with text values, deduplicated per router and cycle."""
    failures = replies.dropna(subset="failure").select(
        *_ROUTER_CYCLE_KEY, "failure", F.lit("").alias("oid")
    )
    text_varbinds = varbind_explode(replies).filter(F.col("type_tag") == OCTET_STRING)
    incidents = failures.union(
        text_varbinds.select(
            *_ROUTER_CYCLE_KEY, F.lit("text_value"), F.coalesce("oid", F.lit(""))
        )
    )
    return incidents.withColumnRenamed("failure", "incident").distinct()


def poll_outcome_summary(replies: DataFrame) -> DataFrame:
    """Count calls, failures and unusable values per router and cycle."""

    def count_with_tags(*tags: int) -> Column:
        return F.array_size(F.filter("varbinds.type_tag", lambda tag: tag.isin(*tags)))

    counts = {
        "calls": F.lit(1),
        "failed_calls": F.col("failure").isNotNull(),
        "error_replies": F.col("error_status") != 0,
        "varbind_count": F.array_size("varbinds.type_tag"),
        "wrong_type": count_with_tags(OCTET_STRING),
        "missing_values": count_with_tags(NULL, *EXCEPTIONS),
    }
    per_call = replies.select(
        "reply_id",
        *_ROUTER_CYCLE_KEY,
        *(or_zero(count.cast("int")).alias(name) for name, count in counts.items()),
    )
    return (
        per_call.distinct()
        .groupBy(*_ROUTER_CYCLE_KEY)
        .agg(*(F.sum(name).alias(name) for name in counts))
    )


def poll_cycle_health(replies: DataFrame, ports: DataFrame) -> DataFrame:
    """Compute the duration and the router and port coverage of each poll cycle.

    Routers with no replies are counted by subtraction from the fleet total, so they need no rows.
    """
    port_counts = ports_per_router(ports)
    router_cycles = replies.groupBy(*_ROUTER_CYCLE_KEY).agg(
        F.min("poll_ts").alias("began"),
        F.max("poll_ts").alias("ended"),
        (F.count("failure") == 0).alias("ok"),
    )
    ports_reached = F.when(F.col("ok"), F.col("ports"))
    cycles = (
        router_cycles.join(port_counts, "routerip", "left")
        .groupBy("slot")
        .agg(
            seconds_between(F.min("began"), F.max("ended")).alias("duration_s"),
            F.count(ports_reached).alias("routers_ok"),
            F.count("ports").alias("routers_heard"),
            or_zero(F.sum(ports_reached)).alias("ports_reached"),
        )
    )
    return cycles.select(
        "slot",
        "duration_s",
        "routers_ok",
        (F.col("routers_heard") - F.col("routers_ok")).alias("routers_failed"),
        (port_counts.agg(F.count("ports")).scalar() - F.col("routers_heard")).alias(
            "routers_silent"
        ),
        (
            or_zero(port_counts.agg(F.sum("ports")).scalar()) - F.col("ports_reached")
        ).alias("ports_missed"),
    )
