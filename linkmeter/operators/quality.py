"""Data quality checks for sample archive issues that undercount volume or distort rates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkmeter.functions.columns import or_zero, integer_divide
from linkmeter.functions.counters import DIRECTIONS, octet_total
from linkmeter.functions.slots import (
    SLOT_SECONDS,
    add_seconds,
    month_of,
    seconds_between,
)
from linkmeter.operators.samples import by_port, counter_shift, latest_slot_subquery
from linkmeter.operators.skew import join_asof
from linkmeter.scratch import materialize

_COUNTER_RANGE = Decimal(2**64)
# A decrease larger than this indicates a 64-bit counter wraparound.
_WRAP_DROP_THRESHOLD = Decimal(2**64 - 2**48)


def sample_gaps(samples: DataFrame) -> DataFrame:
    """Find ranges of missing slots per port and flag those in which its router had no samples at all.

    ``samples`` must include ``routerip``. The router has a sample in the slot before the gap, so it
    missed the entire gap if and only if its next sampled slot is absent or after the gap.
    """
    with_next_slot = samples.select(
        "port_name",
        "routerip",
        "slot",
        F.lead("slot").over(by_port()).alias("next_slot"),
    )
    gap_end = F.coalesce(
        add_seconds("next_slot", -SLOT_SECONDS), latest_slot_subquery(samples)
    )
    gaps = with_next_slot.withColumn("gap_end", gap_end).filter(
        F.col("gap_end") > F.col("slot")
    )

    router_window = Window.partitionBy("routerip").orderBy("slot")
    router_slots = (
        samples.select("routerip", "slot")
        .distinct()
        .withColumn("heard_again", F.lead("slot").over(router_window))
    )
    return gaps.join(router_slots, ["routerip", "slot"]).select(
        "port_name",
        add_seconds("slot", SLOT_SECONDS).alias("gap_start"),
        "gap_end",
        integer_divide(seconds_between("slot", "gap_end"), SLOT_SECONDS).alias(
            "missed_slots"
        ),
        F.col("next_slot").isNull().alias("ongoing"),
        "routerip",
        (
            F.col("heard_again").isNull() | (F.col("heard_again") > F.col("gap_end"))
        ).alias("router_silent"),
    )


def counter_discontinuities(samples: DataFrame, restarts: DataFrame) -> DataFrame:
    """Return every counter decrease with its likely cause.

    ``samples`` must include ``routerip``; ``restarts`` must include ``routerip`` and ``restart_ts``.
    """
    deltas = counter_shift(
        samples.withColumn("prev_poll_ts", F.lag("poll_ts").over(by_port()))
    )
    reading_structs = (
        F.struct(
            F.lit(direction).alias("direction"),
            F.col(f"prev_{direction}").alias("previous_octets"),
            F.col(f"{direction}_octets").alias("current_octets"),
        )
        for direction in DIRECTIONS
    )
    decrease = F.col("previous_octets") - F.col("current_octets")
    discontinuities = materialize(
        deltas.filter((F.col("in_delta") < 0) | (F.col("out_delta") < 0))
        .select(
            "port_name",
            "slot",
            "routerip",
            "poll_ts",
            "prev_poll_ts",
            F.inline(F.array(*reading_structs)),
        )
        .filter(decrease > 0)
    )
    restart_ts = F.when(
        F.col("restart_ts") > F.col("prev_poll_ts"), F.col("restart_ts")
    )
    cause = (
        F.when(restart_ts.isNotNull(), "restart")
        .when(F.col("current_octets") == 0, "zero_reading")
        .when(decrease > _WRAP_DROP_THRESHOLD, "wrap")
        .otherwise("unexplained")
    )
    return join_asof(
        discontinuities, restarts, ["routerip"], "poll_ts", "restart_ts"
    ).select(
        "port_name",
        "slot",
        "direction",
        "previous_octets",
        "current_octets",
        restart_ts.alias("restart_ts"),
        cause.alias("cause"),
    )


def unbilled_volume(samples: DataFrame) -> DataFrame:
    """Compute a lower bound on the octets excluded from billed volume, per port and month.

    Each nonzero reading is compared with the previous nonzero one, which recovers the exact volume
    across zero readings and 64-bit wraparounds. Any other decrease is treated as a reset to zero.
    """
    history_window = by_port().rowsBetween(Window.unboundedPreceding, -1)
    last_nonzero_cols = {
        f"live_{direction}": F.last(
            F.when(F.col(f"{direction}_octets") > 0, F.col(f"{direction}_octets")), True
        ).over(history_window)
        for direction in DIRECTIONS
    }
    losses = {"after_zero": [], "after_wrap": [], "after_reset": []}
    for direction in DIRECTIONS:
        current = F.col(f"{direction}_octets")
        decrease = F.when(current > 0, F.col(f"live_{direction}") - current)
        losses["after_zero"].append(
            F.when((F.col(f"prev_{direction}") == 0) & (decrease < 0), -decrease)
        )
        losses["after_wrap"].append(
            F.when(decrease > _WRAP_DROP_THRESHOLD, F.lit(_COUNTER_RANGE) - decrease)
        )
        losses["after_reset"].append(
            F.when((decrease > 0) & (decrease <= _WRAP_DROP_THRESHOLD), current)
        )
    totals = (
        octet_total(or_zero(in_loss) + or_zero(out_loss)).alias(name)
        for name, (in_loss, out_loss) in losses.items()
    )
    return (
        counter_shift(samples.withColumns(last_nonzero_cols))
        .groupBy("port_name", month_of("slot").alias("month_start"))
        .agg(*totals)
        .filter(F.greatest(*losses) > 0)
    )
