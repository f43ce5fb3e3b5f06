"""Arithmetic on octet counters.

Counters are unsigned 64-bit, so values and deltas are stored as decimals. Comparisons that affect
billing use exact bit counts; doubles are only for display and statistics.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkmeter.functions.columns import ColumnOrName, as_column, is_true, reusable
from linkmeter.functions.slots import SLOT_SECONDS

DIRECTIONS = ("in", "out")
TOTAL_TYPE = "decimal(38,0)"


@reusable
def bit_rate(octets: ColumnOrName, seconds: int | Column = SLOT_SECONDS) -> Column:
    return F.try_divide(as_column(octets).cast("double") * 8, F.lit(seconds))


@reusable
def peak(inbound: ColumnOrName, outbound: ColumnOrName) -> Column:
    """Return the greater of ``inbound`` and ``outbound``, or ``outbound`` if either is null."""
    inbound = as_column(inbound)
    outbound = as_column(outbound)
    return F.when(inbound > outbound, inbound).otherwise(outbound)


@reusable
def _allowed_bits(speed: ColumnOrName, seconds: int | Column) -> Column:
    return as_column(speed).cast("decimal(19,0)") * F.lit(seconds).cast("decimal(12,0)")


@reusable
def exceeds(
    octets: ColumnOrName, speed: ColumnOrName, seconds: int | Column = SLOT_SECONDS
) -> Column:
    """Check whether the traffic rate is strictly above ``speed`` bit/s. False if any input is null."""
    return is_true(as_column(octets) * 8 > _allowed_bits(speed, seconds))


@reusable
def stays_below(octets: ColumnOrName, speed: ColumnOrName) -> Column:
    """Check whether a slot's traffic rate is strictly below ``speed`` bit/s. False if any input is null."""
    return is_true(as_column(octets) * 8 < _allowed_bits(speed, SLOT_SECONDS))


@reusable
def counted_volume(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the billable octets between two readings, or 0 after a counter reset, wraparound or zero reading."""
    current = as_column(current)
    previous = as_column(previous)
    return F.when((current > previous) & (previous > 0), current - previous).otherwise(
        0
    )


@reusable
def octet_total(octets: ColumnOrName) -> Column:
    """Aggregate octets into an exact sum, cast to the decimal type used for stored totals."""
    return F.sum(octets).cast(TOTAL_TYPE)
