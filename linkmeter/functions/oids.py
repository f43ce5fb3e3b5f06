"""Well-known object identifiers (OIDs) and helpers for parsing and sorting OIDs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkmeter.functions.columns import ColumnOrName, as_column, reusable

# Standard objects of IF-MIB (RFC 2863), SNMPv2-MIB (RFC 3418) and the USM MIB (RFC 3414).
MIB_2 = ".1.3.6.1.2.1"
IF_INDEX = ".1.3.6.1.2.1.2.2.1.1"
IF_PHYS_ADDRESS = ".1.3.6.1.2.1.2.2.1.6"
IF_OPER_STATUS = ".1.3.6.1.2.1.2.2.1.8"
IF_NAME = ".1.3.6.1.2.1.31.1.1.1.1"
IF_IN_OCTETS = ".1.3.6.1.2.1.31.1.1.1.6"
IF_OUT_OCTETS = ".1.3.6.1.2.1.31.1.1.1.10"
IF_HIGH_SPEED = ".1.3.6.1.2.1.31.1.1.1.15"
IF_ALIAS = ".1.3.6.1.2.1.31.1.1.1.18"
TRAP_OID = ".1.3.6.1.6.3.1.1.4.1.0"
STANDARD_TRAPS = ".1.3.6.1.6.3.1.1.5"
COLD_START = ".1.3.6.1.6.3.1.1.5.1"
WARM_START = ".1.3.6.1.6.3.1.1.5.2"
LINK_DOWN = ".1.3.6.1.6.3.1.1.5.3"
LINK_UP = ".1.3.6.1.6.3.1.1.5.4"
USM_STATS = ".1.3.6.1.6.3.15.1.1"

COUNTER_COLUMNS = {"in": IF_IN_OCTETS, "out": IF_OUT_OCTETS}


def typed_arcs(text: ColumnOrName) -> Column:
    """Parse a user-entered OID into an array of arcs, returning null if it is invalid.

    Surrounding dots and leading zeros are accepted. There must be two or more arcs below 2^63, the
    first at most 6 and the second below 40, because those two share one byte on the wire.
    """
    trimmed = F.btrim(text, F.lit("."))
    arcs = F.split(trimmed, r"\.").try_cast("array<bigint>")
    is_well_formed = trimmed.rlike(r"\A0*[0-6]\.0*[1-3]?[0-9](\.[0-9.]*)?\z")
    return F.when(is_well_formed & F.forall(arcs, lambda arc: arc.isNotNull()), arcs)


def format_oid(arcs: ColumnOrName) -> Column:
    """Format arcs as a canonical dotted OID with a leading dot."""
    return F.concat(
        F.lit("."), F.array_join(as_column(arcs).cast("array<string>"), ".")
    )


@reusable
def oid_sort_key(oid: ColumnOrName) -> Column:
    """Build a string key that sorts canonical OIDs numerically by arc, with prefixes first.

    Each arc is prefixed with a character encoding its length, so bytewise comparison works for any arc size.
    """
    arcs = F.split(oid, r"\.")
    return F.array_join(
        F.transform(arcs, lambda arc: F.concat(F.char(F.length(arc)), arc)), ""
    )


def subtree_end_key(oid: ColumnOrName) -> Column:
    """Build an upper-bound key that sorts after all descendants of an OID and before any later OID."""
    return F.concat(oid_sort_key(oid), F.lit("\uffff"))


@reusable
def is_under(oid: ColumnOrName, root: str | Column) -> Column:
    """Check whether an OID is a strict descendant of ``root``, matching on arc boundaries."""
    return as_column(oid).startswith(F.concat(F.lit(root), F.lit(".")))


@reusable
def is_cell_of(oid: ColumnOrName, *columns: str) -> Column:
    """Check whether an OID is one of the given MIB table columns followed by exactly one arc."""
    column_pattern = "|".join(map(re.escape, columns))
    return as_column(oid).rlike(rf"\A({column_pattern})\.(0|[1-9][0-9]*)\z")


@reusable
def last_arc(oid: ColumnOrName) -> Column:
    """Return the last arc, which is the interface index in interface tables."""
    return F.substring_index(oid, ".", -1).try_cast("bigint")
