"""SNMP protocol constants and formatting helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkmeter.functions.columns import ColumnOrName, as_column, code_to_name, or_zero

AGENT_PORT = 161
TRAP_PORT = 162

# Version numbers on the wire.
V1 = 0
V2C = 1
V3 = 3

# PDU tags range from 160 to 168 (RFC 1157, RFC 3416).
GET_REQUEST = 160
RESPONSE = 162
SET_REQUEST = 163
V1_TRAP = 164
GET_BULK_REQUEST = 165
INFORM = 166
V2_TRAP = 167
REPORT = 168

# Value tags (RFC 2578, RFC 3416), and the two float types that agents wrap in an Opaque.
UNKNOWN = 0
INTEGER = 2
OCTET_STRING = 4
NULL = 5
OBJECT_IDENTIFIER = 6
SEQUENCE = 48
IP_ADDRESS = 64
COUNTER32 = 65
GAUGE32 = 66
TIME_TICKS = 67
OPAQUE = 68
COUNTER64 = 70
FLOAT = 120
DOUBLE = 121
NO_SUCH_OBJECT = 128
NO_SUCH_INSTANCE = 129
END_OF_MIB_VIEW = 130

EXCEPTIONS = (NO_SUCH_OBJECT, NO_SUCH_INSTANCE, END_OF_MIB_VIEW)
UNSIGNED = (COUNTER32, GAUGE32, TIME_TICKS, COUNTER64)

# Display names for value tags in exports.
TYPE_NAMES = {
    UNKNOWN: "EndOfContents",
    INTEGER: "Integer",
    OCTET_STRING: "OctetString",
    NULL: "Null",
    OBJECT_IDENTIFIER: "ObjectIdentifier",
    IP_ADDRESS: "IPAddress",
    COUNTER32: "Counter32",
    GAUGE32: "Gauge32",
    TIME_TICKS: "TimeTicks",
    COUNTER64: "Counter64",
    FLOAT: "OpaqueFloat",
    DOUBLE: "OpaqueDouble",
    NO_SUCH_OBJECT: "NoSuchObject",
    NO_SUCH_INSTANCE: "NoSuchInstance",
    END_OF_MIB_VIEW: "EndOfMibView",
}

# Names of error statuses 0 to 18 (RFC 3416).
ERROR_NAMES = (
    "NoError",
    "TooBig",
    "NoSuchName",
    "BadValue",
    "ReadOnly",
    "GenErr",
    "NoAccess",
    "WrongType",
    "WrongLength",
    "WrongEncoding",
    "WrongValue",
    "NoCreation",
    "InconsistentValue",
    "ResourceUnavailable",
    "CommitFailed",
    "UndoFailed",
    "AuthorizationError",
    "NotWritable",
    "InconsistentName",
)
NO_SUCH_NAME = ERROR_NAMES.index("NoSuchName")

# Varbind fields other than the OID: the type tag and the value fields, of which at most one is set.
VALUE_FIELDS = ("type_tag", "num", "fnum", "raw_bytes", "txt")


def version_name(version: ColumnOrName) -> Column:
    return F.coalesce(code_to_name(version, {V1: "1", V2C: "2c"}), F.lit("3"))


def error_name(status: ColumnOrName) -> Column:
    """Return the name of an error status, or ``NoError`` for PDUs without one."""
    status = or_zero(status)
    return F.coalesce(
        code_to_name(status, dict(enumerate(ERROR_NAMES))),
        F.format_string("SNMPError(%d)", status),
    )


def type_name(tag: ColumnOrName) -> Column:
    return code_to_name(tag, TYPE_NAMES)


def utf8_text(raw: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(as_column(raw).cast("string"))


def format_bytes(raw: ColumnOrName) -> Column:
    """Format bytes as UTF-8 text, falling back to hexadecimal. Null becomes an empty string."""
    return F.coalesce(utf8_text(raw), F.hex(raw), F.lit(""))


def mac_text(raw: ColumnOrName) -> Column:
    """Format bytes in MAC address notation, e.g. ``00:1a:2b``."""
    return F.regexp_replace(F.lower(F.hex(raw)), "(..)(?=.)", "$1:")


def first_varbind(varbinds: ColumnOrName) -> Column:
    """Return the first varbind, or null if the list is empty."""
    return F.get(varbinds, 0)
