"""Tests for the packet decoder. All payloads, valid or deliberately corrupted, are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkmeter.sources.capture import MESSAGE_FIELDS, decode_packets
from tests.support import wire
from tests.support.tables import collect_rows
from tests.support.wire import element

BER_MARKER_BYTES = [0, 1, 2, 4, 6, 48, 64, 68, 70, 128, 129, 159, 164, 255]


def decode_payloads(spark, payloads: list[bytes | None]) -> list[dict]:
    """Decode the payloads and return the non-null fields of each, in input order."""
    packets = spark.createDataFrame(
        pa.table(
            {"n": range(len(payloads)), "payload": pa.array(payloads, pa.binary())}
        )
    )
    rows = sorted(
        collect_rows(decode_packets(packets.coalesce(2), *MESSAGE_FIELDS)),
        key=lambda row: row.pop("n"),
    )
    return [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ]


def encode_response(value: bytes) -> bytes:
    return wire.encode_message(wire.encode_pdu(162, [(".1.3", value)]))


def test_decodes_hand_encoded_response(spark):
    payload = bytes.fromhex(
        "30 82 0031  02 01 01  04 02 726f"
        "a2 28  02 04 fffffffe  02 01 00  02 01 00"
        "30 1a 30 18  06 0b 2b060102011f0101010a01  46 09 00ffffffffffffffff"
    )
    value = {
        "type_tag": 70,
        "num": 2**64 - 1,
        "fnum": None,
        "raw_bytes": None,
        "txt": None,
    }
    assert decode_payloads(spark, [payload]) == [
        {
            "version": 1,
            "community": b"ro",
            "pdu_type": 162,
            "request_id": 2**32 - 2,
            "error_status": 0,
            "error_index": 0,
            "varbinds": [{"oid": ".1.3.6.1.2.1.31.1.1.1.10.1"} | value],
        }
    ]


def test_decodes_hand_encoded_v1_trap(spark):
    payload = bytes.fromhex(
        "30 20 020100 0402726f  a4 17 06042b81fd59 4004c0000201 020106 02012a 4301c8 3000"
    )
    (trap,) = decode_payloads(spark, [payload])
    header = [
        trap[name]
        for name in (
            "enterprise",
            "agent_address",
            "generic_trap",
            "specific_trap",
            "trap_ticks",
        )
    ]
    assert (header, trap["varbinds"]) == ([".1.3.32473", "192.0.2.1", 6, 42, 200], [])


def test_decodes_all_value_types(spark):
    expected = {
        "0201ff": (2, -1),
        "02088000000000000000": (2, -(2**63)),
        "4204ffffffff": (66, 2**32 - 1),
        "4100": (65, 0),
        "460b000000ffffffffffffffff": (70, 2**64 - 1),
        "4609010000000000000000": (0,),
        "0400": (4, b""),
        "048400000002ff00": (4, b"\xff\0"),
        "0600": (6, ".0"),
        "06062b8fffffff7f": (6, ".1.3.4294967295"),
        "4000": (64,),
        "401020010db80000000000010000000000ff": (64, "2001:db8::1:0:0:ff"),
        "44079f780441200000": (120, 10.0),
        "440b9f7908c004000000000000": (121, -2.5),
        "44054403420107": (66, 7),
        "0500": (5,),
        "8100": (129,),
        "0101ff": (0,),
    }
    varbinds = [
        row["varbinds"][0]
        for row in decode_payloads(
            spark, [encode_response(bytes.fromhex(raw)) for raw in expected]
        )
    ]
    actual = [
        tuple(field for field in varbind.values() if field is not None)[1:]
        for varbind in varbinds
    ]
    assert dict(zip(expected, actual)) == expected


def test_reports_first_decode_error(spark):
    valid_payload = encode_response(element(5))
    bad_values = [
        "0209000000000000000001",
        "4003010203",
        "4400",
        "44049f780100",
        "06022b80",
        "0405ff",
        "05000500",
        "",
    ]
    expected = {
        None: "empty",
        b"\x30": "empty",
        b"GET / HTTP/1.1": "bad_header",
        valid_payload[:-1]: "bad_length",
        valid_payload + b"\0": "bad_length",
        b"\x30\x80" + valid_payload[2:] + b"\0\0": "bad_length",
        b"\x30\xff" + b"\xff" * 127: "bad_length",
        wire.encode_message(b"\xa9\x7f"): "unknown_pdu",
        wire.encode_message(b""): "bad_body",
        wire.encode_message(element(162, *[wire.integer(0)] * 3)): "bad_body",
    } | {encode_response(bytes.fromhex(raw)): "bad_body" for raw in bad_values}
    assert decode_payloads(spark, list(expected)) == [
        {"fault": fault} for fault in expected.values()
    ]


def test_decodes_largest_datagrams_without_truncation(spark):
    nested_value = wire.integer(7)
    for _ in range(5000):
        nested_value = element(68, nested_value)
    wide_payload = wire.encode_message(
        wire.encode_pdu(162, [(".1.3", element(5))] * 9000)
    )
    long_arc_oid = element(6, b"+", b"\xff" * 9000, b"\1")
    nested, wide, long_arc = decode_payloads(
        spark,
        [encode_response(nested_value), wide_payload, encode_response(long_arc_oid)],
    )
    assert nested["varbinds"][0]["num"] == 7
    assert len(wide["varbinds"]) == 9000
    assert len(long_arc["varbinds"][0]["txt"]) > 18000


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.randoms(use_true_random=True), st.lists(st.binary(), max_size=20))
def test_matches_reference_decoder_on_corrupted_packets(
    spark, awkward_rows, rng, random_payloads
):
    def corrupt(payload: bytes) -> bytes:
        corrupted = bytearray(payload)
        for _ in range(rng.choice([1, 1, 2, 5])):
            corrupted[rng.randrange(len(corrupted))] = rng.choice(BER_MARKER_BYTES)
        return bytes(corrupted)

    payloads = random_payloads + [
        corrupt(packet["payload"])
        for packet in awkward_rows["packets"] * 2
        if packet["payload"]
    ]
    for payload, actual in zip(payloads, decode_payloads(spark, payloads)):
        expected = {
            name: value
            for name, value in wire.decode_message(payload).items()
            if value is not None
        }
        for varbind in actual.get("varbinds", []) + expected.get("varbinds", []):
            # Compare floats as strings because corruption can produce NaN, and NaN != NaN.
            varbind["fnum"] = repr(varbind["fnum"])
        assert actual == expected


@pytest.mark.parametrize("payload", [None, b"", encode_response(element(5))])
def test_decodes_single_packet_batch(spark, payload):
    assert decode_payloads(spark, [payload]) == [wire.decode_message(payload)]
