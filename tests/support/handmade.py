"""Minimal test fleet for hand-calculated results: three routers with one port each, all in group 1."""

from __future__ import annotations

from tests.support import wire
from tests.support.fleet import IF_X
from tests.support.tables import utc_timestamp

DAY = "2024-01-10"
ROUTERS = (1, 2, 3)


def port(router: int, **overrides) -> dict:
    """Build an idle port with a contract of 3,000 octets per slot, last polled at midnight with both counters at 1,000."""
    counters = dict.fromkeys(("input_last", "output_last", "input_p", "output_p"), 1000)
    defaults = {
        "ref_type": "ifname",
        "ifname": "ge",
        "group_id": 1,
        "contract_speed": 80,
        "contract_remain": 9000,
    }
    return (
        {
            "port_name": f"p{router}",
            "routerip": router,
            "changed_mod": utc_timestamp(DAY),
        }
        | defaults
        | counters
        | overrides
    )


def inventory() -> dict[str, list[dict]]:
    """Build the inventory tables. The group is charged for bursting at 6,000 or more octets per slot."""
    return {
        "port_sources": [port(router) for router in ROUTERS],
        "router_interfaces": [
            {"routerip": router, "ifname": "ge", "snmpid": 1} for router in ROUTERS
        ],
        "group_contracts": [
            {
                "group_id": 1,
                "contract_speed": 160,
                "contract_remain": 9000,
                "last_upd": utc_timestamp(DAY),
            }
        ],
        "devices": [],
    }


def _make_record_id(router: int, offset_seconds: int) -> int:
    return offset_seconds * 10 + router


def sample(router: int, offset_seconds: int, in_octets: int, delay: int = 1) -> dict:
    timestamps = {
        "poll_ts": utc_timestamp(DAY, offset_seconds),
        "landed_ts": utc_timestamp(DAY, offset_seconds + delay),
    }
    keys = {
        "sample_id": _make_record_id(router, offset_seconds),
        "port_name": f"p{router}",
        "routerip": router,
    }
    return keys | timestamps | {"in_octets": in_octets, "out_octets": 1000}


def make_poll_reply(router: int, offset_seconds: int, in_octets: int) -> dict:
    varbinds = [
        {"oid": f"{IF_X}.{column}.1", "type_tag": 70, "num": num}
        for column, num in ((6, in_octets), (10, 1000))
    ]
    return {
        "reply_id": _make_record_id(router, offset_seconds),
        "routerip": router,
        "poll_ts": utc_timestamp(DAY, offset_seconds),
        "varbinds": varbinds,
    }


def make_packet(
    router: int, offset_seconds: int, payload: bytes, dst_port: int = 4000
) -> dict:
    metadata = {
        "packet_id": _make_record_id(router, offset_seconds),
        "device": f"0.0.0.{router}",
        "recv_ts": utc_timestamp(DAY, offset_seconds),
    }
    return metadata | {"dst_port": dst_port, "payload": payload}


def make_response_packet(
    router: int, offset_seconds: int, in_octets: int, request_id: int = 1
) -> dict:
    varbinds = [
        (f"{IF_X}.{column}.1", wire.integer(num, 70))
        for column, num in ((6, in_octets), (10, 1000))
    ]
    return make_packet(
        router,
        offset_seconds,
        wire.encode_message(wire.encode_pdu(162, varbinds, request_id)),
    )
