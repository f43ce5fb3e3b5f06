"""Generate a small synthetic fleet dominated by edge cases.

Values are sampled from short lists so that ties, exact boundaries, duplicate keys and nulls occur
often, and the data is heavily skewed towards the first router. All communities, passphrases, keys
and corrupt payloads are synthetic test data.
"""

from __future__ import annotations

import ipaddress
import random
from datetime import timedelta
import struct

from tests.support import wire
from tests.support.tables import utc_timestamp

ROUTERS = [2886729729, 167772161, 167772162, 4294967295, 0, 3232235777]
ROUTER_NAMES = [str(ipaddress.ip_address(router)) for router in ROUTERS]
SNAPSHOT_TIMES = [
    utc_timestamp("2024-02-27 18:00"),
    utc_timestamp("2024-02-29 22:00"),
    utc_timestamp("2024-02-29 23:47"),
    utc_timestamp("2024-03-01 00:10"),
]
IF_X = ".1.3.6.1.2.1.31.1.1.1"
IF_TABLE = ".1.3.6.1.2.1.2.2.1"
TRAP_OID = ".1.3.6.1.6.3.1.1.4.1.0"
TRAPS = ".1.3.6.1.6.3.1.1.5"
UPTIME = ".1.3.6.1.2.1.1.3.0"

_PORT_NAMES = [
    "",
    "a",
    "A",
    "a ",
    'it\'s "x"',
    "tab\tand\nbreak",
    "узел",
    "\U0001f600",
    "～",
    "x" * 300,
]
_IF_NAMES = ["ge-0", "GE-0", "ge-0 ", "ge-1", "ge-2", "5", ""]
_INDEXES = [1, 2, 10, 11, 2**31 + 5]
_TEXTS = [
    b"",
    b"plain",
    "größe".encode(),
    b"\xff\xfe",
    b"a\x00b",
    b'line\r\nbreak "q" \\',
    b" pad ",
    b"\xed\xa0\x80",
]
_TYPED_OIDS = [
    f"{IF_X}.6",
    f"{IF_X}.6.1",
    f"{IF_X}.6.2",
    f"{IF_X[1:]}.1.10",
    f"..{IF_X}.010.",
    IF_TABLE,
    ".1.3",
    "0.0",
    ".6.39",
    UPTIME,
    ".1.3.6.1.4.1.32473.1",
    ".1.3.6.1.4.1.32473.9223372036854775807",
    "1.3." + "0" * 30 + "6",
]
_BAD_OIDS = [
    None,
    "",
    ".",
    "..",
    "1",
    "7.1",
    "1.40",
    "1..3",
    "1.3..6",
    " 1.3",
    "1.3\n",
    "1.3.-6",
    "1.3.+6",
    "1.3.٦",
]
_BAD_OIDS += ["1.3.9223372036854775808", "sysName.0", "1.3.1e2"]


class _FleetBuilder(random.Random):
    def maybe(self, value, null_probability: float = 0.1):
        return None if self.random() < null_probability else value

    def router(self) -> int:
        return self.choice([ROUTERS[0]] * 2 + ROUTERS)

    def device(self) -> str:
        invalid_ipv4 = [
            "2001:db8::1",
            "010.0.0.1",
            "10.0.0.256",
            "10.0.0.1\n",
            "1.2.3",
            "",
        ]
        return (
            self.choice(invalid_ipv4)
            if self.random() < 0.08
            else str(ipaddress.ip_address(self.router()))
        )

    def stored(self, rows: list[dict], id_column: str | None = None) -> list[dict]:
        """Optionally assign IDs in random order, then duplicate some rows and shuffle the result."""
        self.shuffle(rows)
        if id_column:
            rows = [row | {id_column: row_id} for row_id, row in enumerate(rows, -3)]
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def ports(self) -> list[dict]:
        last_poll_times = ["2024-02-29 23:30"] * 4 + [
            "2024-02-29 23:47",
            "2024-02-28 10:00",
            "2023-02-28 23:30",
            "2024-03-01",
        ]
        rows = []
        for name in _PORT_NAMES + [f"port-{number}" for number in range(30)]:
            last_poll_ts = self.maybe(utc_timestamp(self.choice(last_poll_times)))
            row = {
                "port_name": name,
                "routerip": self.maybe(
                    self.choice([self.router()] * 20 + [-1, 2**32]), 0.05
                ),
                "ref_type": self.choice(
                    ["ifname"] * 8 + ["ifip"] * 6 + ["IFNAME", None]
                ),
                "ifname": self.maybe(self.choice(_IF_NAMES)),
                "ifip": self.maybe(self.randrange(4, 8)),
                "group_id": self.choice(
                    [1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 0, -1, 99, None]
                ),
                "contract_speed": self.choice([8000] * 6 + [0, -5, 2**63 - 1, None]),
                "changed": last_poll_ts,
                "changed_mod": last_poll_ts,
                "changed_mod_p": self.maybe(utc_timestamp("2023-01-01")),
                "contract_remain": self.maybe(
                    self.choice([-600, 0, 25056, 25057, 100000])
                ),
            }
            for direction in ("input", "output"):
                row[f"{direction}_p"] = self.maybe(self.choice([0, 300000]), 0.2)
                row[f"{direction}_last"] = self.maybe(
                    self.choice([0, 300000, 600000, 2**64 - 1]), 0.2
                )
                row[f"{direction}_day"], row[f"{direction}_period"] = self.maybe(
                    7
                ), self.maybe(10**25)
            rows.append(row)
        return rows

    def interfaces(self) -> list[dict]:
        def make_interface(router: int, address: int | None) -> dict:
            name = self.maybe(self.choice(_IF_NAMES))
            index = self.maybe(self.choice(_INDEXES))
            return {
                "routerip": router,
                "ifname": name,
                "ifip": address,
                "snmpid": index,
            }

        rows = [
            make_interface(self.router(), self.maybe(self.randrange(4, 8), 0.3))
            for _ in range(70)
        ]
        rows += [
            make_interface(self.randrange(100, 130), self.randrange(8, 24))
            for _ in range(35)
        ]
        rows += [
            make_interface(self.randrange(120, 160), self.randrange(100, 220))
            for _ in range(70)
        ]
        return self.stored(
            [
                *rows,
                make_interface(-1, -2),
                make_interface(2**32, -3),
                make_interface(5, 2),
            ]
        )

    def devices(self) -> list[dict]:
        communities = [None, "", "Zulu", "alpha", " blank"]
        return self.stored(
            [
                {"ip": ip, "snmp_ro": self.choice(communities)}
                for ip in ROUTERS[1:] * 2 + [9, -1]
            ]
        )

    def groups(self) -> list[dict]:
        update_times = ["2024-02-29 23:26:35"] * 3 + [
            "2024-02-29 23:45",
            "2024-03-01 00:05",
            "2023-02-01",
        ]
        return [
            {
                "group_id": group_id,
                "contract_speed": self.choice([8000, 8000, 16000, 80000, 0, -1, None]),
                "last_speed": self.maybe(1.5),
                "contract_remain": self.maybe(self.choice([-300, 90000]), 0.2),
                "last_upd": self.maybe(utc_timestamp(self.choice(update_times)), 0.2),
            }
            for group_id in range(-1, 10)
        ]

    def samples(self, names: list[str]) -> list[dict]:
        slot_counts = {
            "2023-02-28 23:45": 5,
            "2024-02-26 22:55": 15,
            "2024-02-27 18:15": 6,
            "2024-02-28 22:55": 15,
        }
        slot_counts["2024-02-29 21:45"] = 36
        slots = [
            (start, 300 * i)
            for start, count in slot_counts.items()
            for i in range(count)
        ]
        rows = []
        for name in names:
            router, counters = self.router(), [
                self.choice([1, 2**63, 2**64 - 2_000_000]) for _ in range(2)
            ]
            anomaly_rate = self.choice([0, 0.02, 0.15])
            for start, offset in slots[
                self.choice([0, 0, 5, 50, 70]) : self.choice([77, 77, 77, 72])
            ]:
                for _ in range(
                    self.choice([0, 2, 3]) if self.random() < 2 * anomaly_rate else 1
                ):
                    counters = [
                        (value + self.choice([0, 150000, 300000, 300001])) % 2**64
                        for value in counters
                    ]
                    if self.random() < anomaly_rate:
                        router, counters[self.randrange(2)] = self.router(), 5
                    readings = [
                        (
                            self.choice([0, None])
                            if self.random() < anomaly_rate
                            else value
                        )
                        for value in counters
                    ]
                    poll_offset = offset + self.choice([0, 0, 60, 299.999999])
                    delay = (
                        self.choice([3600, 3600.000001, 20000, 300])
                        if self.random() < 0.15
                        else 1
                    )
                    timestamps = {
                        "poll_ts": utc_timestamp(start, poll_offset),
                        "landed_ts": utc_timestamp(start, poll_offset + delay),
                    }
                    rows.append(
                        {
                            "port_name": name,
                            "routerip": router,
                            "in_octets": readings[0],
                            "out_octets": readings[1],
                        }
                        | timestamps
                    )
        return self.stored(rows, "sample_id")

    def varbind(self, oid: str, tag: int | None = None) -> dict:
        tag = (
            self.choice([0, 2, 4, 5, 6, 64, 65, 66, 67, 70, 120, 121, 128, 129, 130])
            if tag is None
            else tag
        )
        fields = {"oid": oid, "type_tag": tag}
        if tag in (2, 65, 66, 67, 70):
            fields["num"] = self.maybe(
                self.choice([0, 100, 300100, 900000, -7 if tag == 2 else 2**64 - 1]),
                0.03,
            )
        elif tag in (120, 121):
            fields["fnum"] = self.choice([0.5, 20.25])
        elif tag == 4:
            fields["raw_bytes"] = self.maybe(
                self.choice(_TEXTS + [text.encode() for text in _IF_NAMES])
            )
        elif tag in (6, 64):
            fields["txt"] = (
                self.choice([".1.3.6", ".1.3.7"])
                if tag == 6
                else self.maybe("10.0.0.1")
            )
        return fields

    def counter_oids(self) -> list[str]:
        indexes = [*_INDEXES, *_INDEXES, "1.1"]
        return [
            f"{IF_X}.{self.choice([6, 10])}.{self.choice(indexes)}"
            for _ in range(self.choice([0, 9, 20, 20]))
        ]

    def replies(self) -> list[dict]:
        rows = []
        for _ in range(160):
            varbinds = [
                self.varbind(oid, self.maybe(70, 0.2)) for oid in self.counter_oids()
            ]
            rows.append(
                {
                    "routerip": self.choice([self.router()] * 20 + [77]),
                    "poll_ts": utc_timestamp(
                        "2024-02-29 23:30",
                        300 * self.randrange(10) + self.choice([0, 0.5, 100.25]),
                    ),
                    "failure": self.choice([None] * 30 + ["timeout", ""]),
                    "error_status": self.choice([0, 0, 0, 2, None]),
                    "varbinds": self.maybe(varbinds, 0.05),
                }
            )
        return self.stored(rows, "reply_id")

    def attempts(self) -> list[dict]:
        rows = []
        for call_id in range(70):
            device = self.device()
            start_offset = 300 * self.randrange(8) + self.choice([0, 2, 100, 297])
            for attempt, delay in enumerate([0, 1, 3, 7][: self.choice([1, 1, 2, 4])]):
                request = {
                    "device": device,
                    "request_id": self.choice([0, *range(5, 25), 2**32 - 1]),
                }
                sent_ts = utc_timestamp("2024-02-29 23:35", start_offset + delay)
                rows.append(
                    {"call_id": call_id, "attempt": attempt, "sent_ts": sent_ts}
                    | request
                )
        return self.stored(rows)

    def users(self) -> tuple[list[dict], list[dict]]:
        """Return the senders' USM accounts and the stored credentials, many of which are stale or invalid."""
        sender_accounts = [
            {
                "engine_id": self.choice(
                    [b"", b"\x80\0\1", b"\x80\0\2", b"engine-three"]
                ),
                "user_name": f"{auth_proto}-{priv_proto}-{i}",
                "sec_level": 3,
                "auth_proto": auth_proto,
                "priv_proto": priv_proto,
                "auth_pass": self.choice(["made-up-phrase", "выдуманная", "x"]),
                "priv_pass": self.choice(["made-up-phrase", "another made-up phrase"]),
            }
            for auth_proto in wire.HASHES
            for priv_proto in wire.KEY_BYTES
            for i in range(4)
        ]
        stored_accounts = []
        for i, account in enumerate(sender_accounts):
            stored_keys = {
                f"{key_type}_key": wire.derive_account_key(account, key_type)
                for key_type in ("auth", "priv")
            }
            overrides = [
                stored_keys | {"auth_pass": "stale", "priv_pass": None},
                stored_keys | {"auth_proto": "sha"},
            ]
            overrides += [{"sec_level": level} for level in (0, 1, 2, None)] + [
                {"sec_level": 0, "auth_pass": "wrong"}
            ]
            overrides += [
                {name: self.choice([None, "", "wrong"])}
                for name in ("auth_pass", "priv_pass", "user_name")
            ]
            overrides += [
                {"priv_proto": self.choice([None, "NoPriv", "DES", "AES"])},
                {"auth_proto": None},
            ]
            overrides += [
                {"auth_key": b"", "priv_key": b"short"},
                {"auth_key": b"k" * 70},
                {"engine_id": None},
            ]
            stored_accounts.append(
                account
                | (self.choice(overrides) if i % 4 else {})
                | {"cred_id": 100 + i}
            )
        retired_accounts = [
            row | {"cred_id": i, "auth_pass": "retired"}
            for i, row in enumerate(sender_accounts[::5])
        ]
        return sender_accounts, stored_accounts + retired_accounts

    def wire_value(self) -> bytes:
        element, integer = wire.element, wire.integer
        opaque_floats = [
            b"\x9f" + element(120, struct.pack(">f", 0.1)),
            b"\x9f" + element(121, struct.pack(">d", -2.5)),
        ]
        values = [
            integer(-(2**63)),
            integer(3),
            element(65, b"\xff" * 4),
            integer(2**64 - 1, 70),
            integer(2**64, 70),
        ]
        values += [
            element(4, self.choice(_TEXTS)),
            element(6),
            wire.encode_oid(".1.3.4294967295"),
            integer(9, 67),
        ]
        values += [
            element(
                64,
                self.choice(
                    [
                        b"",
                        b"\xc0\0\2\1",
                        ipaddress.ip_address("2001:db8:0:0:1::ff").packed,
                    ]
                ),
            )
        ]
        values += [
            element(68, self.choice([*opaque_floats, element(68, integer(4, 66))])),
            element(1, b"\1"),
        ]
        return self.choice(
            [
                *values,
                element(self.choice([5, 128, 129, 130])),
                element(4, b"long", length_bytes=3),
            ]
        )

    def notification(self, trap_type: int | None = None) -> bytes:
        trap_type = trap_type or self.choice([1, 2, 3, 3, 3, 4, 4, 4, 5, 7])
        if_index = self.choice(
            [wire.integer(1)] * 6 + [wire.integer(2), wire.integer(1, 66)]
        )
        interface_varbinds = self.choice(
            [[(f"{IF_TABLE}.10.1", wire.integer(9)), (f"{IF_TABLE}.1.1", if_index)]] * 5
            + [[]]
        )
        if self.random() < 0.3:
            return wire.encode_v1_trap(
                trap_type - 1,
                interface_varbinds,
                -4,
                self.maybe(".1.3.9"),
                self.choice([b"\n\0\0\1"] * 4 + [b""]),
            )
        trap_oid_value = self.choice(
            [wire.encode_oid(f"{TRAPS}.{trap_type}")] * 15 + [self.wire_value()]
        )
        standard_varbinds = [
            (UPTIME, wire.integer(500, 67)),
            (TRAP_OID, trap_oid_value),
        ][self.choice([0] * 8 + [1, 2]) :]
        return wire.encode_pdu(
            self.choice([166, 167]), standard_varbinds + interface_varbinds
        )

    def report(self) -> bytes:
        counter = (
            f".1.3.6.1.6.3.15.1.1.{self.randrange(8)}.0",
            self.choice([wire.integer(21, 65), self.wire_value()]),
        )
        pdu = wire.encode_pdu(168, [counter] * self.choice([1, 1, 1, 2]), 999)
        v3_message = wire.encode_v3_message(
            wire.encode_scoped_pdu(pdu), self.choice([b"", b"engine"])
        )
        return self.choice([v3_message] * 5 + [wire.encode_message(pdu)])

    def damaged(self, payload: bytes) -> bytes | None:
        offset = self.randrange(len(payload))
        mutated_payload = (
            payload[:offset] + bytes([self.randrange(256)]) + payload[offset + 1 :]
        )
        unknown_pdu_message = wire.encode_message(
            wire.encode_pdu(self.choice([48, 159, 169]))
        )
        return self.choice(
            [
                None,
                payload[:offset],
                payload + b"\0",
                payload[1:],
                unknown_pdu_message,
                *[mutated_payload] * 8,
            ]
        )

    def packets(self, attempts: list[dict], accounts: list[dict]) -> list[dict]:
        rows = []

        def add_packet(payload, dst_port=None, device=None, recv_ts=None) -> None:
            seconds = 300 * self.randrange(36) + self.choice([0, 60, 299.999999])
            packet = {
                "device": self.device() if device is None else device,
                "payload": payload,
            }
            packet["dst_port"] = dst_port or self.choice([162, 162, 162, 161, 4000])
            rows.append(
                packet
                | {"recv_ts": recv_ts or utc_timestamp("2024-02-29 21:45", seconds)}
            )

        def encode_with_random_version(pdu: bytes) -> bytes:
            version = self.choice([0, 1, 1, 1, 3])
            return (
                wire.encode_v3_message(wire.encode_scoped_pdu(pdu))
                if version == 3
                else wire.encode_message(pdu, version)
            )

        for attempt in attempts * 2:
            counters = [wire.integer(self.randrange(10**6), 70)] * 6
            varbinds = [
                (oid, self.choice([*counters, self.wire_value()]))
                for oid in self.counter_oids()
            ]
            reply = wire.encode_pdu(
                162,
                varbinds,
                self.choice([attempt["request_id"]] * 8 + [0, 3]),
                self.randrange(-1, 21),
            )
            recv_ts = utc_timestamp(
                attempt["sent_ts"].isoformat(),
                self.choice([-0.000001, 0, 0.5, 0.5, 8, 15, 15.000001]),
            )
            payload = (
                self.report()
                if self.random() < 0.15
                else encode_with_random_version(reply)
            )
            add_packet(
                payload,
                self.choice([4000] * 9 + [161, 162]),
                attempt["device"],
                recv_ts,
            )
        for _ in range(300):
            add_packet(encode_with_random_version(self.notification()))
        seconds = 0
        for _ in range(200):
            seconds += self.choice([0, 1, 59, 60] * 9 + [60.000001])
            add_packet(
                wire.encode_message(wire.encode_v1_trap(4), 0),
                162,
                "172.16.0.1",
                utc_timestamp("2024-02-29 23:00", seconds),
            )
        for _ in range(60):
            oids = self.choices([UPTIME, IF_X, ".1.3"], k=self.randrange(4))
            tag = self.choice([160, 161, 163, 163, 165])
            add_packet(
                encode_with_random_version(
                    wire.encode_pdu(tag, [(oid, self.wire_value()) for oid in oids])
                )
            )
        for account in accounts * 4:
            engine_clock = self.choice([1, 2, 2, 2]), self.choice([1000, 1150, 1151])
            pdu = self.choice(
                [self.notification()] * 4 + [wire.encode_pdu(160, request_id=2**31)]
            )
            add_packet(
                wire.encode_secured_message(
                    account,
                    pdu,
                    self.random() < 0.75,
                    *engine_clock,
                    self.choice([12] * 12 + [0, 6, 13]),
                )
            )
        for row in self.sample(rows, 150):
            add_packet(self.damaged(row["payload"]))
        return self.stored(rows, "packet_id")

    def values(self) -> list[dict]:
        column_tags = {
            f"{IF_X}.{n}": tag
            for n, tag in ((1, 4), (6, 70), (10, 70), (15, 66), (18, 4))
        }
        column_tags |= {f"{IF_TABLE}.6": 4, f"{IF_TABLE}.8": 2}
        common_tags = {
            f"{column}.{index}": tag
            for column, tag in column_tags.items()
            for index in [*_INDEXES, 12, "1.1"]
        }
        common_tags |= {
            UPTIME: 67,
            ".1.3.6.1.4.1.32473.1": 2,
            f".1.3.6.1.4.1.32473.{2**70}": 2,
        }
        sensor_tags = {f".1.3.6.1.4.1.32473.1.{number}": 2 for number in range(300)}
        return self.stored(
            [
                {"routerip": router, "snap_ts": snap_ts}
                | self.varbind(oid, self.maybe(tag))
                for router in ROUTERS[:-1]
                for snap_ts in self.sample(SNAPSHOT_TIMES, self.choice([1, 3, 4]))
                for oid, tag in (
                    common_tags | sensor_tags if router == ROUTERS[0] else common_tags
                ).items()
                for _ in range(self.choice([0, 1, 1, 1, 1, 2]))
            ],
            "value_id",
        )

    def probes(self) -> list[dict]:
        def choose_oid() -> str | None:
            return self.choice(_BAD_OIDS if self.random() < 0.15 else _TYPED_OIDS)

        def choose_oid_list() -> list | None:
            oids = [choose_oid() for _ in range(self.randrange(4))]
            return self.choice([oids] * 12 + [[UPTIME] * 60, [UPTIME] * 61, None])

        return [
            {
                "probe_id": probe_id,
                "routerip": self.router(),
                "snap_ts": self.choice(SNAPSHOT_TIMES),
                "kind": self.choice(
                    ["get", "getnext", "getbulk", "walk", "walk", "GET"]
                ),
                "oid_list": choose_oid_list() if probe_id else _BAD_OIDS,
                "non_repeaters": self.choice([None, -1, 0, 1, 5]),
                "max_repetitions": self.choice([None, -1, 0, 1, 3, 2**31 - 1]),
            }
            for probe_id in range(300)
        ]

    def pages(self) -> list[dict]:
        rows = []
        for walk_id in range(150):
            root_oid = self.choice(
                [None, "", ".", "1.3.6.1.2.1", ".1.3.6.1.2.1", ".1.3.6.1.2.1."]
            )
            oids = [f".1.3.6.1.2.1.{number}" for number in range(25)] + [
                ".1.3.6.1.2.1",
                ".1.3.6.1.2.10",
            ]
            for request_no in range(self.choice([1, 1, 1, 2]), self.randrange(3, 7)):
                page_size = self.choice([0, *[2] * 15])
                varbinds = [
                    self.varbind(self.choice(oids), self.maybe(2, 0.2))
                    for _ in range(page_size)
                ]
                page = {
                    "walk_id": walk_id,
                    "request_no": request_no,
                    "routerip": 1,
                    "root_oid": self.maybe(root_oid),
                }
                page |= {
                    "request_oid": self.choice(oids),
                    "error_status": self.choice([0] * 15 + [2, 5, None]),
                }
                rows.append(page | {"varbinds": self.maybe(varbinds, 0.05)})
        return self.stored(rows)


def generate_edge_case_fleet(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    builder = _FleetBuilder(seed)
    ports, attempts, (sender_accounts, stored_accounts) = (
        builder.ports(),
        builder.attempts(),
        builder.users(),
    )
    tables = {
        "port_sources": ports,
        "router_interfaces": builder.interfaces(),
        "devices": builder.devices(),
        "group_contracts": builder.groups(),
        "counter_samples": builder.samples(
            [port["port_name"] for port in ports[:-3]] + ["retired", "PORT-1"]
        ),
        "poll_replies": builder.replies(),
        "poll_attempts": attempts,
        "packets": builder.packets(attempts, sender_accounts),
        "usm_users": stored_accounts,
        "mib_values": builder.values(),
        "mib_probes": builder.probes(),
        "walk_pages": builder.pages(),
    }
    delays = [
        timedelta(seconds=seconds)
        for seconds in (-(10**7), -601, -600.5, 0, 0.2, 600, 601)
    ]
    landed_packets = [
        row | {"landed_ts": row["recv_ts"] + delays[row["packet_id"] % 7]}
        for row in tables["packets"]
    ]
    return tables | {"landed_packets": landed_packets}


def get_inventory_tables(fleet: dict[str, list[dict]]) -> dict[str, list[dict]]:
    return {
        name: fleet[name]
        for name in ("port_sources", "router_interfaces", "group_contracts")
    }


def to_archive_rows(samples: list[dict]) -> list[dict]:
    """Convert per-slot samples to sample archive rows."""
    return [
        {"poll_ts": sample["slot"], "sample_id": sample_id} | sample
        for sample_id, sample in enumerate(samples)
    ]
