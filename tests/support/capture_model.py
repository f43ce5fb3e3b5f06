"""Brute-force, per-packet reference implementations of the capture jobs. Method names match the job names."""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache, cached_property
from itertools import pairwise

from linkmeter.plans.inputs_sql import PORT_MATCHES, SAMPLE_CTES
from linkmeter.sources.capture import MESSAGE_FIELDS
from tests.support import wire
from tests.support.fleet import IF_TABLE, IF_X, TRAP_OID, TRAPS
from tests.support.tables import floor_to, query_rows, read_table_rows

_VALUE_FIELDS = "type_tag num fnum raw_bytes txt"
_ENVELOPE_FIELDS = "packet_id device recv_ts"
# Intentionally duplicated here so that an incorrect name in the library fails a test.
ERROR_NAMES = """NoError TooBig NoSuchName BadValue ReadOnly GenErr NoAccess WrongType WrongLength WrongEncoding
    WrongValue NoCreation InconsistentValue ResourceUnavailable CommitFailed UndoFailed AuthorizationError NotWritable
    InconsistentName""".split()
_TAG_NAME_PAIRS = """0 EndOfContents 2 Integer 4 OctetString 5 Null 6 ObjectIdentifier 64 IPAddress 65 Counter32
    66 Gauge32 67 TimeTicks 70 Counter64 120 OpaqueFloat 121 OpaqueDouble 128 NoSuchObject 129 NoSuchInstance
    130 EndOfMibView""".split()
TYPE_NAMES = dict(zip(map(int, _TAG_NAME_PAIRS[::2]), _TAG_NAME_PAIRS[1::2]))


def select_fields(row: dict, names: str, **extra_fields) -> dict:
    return {name: row.get(name) for name in names.split()} | extra_fields


def group_rows_by(rows, names: str) -> list[list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(select_fields(row, names).values())].append(row)
    return list(groups.values())


def _format_ipv4(router_ip: int) -> str | None:
    return str(ipaddress.ip_address(router_ip)) if 0 <= router_ip < 2**32 else None


def _get_oids(message: dict) -> list[str] | None:
    return (
        [varbind["oid"] for varbind in message["varbinds"]]
        if "varbinds" in message
        else None
    )


def _get_report_code(message: dict) -> int | None:
    if (
        message.get("version") == 3
        and message.get("pdu_type") == 168
        and len(message["varbinds"]) == 1
    ):
        match = re.fullmatch(
            r"\.1\.3\.6\.1\.6\.3\.15\.1\.1\.([1-6])\.0", message["varbinds"][0]["oid"]
        )
        return match and int(match[1])
    return None


def _normalize_trap(message: dict) -> dict:
    varbinds = message["varbinds"]
    if message["pdu_type"] == 164:
        generic_trap = message["generic_trap"]
        specific_oid = f"{message['enterprise']}.0.{message['specific_trap']}"
        incomplete = (
            not varbinds
            or message["enterprise"] == ".0"
            or not message["agent_address"]
        )
        trap_oid = (
            f"{TRAPS}.{generic_trap + 1}" if 0 <= generic_trap <= 5 else specific_oid
        )
        return message | {
            "trap_oid": trap_oid,
            "uptime": message["trap_ticks"],
            "incomplete": incomplete,
        }
    trap_oid_varbind = next(
        (varbind for varbind in varbinds if varbind["oid"] == TRAP_OID), None
    )
    return message | {
        "trap_oid": (
            trap_oid_varbind["txt"]
            if trap_oid_varbind and trap_oid_varbind["type_tag"] == 6
            else None
        ),
        "uptime": (
            varbinds[0]["num"] if varbinds and varbinds[0]["type_tag"] == 67 else None
        ),
        "incomplete": not varbinds,
    }


def _is_digest_valid(message: dict, account: dict) -> bool:
    key = wire.derive_account_key(account, "auth")
    algorithm = wire.HASHES.get(account["auth_proto"])
    if not key or not algorithm:
        return False
    payload = message["payload"]
    offset = message["digest_offset"]
    return (
        hmac.digest(
            key, payload[:offset] + bytes(12) + payload[offset + 12 :], algorithm
        )[:12]
        == message["digest"]
    )


def _decrypt_scoped_pdu(message: dict, account: dict) -> dict:
    cipher = account["priv_proto"]
    key = wire.derive_account_key(account, "priv") or b""
    ciphertext = message["ciphertext"]
    has_valid_lengths = (
        len(key) >= 16 and len(ciphertext) % 8 == 0
        if cipher == "DES"
        else len(key) in (16, 24, 32)
    )
    if (
        cipher not in wire.KEY_BYTES
        or not has_valid_lengths
        or len(message["salt"]) != 8
    ):
        return {}
    plaintext = wire.run_cipher(
        False,
        cipher,
        key,
        message["boots"],
        message["engine_time"],
        message["salt"],
        ciphertext,
    )
    try:
        return wire.decode_scoped_pdu(wire.Reader(plaintext).take(48))
    except wire.Malformed:
        return {}


class CaptureModel:
    def __init__(self, folder: str):
        self.folder = folder
        packets_by_id = {
            packet["packet_id"]: packet for packet in read_table_rows(folder, "packets")
        }
        sorted_packets = sorted(
            packets_by_id.values(),
            key=lambda packet: (packet["recv_ts"], packet["packet_id"]),
        )
        self.messages = [
            packet | wire.decode_message(packet["payload"]) for packet in sorted_packets
        ]
        self.readable = [message for message in self.messages if "varbinds" in message]
        self.v3 = [message for message in self.messages if message.get("version") == 3]
        self.all_traps = [
            _normalize_trap(message)
            for message in self.readable
            if message["pdu_type"] in (164, 166, 167)
        ]
        self.traps = [trap for trap in self.all_traps if trap["version"] in (0, 1)]

    def result_of(self, job) -> list[dict]:
        return list(getattr(self, job.__name__)())

    def capture_ingest(self):
        header_fields = "packet_id version engine_id boots engine_time user_name pdu_type request_id"
        for message in self.messages:
            yield select_fields(
                message,
                f"{header_fields} error_status error_index non_repeaters max_repetitions",
                well_formed="fault" not in message,
                encrypted=None if "fault" in message else "ciphertext" in message,
                varbind_count=(
                    len(message["varbinds"]) if "varbinds" in message else None
                ),
            )

    def packet_quarantine(self):
        for message in self.messages:
            if "fault" in message:
                yield select_fields(
                    message,
                    _ENVELOPE_FIELDS,
                    payload_size=len(message["payload"] or b""),
                    reason=message["fault"],
                )

    def packet_decode(self):
        fields = " ".join(MESSAGE_FIELDS.keys() - {"community"})
        return (
            select_fields(message, f"{_ENVELOPE_FIELDS} dst_port fault {fields}")
            for message in self.messages
        )

    def _varbinds(self):
        for message in self.readable:
            for pos, varbind in enumerate(message["varbinds"]):
                yield message | varbind | {"pos": pos}

    def packet_varbinds(self):
        return (
            select_fields(row, f"packet_id pos oid {_VALUE_FIELDS}")
            for row in self._varbinds()
        )

    def varbind_render(self):
        for row in self._varbinds():
            display = {5: "", 6: row["txt"]}.get(row["type_tag"], str(row["num"] or 0))
            if row["type_tag"] == 4:
                try:
                    display = row["raw_bytes"].decode()
                except UnicodeDecodeError:
                    display = row["raw_bytes"].hex().upper()
            status = row.get("error_status", 0)
            yield select_fields(
                row,
                "packet_id pos oid",
                version_name={0: "1", 1: "2c"}.get(row["version"], "3"),
                error_name=(
                    ERROR_NAMES[status] if 0 <= status <= 18 else f"SNMPError({status})"
                ),
                type_name=TYPE_NAMES[row["type_tag"]],
                display=display,
            )

    def set_request_audit(self):
        for writes in group_rows_by(
            (row for row in self._varbinds() if row["pdu_type"] == 163), "device oid"
        ):
            timestamps = {
                "first_ts": writes[0]["recv_ts"],
                "last_ts": writes[-1]["recv_ts"],
            }
            yield select_fields(
                writes[-1],
                f"device oid {_VALUE_FIELDS}",
                requests=len(group_rows_by(writes, "packet_id")),
                **timestamps,
            )

    @cached_property
    def calls(self) -> list[dict]:
        responses_by_device = defaultdict(list)
        for message in self.readable:
            if message["varbinds"] and message["dst_port"] not in (161, 162):
                responses_by_device[message["device"]].append(message)
        calls = []
        for attempts in group_rows_by(
            read_table_rows(self.folder, "poll_attempts"), "call_id"
        ):
            first_attempt = min(attempts, key=lambda attempt: attempt["sent_ts"])
            response = {}
            for message in responses_by_device[first_attempt["device"]]:
                sent_request_ids = {
                    attempt["request_id"]
                    for attempt in attempts
                    if attempt["sent_ts"] <= message["recv_ts"]
                }
                wait_us = (message["recv_ts"] - first_attempt["sent_ts"]) // timedelta(
                    microseconds=1
                )
                if 0 <= wait_us <= 15_000_000 and (
                    message.get("request_id") in sent_request_ids | {0}
                    or _get_report_code(message)
                ):
                    response = message | {"wait_us": wait_us}
                    break
            call_summary = {
                "slot": floor_to(first_attempt["sent_ts"]),
                "attempts": len(group_rows_by(attempts, "attempt")),
            }
            calls.append(
                first_attempt | response | call_summary | {"timed_out": not response}
            )
        return calls

    def response_match(self):
        return (
            select_fields(call, "call_id device slot attempts packet_id wait_us")
            for call in self.calls
        )

    def stream_response_match(self):
        return (
            select_fields(call, "call_id device sent_ts packet_id recv_ts timed_out")
            for call in self.calls
        )

    def device_response_health(self):
        for calls in group_rows_by(self.calls, "device"):
            latencies_us = sorted(
                call["wait_us"] for call in calls if not call["timed_out"]
            )
            yield select_fields(
                calls[0],
                "device",
                calls=len(calls),
                retried=sum(call["attempts"] > 1 for call in calls),
                timeouts=len(calls) - len(latencies_us),
                median_wait_us=(
                    latencies_us[math.ceil(len(latencies_us) / 2) - 1]
                    if latencies_us
                    else None
                ),
                p95_wait_us=(
                    latencies_us[math.ceil(95 * len(latencies_us) / 100) - 1]
                    if latencies_us
                    else None
                ),
            )

    def _port_index(self) -> list[dict]:
        return query_rows(self.folder, f"WITH {PORT_MATCHES} SELECT * FROM port_index")

    def _samples(self, responses):
        poll_cycles = defaultdict(lambda: defaultdict(dict))
        for response in sorted(
            responses, key=lambda response: (response["recv_ts"], response["packet_id"])
        ):
            for varbind in response["varbinds"]:
                if varbind["type_tag"] != 4:
                    poll_cycles[response["device"]][response["slot"]][
                        varbind["oid"]
                    ] = (varbind["num"] or 0)
        for port in self._port_index():
            for slot, values in poll_cycles[_format_ipv4(port["routerip"])].items():
                in_octets, out_octets = (
                    values.get(f"{IF_X}.{column}.{port['snmpid']}")
                    for column in (6, 10)
                )
                if in_octets is not None and out_octets is not None:
                    yield select_fields(
                        port,
                        "port_name",
                        slot=slot,
                        in_octets=in_octets,
                        out_octets=out_octets,
                    )

    def capture_to_samples(self):
        complete_cycles = (
            calls
            for calls in group_rows_by(self.calls, "device slot")
            if not any(c["timed_out"] for c in calls)
        )
        return self._samples(call for calls in complete_cycles for call in calls)

    def responses(self):
        for message in self.readable:
            if (message["version"], message["pdu_type"]) == (1, 162):
                yield message | {"slot": floor_to(message["recv_ts"])}

    def stream_counter_ingest(self):
        return self._samples(self.responses())

    def trap_normalize(self):
        header_fields = (
            "version pdu_type enterprise agent_address generic_trap specific_trap"
        )
        return (
            select_fields(
                trap, f"{_ENVELOPE_FIELDS} {header_fields} trap_oid uptime incomplete"
            )
            for trap in self.all_traps
        )

    def stream_traps(self):
        for trap, normalized in zip(self.all_traps, self.trap_normalize()):
            if trap["dst_port"] == 162:
                yield normalized | select_fields(trap, "varbinds")

    def stream_trap_listener(self):
        for trap in self.traps:
            if trap["dst_port"] == 162:
                yield select_fields(
                    trap,
                    f"{_ENVELOPE_FIELDS} version pdu_type trap_oid uptime",
                    oid_list=_get_oids(trap),
                )

    def _link_traps(self):
        for trap in self.traps:
            if_index = next(
                (v for v in trap["varbinds"] if v["oid"].startswith(f"{IF_TABLE}.1.")),
                None,
            )
            if (
                if_index
                and if_index["type_tag"] == 2
                and trap["trap_oid"] in (f"{TRAPS}.3", f"{TRAPS}.4")
            ):
                yield trap | {
                    "snmpid": if_index["num"],
                    "is_up": trap["trap_oid"] == f"{TRAPS}.4",
                }

    def stream_link_status(self):
        for traps in group_rows_by(self._link_traps(), "device snmpid"):
            yield select_fields(traps[-1], f"{_ENVELOPE_FIELDS} snmpid is_up")

    def link_outages(self):
        outages, open_outages = [], {}
        for trap in self._link_traps():
            link_key = (trap["device"], trap["snmpid"])
            if not trap["is_up"]:
                if link_key not in open_outages:
                    initial_state = {
                        "down_ts": trap["recv_ts"],
                        "up_ts": None,
                        "down_traps": 0,
                    }
                    outages.append(
                        open_outages.setdefault(
                            link_key,
                            select_fields(
                                trap, "packet_id device snmpid", **initial_state
                            ),
                        )
                    )
                open_outages[link_key]["down_traps"] += 1
            elif link_key in open_outages:
                open_outages.pop(link_key)["up_ts"] = trap["recv_ts"]
        return outages

    def port_downtime(self):
        daily_durations = defaultdict(lambda: defaultdict(list))
        for outage in self.link_outages():
            start = outage["down_ts"]
            end = outage["up_ts"] or self.messages[-1]["recv_ts"]
            while True:
                segment_end = min(end, floor_to(start, 86400) + timedelta(days=1))
                daily_durations[outage["device"], outage["snmpid"]][
                    start.date()
                ].append(segment_end - start)
                if (start := segment_end) == end:
                    break
        for port in self._port_index():
            for day, durations in daily_durations[
                _format_ipv4(port["routerip"]), port["snmpid"]
            ].items():
                seconds = sum(durations, timedelta()) // timedelta(seconds=1)
                yield select_fields(
                    port,
                    "port_name",
                    slot_date=day,
                    outages=len(durations),
                    down_s=seconds,
                )

    def trap_storms(self):
        for traps in group_rows_by(
            (trap for trap in self.traps if trap["trap_oid"]), "device trap_oid"
        ):
            sessions = []
            for trap in traps:
                if not sessions or trap["recv_ts"] - sessions[-1][-1] > timedelta(
                    seconds=60
                ):
                    sessions.append([])
                sessions[-1].append(trap["recv_ts"])
            for session in sessions:
                if len(session) >= 20:
                    yield select_fields(
                        traps[0],
                        "device trap_oid",
                        first_ts=session[0],
                        last_ts=session[-1],
                        traps=len(session),
                    )

    def stream_trap_counts(self):
        windowed_traps = (
            trap
            | {
                "window_start": floor_to(trap["recv_ts"])
                - timedelta(minutes=offset_minutes)
            }
            for trap in self.traps
            for offset_minutes in (0, 5, 10)
            if trap["trap_oid"]
        )
        group_key = "window_start device trap_oid"
        return (
            select_fields(traps[0], group_key, traps=len(traps))
            for traps in group_rows_by(windowed_traps, group_key)
        )

    def counter_discontinuities(self):
        restarts = [
            trap
            for trap in self.traps
            if trap["trap_oid"] in (f"{TRAPS}.1", f"{TRAPS}.2")
        ]
        samples = query_rows(
            self.folder, f"WITH {SAMPLE_CTES} SELECT * FROM kept ORDER BY slot"
        )
        for previous, current in (
            pair
            for port_samples in group_rows_by(samples, "port_name")
            for pair in pairwise(port_samples)
        ):
            for direction in ("in", "out"):
                previous_octets = previous[f"{direction}_octets"]
                current_octets = current[f"{direction}_octets"]
                if current_octets < previous_octets:
                    device_restart_times = (
                        trap["recv_ts"]
                        for trap in restarts
                        if trap["device"] == _format_ipv4(current["routerip"])
                    )
                    restart_ts = max(
                        (
                            ts
                            for ts in device_restart_times
                            if previous["poll_ts"] < ts <= current["poll_ts"]
                        ),
                        default=None,
                    )
                    cause = (
                        "wrap"
                        if previous_octets - current_octets > 2**64 - 2**48
                        else "unexplained"
                    )
                    cause = (
                        "restart"
                        if restart_ts
                        else "zero_reading" if current_octets == 0 else cause
                    )
                    octets = {
                        "previous_octets": previous_octets,
                        "current_octets": current_octets,
                    }
                    yield select_fields(
                        current,
                        "port_name slot",
                        direction=direction,
                        restart_ts=restart_ts,
                        cause=cause,
                        **octets,
                    )

    def usm_report_filter(self):
        for message in self.v3:
            if code := _get_report_code(message):
                report_fields = {
                    "report_code": code,
                    "counter": message["varbinds"][0]["num"],
                    "retryable": code in (2, 4),
                }
                yield select_fields(
                    message, f"{_ENVELOPE_FIELDS} engine_id user_name", **report_fields
                )

    def engine_state_latest(self):
        latest_messages = [
            messages[-1]
            for messages in group_rows_by(
                (message for message in self.v3 if message["engine_id"]), "device"
            )
        ]
        devices_per_engine = Counter(
            message["engine_id"] for message in latest_messages
        )
        for message in latest_messages:
            device_count = devices_per_engine[message["engine_id"]]
            yield select_fields(
                message,
                "device engine_id boots engine_time recv_ts",
                devices_sharing=device_count,
            )

    def v3_replay_detect(self):
        signed_messages = (
            message
            for message in self.v3
            if message["flags"] & 1 and message["engine_id"]
        )
        for messages in group_rows_by(signed_messages, "device engine_id"):
            for i, message in enumerate(messages[1:], 1):
                boots, engine_time = max(
                    (earlier["boots"], earlier["engine_time"])
                    for earlier in messages[:i]
                )
                if (message["boots"], message["engine_time"]) < (
                    boots,
                    engine_time - 150,
                ):
                    high_water_mark = {"seen_boots": boots, "seen_time": engine_time}
                    yield select_fields(
                        message,
                        "packet_id device engine_id boots engine_time",
                        **high_water_mark,
                    )

    def usm_key_localize(self):
        for account in read_table_rows(self.folder, "usm_users"):
            keys = {
                key_type: wire.derive_account_key(account, key_type)
                for key_type in ("auth", "priv")
            }
            fingerprints = {
                f"{key_type}_fingerprint": key and hashlib.sha256(key).hexdigest()
                for key_type, key in keys.items()
            }
            yield select_fields(account, "cred_id", **fingerprints)

    def _with_accounts(self):
        accounts = sorted(
            read_table_rows(self.folder, "usm_users"),
            key=lambda account: account["cred_id"],
        )
        latest_accounts = {
            (account["engine_id"], account["user_name"]): account
            for account in accounts
            if account["user_name"]
        }
        return (
            (
                message,
                latest_accounts.get((message["engine_id"], message["user_name"]), {}),
            )
            for message in self.v3
        )

    def v3_authenticate(self):
        for message, account in self._with_accounts():
            if not account:
                verdict = "unknown_user"
            elif account["sec_level"] == 0:
                verdict = "not_required"
            elif account["auth_proto"] not in wire.HASHES or not (
                account["auth_key"] or account["auth_pass"]
            ):
                verdict = "no_key"
            elif len(message["digest"]) != 12:
                verdict = "bad_size"
            else:
                verdict = (
                    "authentic" if _is_digest_valid(message, account) else "mismatch"
                )
            yield select_fields(
                message, "packet_id", cred_id=account.get("cred_id"), verdict=verdict
            )

    @cached_property
    def _opened(self) -> list[dict]:
        rows = []
        for message, account in self._with_accounts():
            pdu = {}
            if not account:
                status = "unknown_user"
            elif account["sec_level"] != 0 and not _is_digest_valid(message, account):
                status = "not_authentic"
            elif "ciphertext" in message and account["priv_proto"] == "DES":
                status = "unsupported"
            else:
                pdu = (
                    _decrypt_scoped_pdu(message, account)
                    if "ciphertext" in message
                    else message
                )
                status = "ok" if pdu else "undecryptable"
            rows.append(
                pdu
                | select_fields(
                    message,
                    f"{_ENVELOPE_FIELDS} dst_port user_name ciphertext",
                    status=status,
                )
            )
        return rows

    def v3_decrypt(self):
        for row in self._opened:
            for pos, varbind in enumerate(
                row.get("varbinds", []) if row["ciphertext"] else []
            ):
                yield select_fields(row, "packet_id", pos=pos) | varbind

    def v3_secure_ingest(self):
        return (
            select_fields(
                row, "packet_id status pdu_type request_id", oid_list=_get_oids(row)
            )
            for row in self._opened
        )

    def stream_secure_traps(self):
        for row in self._opened:
            if row["dst_port"] == 162 and row.get("pdu_type") in (166, 167):
                yield select_fields(
                    _normalize_trap(row), f"{_ENVELOPE_FIELDS} user_name trap_oid"
                )

    def stream_trap_feed(self):
        accepted_messages = [
            message | {"protection": "community"}
            for message in self.readable
            if message["version"] != 3
        ]
        for message, account in self._with_accounts():
            if not account or (
                account["sec_level"] != 0 and not _is_digest_valid(message, account)
            ):
                continue
            if "ciphertext" in message:
                accepted_messages.append(
                    message
                    | _decrypt_scoped_pdu(message, account)
                    | {"protection": account["priv_proto"]}
                )
            else:
                accepted_messages.append(
                    message
                    | {"protection": "none" if account["sec_level"] == 0 else "auth"}
                )
        for message in accepted_messages:
            if message["dst_port"] == 162 and message.get("pdu_type") in (
                164,
                166,
                167,
            ):
                header = select_fields(
                    _normalize_trap(message),
                    f"{_ENVELOPE_FIELDS} version pdu_type user_name protection trap_oid uptime",
                )
                for pos, varbind in list(enumerate(message["varbinds"])) or [
                    (None, {})
                ]:
                    yield header | select_fields(
                        varbind, f"oid {_VALUE_FIELDS}", pos=pos
                    )

    def v3_decrypt_des(self):
        for message, account in self._with_accounts():
            if (
                "ciphertext" in message
                and account.get("priv_proto") == "DES"
                and _is_digest_valid(message, account)
            ):
                pdu = _decrypt_scoped_pdu(message, account)
                result_fields = {
                    "packet_id": message["packet_id"],
                    "decrypted": bool(pdu),
                    "oid_list": _get_oids(pdu),
                }
                yield select_fields(pdu, "pdu_type request_id", **result_fields)


get_capture_model = cache(CaptureModel)
