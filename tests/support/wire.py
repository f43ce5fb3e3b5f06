"""BER encoding and decoding of individual SNMP messages for tests."""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import struct
from functools import cache

from pyspark.sql import SparkSession

HASHES = {"MD5": "md5", "SHA": "sha1"}
KEY_BYTES = {
    "DES": 16,
    "AES": 16,
    "AES192": 24,
    "AES192C": 24,
    "AES256": 32,
    "AES256C": 32,
}


def element(tag: int, *parts: bytes, length_bytes: int = 0) -> bytes:
    content = b"".join(parts)
    if len(content) < 128 and not length_bytes:
        return bytes([tag, len(content)]) + content
    length_bytes = length_bytes or (len(content).bit_length() + 7) // 8
    return (
        bytes([tag, 128 + length_bytes]) + len(content).to_bytes(length_bytes) + content
    )


def integer(value: int, tag: int = 2) -> bytes:
    return element(
        tag, value.to_bytes((value + (value < 0)).bit_length() // 8 + 1, signed=True)
    )


def encode_oid(oid: str) -> bytes:
    first, second, *arcs = map(int, oid.strip(".").split("."))
    content = [40 * first + second]
    for arc in arcs:
        shifts = range(7 * ((arc.bit_length() - 1) // 7), 0, -7)
        content += [*(128 + (arc >> shift) % 128 for shift in shifts), arc % 128]
    return element(6, bytes(content))


def encode_varbind_list(varbinds) -> bytes:
    return element(
        48, *(element(48, encode_oid(oid), value) for oid, value in varbinds)
    )


def encode_pdu(
    tag: int,
    varbinds=(),
    request_id: int = 1,
    error_status: int = 0,
    error_index: int = 0,
) -> bytes:
    signed_id = request_id - 2**32 if request_id >= 2**31 else request_id
    return element(
        tag,
        integer(signed_id),
        integer(error_status),
        integer(error_index),
        encode_varbind_list(varbinds),
    )


def encode_v1_trap(
    generic_trap: int,
    varbinds=(),
    specific_trap: int = 0,
    enterprise: str = ".1.3.6.1.4.1.32473",
    agent_address=b"\n\0\0\1",
):
    enterprise_oid = encode_oid(enterprise) if enterprise else element(6)
    header = (
        enterprise_oid,
        element(64, agent_address),
        integer(generic_trap),
        integer(specific_trap),
        integer(2**32 - 5, 67),
    )
    return element(164, *header, encode_varbind_list(varbinds))


def encode_message(pdu: bytes, version: int = 1) -> bytes:
    # The community string is a dummy test value.
    return element(48, integer(version), element(4, b"test-community"), pdu)


def encode_scoped_pdu(pdu: bytes) -> bytes:
    return element(48, element(4, b"context"), element(4), pdu)


def encode_v3_message(
    data: bytes,
    engine=b"engine",
    user_name="",
    boots=1,
    engine_time=1,
    flags=0,
    digest=b"",
    salt=b"",
) -> bytes:
    header = element(
        48, integer(77), integer(65507), element(4, bytes([flags])), integer(3)
    )
    usm_fields = (
        integer(boots),
        integer(engine_time),
        element(4, user_name.encode()),
        element(4, digest),
        element(4, salt),
    )
    return element(
        48,
        integer(3),
        header,
        element(4, element(48, element(4, engine), *usm_fields)),
        data,
    )


@cache
def localized(algorithm: str, secret: bytes, engine: bytes) -> bytes:
    master_key = hashlib.new(
        algorithm, (secret * (2**20 // len(secret) + 1))[: 2**20]
    ).digest()
    return hashlib.new(algorithm, master_key + engine + master_key).digest()


def derive_account_key(account: dict, key_type: str) -> bytes | None:
    if account.get(f"{key_type}_key"):
        return account[f"{key_type}_key"]
    algorithm = HASHES.get(account["auth_proto"])
    passphrase = account.get(f"{key_type}_pass")
    engine = account["engine_id"]
    if not algorithm or not passphrase or engine is None:
        return None
    key = localized(algorithm, passphrase.encode(), engine)
    priv_proto = account["priv_proto"]
    if key_type == "auth":
        return key
    if priv_proto not in KEY_BYTES:
        return None
    key += (
        localized(algorithm, key, engine)
        if priv_proto.endswith("C")
        else hashlib.new(algorithm, key).digest()
    )
    return key[: KEY_BYTES[priv_proto]]


def run_cipher(
    encrypt: bool,
    priv_proto: str,
    key: bytes,
    boots: int,
    engine_time: int,
    salt: bytes,
    data: bytes,
) -> bytes:
    """Encrypt or decrypt with the JVM's ciphers, which share no code with the implementation under test."""
    if priv_proto == "DES":
        algorithm, mode, key, iv = (
            "DES",
            "CBC",
            key[:8],
            bytes(a ^ b for a, b in zip(key[8:16], salt)),
        )
    else:
        algorithm = "AES"
        mode = "CFB"
        iv = struct.pack(">II", boots % 2**32, engine_time % 2**32) + salt
    crypto = SparkSession.active()._jvm.javax.crypto
    cipher = crypto.Cipher.getInstance(f"{algorithm}/{mode}/NoPadding")
    cipher.init(
        1 if encrypt else 2,
        crypto.spec.SecretKeySpec(key, algorithm),
        crypto.spec.IvParameterSpec(iv),
    )
    return bytes(cipher.doFinal(data))


def encode_secured_message(
    account: dict,
    pdu: bytes,
    encrypt: bool,
    boots: int = 1,
    engine_time: int = 1,
    digest_size: int = 12,
) -> bytes:
    """Encode an authenticated and optionally encrypted SNMPv3 message using the account's keys."""
    data, salt = encode_scoped_pdu(pdu), b"12345678" if encrypt else b""
    if encrypt:
        priv_proto = account["priv_proto"]
        data += bytes(-len(data) % 8 if priv_proto == "DES" else 0)
        data = element(
            4,
            run_cipher(
                True,
                priv_proto,
                derive_account_key(account, "priv"),
                boots,
                engine_time,
                salt,
                data,
            ),
        )

    def encode_with_digest(digest: bytes) -> bytes:
        return encode_v3_message(
            data,
            account["engine_id"],
            account["user_name"],
            boots,
            engine_time,
            1 + 2 * encrypt,
            digest,
            salt,
        )

    signature = hmac.digest(
        derive_account_key(account, "auth"),
        encode_with_digest(bytes(digest_size)),
        HASHES[account["auth_proto"]],
    )
    return encode_with_digest(signature[:digest_size])


class Malformed(Exception):
    pass


class Reader:
    def __init__(self, data: bytes, offset: int = 0):
        self.data = data
        self.offset = offset
        self.tag = None

    def take(self, tag: int | None = None, last: bool = False) -> Reader:
        data = self.data
        if len(data) < 2 or data[1] == 128 or tag not in (None, data[0]):
            raise Malformed("bad_body")
        start = 2 + max(data[1] - 128, 0)
        end = start + (int.from_bytes(data[2:start]) if start > 2 else data[1])
        if end > len(data) or (last and end < len(data)):
            raise Malformed("bad_body")
        content_reader = Reader(data[start:end], self.offset + start)
        content_reader.tag, self.data, self.offset = (
            data[0],
            data[end:],
            self.offset + end,
        )
        return content_reader

    def value(self, tag: int, last: bool = False):
        decoded = _decode_value(self.take(tag, last))
        return next(
            (
                decoded[name]
                for name in ("num", "raw_bytes", "txt")
                if decoded[name] is not None
            ),
            None,
        )


def _decode_oid(raw: bytes) -> str:
    if not raw:
        return ".0"
    oid, bits = f".{raw[0] // 40}.{raw[0] % 40}", ""
    for byte in raw[1:]:
        bits += f"{byte % 128:07b}"
        if byte < 128:
            oid, bits = f"{oid}.{int(bits, 2)}", ""
    if bits:
        raise Malformed("bad_body")
    return oid


def _decode_value(reader: Reader) -> dict:
    tag, raw = reader.tag, reader.data
    if tag == 68:
        return _decode_value(Reader(raw.removeprefix(b"\x9f")).take(last=True))
    if len(raw) not in {2: range(9), 64: (0, 4, 16), 120: (4,), 121: (8,)}.get(
        tag, (len(raw),)
    ):
        raise Malformed("bad_body")
    value = {"type_tag": tag, "num": None, "fnum": None, "raw_bytes": None, "txt": None}
    if tag == 2 or (tag in (65, 66, 67, 70) and int.from_bytes(raw) < 2**64):
        value["num"] = int.from_bytes(raw, signed=tag == 2)
    elif tag in (120, 121):
        (value["fnum"],) = struct.unpack(">f" if tag == 120 else ">d", raw)
    elif tag == 4:
        value["raw_bytes"] = raw
    elif tag == 6:
        value["txt"] = _decode_oid(raw)
    elif tag == 64:
        value["txt"] = str(ipaddress.ip_address(raw)) if raw else None
    elif tag not in (5, 128, 129, 130):
        value["type_tag"] = 0
    return value


def _decode_pdu(reader: Reader) -> dict:
    if reader.data and not 160 <= reader.data[0] <= 168:
        raise Malformed("unknown_pdu")
    pdu = reader.take(last=True)
    fields = {"pdu_type": pdu.tag, "varbinds": []}
    if pdu.tag == 164:
        field_tags = {
            "enterprise": 6,
            "agent_address": 64,
            "generic_trap": 2,
            "specific_trap": 2,
            "trap_ticks": 67,
        }
    else:
        fields["request_id"] = pdu.value(2) % 2**32
        field_names = (
            ("non_repeaters", "max_repetitions")
            if pdu.tag == 165
            else ("error_status", "error_index")
        )
        field_tags = dict.fromkeys(field_names, 2)
    fields |= {name: pdu.value(tag) for name, tag in field_tags.items()}
    varbinds = pdu.take(48, last=True)
    while varbinds.data:
        varbind = varbinds.take(48)
        fields["varbinds"].append(
            {"oid": varbind.value(6)} | _decode_value(varbind.take(last=True))
        )
    return fields


def decode_scoped_pdu(reader: Reader) -> dict:
    context = {
        "context_engine_id": reader.value(4),
        "context_name": reader.value(4).decode(errors="replace"),
    }
    return context | _decode_pdu(reader)


def decode_message(payload: bytes | None) -> dict:
    """Decode an SNMP message into its fields, or return only ``fault`` if it is malformed."""
    if len(payload or b"") < 2:
        return {"fault": "empty"}
    if payload[0] != 48:
        return {"fault": "bad_header"}
    try:
        body = Reader(payload).take(last=True)
    except Malformed:
        return {"fault": "bad_length"}
    try:
        fields = {"version": body.value(2)}
        if fields["version"] != 3:
            return fields | {"community": body.value(4)} | _decode_pdu(body)
        header = body.take(48)
        usm_params = body.take(4).take(48, last=True)
        fields |= {
            "msg_id": header.value(2),
            "max_size": header.value(2),
            "flags": header.value(4),
        }
        if len(fields["flags"]) != 1:
            raise Malformed("bad_body")
        fields |= {
            "flags": fields["flags"][0],
            "security_model": header.value(2, last=True),
        }
        fields |= {
            "engine_id": usm_params.value(4),
            "boots": usm_params.value(2),
            "engine_time": usm_params.value(2),
        }
        user_name = usm_params.value(4).decode(errors="replace")
        digest = usm_params.take(4)
        fields |= {
            "user_name": user_name,
            "digest": digest.data,
            "digest_offset": digest.offset,
        }
        fields["salt"] = usm_params.value(4, last=True)
        if body.data[:1] == b"\x04":
            return fields | {"ciphertext": body.value(4, last=True)}
        return fields | decode_scoped_pdu(body.take(48, last=True))
    except Malformed as error:
        return {"fault": str(error)}
