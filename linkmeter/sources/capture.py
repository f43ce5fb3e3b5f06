"""Decodes captured datagrams into rows of header fields and varbinds, without a shuffle.

This is the only step that Spark's built-in functions cannot express. It only parses the bytes into
columns; interpreting the messages is left to the operators.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from linkmeter.functions.snmp import (
    DOUBLE,
    FLOAT,
    GET_BULK_REQUEST,
    GET_REQUEST,
    INTEGER,
    IP_ADDRESS,
    OBJECT_IDENTIFIER,
    OCTET_STRING,
    OPAQUE,
    REPORT,
    SEQUENCE,
    TIME_TICKS,
    TYPE_NAMES,
    UNKNOWN,
    UNSIGNED,
    V1_TRAP,
    V3,
)
from linkmeter.sources import ber
from linkmeter.sources.ber import ByteSpans
from linkmeter.sources.schemas import VARBIND_TYPE

# A field is null if it does not apply to the message's version or PDU type, or if the packet is malformed.
HEADER_FIELDS = {
    "version": "bigint",
    "community": "binary",
    "msg_id": "bigint",
    "max_size": "bigint",
    "flags": "bigint",
    "security_model": "bigint",
    "engine_id": "binary",
    "boots": "bigint",
    "engine_time": "bigint",
    "user_name": "string",
    "digest": "binary",
    "digest_offset": "int",
    "salt": "binary",
    "ciphertext": "binary",
}
PDU_FIELDS = {
    "context_engine_id": "binary",
    "context_name": "string",
    "pdu_type": "int",
    "request_id": "bigint",
    "error_status": "bigint",
    "error_index": "bigint",
    "non_repeaters": "bigint",
    "max_repetitions": "bigint",
    "enterprise": "string",
    "agent_address": "string",
    "generic_trap": "bigint",
    "specific_trap": "bigint",
    "trap_ticks": "bigint",
    "varbinds": f"array<{VARBIND_TYPE}>",
}
MESSAGE_FIELDS = HEADER_FIELDS | PDU_FIELDS

# Reasons indexed by fault code; code 1 is ``ber.MALFORMED``.
_FAULT_REASONS = (None, "bad_body", "empty", "bad_header", "bad_length", "unknown_pdu")
_EXTENDED_TAG = 0x9F

# Maps each field name to its byte spans and a converter that runs only if the field is requested.
FieldSpans = dict[str, tuple[ByteSpans, Callable]]


def _validate_values(values: ByteSpans) -> ByteSpans:
    """Record a fault for values whose length or final byte is invalid for their type."""
    tag, size = values.tag, values.size
    is_invalid = (
        (tag == INTEGER) & (size > 8)
        | (tag == IP_ADDRESS) & ~np.isin(size, (0, 4, 16))
        | (tag == FLOAT) & (size != 4)
        | (tag == DOUBLE) & (size != 8)
        | (tag == OBJECT_IDENTIFIER)
        & (size > 1)
        & (values.data[values.end - 1] >= 0x80)
    )
    return values.require(~is_invalid)


def _parse_fields(spans: ByteSpans, **field_specs: tuple[int, Callable]) -> FieldSpans:
    """Consume one element per field, in argument order."""
    return {
        name: (_validate_values(spans.take(tag)), convert)
        for name, (tag, convert) in field_specs.items()
    }


def _scatter_values(values, positions: np.ndarray, valid_mask: np.ndarray) -> pa.Array:
    """Scatter ``values`` to ``positions`` in an array the size of ``valid_mask``, with null where unset or invalid."""
    index = np.full(len(valid_mask), -1)
    index[positions] = np.arange(len(positions))
    return pa.array(values).take(pa.array(index, mask=(index < 0) | ~valid_mask))


_INTEGER_FIELD = (INTEGER, ByteSpans.signed)
_BYTES_FIELD = (OCTET_STRING, ByteSpans.octets)
_TEXT_FIELD = (OCTET_STRING, ByteSpans.texts)


def _parse_varbind_lists(pdu: ByteSpans) -> FieldSpans:
    entries = pdu.take(SEQUENCE, last=True).take_all(SEQUENCE)
    names = _validate_values(entries.take(OBJECT_IDENTIFIER))
    values = entries.take(last=True)
    opaque_idx = np.flatnonzero(values.tag == OPAQUE)
    while len(opaque_idx):
        outer = values[opaque_idx]
        outer.start += (outer.next_byte == _EXTENDED_TAG) & (outer.size > 0)
        inner = outer.take(last=True)
        values.start[opaque_idx], values.end[opaque_idx], values.tag[opaque_idx] = (
            inner.start,
            inner.end,
            inner.tag,
        )
        opaque_idx = opaque_idx[inner.tag == OPAQUE]
    _validate_values(values)

    def build_list_array(pdu_spans: ByteSpans) -> pa.Array:
        offsets = np.append(
            np.searchsorted(entries.row, pdu_spans.row), len(entries.row)
        )
        return pa.ListArray.from_arrays(offsets, _varbinds(names, values))

    return {"varbinds": (pdu, build_list_array)}


def _varbinds(names: ByteSpans, values: ByteSpans) -> pa.Array:
    tags = np.where(np.isin(values.tag, list(TYPE_NAMES)), values.tag, UNKNOWN)
    unsigned_idx = np.flatnonzero(np.isin(tags, UNSIGNED))
    tags[unsigned_idx[~values[unsigned_idx].fits_64_bits()]] = UNKNOWN

    def decode(type_tags, convert: Callable, arrow_type: pa.DataType) -> pa.Array:
        mask = np.isin(tags, type_tags)
        return _scatter_values(
            pa.array(convert(values[mask])).cast(arrow_type), np.flatnonzero(mask), mask
        )

    num_type = pa.decimal128(20, 0)
    columns = {
        "oid": names.oids(),
        "type_tag": pa.array(tags, pa.int32()),
        "num": pc.coalesce(
            decode(INTEGER, ByteSpans.signed, num_type),
            decode(UNSIGNED, ByteSpans.unsigned, num_type),
        ),
        "fnum": pc.coalesce(
            decode(
                FLOAT,
                lambda spans: spans.unsigned().astype(np.uint32).view(np.float32),
                pa.float64(),
            ),
            decode(
                DOUBLE, lambda spans: spans.unsigned().view(np.float64), pa.float64()
            ),
        ),
        "raw_bytes": decode(OCTET_STRING, ByteSpans.octets, pa.binary()),
        "txt": pc.coalesce(
            decode(OBJECT_IDENTIFIER, ByteSpans.oids, pa.string()),
            decode(IP_ADDRESS, ByteSpans.addresses, pa.string()),
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _parse_pdu(body: ByteSpans) -> FieldSpans:
    body.require(body.size > 0)
    body.require(
        (body.next_byte >= GET_REQUEST) & (body.next_byte <= REPORT),
        _FAULT_REASONS.index("unknown_pdu"),
    )
    pdu = body.take(last=True)
    fields = {"pdu_type": (pdu, lambda spans: spans.tag)}
    with pdu.part(pdu.tag == V1_TRAP) as trap:
        fields |= _parse_fields(
            trap,
            enterprise=(OBJECT_IDENTIFIER, ByteSpans.oids),
            agent_address=(IP_ADDRESS, ByteSpans.addresses),
            generic_trap=_INTEGER_FIELD,
            specific_trap=_INTEGER_FIELD,
            trap_ticks=(TIME_TICKS, lambda spans: spans.unsigned().view(np.int64)),
        )
    with pdu.part(pdu.tag != V1_TRAP) as request:
        fields |= _parse_fields(
            request, request_id=(INTEGER, lambda spans: spans.signed() & 0xFFFFFFFF)
        )
        with request.part(request.tag == GET_BULK_REQUEST) as bulk:
            fields |= _parse_fields(
                bulk, non_repeaters=_INTEGER_FIELD, max_repetitions=_INTEGER_FIELD
            )
        with request.part(request.tag != GET_BULK_REQUEST) as non_bulk:
            fields |= _parse_fields(
                non_bulk, error_status=_INTEGER_FIELD, error_index=_INTEGER_FIELD
            )
    return fields | _parse_varbind_lists(pdu)


def _parse_security_header(
    message: ByteSpans, payload_starts: np.ndarray
) -> FieldSpans:
    header = message.take(SEQUENCE)
    flags = (OCTET_STRING, lambda spans: spans.next_byte)
    fields = _parse_fields(
        header,
        msg_id=_INTEGER_FIELD,
        max_size=_INTEGER_FIELD,
        flags=flags,
        security_model=_INTEGER_FIELD,
    )
    usm_params = message.take(OCTET_STRING).take(SEQUENCE, last=True)
    fields |= _parse_fields(
        usm_params,
        engine_id=_BYTES_FIELD,
        boots=_INTEGER_FIELD,
        engine_time=_INTEGER_FIELD,
        user_name=_TEXT_FIELD,
        digest=_BYTES_FIELD,
        salt=_BYTES_FIELD,
    )
    message.require(
        (header.size == 0) & (usm_params.size == 0) & (fields["flags"][0].size == 1)
    )
    return fields | {
        "digest_offset": (
            fields["digest"][0],
            lambda spans: spans.start - payload_starts[spans.row],
        )
    }


def _parse_message(payloads: ByteSpans) -> FieldSpans:
    payload_starts = payloads.start
    payloads.require(payloads.size >= 2, _FAULT_REASONS.index("empty"))
    payloads.require(payloads.next_byte == SEQUENCE, _FAULT_REASONS.index("bad_header"))
    message = payloads.take(last=True, fault=_FAULT_REASONS.index("bad_length"))
    fields = _parse_fields(message, version=_INTEGER_FIELD)
    is_v3 = fields["version"][0].signed() == V3
    with message.part(~is_v3) as community_message:
        fields |= _parse_fields(community_message, community=_BYTES_FIELD)
    with message.part(is_v3) as v3_message:
        fields |= _parse_security_header(v3_message, payload_starts)
    is_encrypted = is_v3 & (message.next_byte == OCTET_STRING)
    fields["ciphertext"] = (message[is_encrypted].take(last=True), ByteSpans.octets)
    with message.part(is_v3 & ~is_encrypted) as scoped:
        scoped.start = scoped.take(SEQUENCE, last=True).start
        fields |= _parse_fields(
            scoped, context_engine_id=_BYTES_FIELD, context_name=_TEXT_FIELD
        )
    return fields | _parse_pdu(message[~is_encrypted])


def _parse_scoped_pdu(plaintexts: ByteSpans) -> FieldSpans:
    scoped = plaintexts.take(SEQUENCE)
    return _parse_fields(
        scoped, context_engine_id=_BYTES_FIELD, context_name=_TEXT_FIELD
    ) | _parse_pdu(scoped)


def unmask(plaintexts: pa.StructArray) -> pa.Array:
    """XOR each ``value`` with its equal-length ``mask``, vectorized over the batch."""
    values, masks = (array.cast(pa.binary()) for array in plaintexts.flatten())
    is_valid = pc.and_(values.is_valid(), masks.is_valid())
    values, masks = values.filter(is_valid), masks.filter(is_valid)
    size = values.total_values_length
    xored = np.bitwise_xor(
        *(
            np.frombuffer(array.buffers()[2] or b"", np.uint8, size)
            for array in (values, masks)
        )
    )
    unmasked = pa.Array.from_buffers(
        pa.binary(), len(values), [None, values.buffers()[1], pa.py_buffer(xored)]
    )
    return pc.replace_with_mask(
        pa.nulls(len(plaintexts), pa.binary()), is_valid, unmasked
    )


def _decode(
    df: DataFrame,
    input_col: str,
    parse: Callable[[ByteSpans], FieldSpans],
    fields: Sequence[str],
) -> DataFrame:
    passthrough_fields = [
        column
        for column in df.schema
        if column.name != input_col or input_col in fields
    ]
    decoded_schema = StructType.fromDDL(
        ", ".join(
            [
                "fault string",
                *(
                    f"{name} {MESSAGE_FIELDS[name]}"
                    for name in fields
                    if name != input_col
                ),
            ]
        )
    )
    passthrough_names = [column.name for column in passthrough_fields]
    arrow_types = {
        column.name: to_arrow_type(column.dataType) for column in decoded_schema[1:]
    }

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            payloads = ByteSpans.of(
                unmask(batch[input_col])
                if input_col == "plaintext"
                else batch[input_col]
            )
            field_spans = parse(payloads)
            result = {name: batch[name] for name in passthrough_names}
            result["fault"] = pa.array(_FAULT_REASONS).take(payloads.faults)
            for name, arrow_type in arrow_types.items():
                spans, convert = field_spans[name]
                result[name] = _scatter_values(
                    convert(spans), spans.row, payloads.faults == 0
                ).cast(arrow_type)
            yield pa.record_batch(result)

    return df.mapInArrow(
        decode_batches, StructType([*passthrough_fields, *decoded_schema])
    )


def decode_packets(packets: DataFrame, *fields: str) -> DataFrame:
    """Decode ``payload`` into ``fault`` and the requested ``MESSAGE_FIELDS``, dropping it unless also requested.

    ``fault`` is null if the payload is exactly one well-formed SNMP message. Otherwise it is the first
    error encountered: ``empty``, ``bad_header``, ``bad_length``, ``unknown_pdu`` or ``bad_body``. The
    whole message is always validated, but only the requested fields are converted and returned.
    """
    return _decode(packets, "payload", _parse_message, fields)


def decode_plaintexts(df: DataFrame, *fields: str) -> DataFrame:
    """Decode the scoped PDU in each masked ``plaintext`` like ``decode_packets``, ignoring trailing cipher padding."""
    return _decode(df, "plaintext", _parse_scoped_pdu, fields)


# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(ber)
cloudpickle.register_pickle_by_value(sys.modules[__name__])
