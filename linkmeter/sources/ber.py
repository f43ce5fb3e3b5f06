"""Vectorized parsing and decoding of BER elements across the payloads of an Arrow batch."""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from decimal import Decimal

import numpy as np
import pyarrow as pa

# Default fault code, recorded unless the caller passes a more specific one.
MALFORMED = 1

_MARGIN = 128


class ByteSpans:
    """Byte spans in a shared buffer, with ``row`` holding the payload index of each span.

    Parsing never raises. A malformed element yields an empty span and is recorded in the shared
    ``faults`` array, which keeps only the first fault per payload.
    """

    def __init__(self, data, faults, row, start, end, tag):
        self.data, self.faults = data, faults
        self.row = row
        self.start = start
        self.end = end
        self.tag = tag

    @classmethod
    def of(cls, payloads: pa.Array) -> ByteSpans:
        """Create one span per payload, over a padded copy of the buffer so lookahead stays in bounds."""
        payloads = payloads.fill_null(b"").cast(pa.large_binary())
        _, offsets, content = payloads.buffers()
        bounds = (
            np.frombuffer(offsets, np.int64)[payloads.offset :][: len(payloads) + 1]
            + _MARGIN
        )
        data = np.pad(np.frombuffer(content or b"", np.uint8), _MARGIN)
        row = np.arange(len(payloads))
        return cls(
            data,
            np.zeros(len(row), np.int8),
            row,
            bounds[:-1],
            bounds[1:],
            np.zeros_like(row),
        )

    @property
    def size(self) -> np.ndarray:
        return self.end - self.start

    @property
    def next_byte(self) -> np.ndarray:
        return self.data[self.start]

    def __getitem__(self, index) -> ByteSpans:
        arrays = (self.row, self.start, self.end, self.tag)
        return ByteSpans(self.data, self.faults, *(array[index] for array in arrays))

    @contextmanager
    def part(self, mask: np.ndarray) -> Iterator[ByteSpans]:
        """Yield the spans selected by ``mask`` and copy their read positions back on exit."""
        subset = self[mask]
        yield subset
        self.start[mask] = subset.start

    def require(self, condition: np.ndarray, fault: int = MALFORMED) -> ByteSpans:
        failed_rows = self.row[~condition]
        self.faults[failed_rows[self.faults[failed_rows] == 0]] = fault
        return self

    def take(
        self, tag: int | None = None, last: bool = False, fault: int = MALFORMED
    ) -> ByteSpans:
        """Consume the next element of every span and return the spans of their contents."""
        actual_tag = self.next_byte.astype(np.int64)
        length = self.data[self.start + 1].astype(np.int64)
        is_valid = length != 0x80
        length_bytes = np.where(length > 0x80, length - 0x80, 0)
        length[length_bytes > 0] = 0
        length_bytes = np.minimum(length_bytes, self.size)
        for i in range(length_bytes.max(initial=0)):
            pending = np.flatnonzero(length_bytes > i)
            length[pending] = np.minimum(
                length[pending] * 256 + self.data[self.start[pending] + 2 + i], 2**40
            )
        start = self.start + 2 + length_bytes
        end = start + length
        is_valid &= (end == self.end) if last else (end <= self.end)
        if tag is not None:
            is_valid &= actual_tag == tag
        self.require(is_valid, fault)
        start, self.start = np.where(is_valid, start, self.end), np.where(
            is_valid, end, self.end
        )
        return ByteSpans(
            self.data,
            self.faults,
            self.row,
            start,
            self.start.copy(),
            actual_tag * is_valid,
        )

    def take_all(self, tag: int) -> ByteSpans:
        """Consume all remaining elements; the result is in buffer order."""
        remaining = self[self.size > 0]
        elements = [remaining[:0]]
        while len(remaining.row):
            elements.append(remaining.take(tag))
            remaining = remaining[remaining.size > 0]
        arrays = np.hstack(
            [(spans.row, spans.start, spans.end, spans.tag) for spans in elements]
        )
        return ByteSpans(self.data, self.faults, *arrays)[
            np.argsort(arrays[0], kind="stable")
        ]

    def unsigned(self) -> np.ndarray:
        """Decode the low 64 bits of each span as a big-endian unsigned integer."""
        words = (
            np.lib.stride_tricks.sliding_window_view(self.data, 8)[self.end - 8]
            .view(">u8")
            .ravel()
        )
        unused_bits = (64 - 8 * np.minimum(self.size, 8)).astype(np.uint64)
        return words << unused_bits >> unused_bits

    def signed(self) -> np.ndarray:
        unused_bits = 64 - 8 * np.minimum(self.size, 8)
        return self.unsigned().view(np.int64) << unused_bits >> unused_bits

    def fits_64_bits(self) -> np.ndarray:
        fits = self.size <= 8
        excess_bounds = np.column_stack(
            [self.start[~fits], self.end[~fits] - 8]
        ).ravel()
        fits[~fits] = np.maximum.reduceat(self.data, excess_bounds)[::2] == 0
        return fits

    def octets(self) -> pa.Array:
        """Extract the bytes of each span by viewing the buffer as an array of alternating spans and gaps."""
        bounds = np.append(np.column_stack([self.start, self.end]), len(self.data))
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        with_gaps = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def _rendered(self, decode: Callable[[bytes], str | None]) -> pa.Array:
        """Convert the spans to strings, calling ``decode`` once per distinct value."""
        encoded = self.octets().dictionary_encode()
        return pa.array(
            [decode(raw) for raw in encoded.dictionary.to_pylist()], pa.string()
        ).take(encoded.indices)

    def texts(self) -> pa.Array:
        return self._rendered(lambda raw: raw.decode(errors="replace"))

    def oids(self) -> pa.Array:
        return self._rendered(_decode_oid)

    def addresses(self) -> pa.Array:
        return self._rendered(
            lambda raw: str(ipaddress.ip_address(raw)) if len(raw) in (4, 16) else None
        )


def _decode_oid(raw: bytes) -> str:
    if not raw:
        return ".0"
    arcs, arc = list(divmod(raw[0], 40)), 0
    for byte in raw[1:]:
        arc = arc << 7 | byte & 0x7F
        if byte < 0x80:
            arcs.append(arc)
            arc = 0
    # Format via Decimal, since a malicious packet could exceed Python's int-to-str digit limit.
    return "".join(f".{Decimal(arc)}" for arc in arcs)
