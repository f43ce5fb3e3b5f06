"""Near-duplicate text detection using SimHash fingerprints and exact search with multi-index hashing.

Fingerprints within a small Hamming distance are even closer in at least one segment (Norouzi,
Punjani and Fleet, CVPR 2012). Each segment is therefore indexed by value, each entry probes the
values in a small Hamming ball around its own, and candidates are verified on all 64 bits.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmeter.functions.columns import integer_divide
from linkmeter.llm.batches import (
    sizes_to_offsets,
    concat_to_bytes,
    apply_text_udf,
    configure_arrow_batch_size,
    split_words,
)
from linkmeter.llm.duplicates import union_pairs, with_component_min_key
from linkmeter.llm.frames import row_key, lookup_rows, sanitize_text, join_results
from linkmeter.operators.skew import with_row_number
from linkmeter.scratch import materialize, materialize_with_count

_BITS, _SEED = 64, 42
# Split skewed buckets into tiles of this many fingerprints to spread comparisons across the cluster.
_TILE = 1024
# Tile pairs needing at most this many comparisons are dropped in the join itself if they have no match.
_CHEAP_COMPARISONS = 64
# A probe is a shuffled row, which costs about as much as this many comparisons.
_PROBE_COST = 50


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the 64-bit SimHash of a text: a bit is set if it is set in over half of the shingle hashes.

    Shingles are word n-grams, ASCII-lowercased, joined by spaces and hashed with XXH64. A text shorter
    than ``shingle_words`` is a single shingle, and a text without words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words, doc_indices = split_words(pc.ascii_lower(texts))
        data = concat_to_bytes(words, b" ")
        offsets = sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)
        doc_bounds = sizes_to_offsets(np.bincount(doc_indices, minlength=len(texts)))
        word_indices = np.arange(len(words))
        shingle_starts = np.flatnonzero(
            (word_indices + shingle_words <= doc_bounds[doc_indices + 1])
            | (word_indices == doc_bounds[doc_indices])
        )
        doc_indices = doc_indices[shingle_starts]
        byte_starts = offsets[shingle_starts]
        byte_ends = (
            offsets[
                np.minimum(shingle_starts + shingle_words, doc_bounds[doc_indices + 1])
            ]
            - 1
        )
        shingles = map(
            data.__getitem__, map(slice, byte_starts.tolist(), byte_ends.tolist())
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)),
            "<u8",
            len(shingle_starts),
        )

        byte_to_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        ).astype(float)
        bit_counts = [
            np.bincount(doc_indices * 256 + byte, minlength=len(texts) * 256).reshape(
                -1, 256
            )
            @ byte_to_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority_bits = (
            2 * np.hstack(bit_counts)
            > np.bincount(doc_indices, minlength=len(texts))[:, None]
        )
        return pa.array(
            np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
        )

    return apply_text_udf(compute_fingerprints, "long", text)


class _Segment(NamedTuple):
    bits: range
    radius: int

    def ball_size(self) -> int:
        return sum(math.comb(len(self.bits), flips) for flips in range(self.radius + 1))

    def ball(self) -> list[int]:
        flips = itertools.chain.from_iterable(
            itertools.combinations(self.bits, n) for n in range(self.radius + 1)
        )
        return list(map(_mask, flips))


def _mask(bits: range | tuple[int, ...]) -> int:
    return int.from_bytes(sum(1 << bit for bit in bits).to_bytes(8), signed=True)


def _segments(n_segments: int, max_distance: int) -> list[_Segment]:
    """Split the fingerprint bits into segments such that ``sum(radius + 1) > max_distance``.

    This guarantees that every pair within ``max_distance`` is within the radius of at least one segment.
    """
    segment_bounds = itertools.pairwise(
        _BITS * i // n_segments for i in range(n_segments + 1)
    )
    return [
        _Segment(range(*bounds), (max_distance - i) // n_segments)
        for i, bounds in enumerate(segment_bounds)
    ]


def choose_segment_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the segment count with the lowest estimated search cost.

    Fewer segments mean larger Hamming balls, and more mean larger buckets. Larger inputs favor fewer segments.
    """

    def estimate_cost(n_segments: int) -> float:
        segments = _segments(n_segments, max_distance)
        return sum(
            segment.ball_size()
            * (_PROBE_COST + n_fingerprints / 2 ** len(segment.bits))
            for segment in segments
        )

    return min(range(1, min(max_distance + 1, _BITS) + 1), key=estimate_cost)


def _long_array_literal(values: list[int]) -> Column:
    return F.lit(np.array(values, np.int64))


def hamming_links(nodes: DataFrame, max_distance: int, n_segments: int) -> DataFrame:
    """Return edges ``(node, other)`` between the distinct fingerprints in ``node``.

    The edges produce the same connected components as linking every pair within ``max_distance``.
    """
    segments = _segments(n_segments, max_distance)
    entries = nodes.select(
        "node",
        F.posexplode(
            _long_array_literal([_mask(segment.bits) for segment in segments])
        ).alias("segment", "mask"),
    )
    entries = entries.select(
        "node", "segment", F.col("node").bitwiseAND(F.col("mask")).alias("value")
    )
    index_table = materialize(
        with_row_number(entries, ["segment", "value"], ["node"], "nth")
        .groupBy("segment", "value", integer_divide("nth", _TILE).alias("tile"))
        .agg(F.collect_list("node").alias("found"))
    )

    # Only the earlier tile of a pair probes the other, so each pair is compared once.
    hamming_ball = F.array(
        *(_long_array_literal(segment.ball()) for segment in segments)
    )[F.col("segment")]
    flips = F.col("flips")
    probe_value = F.col("value").bitwiseXOR(F.col("flips"))
    probes = index_table.withColumn("flips", F.explode(hamming_ball)).filter(
        (probe_value > F.col("value")) | ((flips == 0) & (F.size("found") > 1))
    )
    from_tile = F.when(flips == 0, F.col("tile")).otherwise(0)
    probes = probes.select(
        "segment",
        probe_value.alias("value"),
        from_tile.alias("from_tile"),
        F.col("found").alias("asking"),
    )

    def has_match(query: Column) -> Column:
        return F.exists(
            "found",
            lambda candidate: F.bit_count(query.bitwiseXOR(candidate)).between(
                1, max_distance
            ),
        )

    is_large = F.size("asking") * F.size("found") > _CHEAP_COMPARISONS
    tile_pairs = probes.join(index_table, ["segment", "value"]).filter(
        (F.col("tile") >= F.col("from_tile"))
        & (is_large | F.exists("asking", has_match))
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            edges = []
            for pair in zip(batch["asking"], batch["found"]):
                queries, candidates = (tile.values.to_numpy() for tile in pair)
                left, right = np.nonzero(
                    np.bitwise_count((queries[:, None] ^ candidates).view(np.uint64))
                    <= max_distance
                )
                fingerprints = np.concatenate([queries, candidates])
                roots = np.arange(len(fingerprints))
                union_pairs(roots, left, len(queries) + right)
                edges.append(
                    np.stack([fingerprints, fingerprints[roots]])[
                        :, fingerprints != fingerprints[roots]
                    ]
                )
            yield pa.record_batch(list(np.hstack(edges)), names=["node", "other"])

    return (
        tile_pairs.select("asking", "found")
        .hint("rebalance")
        .mapInArrow(verify_candidates, "node long, other long")
    )


def _compute_groups(
    docs: DataFrame, key: Column, text: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each distinct ``key`` with its fingerprint as ``node`` and its group's minimum key as ``first``."""
    if shingle_words < 1 or not 0 <= max_distance < _BITS:
        raise ValueError(
            "a shingle has at least one word, and the distance lies between 0 and 63"
        )
    configure_arrow_batch_size(docs.sparkSession)
    members = materialize(
        docs.select(
            key.alias("key"), fingerprint(text, shingle_words).alias("node")
        ).distinct()
    )
    nodes, n_nodes = materialize_with_count(members.select("node").distinct())
    return with_component_min_key(
        members,
        hamming_links(nodes, max_distance, choose_segment_count(n_nodes, max_distance)),
    )


def simhash_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Add ``fingerprint`` (16 hex digits) and ``component_id`` (the connected component's minimum id) to every row.

    Fingerprints are linked if they differ in at most ``max_distance`` bits, and no link is missed. Texts without
    words, including nulls, share fingerprint 0 and therefore form a group. ``component_id`` is null only
    if every id in the group is null.
    """
    text = sanitize_text(text_col)
    key = row_key(id_col, text)
    groups = _compute_groups(docs, key, text, shingle_words, max_distance)
    fingerprint_hex = F.lower(F.lpad(F.hex("node"), 16, "0"))
    return join_results(
        docs,
        key,
        groups.select(
            "key",
            fingerprint_hex.alias("fingerprint"),
            F.col("first.id").alias("component_id"),
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep exactly one row with the minimum id per ``simhash_groups`` group, even if ids or rows are duplicated."""
    text = sanitize_text(text_col)
    key = row_key(id_col, text)
    return lookup_rows(
        docs,
        key,
        _compute_groups(docs, key, text, shingle_words, max_distance)
        .filter("key = first")
        .select("key"),
    )
