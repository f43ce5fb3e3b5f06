"""Byte-level byte-pair encoding (BPE) and decoding as Spark expressions.

Merges are applied by folding over a word's bytes with higher-order functions, with the ranks as a literal.
The corpus's distinct frequent words are encoded once and their token ids are broadcast as a cache.
All other words are encoded inline. Texts are therefore never shuffled, and the broadcast size is
bounded regardless of the number of distinct words.
"""

from __future__ import annotations

import base64
import json
import math
import zlib
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmeter.functions.columns import ColumnOrName
from linkmeter.llm.batches import (
    sizes_to_offsets,
    hash_texts,
    buffer_results,
    to_list_array,
    configure_arrow_batch_size,
    to_struct_array,
)
from linkmeter.llm.frames import sanitize_text
from linkmeter.llm.vocabularies import read_vocabulary
from linkmeter.scratch import materialize

# Pre-tokenization pattern expected by the published 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PIECES_PER_BUCKET = 3
# A single byte's symbol is the code point of its value. Longer pieces follow in rank order, skipping surrogates.
_BYTES, _SURROGATES = 256, range(0xD800, 0xE000)

Ranks = Mapping[bytes, int]


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file. Each line holds a base64-encoded piece and its rank, which is also its token id."""
    lines = filter(None, map(bytes.split, read_vocabulary(spark, path).splitlines()))
    ranks = {base64.b64decode(piece): int(rank) for piece, rank in lines}
    if any(bytes([value]) not in ranks for value in range(_BYTES)):
        raise ValueError(f"{path} lacks a rank for some single byte")
    return ranks


def _find_merge_pair(piece: bytes, ranks: Ranks) -> list[bytes]:
    """Recover the two pieces that merge into ``piece``, since rank files do not store merge pairs."""
    parts = [piece[idx : idx + 1] for idx in range(len(piece))]
    while len(parts) > 2:
        _, idx = min(
            (ranks.get(left + right, math.inf), idx)
            for idx, (left, right) in enumerate(pairwise(parts))
        )
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
    return parts


def _rank_to_symbol(rank: int) -> str:
    return chr(_BYTES + rank + len(_SURROGATES) * (_BYTES + rank >= _SURROGATES.start))


def _build_merge_lookup(ranks: Ranks, sentinel: str) -> Callable[[Column], Column]:
    """Build a lookup from a symbol pair to its merged symbol, which sorts by rank, or ``sentinel`` if it has none.

    The literal is a hash table whose buckets are strings of ``sentinel, left, right, merged`` entries. A Spark
    map literal would need a linear scan per lookup and add megabytes to every plan and task.
    """
    symbols = {
        piece: chr(piece[0]) if len(piece) == 1 else _rank_to_symbol(rank)
        for piece, rank in ranks.items()
    }
    buckets = [""] * (len(ranks) // _PIECES_PER_BUCKET + 1)
    for piece, merged in symbols.items():
        pair = "".join(symbols.get(part, "") for part in _find_merge_pair(piece, ranks))
        if len(pair) == 2:
            buckets[zlib.crc32(pair.encode()) % len(buckets)] += (
                sentinel + pair + merged
            )
    buckets_json = json.dumps(
        [bucket or sentinel for bucket in buckets],
        ensure_ascii=False,
        separators=(",", ":"),
    )
    hash_table = F.from_json(F.lit(buckets_json), "array<string>")

    def lookup_merge(pair: Column) -> Column:
        bucket = hash_table[(F.crc32(pair.cast("binary")) % len(buckets)).cast("int")]
        # Take the suffix after the pair. A miss returns the whole bucket, which starts with the sentinel.
        suffix = F.call_function(
            "substring_index", bucket, F.concat(F.lit(sentinel), pair), F.lit(-1)
        )
        return F.substring(suffix, 1, 1)

    return lookup_merge


def word_ids(word: Column, ranks: Ranks) -> Column:
    """Encode a single word as token ids.

    The fold starts from a string with one symbol per byte. Each step finds the lowest-ranked adjacent pair
    and merges all its occurrences from left to right, so even a very long run of one character takes few
    steps. This matches standard BPE when the vocabulary is ranked in training order.
    """
    sentinel = _rank_to_symbol(max(ranks.values()) + 1)
    lookup_merge = _build_merge_lookup(ranks, sentinel)
    byte_ids = F.lit(
        np.array([ranks[bytes([value])] for value in range(_BYTES)], np.int32)
    )
    # A fold cannot exit early. Nesting two lets the outer fold skip entire inner folds once merging is done.
    steps = F.sequence(
        F.lit(0), F.sqrt(F.least(F.octet_length(word), F.lit(len(ranks)))).cast("int")
    )

    def make_state(symbols: Column, done: bool) -> Column:
        return F.struct(symbols.alias("symbols"), F.lit(done).alias("done"))

    def repeat(initial_state: Column, step: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            steps,
            initial_state,
            lambda acc, _: F.when(acc["done"], acc).otherwise(step(acc)),
        )

    def merge_best_pair(state: Column) -> Column:
        symbols = state["symbols"]
        pairs = F.regexp_extract_all(symbols, F.lit("(?s)(?=(..))."), 1)
        best_merge = F.array_min(
            F.transform(pairs, lambda pair: F.concat(lookup_merge(pair), pair))
        )

        def apply_merge(merge: Column) -> Column:
            merged = F.replace(
                symbols, F.substring(merge, 2, 2), F.substring(merge, 1, 1)
            )
            return F.when(merge < sentinel, make_state(merged, False)).otherwise(
                make_state(symbols, True)
            )

        # Wrap the best merge in an array so that it is evaluated once rather than at every reference.
        return F.transform(F.array(best_merge), apply_merge)[0]

    def symbol_to_id(symbol: Column) -> Column:
        code_point = F.ascii(symbol)
        rank = code_point - F.when(code_point < _SURROGATES.start, _BYTES).otherwise(
            _BYTES + len(_SURROGATES)
        )
        return F.coalesce(F.get(byte_ids, code_point), rank)

    initial_state = make_state(F.decode(word.cast("binary"), "ISO-8859-1"), False)
    final_state = repeat(initial_state, lambda state: repeat(state, merge_best_pair))
    return F.transform(
        F.regexp_extract_all(final_state["symbols"], F.lit("(?s)."), 0), symbol_to_id
    )


def _frequent_words(words: DataFrame, max_bytes: int) -> DataFrame:
    """Return distinct words that occur more than once, dropping the lowest frequency bands to fit ``max_bytes``."""
    counts = words.groupBy("word").count().filter("count > 1")
    counts = materialize(
        counts.select("word", F.floor(4 * F.log2("count")).alias("band"))
    )
    # A cache entry holds the word's bytes, at most one four-byte id per byte, two offsets and a hash.
    bands = sorted(
        counts.groupBy("band")
        .agg(F.sum(5 * F.octet_length("word").cast("long") + 16))
        .collect()
    )
    while sum(size for _, size in bands) > max_bytes:
        bands.pop(0)
    return counts.filter(F.col("band").isin([band for band, _ in bands])).select("word")


def _build_encoding_cache(words: DataFrame, ranks: Ranks) -> list[pa.RecordBatch]:
    """Collect the words and their ``ids``, sorted by ``hash``. The empty word is added so the cache is never empty."""
    spark = words.sparkSession
    hashed = words.union(spark.sql("SELECT ''")).withColumn("hash", F.xxhash64("word"))
    ordered = hashed.repartitionByRange(
        spark.sparkContext.defaultParallelism, "hash"
    ).sortWithinPartitions("hash")
    return (
        ordered.withColumn("ids", word_ids(F.col("word"), ranks)).toArrow().to_batches()
    )


def _apply_encoding_cache(cache: pa.RecordBatch, documents: pa.Array) -> pa.Array:
    """Return each document's uncached words and the runs of cached ids before, between and after them."""
    words = documents.flatten()
    doc_offsets = sizes_to_offsets(pc.list_value_length(documents).to_numpy())
    encoded = words.dictionary_encode()
    positions = np.searchsorted(
        cache["hash"].to_numpy()[:-1], hash_texts(encoded.dictionary)
    )
    cache_indices = pc.if_else(
        pc.equal(cache["word"].take(positions), encoded.dictionary), positions, None
    )
    ids = cache["ids"].take(cache_indices).take(encoded.indices)
    misses = np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False))
    id_offsets = sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    miss_offsets = np.searchsorted(misses, doc_offsets)
    runs = to_list_array(
        ids.flatten(), id_offsets[np.sort(np.concatenate([doc_offsets, misses]))]
    )
    return to_struct_array(
        runs=to_list_array(runs, miss_offsets + np.arange(len(doc_offsets))),
        rare=to_list_array(words.take(misses), miss_offsets),
    )


def encode(
    docs: DataFrame,
    ranks: Ranks,
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    max_broadcast_bytes: int = 80 * 2**20,
) -> DataFrame:
    """Add ``token_ids`` to every row. A null or empty text gets an empty list.

    Each match of ``pattern`` is encoded independently, and special tokens are treated as ordinary text.
    Letter and number classes follow the JVM's Unicode version. The ids do not depend on
    ``max_broadcast_bytes``.
    """
    words = F.regexp_extract_all(sanitize_text(text_col), F.lit(f"(?U){pattern}"), 0)
    frequent_words = _frequent_words(
        docs.select(F.explode(words).alias("word")), max_broadcast_bytes
    )
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(
        _build_encoding_cache(frequent_words, ranks)
    )
    pa.default_memory_pool().release_unused()
    configure_arrow_batch_size(docs.sparkSession)

    def lookup_cached_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = pa.concat_batches(broadcast_cache.value)
        return buffer_results(
            _apply_encoding_cache(cache, documents) for documents in batches
        )

    def append_word_ids(run: Column, word: Column) -> Column:
        return F.when(word.isNull(), run).otherwise(
            F.concat(run, word_ids(word, ranks))
        )

    partially_encoded = docs.withColumn(
        "token_ids",
        F.arrow_udf(lookup_cached_ids, "runs array<array<int>>, rare array<string>")(
            words
        ),
    )
    return partially_encoded.withColumn(
        "token_ids",
        F.flatten(F.zip_with("token_ids.runs", "token_ids.rare", append_word_ids)),
    )


def decode(token_ids: ColumnOrName, ranks: Ranks) -> Column:
    """Decode a list of token ids to bytes. A null or unknown id becomes U+FFFD, and a null list returns null."""
    pieces: list[str | None] = [None] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = base64.b64encode(piece).decode()
    # Casts between binary and string preserve the bytes, and only strings can be concatenated in linear time.
    vocabulary = F.from_json(
        F.lit(json.dumps(pieces, separators=(",", ":"))), "array<binary>"
    ).cast("array<string>")
    return F.array_join(
        F.transform(token_ids, lambda token: F.get(vocabulary, token)), "", "�"
    ).cast("binary")
