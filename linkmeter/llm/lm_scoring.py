"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

A text's tokens are its ASCII-lowercased words followed by one end token. N-grams are identified by
64-bit hashes, and the filter is sharded by hash range. Tasks pre-aggregate their n-gram counts before
the shuffle, so frequent n-grams cause no skew and shards stay balanced.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmeter.llm.batches import (
    sizes_to_offsets,
    concat_to_bytes,
    hash_texts,
    buffer_results,
    to_list_array,
    apply_text_udf,
    configure_arrow_batch_size,
    split_batches_by_key,
    splitmix64,
    slice_bounds,
    to_struct_array,
    text_slices,
    dictionary_encode_words,
)
from linkmeter.llm.bloom import LogFrequencyCode
from linkmeter.llm.frames import (
    row_key,
    sanitize_text,
    with_struct_fields,
    join_results,
)
from linkmeter.scratch import materialize

_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
# Words never contain a space, so none can collide with the end token.
_END_TOKEN = b" "
_SMOOTHING_COUNT = 0.5
# Witten-Bell smoothing needs the number of distinct words seen after a context. Heaps' law estimates
# it from the context's count as factor * count ** exponent, which avoids storing it.
_HEAPS_FACTOR, _HEAPS_EXPONENT = 8.0, 0.75


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model stored as one row per shard, plus token totals from training.

    Each shard holds its Bloom filter ``bits`` and its unigram hashes (``words``) with their exact ``counts``.
    """

    shards: DataFrame
    n_shards: int
    n_bytes: int
    order: int
    code: LogFrequencyCode
    train_tokens: int
    vocabulary: int


class _NGrams(NamedTuple):
    """The n-grams of a batch of texts: ``keys[codes[n - 1, i]]`` ends at token ``i`` if ``exists[n - 1, i]``."""

    keys: np.ndarray
    counts: np.ndarray
    codes: np.ndarray
    exists: np.ndarray
    bounds: np.ndarray


def _extract_ngrams(texts: pa.Array, order: int) -> _NGrams:
    """Hash and count n-grams. Keys are even for unigrams and odd otherwise. An end token also starts the next text."""
    words = dictionary_encode_words(pc.ascii_lower(texts))
    hashes = (
        np.append(hash_texts(words.distinct), hash_texts(pa.array([_END_TOKEN]))).view(
            np.uint64
        )
        << 1
    )
    tokens = hashes[np.insert(words.codes, np.cumsum(words.sizes), len(words.distinct))]
    ngrams = [tokens]
    for _ in range(1, order):
        ngrams.append(splitmix64(splitmix64(np.roll(ngrams[-1], 1)) + tokens) | 1)
    bounds = sizes_to_offsets(words.sizes + 1)
    token_positions = np.arange(len(tokens)) - np.repeat(bounds[:-1], words.sizes + 1)
    exists = token_positions + 1 >= np.arange(order)[:, None]
    codes = np.zeros(exists.shape, np.int64)
    keys, codes[exists], counts = np.unique(
        np.stack(ngrams)[exists], return_inverse=True, return_counts=True
    )
    return _NGrams(keys, counts, codes, exists, bounds)


def _assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(n_shards) >> 32).view(np.int64)


def _pack_ranges(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each range of an array into a binary value to avoid shuffling one row per element."""
    offsets = (bounds * values.strides[0]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def _partition_by_shard(ngrams: _NGrams, n_shards: int) -> pa.RecordBatch:
    shard_ids, sizes = np.unique(
        _assign_shards(ngrams.keys, n_shards), return_counts=True
    )
    keys, counts = (
        _pack_ranges(values, sizes_to_offsets(sizes))
        for values in (ngrams.keys, ngrams.counts.astype(np.uint32))
    )
    return pa.record_batch({"shard": shard_ids, "keys": keys, "counts": counts})


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's sorted distinct keys and their total counts, merging one batch at a time."""
    keys = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    for batch in batches:
        batch_keys, codes = np.unique(
            np.frombuffer(concat_to_bytes(batch["keys"]), np.uint64),
            return_inverse=True,
        )
        batch_counts = np.bincount(
            codes, np.frombuffer(concat_to_bytes(batch["counts"]), np.uint32)
        ).astype(np.int64)
        idx = np.searchsorted(keys, batch_keys)
        is_new = idx == np.searchsorted(keys, batch_keys, "right")
        counts[idx[~is_new]] += batch_counts[~is_new]
        keys = np.insert(keys, idx[is_new], batch_keys[is_new])
        counts = np.insert(counts, idx[is_new], batch_counts[is_new])
    return keys, counts


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    order: int = 2,
    code: LogFrequencyCode = LogFrequencyCode(),
    shard_text_bytes: int = 2**24,
) -> LanguageModel:
    """Count and store all n-grams up to ``order``, without pruning.

    One shard is allocated per ``shard_text_bytes`` of text and per order, so the model grows with the
    corpus while the work per task stays constant. Duplicate rows are counted each time. A model fitted
    on empty input has an empty vocabulary.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(sanitize_text(text_col).alias("text"))
    (text_bytes,) = texts.agg(F.sum(F.octet_length("text") + 1)).first()
    n_shards = math.ceil((text_bytes or 1) * order / shard_text_bytes)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in text_slices(batch["text"]))
        return buffer_results(
            _partition_by_shard(_extract_ngrams(chunk, order), n_shards)
            for chunk in chunks
        )

    def build_shard(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = _sum_counts(batches)
        is_unigram = keys & 1 == 0
        shard = {
            "shard": group_key[0].as_py(),
            "bits": code.build(keys, counts),
            "words": keys[is_unigram].tobytes(),
            "counts": counts[is_unigram].tobytes(),
            "tokens": int(counts[is_unigram].sum()),
        }
        yield pa.RecordBatch.from_pylist([shard])

    shards = materialize(
        texts.mapInArrow(count_ngrams, "shard long, keys binary, counts binary")
        .groupBy("shard")
        .applyInArrow(
            build_shard,
            "shard long, bits binary, words binary, counts binary, tokens long",
        )
    )
    totals = shards.agg(
        F.sum("tokens"), F.sum(F.length("words")), F.sum(F.length("bits"))
    ).first()
    n_tokens, word_bytes, filter_bytes = (total or 0 for total in totals)
    n_bytes = filter_bytes + 2 * word_bytes + 16 * n_shards
    return LanguageModel(
        shards, n_shards, n_bytes, order, code, n_tokens, word_bytes // 8
    )


def _load_shards(shards: Iterable[Mapping], n_shards: int) -> dict[str, np.ndarray]:
    """Load rows of the shard table into flat arrays."""
    data = bytearray()
    words = bytearray()
    counts = bytearray()
    starts, sizes = np.zeros((2, n_shards), np.int64)
    for shard in shards:
        starts[shard["shard"]], sizes[shard["shard"]] = len(data), len(shard["bits"])
        data += shard["bits"]
        words += shard["words"]
        counts += shard["counts"]
    # Append a sentinel greater than every word hash to keep binary search results in bounds.
    words = np.frombuffer(words + b"\xff" * 8, np.uint64)
    counts = np.frombuffer(counts + bytes(8), np.int64)
    sort_order = np.argsort(words)
    filters = {"data": np.frombuffer(data, np.uint8), "starts": starts, "sizes": sizes}
    return filters | {"words": words[sort_order], "counts": counts[sort_order]}


def _lookup_counts(
    keys: np.ndarray, shard_data: Mapping[str, np.ndarray], code: LogFrequencyCode
) -> np.ndarray:
    """Return each key's estimated count from the Bloom filter and, for unigrams, its exact count."""
    shard_ids = _assign_shards(keys, len(shard_data["sizes"]))
    estimates = code.read(
        keys,
        shard_data["data"],
        shard_data["starts"][shard_ids],
        shard_data["sizes"][shard_ids],
    )
    exact_counts = np.zeros(len(keys))
    unigrams = np.flatnonzero(keys & 1 == 0)
    idx = np.searchsorted(shard_data["words"], keys[unigrams])
    exact_counts[unigrams] = np.where(
        shard_data["words"][idx] == keys[unigrams], shard_data["counts"][idx], 0
    )
    return np.column_stack([estimates, exact_counts])


def _compute_scores(
    ngrams: _NGrams, model_counts: np.ndarray, unigram_mass: float
) -> pa.StructArray:
    estimates = model_counts[:, 0][ngrams.codes]
    exact_counts = model_counts[:, 1][ngrams.codes[0]]
    counts = estimates[0]
    probability = (counts + _SMOOTHING_COUNT) / unigram_mass
    for estimate, exists in zip(estimates[1:], ngrams.exists[1:]):
        context_counts = np.roll(counts, 1) * exists
        # An n-gram cannot be more frequent than its prefix or suffix. Capping its count removes many false positives.
        counts = np.minimum(estimate, np.minimum(context_counts, counts))
        n_successors = _HEAPS_FACTOR * np.maximum(context_counts, 1) ** _HEAPS_EXPONENT
        probability = (counts + n_successors * probability) / (
            context_counts + n_successors
        )
    sum_per_text = functools.partial(np.add.reduceat, indices=ngrams.bounds[:-1])
    return to_struct_array(
        n_tokens=np.diff(ngrams.bounds),
        n_known=sum_per_text((exact_counts > 0).astype(np.int64)),
        base_score=sum_per_text(
            np.log10((exact_counts + _SMOOTHING_COUNT) / unigram_mass)
        ),
        score=sum_per_text(np.log10(np.minimum(probability, 1))),
    )


def _unigram_mass(model: LanguageModel) -> float:
    return model.train_tokens + _SMOOTHING_COUNT * (model.vocabulary + 1)


def _score_by_broadcast(text: Column, model: LanguageModel) -> Column:
    order = model.order
    code = model.code
    unigram_mass = _unigram_mass(model)
    broadcast_shards = model.shards.sparkSession.sparkContext.broadcast(
        _load_shards(model.shards.toLocalIterator(), model.n_shards)
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        ngrams = _extract_ngrams(texts, order)
        return _compute_scores(
            ngrams,
            _lookup_counts(ngrams.keys, broadcast_shards.value, code),
            unigram_mass,
        )

    return apply_text_udf(score_batch, _SCORE_SCHEMA, text)


def _score_by_shuffle(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Score chunks of ``(key, text)`` rows, shuffling each chunk's distinct n-grams to their shards for lookup."""
    order = model.order
    code = model.code
    n_shards = model.n_shards
    unigram_mass = _unigram_mass(model)

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slice_bounds(pc.binary_length(batch["text"]).to_numpy()):
                yield pa.record_batch(
                    {
                        "rows": to_list_array(
                            batch.to_struct_array(), np.array([start, end])
                        )
                    }
                )

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_key(batches, "parcel"):
            probes = _partition_by_shard(
                _extract_ngrams(chunk["rows"].flatten().field("text"), order), n_shards
            )
            yield probes.drop_columns("counts").append_column(
                "parcel", pa.repeat(chunk["parcel"][0], len(probes))
            )

    def probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_cache = {}
        for batch in split_batches_by_key(batches, "shard", "is_question"):
            shard_id = batch["shard"][0].as_py()
            if not batch["is_question"][0].as_py():
                shard_cache = {
                    shard_id: _load_shards([batch.to_pylist()[0] | {"shard": 0}], 1)
                }
                continue
            counts = _lookup_counts(
                np.frombuffer(concat_to_bytes(batch["keys"]), np.uint64),
                shard_cache.get(shard_id) or _load_shards([], 1),
                code,
            )
            packed_counts = _pack_ranges(
                counts,
                sizes_to_offsets(pc.binary_length(batch["keys"]).to_numpy() // 8),
            )
            yield batch.select(["parcel", "shard"]).append_column(
                "answers", packed_counts
            )

    def score_chunk(chunk: pa.Table, chunk_results: pa.Table) -> pa.Table:
        rows = chunk["rows"].combine_chunks().flatten()
        counts = np.frombuffer(
            concat_to_bytes(chunk_results.sort_by("shard")["answers"].combine_chunks())
        ).reshape(-1, 2)
        scores = _compute_scores(
            _extract_ngrams(rows.field("text"), order), counts, unigram_mass
        )
        return pa.Table.from_struct_array(scores).append_column(
            "key", rows.field("key")
        )

    chunks = materialize(
        texts.mapInArrow(
            pack_chunks, f"rows array<{texts.schema.simpleString()}>"
        ).withColumn("parcel", F.monotonically_increasing_id())
    )
    probe_results = (
        chunks.mapInArrow(build_probes, "shard long, keys binary, parcel long")
        .unionByName(model.shards, allowMissingColumns=True)
        .withColumn("is_question", F.col("parcel").isNotNull())
        .repartition("shard")
        .sortWithinPartitions("shard", "is_question")
        .mapInArrow(probe_shards, "parcel long, shard long, answers binary")
    )
    key_type = texts.schema["key"].dataType.simpleString()
    cogrouped = chunks.groupBy("parcel").cogroup(probe_results.groupBy("parcel"))
    return cogrouped.applyInArrow(
        score_chunk, f"{_SCORE_SCHEMA}, key {key_type}"
    ).dropDuplicates(["key"])


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_broadcast_bytes: int = 192 * 2**20,
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` to every row.

    ``score`` is the log10 probability of the whole text, interpolated across all orders using counts
    from the Bloom filter. ``base_score`` is a baseline without the filter's error, computed from exact
    unigram counts with add-0.5 smoothing. ``n_known`` counts the tokens that were seen in training.
    A null or empty text is a single end token. A model fitted on empty input returns 0 for both scores.

    The model is broadcast if its measured size fits ``max_broadcast_bytes``. Otherwise it stays
    distributed and the probes are shuffled to its shards; the scores are the same either way.
    """
    configure_arrow_batch_size(docs.sparkSession)
    text = sanitize_text(text_col)
    if model.n_bytes <= max_broadcast_bytes:
        return with_struct_fields(docs, _score_by_broadcast(text, model))
    key = row_key(id_col, text)
    return join_results(
        docs,
        key,
        _score_by_shuffle(docs.select(key.alias("key"), text.alias("text")), model),
    )
