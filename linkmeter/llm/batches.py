"""Helpers for processing Arrow batches. Memory usage scales with slice size rather than partition size."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPARK_HASH_SEED = 42
_SLICE_BYTES = 2**21
_MAX_BUFFER_BYTES = 2**29
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Result = TypeVar("Result", pa.Array, pa.RecordBatch)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to twice the slice size, unless the session already sets a limit.

    Spark's default suits small rows. With documents, a batch would be a whole partition, with several copies in memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 2 * _SLICE_BYTES)


def slice_bounds(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return consecutive row ranges of about ``_SLICE_BYTES`` bytes each. Rows are never split."""
    split_indices = (
        np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // _SLICE_BYTES)) + 1
    )
    return itertools.pairwise(
        [0, *split_indices.tolist(), len(sizes)] if len(sizes) else []
    )


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        texts[start:end]
        for start, end in slice_bounds(pc.binary_length(texts).to_numpy())
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column,
    bulky: bool = False,
) -> Column:
    """Apply a vectorized function that returns one result per text, in slices of a few megabytes."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        results = (func(texts) for batch in batches for texts in text_slices(batch))
        return buffer_results(results) if bulky else results

    return F.arrow_udf(process_batches, return_type)(text)


def buffer_results(results: Iterator[Result]) -> Iterator[Result]:
    """Buffer large results until the input is exhausted or the buffer limit is exceeded.

    A worker blocked on a write stops reading. If the socket to the JVM then fills up in both
    directions, it can hang permanently on some kernels.
    """
    buffer, buffered_bytes = [], 0
    for result in results:
        buffer.append(result)
        if (buffered_bytes := buffered_bytes + result.nbytes) > _MAX_BUFFER_BYTES:
            yield from buffer
            buffer, buffered_bytes = [], 0
    yield from buffer


def split_batches_by_key(
    batches: Iterator[pa.RecordBatch], *key_cols: str
) -> Iterator[pa.RecordBatch]:
    """Split each batch wherever the value of any key column changes."""
    for batch in filter(len, batches):
        key_changed = np.any(
            [np.diff(batch[name].to_numpy(zero_copy_only=False)) for name in key_cols],
            axis=0,
        )
        for start, end in itertools.pairwise(
            [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]
        ):
            yield batch[start:end]


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset in a contiguous buffer, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_to_bytes(texts: pa.Array, separator: bytes = b"") -> bytes:
    """Concatenate the texts into a single byte string."""
    return pc.binary_join(
        to_list_array(texts.cast(pa.binary()), np.array([0, len(texts)])), separator
    )[0].as_py()


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Hash each text, matching Spark's ``xxhash64``."""
    byte_strings = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = map(
        xxhash.xxh64_intdigest, byte_strings, itertools.repeat(SPARK_HASH_SEED)
    )
    return np.fromiter(hashes, np.uint64, len(byte_strings)).view(np.int64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a bijection on unsigned 64-bit values with full avalanche."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the words in order, with each word's parent text index."""
    word_lists = pc.ascii_split_whitespace(texts)
    non_empty = pc.greater(pc.binary_length(word_lists.flatten()), 0)
    return (
        word_lists.flatten().filter(non_empty),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded words from a batch of texts, so each distinct word is processed only once.

    Word ``i`` is ``distinct[codes[i]]`` and belongs to text ``owners[i]``; text ``t`` has ``sizes[t]`` words.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray


def dictionary_encode_words(texts: pa.Array) -> EncodedWords:
    words, text_indices = split_words(texts)
    encoded = words.dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )
