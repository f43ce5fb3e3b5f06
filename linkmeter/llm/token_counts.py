"""Exact token counts, with large texts split into overlapping chunks and encoded in parallel.

A boundary between two chunks is aligned if both encode the character at the boundary into the same
unit, and that unit touches neither chunk's truncated edge. Tokens up to the boundary then come from
the left chunk and the rest from the right one. The result matches encoding the full text:

- For SentencePiece BPE, a unit is a token. A token sequence is the encoding of its text if and only
  if the same holds for each adjacent pair (Berglund and van der Merwe, NCMA 2023), and after
  merging at a shared token every adjacent pair comes from one of the chunks.
- For ``tokenizers`` files, a unit is a pre-token. Pre-tokens are encoded independently, and
  pre-tokenization proceeds identically from the start of any pre-token.

Both cases assume that normalization needs no context beyond the overlap.
"""

from __future__ import annotations

import bisect
import functools
from collections.abc import Callable, Iterator

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkmeter.functions.columns import is_true
from linkmeter.llm.batches import configure_arrow_batch_size, text_slices
from linkmeter.llm.frames import row_key, sanitize_text, join_results
from linkmeter.llm.vocabularies import read_vocabulary
from linkmeter.scratch import materialize_with_count

_OVERLAP_GROWTH_FACTOR = 8
_CHUNK_RESULT_TYPE = pa.struct(
    {"head": pa.list_(pa.int32()), "tail": pa.list_(pa.int32()), "tokens": pa.int64()}
)


class _SentencePiece:
    def __init__(self, model: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def count(self, text: str) -> int:
        return len(self._processor.encode(text))

    def unit_starts(self, text: str) -> list[int]:
        return [
            start
            for start, _ in self._processor.encode_as_offset_mapping(text)["offsets"]
        ]


class _TokenizerJson:
    def __init__(self, model: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Disable post-processing, which only adds special tokens and trims offsets.
        self._tokenizer.post_processor = tokenizers.processors.Sequence([])

    def count(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def unit_starts(self, text: str) -> list[int]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        word_starts = {}
        return [
            word_starts.setdefault(word, start)
            for word, (start, _) in zip(encoding.word_ids, encoding.offsets)
        ]


TokenizerLoader = Callable[[], _SentencePiece | _TokenizerJson]


def _count_unchunked(load_tokenizer: TokenizerLoader, text: Column) -> Column:
    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer()
        for batch in batches:
            for texts in text_slices(batch):
                yield pa.array(map(tokenizer.count, texts.to_pylist()), pa.int64())

    return F.arrow_udf(count_batch_tokens, "long")(text)


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts into chunks of ``stride`` bytes plus overlap. Boundary offsets are null at a text's start and end."""
    n_bytes = F.length("data").cast("long")
    start = F.col("start")
    chunk_start = F.greatest(start - overlap, F.lit(0))
    chunk_end = F.least(start + stride + overlap, n_bytes)
    chunk = F.struct(
        F.substring(
            "data", (chunk_start + 1).cast("int"), (chunk_end - chunk_start).cast("int")
        ).alias("data"),
        F.when(start > 0, start - chunk_start).alias("head"),
        F.when(start + stride < n_bytes, start + stride - chunk_start).alias("tail"),
        (chunk_start > 0).alias("cut_left"),
        (chunk_end < n_bytes).alias("cut_right"),
    )
    starts = F.explode(
        F.sequence(F.lit(0).cast("long"), n_bytes - 1, F.lit(stride).cast("long"))
    )
    return texts.withColumn("start", starts).select(
        "key", "start", chunk.alias("chunk")
    )


def _encode_chunk(tokenizer: _SentencePiece | _TokenizerJson, chunk: dict) -> dict:
    """Return the token count between a chunk's boundaries and each boundary unit's span (None if at a truncated edge)."""
    text = chunk["data"].decode(errors="ignore")
    starts = tokenizer.unit_starts(text)
    edges = [0, *starts, len(text)]

    def locate_boundary(byte_offset: int) -> tuple[int, list[int] | None]:
        char_offset = len(chunk["data"][:byte_offset].decode(errors="ignore"))
        token_index = bisect.bisect_right(starts, char_offset)
        left, right = edges[token_index : token_index + 2]
        at_truncated_edge = (chunk["cut_left"] and left == 0) or (
            chunk["cut_right"] and right == len(text)
        )
        return token_index, (
            None if at_truncated_edge else [left - char_offset, right - char_offset]
        )

    start_index, head_span = (
        (0, None) if chunk["head"] is None else locate_boundary(chunk["head"])
    )
    end_index, tail_span = (
        (len(starts), None) if chunk["tail"] is None else locate_boundary(chunk["tail"])
    )
    return {"head": head_span, "tail": tail_span, "tokens": end_index - start_index}


def _merge_chunk_counts(
    load_tokenizer: TokenizerLoader, chunks: DataFrame
) -> DataFrame:
    """Encode chunks and aggregate per text: ``n_tokens``, ``n_chunks`` and whether all boundaries are ``aligned``."""

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer()
        for batch in batches:
            yield pa.array(
                [_encode_chunk(tokenizer, chunk.as_py()) for chunk in batch],
                _CHUNK_RESULT_TYPE,
            )

    encoded = F.arrow_udf(
        encode_batches, "head array<int>, tail array<int>, tokens long"
    )("chunk")
    chunk_counts = (
        chunks.repartition("key", "start")
        .withColumn("chunk", encoded)
        .select("key", "start", "chunk.*")
    )
    previous_tail = F.lag("tail").over(Window.partitionBy("key").orderBy("start"))
    return (
        chunk_counts.distinct()
        .withColumn(
            "aligned", (F.col("start") == 0) | is_true(F.col("head") == previous_tail)
        )
        .groupBy("key")
        .agg(
            F.sum("tokens").alias("n_tokens"),
            F.count("*").alias("n_chunks"),
            F.bool_and("aligned").alias("aligned"),
        )
    )


def _count_in_chunks(
    load_tokenizer: TokenizerLoader, texts: DataFrame, chunk_bytes: int, overlap: int
) -> DataFrame:
    """Count tokens in chunks, retrying misaligned texts with a larger overlap.

    Chunks grow with large overlaps, so each pass is linear and a text at worst ends up in one chunk.
    """
    results, pending = [], texts
    while True:
        counts = _merge_chunk_counts(
            load_tokenizer,
            _split_into_chunks(pending, max(chunk_bytes, 2 * overlap), overlap),
        )
        counts, n_misaligned = materialize_with_count(
            counts, (~F.col("aligned")).cast("int")
        )
        results.append(counts.filter("aligned").drop("aligned"))
        if not n_misaligned:
            return functools.reduce(DataFrame.unionByName, results)
        pending = texts.join(counts.filter("not aligned"), "key", "left_semi")
        overlap *= _OVERLAP_GROWTH_FACTOR


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_bytes: int = 2**15,
    overlap_bytes: int = 256,
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``n_chunks`` to every row.

    The tokenizer is a SentencePiece BPE ``.model`` or a ``tokenizers`` ``.json``. No special tokens
    are added, and nothing is truncated or padded. A null or empty text has no tokens.

    Texts of up to ``chunk_bytes`` are encoded without a shuffle. Longer ones are chunked and shuffled.
    A text with a misaligned chunk boundary is retried with eight times the overlap.
    """
    if min(chunk_bytes, overlap_bytes) < 4:
        raise ValueError(
            "chunks and overlaps must be able to hold a character, which takes up to 4 bytes"
        )
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    broadcast_model = spark.sparkContext.broadcast(
        read_vocabulary(spark, tokenizer_path)
    )
    tokenizer_cls = (
        _TokenizerJson if tokenizer_path.endswith(".json") else _SentencePiece
    )

    def load_tokenizer() -> _SentencePiece | _TokenizerJson:
        return tokenizer_cls(broadcast_model.value)

    text = sanitize_text(text_col)
    n_bytes = F.octet_length(text).cast("long")
    key = row_key(id_col, text)
    unchunked_cols = {
        "n_tokens": _count_unchunked(load_tokenizer, text),
        "n_chunks": F.lit(1).cast("long"),
    }
    large_docs = docs.filter(n_bytes > chunk_bytes)
    large_texts = large_docs.select(key.alias("key"), text.cast("binary").alias("data"))
    chunked = join_results(
        large_docs,
        key,
        _count_in_chunks(load_tokenizer, large_texts, chunk_bytes, overlap_bytes),
    )
    return (
        docs.filter(n_bytes <= chunk_bytes)
        .withColumns(unchunked_cols)
        .union(chunked)
        .withColumn("n_bytes", n_bytes)
    )
