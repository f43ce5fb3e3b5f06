"""Per-text character, word, line and repetition counts used for quality scoring."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from linkmeter.llm.batches import (
    EncodedWords,
    concat_to_bytes,
    apply_text_udf,
    splitmix64,
    to_struct_array,
    dictionary_encode_words,
)

_WINDOW_WORDS = 5
_SHORT_WORD_CHARS = 3

# Byte categories. If a byte is listed more than once, the last category takes precedence.
_BYTE_KINDS = {
    "other": range(256),
    "blank": b" \t\n\x0b\x0c\r",
    "continuation": range(0x80, 0xC0),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_exclamations": b"!?",
    "n_symbols": b"#*$%&|<>",
}

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_top_word",
    "n_short_words",
    "n_capitals",
    "n_digits",
    "n_punctuation",
    "n_exclamations",
)


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    byte_to_kind = np.zeros(256, np.uint8)
    for kind, byte_values in enumerate(_BYTE_KINDS.values()):
        byte_to_kind[list(byte_values)] = kind
    byte_lengths = pc.binary_length(texts).to_numpy()
    bin_ids = np.repeat(np.arange(len(texts)) * len(_BYTE_KINDS), byte_lengths)
    bin_ids += np.frombuffer(
        concat_to_bytes(texts).translate(byte_to_kind.tobytes()), np.uint8
    )
    histogram = np.bincount(bin_ids, minlength=len(texts) * len(_BYTE_KINDS)).reshape(
        len(texts), -1
    )
    counts = dict(zip(_BYTE_KINDS, histogram.T))
    return counts | {
        "word_chars": byte_lengths - counts["blank"] - counts["continuation"]
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.greater(
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())), 0
    )
    text_ids = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    n_lines = np.bincount(text_ids, minlength=len(texts))
    n_distinct = np.bincount(
        np.unique(text_ids << 32 | codes) >> 32, minlength=len(texts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _in_repeated_window(words: EncodedWords) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    starts = np.flatnonzero(
        words.owners[: 1 - _WINDOW_WORDS] == words.owners[_WINDOW_WORDS - 1 :]
    )
    ngram_hashes = words.owners[starts].astype(np.uint64)
    for offset in range(_WINDOW_WORDS):
        ngram_hashes = splitmix64(ngram_hashes) + words.codes[starts + offset].astype(
            np.uint64
        )
    _, ngram_ids, frequencies = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[starts[frequencies[ngram_ids] > 1, None] + np.arange(_WINDOW_WORDS)] = (
        True
    )
    return is_repeated


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = dictionary_encode_words(texts)
    text_word_keys, frequencies = np.unique(
        words.owners << 32 | words.codes, return_counts=True
    )
    max_frequency = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequency, text_word_keys >> 32, frequencies)
    is_short = pc.utf8_length(words.distinct).to_numpy() <= _SHORT_WORD_CHARS
    return {
        "n_words": words.sizes,
        "n_distinct_words": np.bincount(text_word_keys >> 32, minlength=len(texts)),
        "n_top_word": max_frequency,
        "n_short_words": np.bincount(
            words.owners[is_short[words.codes]], minlength=len(texts)
        ),
        "n_repeat_words": np.bincount(
            words.owners[_in_repeated_window(words)], minlength=len(texts)
        ),
    }


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    counts = _character_counts(texts) | _line_counts(texts) | _word_counts(texts)
    return {name: counts[name].astype(np.int64) for name in COUNT_FIELDS}


def text_counts(text: Column) -> Column:
    """Return a struct of ``COUNT_FIELDS`` for a non-null text. All counts are 0 if it has no words.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Symbols are
    ``#*$%&|<>``. Blank lines are ignored; ``n_dup_lines`` counts duplicates of an earlier line.
    ``n_repeat_words`` counts the words covered by a repeated 5-gram, including its first
    occurrence. ``n_top_word`` is the frequency of the most common word.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_FIELDS)
    return apply_text_udf(
        lambda texts: to_struct_array(**count_texts(texts)), schema, text
    )
