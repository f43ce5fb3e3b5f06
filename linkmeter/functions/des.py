"""DES block decryption, vectorized over Arrow batches. Spark has no built-in DES support."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F


def _parse_bit_positions(text: str) -> np.ndarray:
    return np.array(text.split(), dtype=int) - 1


# Permutations, key shifts and S-boxes from FIPS 46-3, in the standard's order.
_INITIAL_PERMUTATION = _parse_bit_positions(
    """58 50 42 34 26 18 10 2  60 52 44 36 28 20 12 4  62 54 46 38 30 22 14 6  64 56 48 40 32 24 16 8
       57 49 41 33 25 17  9 1  59 51 43 35 27 19 11 3  61 53 45 37 29 21 13 5  63 55 47 39 31 23 15 7"""
)
_EXPANSION = np.array(
    [(4 * box + bit - 1) % 32 for box in range(8) for bit in range(6)]
)
_P_PERMUTATION = _parse_bit_positions(
    "16 7 20 21 29 12 28 17  1 15 23 26 5 18 31 10  2 8 24 14 32 27 3 9  19 13 30 6 22 11 4 25"
)
_PERMUTED_CHOICE_1 = _parse_bit_positions(
    """57 49 41 33 25 17  9  1 58 50 42 34 26 18  10 2 59 51 43 35 27  19 11 3 60 52 44 36
       63 55 47 39 31 23 15  7 62 54 46 38 30 22  14 6 61 53 45 37 29  21 13 5 28 20 12  4"""
)
_PERMUTED_CHOICE_2 = _parse_bit_positions(
    """14 17 11 24  1  5   3 28 15  6 21 10  23 19 12  4 26  8  16  7 27 20 13  2
       41 52 31 37 47 55  30 40 51 45 33 48  44 49 39 56 34 53  46 42 50 36 29 32"""
)
_KEY_SHIFTS = (1, 1, 2, 2, 2, 2, 2, 2, 1, 2, 2, 2, 2, 2, 2, 1)
# S1 to S8, four rows each. Hardcoded because the standard gives no formula for them.
_S_BOX_ROWS = """
    14  4 13  1  2 15 11  8  3 10  6 12  5  9  0  7
     0 15  7  4 14  2 13  1 10  6 12 11  9  5  3  8
     4  1 14  8 13  6  2 11 15 12  9  7  3 10  5  0
    15 12  8  2  4  9  1  7  5 11  3 14 10  0  6 13

    15  1  8 14  6 11  3  4  9  7  2 13 12  0  5 10
     3 13  4  7 15  2  8 14 12  0  1 10  6  9 11  5
     0 14  7 11 10  4 13  1  5  8 12  6  9  3  2 15
    13  8 10  1  3 15  4  2 11  6  7 12  0  5 14  9

    10  0  9 14  6  3 15  5  1 13 12  7 11  4  2  8
    13  7  0  9  3  4  6 10  2  8  5 14 12 11 15  1
    13  6  4  9  8 15  3  0 11  1  2 12  5 10 14  7
     1 10 13  0  6  9  8  7  4 15 14  3 11  5  2 12

     7 13 14  3  0  6  9 10  1  2  8  5 11 12  4 15
    13  8 11  5  6 15  0  3  4  7  2 12  1 10 14  9
    10  6  9  0 12 11  7 13 15  1  3 14  5  2  8  4
     3 15  0  6 10  1 13  8  9  4  5 11 12  7  2 14

     2 12  4  1  7 10 11  6  8  5  3 15 13  0 14  9
    14 11  2 12  4  7 13  1  5  0 15 10  3  9  8  6
     4  2  1 11 10 13  7  8 15  9 12  5  6  3  0 14
    11  8 12  7  1 14  2 13  6 15  0  9 10  4  5  3

    12  1 10 15  9  2  6  8  0 13  3  4 14  7  5 11
    10 15  4  2  7 12  9  5  6  1 13 14  0 11  3  8
     9 14 15  5  2  8 12  3  7  0  4 10  1 13 11  6
     4  3  2 12  9  5 15 10 11 14  1  7  6  0  8 13

     4 11  2 14 15  0  8 13  3 12  9  7  5 10  6  1
    13  0 11  7  4  9  1 10 14  3  5 12  2 15  8  6
     1  4 11 13 12  3  7 14 10 15  6  8  0  5  9  2
     6 11 13  8  1  4 10  7  9  5  0 15 14  2  3 12

    13  2  8  4  6 15 11  1 10  9  3 14  5  0 12  7
     1 15 13  8 10  3  7  4 12  5  6 11  0 14  9  2
     7 11  4  1  9 12 14  2  0  6 10 13 15  3  5  8
     2  1 14  7  4 10  8 13 15 12  9  0  3  5  6 11
"""
_S_BOXES = np.array(_S_BOX_ROWS.split(), np.uint8).reshape(8, 64)
# The outer two of an S-box's six input bits select the row; the inner four select the column.
_S_BOX_INDEX_WEIGHTS = np.array([32, 8, 4, 2, 1, 16], np.uint8)


def _unpack_bits(blocks: list[bytes]) -> np.ndarray:
    return np.unpackbits(np.frombuffer(b"".join(blocks), np.uint8)).reshape(-1, 64)


def _decrypt(blocks: np.ndarray, keys: np.ndarray) -> bytes:
    left, right = np.hsplit(blocks[:, _INITIAL_PERMUTATION], 2)
    for shift in np.cumsum(_KEY_SHIFTS)[::-1]:
        subkey_indices = np.roll(
            _PERMUTED_CHOICE_1.reshape(2, 28), -shift, axis=1
        ).ravel()[_PERMUTED_CHOICE_2]
        s_box_indices = (right[:, _EXPANSION] ^ keys[:, subkey_indices]).reshape(
            -1, 8, 6
        ) @ _S_BOX_INDEX_WEIGHTS
        s_box_output = np.unpackbits(
            _S_BOXES[np.arange(8), s_box_indices][..., None], axis=2
        )[..., 4:]
        left, right = right, left ^ s_box_output.reshape(-1, 32)[:, _P_PERMUTATION]
    return np.packbits(
        np.hstack([right, left])[:, np.argsort(_INITIAL_PERMUTATION)]
    ).tobytes()


def _decrypt_batch(ciphertexts: pa.Array, keys: pa.Array) -> pa.Array:
    valid_mask = ciphertexts.is_valid()
    payloads = ciphertexts.filter(valid_mask).to_pylist()
    sizes = np.array([len(payload) for payload in payloads], dtype=int)
    decrypted = _decrypt(
        _unpack_bits(payloads),
        np.repeat(
            _unpack_bits(keys.filter(valid_mask).to_pylist()), sizes // 8, axis=0
        ),
    )
    plaintexts = (
        decrypted[end - size : end] for size, end in zip(sizes, np.cumsum(sizes))
    )
    return pa.array(
        [next(plaintexts) if is_valid else None for is_valid in valid_mask.to_pylist()],
        pa.binary(),
    )


def des_decrypt_blocks(ciphertext: Column, key: Column) -> Column:
    """Decrypt complete 8-byte blocks independently (ECB mode) with an 8-byte key. Null ciphertext returns null."""
    return F.arrow_udf(_decrypt_batch, "binary")(ciphertext, key)


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
