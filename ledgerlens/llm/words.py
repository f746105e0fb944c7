"""64-bit hashes of all words of many texts at once.

The texts of an Arrow batch lie in one buffer, so words are found and hashed
with a few array operations over the buffer instead of a loop over words. A
word's hash is a polynomial of its bytes modulo 2^64, taken from prefix sums.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
ASCII_SPACES = b" \t\n\x0b\x0c\r"


def byte_table(spaces: bytes, lower: bool = True) -> bytes:
    """A translation that maps `spaces` to the space and, if asked, A-Z to a-z."""
    table = bytes(range(256))
    table = table.lower() if lower else table
    return bytes(32 if b in spaces else table[b] for b in range(256))


LOWER_WORDS = byte_table(ASCII_SPACES)
CASED_WORDS = byte_table(ASCII_SPACES, lower=False)
# Letters, digits and all characters beyond ASCII make up these words.
PLAIN_WORDS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    out = []
    for factor in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts, with the end."""
    _, offsets, data = texts.buffers()
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    kind = np.int64 if wide else np.int32
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return (bytes(data[int(at[0]):int(at[-1])]) if data else b""), at - at[0]


def hashed_words(texts: pa.Array, table: bytes = LOWER_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the first word of each text, with the end."""
    if not len(texts):
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    data, at = text_bytes(texts)
    return hash_words(data.translate(table), at)


def word_bounds(data: bytes, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the translated texts starts and stops."""
    raw = np.frombuffer(data, np.uint8)
    solid = np.append(raw != 32, False)
    edge = np.zeros(len(raw) + 1, bool)
    edge[at] = True
    after_space = np.append(True, ~solid[:-1])
    starts = np.flatnonzero(solid & (after_space | edge))
    return starts, np.flatnonzero(solid[:-1] & (~solid[1:] | edge[1:])) + 1


def hash_words(data: bytes, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, stops = word_bounds(data, at)
    raw = np.frombuffer(data, np.uint8)
    forward, backward = powers(1 << max(20, len(raw).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw + np.uint64(1)) * forward[:len(raw)], out=sums[1:])
    hashes = mixed((sums[stops] - sums[starts]) * backward[starts])
    return hashes, np.searchsorted(starts, at)


def word_hash(word: str, table: bytes = LOWER_WORDS) -> int:
    return int(hashed_words(pa.array([word]), table)[0][0])
