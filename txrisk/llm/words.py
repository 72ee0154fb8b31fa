"""Words and word shingles of Arrow text columns, hashed in bulk with numpy.

A word is a longest run of word bytes. Its 64-bit hash is a polynomial over its
lower-cased (A-Z only) bytes, computed for all words of a block at once from one
running sum, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE_BYTES = bytes([0x20, *range(0x09, 0x0E)])
NOT_SPACE = np.array([b not in SPACE_BYTES for b in range(256)])
#: Bytes of letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.array([0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])

_BLOCK_BYTES, _TEXTS = 1 << 20, 256
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE_FACTORS = np.array([pow(0xD6E8FEB86659FD93, i + 1, 1 << 64) for i in range(64)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all output bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_lower = np.arange(256, dtype=np.uint64)
_lower[0x41:0x5B] += np.uint64(32)
_BYTE_VALUES = mix(_lower + np.uint64(1))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, _BLOCK_BYTES + 1024)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors)
    return _powers["up"], _powers["down"]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of an Arrow string column as one byte array, and where each begins (nulls are empty)."""
    column = column.fill_null("").cast(pa.large_string())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def hash_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word (one more at the end)."""
    is_word = word_bytes[data]
    new = np.ones(len(data) + 1, bool)
    new[1:-1] = ~is_word[:-1]
    new[offsets] = True  # a word never runs on into the next text
    starts = np.flatnonzero(is_word & new[:-1])
    stop = np.ones(len(data), bool)
    stop[:-1] = new[1:-1] | ~is_word[1:]
    ends = np.flatnonzero(is_word & stop) + 1
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):  # blocks end between words, so that memory stays bounded
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _BLOCK_BYTES)))
        base, until = starts[first], ends[last - 1]
        up, down = _power_table(until - base + 1)
        total = np.zeros(until - base + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[base:until]] * up[: until - base], out=total[1:])
        s, e = starts[first:last] - base, ends[first:last] - base
        hashes[first:last] = mix((total[e] - total[s]) * down[s])
        first = last
    return hashes, np.searchsorted(starts, offsets)


def hash_word(word: str) -> int:
    """The hash that `hash_words` gives this word."""
    raw = np.frombuffer(word.encode(), np.uint8)
    return int(hash_words(raw, np.array([0, len(raw)]), np.ones(256, bool))[0][0])


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its `width`-word shingles.

    A text of fewer words has its whole word sequence as one shingle; without
    words the set is empty.
    """
    if len(column) > _TEXTS:  # a few texts at a time, to bound memory
        for at in range(0, len(column), _TEXTS):
            yield from shingle_sets(column.slice(at, _TEXTS), width)
        return
    words, first = hash_words(*text_bytes(column), NOT_SPACE)
    whole = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        whole += words[i : i + len(whole)] * _SHINGLE_FACTORS[i]
    whole = mix(whole)
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= width:
            found = np.sort(whole[a : b - width + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif b > a:
            yield mix((words[a:b] * _SHINGLE_FACTORS[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)
