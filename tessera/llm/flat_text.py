"""Vector operations over a batch of texts laid end to end in one byte buffer.

Inside a task, an Arrow batch of texts is one buffer of UTF-8 bytes with
offsets. Words and their hashes are found for the whole buffer at once
instead of text by text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20  # of text handled at once; a longer text is handled alone
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first text, bytes, offsets)`` of runs of texts of at most ``limit`` bytes together; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    all_bytes = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, all_bytes[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. n - 1 modulo 2 ** 64, kept for the next chunk."""
    if name not in _powers or len(_powers[name]) < n:
        _powers[name] = np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(n, 1), base)]), dtype=np.uint64)
    return _powers[name][:n]


BLANK = np.zeros(256, bool)
BLANK[[0x20, 9, 10, 11, 12, 13]] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_folded = np.arange(256)
_folded[65:91] += 32
# One odd 64-bit value per byte; when folded, A-Z have those of a-z.
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES[_folded]


class Words(NamedTuple):
    """Words of a chunk in order: byte ranges and the number of the text each is in."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, ends_before: bytes = b"") -> Words:
    """Runs of bytes that are no ASCII blanks, within each text.

    A word also ends where one of the bytes ``ends_before`` follows an ASCII or Latin-1 letter.
    """
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~BLANK[data]
    starts = solid[1:-1] & ~solid[:-2]
    ends = solid[1:-1] & ~solid[2:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    starts[inner] = solid[1:-1][inner]  # a text's first and last byte part words too
    ends[inner - 1] = solid[1:-1][inner - 1]
    if ends_before and len(data) > 2:
        ending = np.zeros(256, bool)
        ending[list(ends_before)] = True
        at = np.flatnonzero(ending[data[2:]] & solid[2:-2]) + 2
        before, lead = data[at - 1], data[at - 2]
        latin = (lead == 0xC3) & (before >= 0x80) & (before != 0x97) & (before != 0xB7)
        at = at[(_LETTER[before] | latin) & ~starts[at]]
        starts[at] = True
        ends[at - 1] = True
    start = np.flatnonzero(starts)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(offsets, start, "right") - 1)


def word_hashes(data: np.ndarray, words: Words, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each word, from one running sum over the buffer; with ``fold`` the same for A-Z and a-z."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED_VALUES if fold else _BYTE_VALUES)[data] * _power("base", _BASE, n), out=sums[1:])
    return mixed((sums[words.end] - sums[words.start]) * _power("inverse", _INVERSE, n + 1)[words.start])


def gram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive word hashes; empty if there are fewer."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * _BASE + hashes[k : k + n]
    return mixed(total)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hashes of every ``width`` consecutive word hashes, from one running sum for any width."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power("base", _BASE, len(hashes)), out=sums[1:])
    return mixed((sums[width:] - sums[:-width]) * _power("inverse", _INVERSE, n))
