"""Vectorised word and shingle hashing of whole Arrow text columns.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z. The functions work on the UTF-8 buffers of a column, so their
cost per byte is a few array passes. Texts are taken in slices of bounded size (a longer text is
a slice of its own), which bounds the memory of a task whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
SHINGLE_WORDS = 5

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Words(NamedTuple):
    """The words of several texts: hash and byte span in the texts' bytes; each text's first word and byte."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    text_starts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n + SLICE_BYTES, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offsets of each; null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def lower(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z as a-z."""
    return _LOWER[data]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) runs of at most ``most`` bytes, or one longer text."""
    _, offsets = utf8(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield at, texts.slice(at, end - at)
        at = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def spans(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last (exclusive) byte of each word; one also begins at every byte marked in ``begins``."""
    word = ~_SPACE[data]
    left, right = word.copy(), word.copy()
    left[1:] &= ~word[:-1] | begins[1:-1]
    right[:-1] &= ~word[1:] | begins[1:-1]
    return np.flatnonzero(left), np.flatnonzero(right) + 1


def words(texts: pa.Array, lower: bool = True) -> Words:
    data, offsets = utf8(texts)
    if lower:
        data = _LOWER[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    starts, ends = spans(data, begins)
    return Words(span_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, offsets), offsets)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` successive words; a shorter sequence is one run, an empty one none."""
    n = len(hashes)
    size = min(n, size)
    if not size:
        return hashes
    total = np.full(n - size + 1, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[k : n - size + 1 + k]
    return mix(total)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order."""
    for _, part in slices(texts):
        found = words(part)
        for a, b in zip(found.first[:-1], found.first[1:]):
            yield np.unique(window_hashes(found.hashes[a:b], size))
