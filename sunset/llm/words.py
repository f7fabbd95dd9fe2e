"""Word and shingle hashes of whole texts, computed with numpy on Arrow string arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z.  Each word gets a 64-bit
polynomial hash read off one running sum over the bytes, so the cost is a few
numpy passes over the text and no Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: A slice holds at most this many bytes of text (or one longer text) and this many documents.
SLICE_BYTES, SLICE_DOCS = 2 << 20, 4096

#: Bits of a shingle hash that stay when a document number of 12 bits stands before it.
KEPT_BITS = 52

_BASE = 0x5851F42D4C957F2B
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[_LOWER]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for at least ``size`` bytes."""
    return _powers(1 << max(21, int(size).bit_length()))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Words(NamedTuple):
    """Word hashes of several documents in a row; document d has ``hashes[bounds[d]:bounds[d + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray  # byte position just after each word, in ``data``
    data: np.ndarray  # the UTF-8 bytes of all documents, lower-cased


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Cut an array of texts into runs of bounded size: (first row, texts without nulls)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1
        stop = min(max(stop, start + 1), start + SLICE_DOCS, len(texts))
        yield start, texts.slice(start, stop - start)
        start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts in a row, and where each text starts and the last one ends."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array) -> Words:
    """Hash every word of a slice of texts."""
    data, offsets = utf8(texts)
    size = len(data)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, data)
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < size)]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = powers(size)
    total = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:size], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, offsets), ends, _LOWER[data])


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and their documents.

    A document with fewer words has its whole sequence as one shingle; one without words has none.
    """
    hashes, bounds = found.hashes, found.bounds
    counts = np.diff(bounds)
    doc = np.repeat(np.arange(len(counts)), counts)
    left = bounds[1:][doc] - np.arange(len(hashes))  # words from here to the document's end
    total = np.zeros(len(hashes), dtype=np.uint64)
    for j in range(size):
        factor = np.uint64((0x9E3779B97F4A7C15 * (2 * j + 1) ** 3 | 1) % (1 << 64))
        term = hashes[j:] * factor
        term[left[: len(term)] <= j] = 0
        total[: len(term)] += term
    short = np.flatnonzero((counts > 0) & (counts < size))
    keep = left >= size
    keep[bounds[:-1][short]] = True
    return mix(total[keep]), doc[keep]


def distinct(values: np.ndarray, doc: np.ndarray, docs: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each document in ascending order, as 52-bit values, and their bounds."""
    keys = (doc.astype(np.uint64) << np.uint64(KEPT_BITS)) | (values >> np.uint64(64 - KEPT_BITS))
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    bounds = np.searchsorted(keys, np.arange(docs + 1, dtype=np.uint64) << np.uint64(KEPT_BITS))
    return keys & np.uint64((1 << KEPT_BITS) - 1), bounds
