"""Runs of bytes in several texts at once: where they lie, their hashes and their strings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from sunset.llm import words

#: Small record batches are put together up to about this many bytes, so that numpy works on long arrays.
BATCH_BYTES = 8 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_VALUE = words.mix(np.arange(701, 957, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def find(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of bytes that are ``inside``; a run ends where its text ends."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(inside))]
    first[cuts], last[cuts - 1] = inside[cuts], inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


class Hashes:
    """64-bit hashes of any stretches of ``data``, equal for equal bytes."""

    def __init__(self, data: np.ndarray) -> None:
        self.up, self.down = words.powers(len(data) + 1)
        self.total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_VALUE[data] * self.up[: len(data)], out=self.total[1:])

    def sums(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Polynomials over the bytes, not yet mixed: a changed byte changes one term."""
        return (self.total[ends] - self.total[starts]) * self.down[starts]

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return words.mix(self.sums(starts, ends))

    @staticmethod
    def value(letters: np.ndarray) -> np.ndarray:
        """What a byte adds to a polynomial at its first place."""
        return _VALUE[letters]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, in a row."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))


def strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches of UTF-8 ``data`` as strings."""
    lengths = ends - starts
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data[ragged(starts, lengths)])])


def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in larger tables, each column in one piece."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= BATCH_BYTES:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
