"""Blocked Bloom filters over hashes, built by Spark and probed with numpy.

A filter is an array of 64-bit blocks.  A hash chooses one block and sets up to four
bits there, so a probe reads one place in memory.  Filters only ever say yes too often.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Blocks for each hash: 16 bits let about one foreign hash in 200 through.
BLOCKS_PER_HASH = 0.25

#: A filter that is sent to the executors has at most this many blocks (32 MB).
MOST_BLOCKS = 1 << 22


class Shards(NamedTuple):
    """Where the blocks of each shard begin, and how many it has."""

    begins: np.ndarray
    blocks: np.ndarray

    @property
    def total(self) -> int:
        return int(self.blocks.sum())


def shards(sizes: np.ndarray) -> Shards:
    """Room for ``sizes[n]`` hashes in shard n."""
    blocks = np.ceil(np.asarray(sizes) * BLOCKS_PER_HASH).astype(np.int64) + 1
    return Shards(np.cumsum(blocks) - blocks, blocks)


def place(hashes: np.ndarray, shard: np.ndarray | int, layout: Shards) -> np.ndarray:
    """The block of each hash in its shard."""
    return layout.begins[shard] + ((hashes >> np.uint64(32)) * layout.blocks[shard].astype(np.uint64) >> np.uint64(32)).astype(np.int64)


def bits(hashes: np.ndarray) -> np.ndarray:
    """The bits that each hash sets in its block."""
    found = np.zeros(len(hashes), dtype=np.uint64)
    for shift in (0, 6, 12, 18):
        found |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return found


def _set(batches: Iterator[pa.RecordBatch], layout: Shards) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = batch.column(0).to_numpy().view(np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(place(hashes, batch.column(1).to_numpy(), layout)), pa.array(bits(hashes).view(np.int64))], ["place", "bits"])


def build(hashes: DataFrame, layout: Shards, first: int = 0) -> np.ndarray:
    """The blocks from ``first`` on, at most ``MOST_BLOCKS``, of a filter over ``hash`` and ``shard`` (both long)."""
    here = F.col("place").between(first, first + MOST_BLOCKS - 1)
    found = hashes.select("hash", "shard").mapInArrow(partial(_set, layout=layout), "place long, bits long")
    rows = found.where(here).groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    blocks = np.zeros(min(MOST_BLOCKS, layout.total - first), dtype=np.uint64)
    blocks[rows["place"].to_numpy() - first] = rows["bits"].to_numpy().view(np.uint64)
    return blocks


def has(blocks: np.ndarray, places: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the filter; ``places`` count from the first of ``blocks``."""
    wanted = bits(hashes)
    return blocks[places] & wanted == wanted
