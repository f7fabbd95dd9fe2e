"""Pack tokenized documents into sequences of fixed length with little padding."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sunset.llm import words
from sunset.llm.staging import stage
from sunset.llm.tokens import encoder
from sunset.sources import read_table

#: Patterns tell apart this many classes of length and combine up to this many pieces.
CLASSES, FEW = 128, 3

#: Pieces of one length are numbered in this many parts.
PARTS = 64


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, length: int) -> Iterator[pa.RecordBatch]:
    """Tokenize and cut: a document's ids and a closing 0, in pieces of ``length`` of which the first may be shorter."""
    for batch in batches:
        for start, part in words.slices(batch.column(1)):
            ids, bounds = encoder(tokenizer).encode(part)
            sizes = np.diff(bounds) + 1
            closed = np.zeros(int(sizes.sum()), dtype="<u4")
            begins = np.cumsum(sizes) - sizes
            kept = np.ones(len(closed), dtype=bool)
            kept[begins + sizes - 1] = False
            closed[kept] = ids
            count = -(-sizes // length)
            doc = np.repeat(np.arange(len(sizes)), count)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            end = sizes[doc] - (count[doc] - 1 - piece) * length  # full pieces from the back
            first = np.where(piece == 0, 0, end - length)
            sums = [zlib.crc32(closed[a:b]) for a, b in zip(begins[doc] + first, begins[doc] + end, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, len(part)).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(first, pa.int64()),
                 pa.array(end - first, pa.int64()), pa.array(sums, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])


def patterns(classes: int = CLASSES, few: int = FEW) -> np.ndarray:
    """All ways to fill a sequence of ``classes`` units with 2 to ``few`` pieces: a column each, counts by size less 1."""
    found: list[list[int]] = []

    def extend(chosen: list[int], left: int) -> None:
        if not left:
            found.append(chosen)
        elif len(chosen) < few:
            for size in range(min(left, chosen[-1] if chosen else classes), 0, -1):
                extend([*chosen, size], left - size)

    extend([], classes)
    columns = np.zeros((classes, len(found)))
    for n, chosen in enumerate(found):
        np.add.at(columns[:, n], np.array(chosen) - 1, 1)
    return columns


def fit(columns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative least squares: how often to use each pattern so that the pieces used match ``counts`` (active sets)."""
    used = np.zeros(columns.shape[1])
    active = np.zeros(columns.shape[1], dtype=bool)
    for _ in range(3 * len(counts)):
        pull = np.where(active, -np.inf, columns.T @ (counts - columns @ used))
        best = int(np.argmax(pull))
        if pull[best] <= 1e-6 * max(1.0, counts.max()):
            break
        active[best] = True
        while True:
            chosen = np.flatnonzero(active)
            wanted = np.linalg.lstsq(columns[:, chosen], counts, rcond=None)[0]
            if (wanted > 0).all():
                used[:] = 0
                used[chosen] = wanted
                break
            below = wanted <= 0
            old = used[chosen]
            step = np.min(old[below] / np.maximum(old[below] - wanted[below], 1e-12))
            used[chosen] = old + step * (wanted - old)
            active[chosen[below & (used[chosen] <= 1e-9)]] = False
            used[~active] = 0
            if not active.any():
                break
    return used


def plan(histogram: np.ndarray, length: int) -> np.ndarray:
    """Sequences for pieces counted by length (``histogram[n]`` of length n), as runs of equal sequences.

    Returns rows (length, first rank, end rank, first sequence, offset): the pieces of that length
    with those ranks go to as many sequences in a row, at that offset.  The number of
    rows depends on the lengths that occur, not on the number of pieces.

    The repeat counts of the patterns are fitted to the histogram and rounded down.
    A pattern then takes real lengths of its classes, and its last piece is the
    longest that fits, so little is left open.  What remains is packed the same way
    without patterns: the longest piece first, then always the longest that fits.
    """
    left, taken, runs, sequence = histogram.astype(np.int64).copy(), np.zeros(length + 1, np.int64), [], 0
    unit = -(-length // CLASSES)
    classes = -(-length // unit)
    short = left[:length]

    def longest(limit: int) -> int:
        """The longest length up to ``limit`` that has pieces left, 0 if none."""
        found = np.flatnonzero(left[1 : limit + 1])
        return int(found[-1]) + 1 if len(found) else 0

    def emit(wanted: list[int], most: int) -> int:
        """Fill up to ``most`` equal sequences; ``wanted`` limits the first pieces' lengths."""
        nonlocal sequence
        chosen, room = [], length
        while size := longest(min(room, wanted[len(chosen)]) if len(chosen) < len(wanted) else room):
            chosen.append(size)
            left[size] -= 1  # so that a size is chosen only as often as it occurs
            room -= size
        if not chosen:
            return 0
        sizes, each = np.unique(chosen, return_counts=True)
        left[sizes] += each
        count = int(min(most, np.min(left[sizes] // each)))
        offset = 0
        for size in chosen:
            runs.append((size, taken[size], taken[size] + count, sequence, offset))
            taken[size] += count
            left[size] -= count
            offset += size
        sequence += count
        return count

    if short.sum():
        counts = np.bincount(-(-np.arange(1, length) // unit) - 1, weights=short[1:], minlength=classes)[:classes]
        columns = patterns(classes)
        repeats = np.floor(fit(columns, counts)).astype(np.int64)
        chosen = np.flatnonzero(repeats)
        for n in sorted(chosen, key=lambda n: -int(np.flatnonzero(columns[:, n])[-1])):
            sizes = np.repeat(np.arange(classes) + 1, columns[:, n].astype(int))[::-1] * unit
            todo = int(repeats[n])
            while todo and (done := emit(sizes[:-1].tolist(), todo)):
                todo -= done
    while emit([], 1 << 62):
        pass
    return np.array(runs, dtype=np.int64).reshape(-1, 5)


def _place(batches: Iterator[pa.RecordBatch], runs: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    keys = (runs[:, 0] << bits) + runs[:, 1]
    for batch in batches:
        rank = batch.column("rank").to_numpy()
        at = np.searchsorted(keys, (batch.column("length").to_numpy() << bits) + rank, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(runs[at, 3] + rank - runs[at, 1]), pa.array(runs[at, 4])],
            [*batch.schema.names[:-1], "sequence_id", "offset"])


def pack(docs: DataFrame, tokenizer: str, length: int = 2048) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and pack them into sequences of at most ``length`` tokens.

    Returns a row for each piece: ``doc_id``, ``piece``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``sequence_id`` and
    ``offset`` (its place there; pieces follow each other without gaps).  ``tokenizer`` is the path
    of a byte-level tokenizer file that every executor can read.

    A document is its ids and a closing 0, so a null or empty text has one token.  Only
    documents longer than a sequence are cut.  The driver sees the number of pieces of each
    length, plans runs of equal sequences from it, and each piece finds its place
    by its rank among those of its length.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    cut = stage(docs.select("doc_id", "text").mapInArrow(partial(_pieces, tokenizer=tokenizer, length=length), schema), "pieces")
    cut = cut.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(PARTS)))
    cells = cut.groupBy("length", "part").agg(F.count("*").alias("pieces"))  # at most PARTS for each length
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.coalesce(F.sum("pieces").over(before), F.lit(0)))
    histogram = np.zeros(length + 1, dtype=np.int64)
    for row in cells.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():
        histogram[row["length"]] = row["pieces"]
    runs = plan(histogram, length)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    ranked = cut.withColumn("rank", rank).join(F.broadcast(cells.select("length", "part", "before")), ["length", "part"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(partial(_place, runs=runs, bits=62 - length.bit_length()), f"{schema}, sequence_id long, offset long")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table in sequences of at most 2048 tokens."""
    return pack(read_table(spark, folder, "documents"), tokenizer_file())
