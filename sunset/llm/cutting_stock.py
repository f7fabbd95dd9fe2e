"""Pack tokenized documents into sequences without padding, parting as few of them as it can."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from sunset.llm import runs, words
from sunset.llm.packing import tokenizer_file
from sunset.llm.staging import stage
from sunset.sources import read_table

#: The linear program tells apart this many classes of length.
CLASSES = 128

#: Documents with equal rests are ranked in groups of about this many.
GROUP = 256

#: Words and ids that a worker remembers at most.
KNOWN_WORDS, KNOWN_IDS = 1 << 20, 1 << 23

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True


class WordEncoder:
    """Ids by a tokenizer that drops white space, so that a text's ids are those of its words in a row.

    Each distinct word is encoded once and remembered.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if self._encoded(["a b", " a\n b"]) != [sum(self._encoded(["a", "b"]), [])] * 2:
            raise ValueError("the tokenizer does not drop white space between words")
        self._forget()

    def _forget(self) -> None:
        self.keys, self.begins, self.lengths, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encoded(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a slice of texts in a row, and where each text's ids start and the last ones end."""
        data, offsets = words.utf8(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts, ends = runs.find(~_SPACE[data], offsets)
        keys, at, which = np.unique(runs.Hashes(data).of(starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > KNOWN_WORDS or len(self.ids) > KNOWN_IDS:
            self._forget()
        new = np.flatnonzero(~np.isin(keys, self.keys, assume_unique=True))
        if len(new):
            raw = data.tobytes()
            encoded = self._encoded([raw[a:b].decode() for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist(), strict=True)])
            lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
            all_keys = np.concatenate((self.keys, keys[new]))
            order = np.argsort(all_keys)
            self.begins = np.concatenate((self.begins, len(self.ids) + np.cumsum(lengths) - lengths))[order]
            self.lengths = np.concatenate((self.lengths, lengths))[order]
            self.ids = np.concatenate((self.ids, np.fromiter((i for e in encoded for i in e), np.uint32, int(lengths.sum()))))
            self.keys = all_keys[order]
        place = np.searchsorted(self.keys, keys)[which]
        lengths = self.lengths[place]
        reach = np.concatenate(([0], np.cumsum(lengths)))
        return self.ids[runs.ragged(self.begins[place], lengths)], reach[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder, which stays from task to task."""
    return WordEncoder(path)


def _binary(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Stretches of ids as little-endian 32-bit numbers, one binary value each."""
    offsets = np.concatenate(([0], np.cumsum(lengths * 4))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids[runs.ragged(starts, lengths)].astype("<u4"))])


def _tokenize(batches: Iterator[pa.RecordBatch], tokenizer: str, closing: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, part in words.slices(batch.column(1)):
            ids, bounds = encoder(tokenizer).encode(part)
            closed = np.insert(ids, bounds[1:], closing)
            bounds = bounds + np.arange(len(bounds))
            held = _binary(closed, bounds[:-1], np.diff(bounds))
            sums = [crc32(value.as_buffer()) for value in held]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, len(part)), pa.array(np.diff(bounds)), pa.array(sums, pa.int64()), held], ["doc_id", "doc_tokens", "checksum", "ids"])


def best_pattern(values: np.ndarray, sizes: np.ndarray, totals: tuple[int, ...]) -> tuple[float, np.ndarray]:
    """The most valuable choice of pieces whose sizes add up to one of ``totals``: its value, and how many of each.

    ``sizes`` ascend.  Dynamic programming over the sum: the best choice for a sum is the best for a smaller one and a piece more.
    """
    best, last = np.full(max(totals) + 1, -np.inf), np.zeros(max(totals) + 1, np.int64)
    best[0] = 0
    fitting = np.searchsorted(sizes, np.arange(len(best)), side="right")
    for total in range(1, len(best)):
        if fitting[total]:
            options = best[total - sizes[: fitting[total]]] + values[: fitting[total]]
            last[total] = np.argmax(options)
            best[total] = options[last[total]]
    total = max(totals, key=lambda t: best[t])
    chosen, value = np.zeros(len(sizes)), float(best[total])
    while total > 0 and np.isfinite(value):
        chosen[last[total]] += 1
        total -= sizes[last[total]]
    return value, chosen


def fit_patterns(counts: np.ndarray, sizes: np.ndarray, totals: tuple[int, ...]) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often to use each, so that as little as possible is left of ``counts`` pieces of ``sizes``.

    A linear program by column generation.  At first everything is left over.  The prices
    of the current solution tell what a piece of each size is worth; the pattern worth most
    enters, until none is worth anything.  Any solution on the way is a valid one, so the
    rounds are bounded.
    """
    count = len(sizes)
    basis, worth = np.eye(count), sizes.astype(float)  # what is left over costs its size, a pattern nothing
    slack = np.arange(count)  # the size that a column leaves over, -1 for a pattern
    used = counts.astype(float)
    for _ in range(20 * count):
        prices = np.linalg.solve(basis.T, worth)
        value, column = best_pattern(prices, sizes, totals)
        over = prices - sizes
        leaves = int(np.argmax(over))
        if max(value, over[leaves]) <= 1e-7 * max(totals):
            break
        if over[leaves] > value:
            column, cost = np.eye(count)[leaves], float(sizes[leaves])
        else:
            leaves, cost = -1, 0.0
        change = np.linalg.solve(basis, column)
        rising = change > 1e-9
        if not rising.any():
            break
        steps = np.where(rising, used / np.where(rising, change, 1), np.inf)
        out = int(np.argmin(steps))
        used = np.maximum(used - steps[out] * change, 0)
        used[out] = steps[out]
        basis[:, out], worth[out], slack[out] = column, cost, leaves
    return [(basis[:, n].round().astype(int), used[n]) for n in range(count) if slack[n] < 0 and used[n] >= 1]


class Plan(NamedTuple):
    """Where pieces go by length and rank.

    ``runs`` has rows (length, first rank, end rank, first sequence, offset): pieces with those ranks go to as many
    sequences in a row.  Ranks from ``whole[length]`` on stand one after another in a stream, from
    ``stream[length]`` on, which is cut into sequences from number ``sequences`` on at ``cuts``.
    """

    runs: np.ndarray
    whole: np.ndarray
    stream: np.ndarray
    sequences: int
    length: int
    cuts: np.ndarray  # of the last part of the stream, which is shorter than a sequence

    def streamed(self) -> int:
        """Sequences that the stream fills."""
        return int(self.stream[0] // self.length) + len(self.cuts) - 1


def plan(histogram: np.ndarray, length: int) -> Plan:
    """Plan sequences for ``histogram[n]`` pieces of each length n below ``length``.

    Patterns of length classes come from the linear program, rounded down.  A pattern takes real lengths of
    its classes that fill a sequence exactly.  That is repeated for what is left, as long as it places much.  The
    rest is put in a row and cut: full sequences, then one for each power of two in the last one's length.
    """
    left, taken, found, sequence = histogram.astype(np.int64).copy(), np.zeros(length, np.int64), [], 0
    unit = -(-length // CLASSES)
    classes = -(-np.arange(length) // unit)  # class k holds lengths up to k * unit
    half = 2 * length // unit  # a class counts as its middle, in half units

    def lengths(pattern: list[int]) -> list[int] | None:
        """Real lengths for a pattern's classes that add up to ``length``: all but two are the most frequent of their class."""
        free, chosen, room = left.copy(), [], length
        for k in pattern[:-2]:
            low = (k - 1) * unit + 1
            chosen.append(low + int(np.argmax(free[low : k * unit + 1])))
            free[chosen[-1]] -= 1
            room -= chosen[-1]
        one = np.arange(max(1, (pattern[-2] - 2) * unit), min((pattern[-2] + 1) * unit, room - 1, length - 1) + 1)
        one = one[room - one < length]
        if not len(one) or min(free[chosen], default=0) < 0:
            return None
        both = np.where(one == room - one, free[one] // 2, np.minimum(free[one], free[room - one]))
        best = int(np.argmax(both))
        return [*chosen, int(one[best]), room - int(one[best])] if both[best] > 0 else None

    while True:
        counts = np.bincount(classes, weights=left, minlength=classes[-1] + 1)[1:]
        there = np.flatnonzero(counts)
        placed = 0
        for pattern, repeats in fit_patterns(counts[there], 2 * there + 1, (half, half + 1)) if len(there) else []:
            sizes, todo = np.repeat(there + 1, pattern)[::-1].tolist(), int(repeats)
            while todo and (chosen := lengths(sizes)):
                each, times = np.unique(chosen, return_counts=True)
                count = int(min(todo, np.min(left[each] // times)))
                offset = 0
                for size in chosen:
                    found.append((size, taken[size], taken[size] + count, sequence, offset))
                    taken[size] += count
                    left[size] -= count
                    offset += size
                sequence += count
                todo -= count
                placed += count
        if placed * length <= 0.1 * (left @ np.arange(length)):
            break
    tokens = left * np.arange(length)
    stream = np.cumsum(tokens[::-1])[::-1] - tokens  # the longest first
    stream[0] = total = int(tokens.sum())
    last = total % length
    powers = [1 << bit for bit in range(length.bit_length(), -1, -1) if last >> bit & 1]
    return Plan(np.array(found, np.int64).reshape(-1, 5), taken, stream, sequence, length, np.cumsum([0, *powers]))


def _in_stream(at: np.ndarray, planned: Plan) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each place of the stream, and where that sequence begins."""
    full = int(planned.stream[0]) // planned.length
    number = np.minimum(at // planned.length, full)
    rest = np.clip(np.searchsorted(planned.cuts, at - full * planned.length, side="right") - 1, 0, None)
    rest[number < full] = 0
    return number + rest, number * planned.length + planned.cuts[rest]


def _place(batches: Iterator[pa.RecordBatch], planned: Plan) -> Iterator[pa.RecordBatch]:
    """Cut each document's ids into pieces with their places."""
    length, bits = planned.length, 62 - planned.length.bit_length()
    by_rank = planned.runs[np.lexsort((planned.runs[:, 1], planned.runs[:, 0]))]
    keys = (by_rank[:, 0] << bits) + by_rank[:, 1]
    for batch in batches:
        tokens, rank, before, held = (batch.column(name) for name in ("doc_tokens", "rank", "full_before", "ids"))
        tokens, rank, before = (column.to_numpy() for column in (tokens, rank, before))
        full, rest = tokens // length, tokens % length
        doc = np.repeat(np.arange(len(tokens)), full)
        turn = np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)
        pieces = [(doc, turn * length, np.full(len(doc), length), planned.sequences + planned.streamed() + before[doc] + turn, np.zeros(len(doc), np.int64))]

        whole = np.flatnonzero((rest > 0) & (rank < planned.whole[rest]))
        if len(whole):
            run = by_rank[np.searchsorted(keys, (rest[whole] << bits) + rank[whole], side="right") - 1]
            pieces.append((whole, full[whole] * length, rest[whole], run[:, 3] + rank[whole] - run[:, 1], run[:, 4]))

        parted = np.flatnonzero((rest > 0) & (rank >= planned.whole[rest]))
        at = planned.stream[rest[parted]] + (rank[parted] - planned.whole[rest[parted]]) * rest[parted]
        begin = at.copy()
        while len(parted):
            number, opened = _in_stream(begin, planned)
            end = at + rest[parted]
            full_length = np.where(number < int(planned.stream[0]) // length, length, np.append(np.diff(planned.cuts), 1)[np.maximum(number - int(planned.stream[0]) // length, 0)])
            stop = np.minimum(end, opened + full_length)
            pieces.append((parted, full[parted] * length + begin - at, stop - begin, planned.sequences + number, begin - opened))
            more = stop < end
            parted, at, begin = parted[more], at[more], stop[more]

        doc, start, size, sequence, offset = (np.concatenate(column) for column in zip(*pieces, strict=True))
        bounds = np.cumsum(tokens) - tokens
        ids = np.frombuffer(held.buffers()[2], "<u4")[np.frombuffer(held.buffers()[1], np.int32)[held.offset] // 4 :] if len(held) else np.zeros(0, np.uint32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(size), _binary(ids, bounds[doc] + start, size), pa.array(tokens[doc]), pa.array(sequence), pa.array(offset)],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack_exactly(docs: DataFrame, tokenizer: str, closing: int = 1, length: int = 2048) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and fill sequences of ``length`` tokens without padding.

    Returns a row for each piece of a document: ``doc_id``, ``start`` (its document's ids before it), ``length``,
    ``ids`` (little-endian 32-bit numbers), ``doc_tokens`` (with the closing id), ``sequence_id`` and
    ``offset`` (its place there; pieces follow each other without gaps).  ``tokenizer`` is the path of a
    file that every executor can read, of a tokenizer that drops white space.

    A document is its ids and ``closing``, so a null or empty text has one token.  Whole sequences of long
    documents stand alone.  The driver sees the number of rests of each length and plans
    patterns that fill a sequence exactly; each rest finds its place by its rank among those of its length.  Only
    what no pattern takes is cut, where sequences end.  The last sequences are shorter:
    their lengths are powers of two.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    tokens = stage(docs.select("doc_id", "text").mapInArrow(
        partial(_tokenize, tokenizer=tokenizer, closing=closing), f"doc_id {id_type}, doc_tokens long, checksum long, ids binary"), "tokens")
    tokens = tokens.withColumn("rest", F.col("doc_tokens") % length).withColumn("full", F.floor(F.col("doc_tokens") / length))
    sizes = tokens.groupBy("rest").agg(F.count("*").alias("count"), F.sum("full").alias("full")).toArrow()  # at most ``length`` rows
    rest, count = sizes["rest"].to_numpy(), sizes["count"].to_numpy()
    histogram = np.bincount(rest, weights=count, minlength=length).astype(np.int64)
    histogram[0] = 0
    planned = plan(histogram, length)
    full = sizes["full"].to_numpy()
    groups = docs.sparkSession.createDataFrame(
        list(zip(rest.tolist(), (-(-count // GROUP)).tolist(), (np.cumsum(full) - full).tolist(), strict=True)), "rest long, groups long, full_base long")

    grouped = tokens.join(F.broadcast(groups), "rest").withColumn("part", F.pmod(F.xxhash64("doc_id", "checksum"), F.col("groups")))
    cells = grouped.groupBy("rest", "part", "full_base").agg(F.count("*").alias("count"), F.sum("full").alias("full"))
    earlier = Window.partitionBy("rest").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("rest", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("rank_base"),
                         (F.col("full_base") + F.coalesce(F.sum("full").over(earlier), F.lit(0))).alias("full_base"))
    inside = Window.partitionBy("rest", "part").orderBy("doc_id", "checksum")
    ranked = grouped.drop("full_base").withColumn("rank", F.row_number().over(inside) - 1).withColumn(
        "full_before", F.coalesce(F.sum("full").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    placed = ranked.join(cells, ["rest", "part"]).select(
        "doc_id", "doc_tokens", (F.col("rank") + F.col("rank_base")).alias("rank"), (F.col("full_before") + F.col("full_base")).alias("full_before"), "ids")
    return placed.mapInArrow(partial(_place, planned=planned), f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def exactly_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table in sequences of 2048 tokens, with a checksum of each piece's ids."""
    packed = pack_exactly(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
