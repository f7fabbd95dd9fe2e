"""Near-duplicate documents by similarity sketches, bands and exact confirmation."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sunset.llm import words
from sunset.llm.components import components
from sunset.llm.staging import stage, unused_name
from sunset.sources import read_table

#: 40 bands of 5 coordinates: two sets with a resemblance of 0.8 share no band once in ten million times.
BANDS, ROWS = 40, 5

#: Buckets up to this size are compared pair by pair where hubs left several components in them.
SMALL_BUCKET = 40

#: Larger ones are searched in blocks of about this many bytes of shingle hashes, or one larger set.
BLOCK_BYTES = 2 << 20

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_ROUND_BITS = np.uint64(40)


def sketch(values: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketches: one row of ``size`` coordinates for each set.

    Set d is ``values[bounds[d]:bounds[d + 1]]``.  In each of the first ``size``
    rounds every element falls into one random bin; in each of the next ``size``
    rounds all elements fall into the one bin of that round, so every bin of a set
    with elements is filled.  A bin keeps the earliest round's smallest hash, and a
    set leaves the rounds once its bins are full: a large set needs one or two.
    Two sets agree on a coordinate with a probability equal to their resemblance.
    """
    docs = len(bounds) - 1
    bins = np.full(docs * size, _EMPTY, dtype=np.uint64)
    doc = np.repeat(np.arange(docs), np.diff(bounds))
    for turn in range(2 * size):
        if not len(values):
            break
        hashed = words.mix(values + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        if turn < size:
            place = ((hashed >> _ROUND_BITS) * np.uint64(size) >> np.uint64(24)).astype(np.int64)
        else:
            place = np.full(len(values), turn - size)
        rank = (np.uint64(turn) << _ROUND_BITS) | (hashed & np.uint64((1 << 40) - 1))
        np.minimum.at(bins, doc * size + place, rank)
        unfilled = (bins.reshape(docs, size) == _EMPTY).any(axis=1)[doc]
        values, doc = values[unfilled], doc[unfilled]
    return bins.reshape(docs, size)


def band_keys(sketches: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for each band of each sketch."""
    cut = sketches.reshape(len(sketches), bands, rows)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(cut), bands))
    for row in range(rows):
        keys = words.mix(keys * np.uint64(0x9E3779B97F4A7C15) + cut[:, :, row])
    return keys


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for start, part in words.slices(texts):
        yield start, *words.distinct(*words.shingles(words.words(part), size), len(part))


def _node(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit key for each set, equal for equal sets."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words.mix(values + np.uint64(1)))))
    return words.mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch], size: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, values, bounds in _sets(batch.column(1), size):
            counts, node = np.diff(bounds), _node(values, bounds)
            keys = band_keys(sketch(values, bounds, bands * rows), bands, rows).view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(len(counts) + 1, dtype=np.int32) * bands, pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, len(counts)), batch.column(2).slice(start, len(counts)), pa.array(counts), pa.array(node, mask=counts == 0), lists],
                ["doc_id", "text_key", "n_shingles", "node", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, values, bounds in _sets(batch.column(0), size):
            held = [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(_node(values, bounds)), pa.array(held, pa.binary())], ["node", "held"])


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep, last, right = [], None, None
        for left, other in zip(batch.column("held"), batch.column("hub_held"), strict=True):
            if last is None or not other.equals(last):
                last, right = other, np.frombuffer(other.as_py(), np.uint64)
            left = np.frombuffer(left.as_py(), np.uint64)
            if 100 * min(len(left), len(right)) < percent * max(len(left), len(right)):
                keep.append(False)
                continue
            at = np.searchsorted(right, left)
            shared = int(np.count_nonzero(right[np.minimum(at, len(right) - 1)] == left))
            keep.append(100 * shared >= percent * (len(left) + len(right) - shared))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets resemble each other enough."""
    sided = pairs.join(sets.withColumnRenamed("node", "a"), "a").join(
        sets.select(F.col("node").alias("b"), F.col("held").alias("hub_held")), "b")
    return sided.select("a", "b", "held", "hub_held").mapInArrow(partial(_confirm, percent=percent), "a long, b long")


def _linked_in_block(block: pa.Table, percent: int) -> pa.Table:
    asked, others = block.filter(block["asked"]), block.filter(pc.invert(block["asked"]))
    if not len(asked) or not len(others):
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    held = [np.frombuffer(value.as_py(), np.uint64) for value in asked["held"]]
    nodes, sizes = asked["node"].to_numpy(), np.array([len(values) for values in held])
    starts = np.cumsum(sizes) - sizes
    vocabulary, place = np.unique(np.concatenate(held), return_inverse=True)
    present = np.zeros(len(vocabulary), np.uint8)
    left, right = [], []
    for node, value in zip(others["node"].to_numpy(), others["held"], strict=True):
        values = np.frombuffer(value.as_py(), np.uint64)
        at = np.minimum(np.searchsorted(vocabulary, values), len(vocabulary) - 1)
        at = at[vocabulary[at] == values]
        present[at] = 1
        shared = np.add.reduceat(present[place], starts, dtype=np.int64)
        present[at] = 0
        near = nodes[100 * shared >= percent * (sizes + len(values) - shared)]
        left.append(near)
        right.append(np.full(len(near), node))
    return pa.table({"a": np.concatenate(left), "b": np.concatenate(right)})


def _block_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All links between members of a bucket and those outside the bucket's main component.

    ``members`` has ``node``, its ``component`` and the ``main`` component of a bucket
    it is in.  Buckets with one main component are searched together.  Sets of
    linked texts differ little in size, so a text meets only its own size class and
    the two beside it.  Both sides are dealt into blocks of bounded size, and each
    pair of blocks is one group: a task holds two blocks, never a whole bucket.
    """
    members = members.select("main", "node", (F.col("component") != F.col("main")).alias("apart")).distinct().join(sets, "node")
    # a little wider than the largest ratio of sizes, so that rounding can't part linked sets by two classes
    members = members.withColumn("size_class", F.floor(F.log(F.length("held") / 8) / math.log(101 / percent)))
    asked = members.where("apart").withColumn("size_class", F.explode(F.array(*(F.col("size_class") + step for step in (-1, 0, 1)))))
    sides = members.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True))).drop("apart")
    blocks = sides.groupBy("main", "size_class").agg(*(
        F.ceil(F.sum(F.when(side, F.length("held"))) / BLOCK_BYTES).alias(name)
        for name, side in (("asked_blocks", F.col("asked")), ("other_blocks", ~F.col("asked"))))).dropna()
    own, across = (F.when(F.col("asked"), F.col(one)).otherwise(F.col(two)) for one, two in (
        ("asked_blocks", "other_blocks"), ("other_blocks", "asked_blocks")))
    dealt = sides.join(blocks, ["main", "size_class"]).select(
        "main", "size_class", "node", "held", "asked", F.pmod(F.xxhash64("node"), own).alias("own"),
        F.explode(F.sequence(F.lit(0).cast("long"), across - 1)).alias("across"))
    dealt = dealt.select(
        "main", "size_class", "node", "held", "asked",
        F.when(F.col("asked"), F.col("own")).otherwise(F.col("across")).alias("asked_block"),
        F.when(F.col("asked"), F.col("across")).otherwise(F.col("own")).alias("other_block"))

    def linked(block: pa.Table) -> pa.Table:
        return _linked_in_block(block, percent)

    return dealt.groupBy("main", "size_class", "asked_block", "other_block").applyInArrow(linked, "a long, b long").where("a <> b")


def _first_row() -> Column:
    """The least ``doc_id`` of a group and the key of its text; null ids come last."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Link documents whose shingle sets have at least ``percent`` % of their union in common.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns for each
    row ``doc_id``, ``n_shingles`` (size of its set of distinct ``shingle_words``-word
    shingles), ``component_id`` (the smallest doc_id that links reach, itself
    included), ``kept`` (it is that document), ``text_key`` (a hash of the text) and
    ``group_key`` (equal for linked texts also where ids are null or repeated, null without words).

    A text with fewer words than a shingle is one shingle; a null text or one without
    words has none and links with nothing.  A null doc_id never stands for its group if another is there.

    Documents with equal sets become one node first, so thousands of exact copies
    cost one comparison.  Nodes that share a band meet in a bucket.  There each is
    compared with the member that has most company, which is closest to the text
    that all were made from; the full sets decide.  Buckets that then still hold
    several components are searched again, without gaps: small ones pair by pair; in
    larger ones whatever stands outside the main component is compared with all
    members, block by block.
    """
    described = stage(
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
            partial(_describe, size=shingle_words, bands=bands, rows=rows),
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, n_shingles long, node long, bands array<long>"),
        "sketches")
    nodes = described.where("node is not null").groupBy("node").agg(_first_row().alias("first"), F.first("bands").alias("bands"))
    placed = stage(nodes.select("node", F.explode("bands").alias("bucket")), "bands")
    shared = placed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    placed = stage(placed.join(shared, "bucket"), "buckets")
    company = placed.groupBy("node").agg(F.sum("members").alias("company"))
    # one text for each node in a shared bucket: the full sets are needed for these alone
    wanted = nodes.select("node", "first").join(company, "node").select("first.doc_id", "first.text_key")
    texts = docs.select("doc_id", "text")
    sets = stage(
        texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["doc_id"]) & (F.xxhash64(texts["text"]) == wanted["text_key"]), "left_semi").select("text")
        .mapInArrow(partial(_shingle_sets, size=shingle_words), "node long, held binary").dropDuplicates(["node"]),
        "sets")

    placed = placed.join(company, "node")
    hubs = placed.groupBy("bucket").agg(F.array(F.max(F.struct("company", "node"))["node"]).alias("hubs"))
    links = stage(_confirmed(_with_hubs(placed, hubs), sets, percent), "confirmed")
    found = components(links)

    labelled = placed.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("bucket").agg(
        F.min("component").alias("least"), F.max("component").alias("most"),
        F.max(F.struct("company", "node", "component"))["component"].alias("main"),
    ).where("least <> most")
    open_ = stage(labelled.join(mixed.select("bucket", "main"), "bucket"), "open")
    few = open_.where(F.col("members") <= SMALL_BUCKET)
    one = few.select("bucket", F.col("node").alias("a"), F.col("component").alias("one"))
    two = few.select("bucket", F.col("node").alias("b"), F.col("component").alias("two"))
    more = one.join(two, "bucket").where("one < two").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    many = open_.where(F.col("members") > SMALL_BUCKET)
    late = stage(_confirmed(more, sets, percent).unionByName(_block_links(many, sets, percent)), "confirmed")
    if not late.isEmpty():
        found = components(links.unionByName(late))

    grouped = nodes.select("node", F.col("first.doc_id").alias("first_id")).join(found, "node")
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(least, "component").select("node", "component", "component_id")
    alone = described.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    named = alone.join(named, "node", "left").select("node", F.coalesce("component", "node").alias("group_key"), F.coalesce("component_id", "first_id").alias("component_id"))
    return (
        described.select("doc_id", "n_shingles", "text_key", "node").join(named, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_key", "group_key")
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_key", "group_key")
    )


def _with_hubs(members: DataFrame, hubs: DataFrame) -> DataFrame:
    """Each member of a bucket with each of the bucket's hubs, every pair once."""
    pairs = members.join(hubs, "bucket").select("node", F.explode("hubs").alias("hub")).where("node <> hub")
    return pairs.select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b")).distinct()


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates (five-word shingles, 80 % in common), with all columns.

    It is the row with the smallest doc_id, and of several texts with that id the one with the smaller
    hash.  Of rows that repeat both id and text any one stays.  Rows without words all stay.
    """
    rows = stage(near_duplicates(docs).where("group_key is not null").groupBy("group_key", "doc_id", "text_key").agg(F.count("*").alias("copies")), "groups")
    first = rows.groupBy("group_key").agg(_first_row().alias("first"))
    dropped = rows.join(first, "group_key").where(~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))))
    kept = _with_keys(docs, dropped, "left_anti")
    repeated = rows.where("copies > 1")
    if repeated.isEmpty():
        return kept
    key = unused_name(docs, "text_key")
    once = _with_keys(kept, repeated, "left_semi").withColumn(key, F.xxhash64("text")).dropDuplicates(["doc_id", key]).drop(key)
    return _with_keys(kept, repeated, "left_anti").unionByName(once)


def _with_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` whose id and text are (``left_semi``) or are not (``left_anti``) among ``keys``."""
    return docs.join(keys, docs["doc_id"].eqNullSafe(keys["doc_id"]) & (F.xxhash64(docs["text"]) == keys["text_key"]), how)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table by distinct two-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)
