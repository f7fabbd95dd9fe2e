"""Spelling variants: rare words that differ by one letter from a much more frequent word."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sunset.llm import bloom, runs, words
from sunset.llm.staging import stage
from sunset.sources import read_table

#: Words have at least so many letters and occurrences.
LETTERS, OCCURRENCES = 6, 5

#: A word's form is at least so many times as frequent.
TIMES = 5

#: Letters that a word can have, as Latin-1 codes: a to z, and the accented range with its capitals.
ALPHABET = [*range(97, 123), *range(192, 256)]

#: Longer words share the last shard of the filter.
LONGEST_SHARD = 63

#: One in so many pairs of document and word is misspelled on purpose.
TYPO = 199

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_ACCENT = 0xC3  # the first of two bytes of each letter from U+00C0 to U+00FF
_FEED = np.array([crc32(bytes([n]), 0xFFFFFFFF) ^ 0xFFFFFFFF for n in range(256)], dtype=np.uint32)
_ALL = np.uint32(0xFFFFFFFF)


def _checksums(names: list[bytes], doc: np.ndarray, lengths: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """crc32 of each document's name followed by a word, from the word's own sum.

    The checksum is linear: it is that of the name followed by as many zero bytes as
    the word has, combined with that of the word alone.
    """
    state = np.array([crc32(name) for name in names], dtype=np.uint32) ^ _ALL
    found, order = np.empty(len(doc), dtype=np.uint32), np.argsort(lengths, kind="stable")
    sizes, begins = np.unique(lengths[order], return_index=True)
    fed = 0
    for size, members in zip(sizes.tolist(), np.split(order, begins[1:]), strict=True):
        for _ in range(size - fed):
            state = _FEED[state & np.uint32(255)] ^ (state >> np.uint32(8))
        fed = size
        found[members] = state[doc[members]] ^ sums[members] ^ _ALL
    return found


def _word_counts(batches: Iterator[pa.RecordBatch], typo: int | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, part in words.slices(batch.column(1)):
            data, offsets = words.utf8(part)
            if not len(data):
                continue
            accent = data == _ACCENT
            inside = _LETTER[data] | accent
            inside[1:] |= accent[:-1]
            starts, ends = runs.find(inside, offsets)
            data = runs.LOWER[data]
            accents = np.concatenate(([0], np.cumsum(accent)))
            letters = ends - starts - (accents[ends] - accents[starts])
            long = letters >= LETTERS
            starts, ends, letters = starts[long], ends[long], letters[long]
            _, at, which = np.unique(runs.Hashes(data).of(starts, ends), return_index=True, return_inverse=True)
            kept, changed = np.ones(len(which), dtype=bool), []
            if typo:
                raw = data.tobytes()
                sums = np.array([crc32(raw[a:b], 0xFFFFFFFF) for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)], dtype=np.uint32) ^ _ALL
                names = [b"%d:" % i if i is not None else b":" for i in batch.column(0).slice(start, len(part)).to_pylist()]
                hashed = _checksums(names, np.searchsorted(offsets, starts, side="right") - 1, ends - starts, sums[which])
                kept = hashed % typo != 0
                for n in np.flatnonzero(~kept & (letters > LETTERS)).tolist():
                    word, gone = raw[starts[n] : ends[n]].decode(), int(hashed[n]) % int(letters[n])
                    changed.append(word[:gone] + word[gone + 1 :])
            times = np.bincount(which[kept], minlength=len(at))
            at, times = at[times > 0], times[times > 0]
            yield pa.RecordBatch.from_arrays([runs.strings(data, starts[at], ends[at]), pa.array(times, pa.int64())], ["word", "n"])
            yield pa.RecordBatch.from_arrays([pa.array(changed, pa.string()), pa.array([1] * len(changed), pa.int64())], ["word", "n"])


def vocabulary(docs: DataFrame, typo: int | None = None) -> DataFrame:
    """Words of ``docs`` (integer ``doc_id``, ``text``) with their occurrences: ``word``, ``n``.

    A word is a run of letters a to z and U+00C0 to U+00FF, with A-Z in lower case.  With
    ``typo``, one in so many words loses a letter, chosen by a checksum of document and word, so
    that a text has misspellings of known origin.  Null texts have no words.
    """
    counts = docs.select("doc_id", "text").mapInArrow(partial(_word_counts, typo=typo), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= OCCURRENCES)


def _latin(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One byte for each letter of the words in a row, and where each word starts and the last one ends."""
    text = column.to_pylist()
    return np.frombuffer("".join(text).encode("latin-1"), np.uint8), np.cumsum([0, *map(len, text)])


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        letters, bounds = _latin(batch.column(0))
        hashes = runs.Hashes(letters).of(bounds[:-1], bounds[1:])
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(np.minimum(np.diff(bounds), LONGEST_SHARD))], ["hash", "shard"])


def _edits(batches: Iterator[pa.RecordBatch], layout: bloom.Shards, blocks: np.ndarray, first: int) -> Iterator[pa.RecordBatch]:
    """Edits of each word that the filter knows: one letter left out, or replaced by a later one of the alphabet.

    Of two near words, one is such an edit of the other, so each pair is found once.
    """
    for batch in batches:
        letters, bounds = _latin(batch.column(0))
        sizes, hashes = np.diff(bounds), runs.Hashes(letters)
        word = np.repeat(np.arange(len(sizes)), sizes)
        spot = np.arange(len(letters))
        at = spot - bounds[word]

        def known(edited: np.ndarray, shard: np.ndarray, chosen: np.ndarray, letter: str) -> pa.RecordBatch:
            edited = words.mix(edited)
            places = bloom.place(edited, shard, layout) - first
            here = np.flatnonzero((places >= 0) & (places < len(blocks)))
            here = here[bloom.has(blocks, places[here], edited[here])]
            chosen = chosen[here]
            return pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(word[chosen])), batch.column(1).take(pa.array(word[chosen])), pa.array(at[chosen].astype(np.int32)),
                 pa.array([letter] * len(chosen), pa.string())], ["word", "n", "at", "letter"])

        whole, shard = hashes.sums(bounds[:-1], bounds[1:])[word], np.minimum(sizes, LONGEST_SHARD)[word]
        power = hashes.up[at]
        # of equal letters in a row only the first is left out: the others give the same word
        once = np.flatnonzero((at == 0) | (letters != np.roll(letters, 1)))
        rest = hashes.sums(once + 1, bounds[word[once] + 1]) * power[once]
        yield known(hashes.sums(bounds[word[once]], once) + rest, np.minimum(sizes[word[once]] - 1, LONGEST_SHARD), once, "")
        for letter in ALPHABET:
            later = np.flatnonzero(letters < letter)
            changed = (runs.Hashes.value(np.uint8(letter)) - runs.Hashes.value(letters[later])) * power[later]
            yield known(whole[later] + changed, shard[later], later, chr(letter))


def near_words(known: DataFrame) -> DataFrame:
    """Pairs of words that differ by one letter left out, put in or replaced: ``word``, ``n``, ``other``, ``other_n``.

    ``known`` has distinct ``word`` and ``n``.  All edits of a word are looked up in Bloom filters
    sharded by word length, which every executor has.  Only the edits found there are joined
    with the words themselves, which removes the false ones.  A filter too large to send
    is built and used part by part.
    """
    spark = known.sparkSession
    sizes = np.zeros(LONGEST_SHARD + 1, dtype=np.int64)
    for row in known.groupBy(F.least(F.length("word"), F.lit(LONGEST_SHARD)).alias("shard")).count().collect():
        sizes[row["shard"]] = row["count"]
    layout, found = bloom.shards(sizes), None
    hashed = known.select("word").mapInArrow(_hashes, "hash long, shard long")
    for first in range(0, layout.total, bloom.MOST_BLOCKS):
        blocks = spark.sparkContext.broadcast(bloom.build(hashed, layout, first))

        def probe(batches: Iterator[pa.RecordBatch], blocks=blocks, first=first) -> Iterator[pa.RecordBatch]:
            return _edits(batches, layout, blocks.value, first)

        part = known.select("word", "n").mapInArrow(probe, "word string, n long, at int, letter string")
        found = part if found is None else found.unionByName(part)
    edited = F.concat(F.substring("word", F.lit(1), F.col("at")), "letter", F.substring("word", F.col("at") + 2, F.length("word")))
    pairs = found.select("word", "n", edited.alias("other")).join(known.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    pairs = stage(pairs.select("word", "n", "other", "other_n"), "near-words")
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms.  Each round doubles the steps taken, and chains are short: frequencies multiply."""
    reached = stage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        reached = stage(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(known: DataFrame) -> DataFrame:
    """For every word of ``known`` (``word``, ``n``) the more frequent word that it seems to be a variant of.

    Returns ``word``, ``form`` (the most frequent near word if it is at least five times as frequent, the
    first in code-point order among equals, else null), ``root`` (the last form reached
    from form to form, or the word itself), ``n``, ``n_near`` (its near words) and ``form_n``.
    """
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form"), F.col("other_n").alias("form_n")))
    around = near_words(known).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = known.join(around, "word", "left")
    frequent = F.col("best.form_n") >= TIMES * F.col("n")
    joined = stage(joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, F.col("best.form_n")).alias("form_n")), "forms")
    roots = _roots(joined.where("form is not null"))
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants in the ``documents`` table, with one word in 199 misspelled on purpose."""
    return spelling_variants(stage(vocabulary(read_table(spark, folder, "documents"), TYPO), "vocabulary"))
