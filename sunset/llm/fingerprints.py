"""Bottom-k fingerprints of documents: small sketches that compare, merge and count."""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sunset.llm import words
from sunset.sources import read_table

#: Hashes in a fingerprint.  An estimate of resemblance R is off by about sqrt(R * (1 - R) / 128), 0.044 at most.
SIZE = 128

#: Words in a shingle.
SHINGLE = 5

_BYTES = 7  # for a 52-bit hash


def fingerprints(texts: pa.Array, size: int = SIZE, shingle: int = SHINGLE) -> list[np.ndarray]:
    """The ``size`` smallest distinct shingle hashes of each text, in ascending order (fewer if it has fewer)."""
    found = []
    for _, part in words.slices(texts):
        values, bounds = words.distinct(*words.shingles(words.words(part), shingle), len(part))
        found += [values[a : min(a + size, b)] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return found


def merge(one: np.ndarray, two: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The fingerprint of two parts together, equal to that of their united shingles."""
    return np.union1d(one, two)[:size]


def resemblance(one: np.ndarray, two: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of common shingles in all shingles of two documents; 1 for two without any."""
    if not len(one) or not len(two):
        return float(len(one) == len(two))
    both = merge(one, two, size)
    return np.count_nonzero(np.isin(both, one, assume_unique=True) & np.isin(both, two, assume_unique=True)) / len(both)


def shingle_count(one: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``size``."""
    return float(len(one)) if len(one) < size else (size - 1) * 2.0**words.KEPT_BITS / float(one[size - 1])


def containment(one: np.ndarray, two: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the first document's shingles that the second has too."""
    if not len(one):
        return 1.0
    common = resemblance(one, two, size) * shingle_count(merge(one, two, size), size)
    return min(1.0, common / shingle_count(one, size))


def encode(one: np.ndarray) -> str:
    """A fingerprint as text."""
    return b64encode(one.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_BYTES].tobytes()).decode()


def decode(text: str) -> np.ndarray:
    """A fingerprint from its text."""
    raw = np.frombuffer(b64decode(text), np.uint8).reshape(-1, _BYTES)
    return np.pad(raw, ((0, 0), (0, 8 - _BYTES))).view("<u8").ravel().astype(np.uint64)


_RESULT = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with the row after it; rows marked as copies only serve the row before them."""
    ids, texts, copies = [], [], []
    for batch in batches:
        id_type = batch.column("doc_id").type
        for start, part in words.slices(batch.column("text")):
            ids += batch.column("doc_id").slice(start, len(part)).to_pylist()
            copies += batch.column("copy").slice(start, len(part)).to_pylist()
            texts += part.to_pylist()
            mine = [n for n in range(len(texts) - 1) if not copies[n]]
            edited = [texts[n][: len(texts[n]) - len(texts[n]) // 2] + texts[n + 1][: len(texts[n]) // 2] for n in mine]
            own, changed = (fingerprints(pa.array(t, pa.large_string())) for t in (texts, edited))
            yield pa.RecordBatch.from_arrays([
                pa.array([ids[n] for n in mine], id_type), pa.array([len(texts[n]) for n in mine], pa.int64()),
                pa.array([sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                pa.array([encode(own[n]) for n in mine], pa.string()), pa.array([encode(c) for c in changed], pa.string()),
                pa.array([resemblance(own[n], c) for n, c in zip(mine, changed, strict=True)], pa.float64()),
                pa.array([resemblance(own[n], own[n + 1]) for n in mine], pa.float64())],
                ["doc_id", *(c.split()[0] for c in _RESULT.split(", "))])
            ids, texts, copies = ids[-1:], texts[-1:], copies[-1:]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy whose second half comes from the next document.

    ``docs`` has an integer ``doc_id`` and ``text`` (null: empty).  Documents stand by falling doc_id, then
    text, null ids at the end; the last is followed by the first.  The edited text has the
    last floor(n/2) of its n characters replaced by the first as many of the next text, or
    all if it is shorter.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints as
    text, and the estimated resemblance of a text to its edited copy and to the next text.

    Texts are dealt by ranges of doc_id and streamed in order, so each is moved once.
    The first text of a range is also sent to the range before, whose last text needs it.
    """
    spark = docs.sparkSession
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    limits = docs.agg(F.percentile_approx(place, [n / ranges for n in range(1, ranges)] or [0.5], 100 * ranges)).first()[0] or []
    limits = np.unique(np.array(limits, dtype=np.int64))

    @F.pandas_udf("int")
    def part_of(places: pd.Series) -> pd.Series:
        """The range of each place; ranges count from the highest places down."""
        return pd.Series(len(limits) - np.searchsorted(limits, places.to_numpy()))

    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.alias("place"), part_of(place).alias("part"))
    ranged = docs.select(place.alias("place")).select("place", part_of("place").alias("part"))
    firsts = sorted(map(tuple, ranged.groupBy("part").agg(F.max("place")).collect()))  # one for each range
    parts, heads = (np.array(column, dtype=np.int64) for column in (zip(*firsts, strict=True) if firsts else ((), ())))

    @F.pandas_udf("int")
    def part_before(places: pd.Series) -> pd.Series:
        """The range before, for the first place of a range; null for other places."""
        at = len(heads) - 1 - np.searchsorted(heads[::-1], places.to_numpy())
        return pd.Series(parts[at - 1], dtype="Int32").where(heads[at] == places.to_numpy())

    before = F.col("before")
    placed = placed.withColumn("before", part_before("place"))
    own, copy = F.struct("part", F.lit(False).alias("copy")), F.struct(before.alias("part"), F.lit(True).alias("copy"))
    sent = placed.select("doc_id", "text", "place", F.explode(F.when(before.isNull(), F.array(own)).otherwise(F.array(own, copy))).alias("to"))
    dealt = sent.select("doc_id", "text", "place", "to.part", "to.copy").repartition(ranges, "part")
    ordered = dealt.sortWithinPartitions("part", "copy", F.desc("place"), "text").select("doc_id", "text", "copy")
    return ordered.mapInArrow(_compare, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_RESULT}")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the ``documents`` table, each text compared with an edited copy and the next text."""
    return compare_with_next(read_table(spark, folder, "documents"))
