"""The language of documents and web pages, from several kinds of evidence."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial, reduce
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sunset.llm import words
from sunset.llm.staging import stage
from sunset.sources import read_table

#: A label stands for a language if at least this share of the labelled rows has it.
LEAST_SHARE = 0.001

#: Chance that a text is in none of the languages, before it is read.
FOREIGN = 0.001

#: Runs of three bytes share this many likelihoods.
GRAM_BITS = 14

#: Neighbouring runs overlap, so each counts for a third; and no text outweighs all other evidence.
GRAM_WEIGHT, TEXT_LIMIT = 1 / 3, 30.0

#: Rows that a wider group's shares count for in a narrower one (all rows, address suffix, host).
PRIOR_ROWS = 20.0

#: A row is accepted from this posterior probability on.
ACCEPTED = 0.5

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_MARKUP = re.compile(r"<(script|style)\b[^>]*>.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.DOTALL | re.IGNORECASE)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the three-byte runs inside each text of a slice, each text's bounds among them, and which hold letters and blanks only."""
    data, offsets = words.utf8(texts)
    low = _LOWER[data]
    run = np.zeros(len(low), dtype=np.uint32)
    if len(low) > 2:
        run[:-2] = ((low[:-2] << 16 | low[1:-1] << 8 | low[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)
    plain = (low == 32) | ((low >= 97) & (low <= 122)) | (low >= 128)
    plain[:-2] &= plain[1:-1] & plain[2:]
    inside = np.ones(len(low), dtype=bool)
    for back in (1, 2):
        inside[np.maximum(offsets[1:] - back, offsets[:-1])[offsets[1:] > offsets[:-1]]] = False
    return run[inside], np.concatenate(([0], np.cumsum(inside)))[offsets], plain[inside]


def _count(batches: Iterator[pa.RecordBatch], languages: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(languages), 1 << GRAM_BITS), dtype=np.int64)
    for batch in batches:
        for start, part in words.slices(batch.column(0)):
            labels = batch.column(1).slice(start, len(part)).to_pylist()
            grams, bounds, _ = _grams(part)
            sizes = np.diff(bounds)
            for n, language in enumerate(languages):
                mine = np.repeat(np.array([x == language for x in labels]), sizes)
                counts[n] += np.bincount(grams[mine], minlength=1 << GRAM_BITS)
    language, gram = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(language, pa.int32()), pa.array(gram, pa.int32()), pa.array(counts[language, gram])], ["language", "gram", "seen"])


def _code(label: str) -> Column:
    """The two letters that a language label begins with, null if it doesn't."""
    return F.nullif(F.regexp_extract(F.lower(label), "^[a-z]{2}", 0), F.lit(""))


def labelled_languages(labelled: DataFrame) -> tuple[str, ...]:
    """The languages that ``lang`` names, without rare labels."""
    counts = labelled.groupBy(_code("lang").alias("code")).count().where("code is not null").collect()  # two letters each
    return tuple(sorted(r["code"] for r in counts if r["count"] >= LEAST_SHARE * sum(r["count"] for r in counts)))


def fit_text(labelled: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    """Log-likelihoods of three-byte runs in each language, counted over all rows (``text``, ``lang``).

    The last row is for texts in any other language: half of all languages together, half any run alike.
    """
    labelled = labelled.select("text", _code("lang").alias("lang"))
    counts = labelled.select("text", "lang").mapInArrow(partial(_count, languages=languages), "language int, gram int, seen long")
    seen = np.ones((len(languages), 1 << GRAM_BITS))
    for row in counts.groupBy("language", "gram").agg(F.sum("seen").alias("seen")).collect():  # at most one for each language and number
        seen[row["language"], row["gram"]] += row["seen"]
    shares = seen / seen.sum(axis=1, keepdims=True)
    other = (shares.sum(axis=0) / max(1, len(languages)) + 1 / shares.shape[1]) / 2
    return np.log(np.vstack((shares, other))).astype(np.float32)


def _visible(html: str) -> str:
    return unescape(_MARKUP.sub(" ", html))


def _read(batches: Iterator[pa.RecordBatch], model: np.ndarray, markup: bool) -> Iterator[pa.RecordBatch]:
    model, against = model[:-1], np.clip(model[-1] - model[:-1], -1, 1)
    for batch in batches:
        for start, part in words.slices(batch.column(batch.num_columns - 1)):
            if markup:
                part = pa.array([_visible(h) for h in part.to_pylist()], pa.large_string())
            grams, bounds, plain = _grams(part)
            total = np.stack([np.concatenate(([0.0], np.cumsum(row[grams], dtype=np.float64)))[bounds] for row in model], axis=1)
            likelihood = np.diff(total, axis=0) * GRAM_WEIGHT
            # each run of letters has one vote at most, so junk doesn't outweigh the prose around it
            best = np.repeat(likelihood.argmax(axis=1), np.diff(bounds))
            votes = np.concatenate(([0.0], np.cumsum(against[best, grams] * plain, dtype=np.float64)))
            foreign = np.diff(votes[bounds]) * GRAM_WEIGHT
            likelihood = np.maximum(likelihood - likelihood.max(axis=1, keepdims=True), -TEXT_LIMIT)
            data, offsets = words.utf8(part)
            letters = np.concatenate(([0], np.cumsum((data >= 128) | (((data | 32) >= 97) & ((data | 32) <= 122)))))[offsets]
            scores = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * likelihood.shape[1], pa.array(likelihood.ravel()))
            kept = [c.slice(start, len(part)) for c in batch.columns[:-1]]
            yield pa.RecordBatch.from_arrays([*kept, scores, pa.array(np.diff(letters) > 0), pa.array(foreign)], [*batch.schema.names[:-1], "scores", "readable", "foreign"])


def identify_languages(records: DataFrame, model: np.ndarray, languages: tuple[str, ...], markup: bool = False) -> DataFrame:
    """Fuse what text, declaration, address and host say about each row's language.

    ``records`` has ``text`` (HTML if ``markup``), ``declared`` (a language code or null), ``suffix`` and
    ``host`` (null if unknown); its other columns are kept, ``text`` is not.  Adds ``language``
    (the most probable), ``confidence`` (its posterior probability) and ``accepted``
    (confident enough, and the text has a letter and fits one of the languages better than none of
    them).  A null or empty text is not accepted.

    Each row's text alone gives a first guess.  Grouped counts of these guesses tell how
    often a declaration is right, and which languages a host has.  A host with few
    rows leans on the shares of its address suffix, and a rare suffix on those of all rows.
    """
    names = [c for c in records.columns if c != "text"]
    schema = ", ".join(f"`{c}` {records.schema[c].dataType.simpleString()}" for c in names)
    read = stage(records.select(*names, "text").mapInArrow(partial(_read, model=model, markup=markup), f"{schema}, scores array<double>, readable boolean, foreign double"), "languages")
    read = read.withColumn("_guess", F.when(F.col("readable"), F.array_position("scores", F.array_max("scores"))))
    number = range(len(languages))
    counts = [F.count_if(F.col("_guess") == n + 1).alias(f"n{n}") for n in number]
    said = F.when(F.lower("declared").substr(1, 2).isin(*languages), F.lower("declared").substr(1, 2))
    whole = read.agg(*counts).first()
    total = sum(whole) + len(languages)
    declared = {row["said"]: row for row in read.groupBy(said.alias("said")).agg(*counts).collect()}  # one for each language, and null

    hosts = read.where("host is not null or suffix is not null").groupBy(F.col("suffix").alias("_of"), F.col("host").alias("_host")).agg(*counts)
    suffixes = hosts.groupBy(F.col("_of").alias("_suffix")).agg(*(F.sum(f"n{n}").alias(f"s{n}") for n in number))
    joined = read.join(hosts, F.col("host").eqNullSafe(F.col("_host")) & F.col("suffix").eqNullSafe(F.col("_of")), "left")
    joined = joined.join(suffixes, F.col("suffix").eqNullSafe(F.col("_suffix")), "left")

    def share(prefix: str, n: int, wider: Column) -> Column:
        mine = [F.coalesce(F.col(f"{prefix}{m}"), F.lit(0)) for m in number]
        return (mine[n] + PRIOR_ROWS * wider) / (reduce(Column.__add__, mine) + PRIOR_ROWS)

    logs = []
    for n in number:
        prior = share("n", n, share("s", n, F.lit((whole[n] + 1) / total)))
        word = F.lit(0.0)
        for code, row in declared.items():
            if code is not None:
                word = F.when(said == code, float(np.log((row[f"n{n}"] + 0.5) / (whole[n] + 0.5 * (len(languages) + 1))))).otherwise(word)
        logs.append(F.col("scores")[n] + F.ln(prior) + word)
    fused = joined.withColumn("_logs", F.array(*logs))
    best = F.array_max("_logs")
    confidence = 1 / F.aggregate("_logs", F.lit(0.0), lambda s, x: s + F.exp(x - best))
    return fused.select(
        *names, F.array(*map(F.lit, languages))[F.array_position("_logs", best).cast("int") - 1].alias("language"),
        confidence.alias("confidence"), (F.col("readable") & (confidence >= ACCEPTED) & (F.col("foreign") < -float(np.log(FOREIGN)))).alias("accepted"))


def page_records(pages: DataFrame) -> DataFrame:
    """Web pages (``page_id``, ``url``, ``html``) with the evidence that their address and markup give."""
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    return pages.select(
        "page_id", F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([a-zA-Z]+)", 1).alias("declared"),
        F.nullif(F.substring_index(host, ".", -1), F.lit("")).alias("suffix"), F.nullif(host, F.lit("")).alias("host"), F.col("html").alias("text"))


def accepted_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``text``, ``lang``, ``source``) whose language can be told, with all their columns.

    The languages are those of the labels.  Without any label no language can be told.
    """
    names = [F.col(c).alias(f"_kept_{n}") for n, c in enumerate(docs.columns)]
    records, languages = docs.select(*names, *_document_evidence()), labelled_languages(docs)
    if not languages:
        return docs.limit(0)
    found = identify_languages(records, fit_text(docs, languages), languages).where("accepted")
    return found.select(*(F.col(f"_kept_{n}").alias(c) for n, c in enumerate(docs.columns)))


def _document_evidence() -> list[Column]:
    return [F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"), F.col("text")]


def record_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all texts: the ``documents`` table by its labels and sources, ``pages`` by markup and address."""
    docs = read_table(spark, folder, "documents")
    languages, result = labelled_languages(docs) or ("und",), ["language", "confidence", "accepted"]
    model = fit_text(docs, languages)
    texts = identify_languages(docs.select("doc_id", *_document_evidence()), model, languages)
    pages = identify_languages(page_records(read_table(spark, folder, "pages")), model, languages, markup=True)
    return texts.select("doc_id", F.lit(None).cast("long").alias("page_id"), *result).unionByName(
        pages.select(F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "page_id", *result))
