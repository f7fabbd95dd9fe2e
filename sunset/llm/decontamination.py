"""Training texts that contain benchmark passages, also with some words replaced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sunset.sources import read_table

#: Positions that count (1) in a run of words.  Of any 14 words in a row with up to two of them replaced,
#: one of the masks finds eleven whose counting words are all unchanged.
MASKS = ("11001100101", "10101011001")
SPAN = len(MASKS[0])

#: A passage is shared if this many of so many words in a row are equal, place by place.
EQUAL, WINDOW = 12, 14

#: Shorter items must be there whole: so many words can be replaced from so many words on.
REPLACED = {11: 2, 6: 1, 1: 0}

#: A document is dropped only for items of at least so many words: shorter ones occur by chance.
LEAST_DROPPED = 8

#: Benchmarks with up to this many seeds (about 30 bytes each, and the item's words) go to every executor.
BROADCAST_SEEDS = 1_000_000


def _tokens(text: Column) -> Column:
    """Hashes of a text's words: runs of letters and digits, in lower case."""
    return F.transform(F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), ""), lambda w: F.xxhash64(w))


def _seeds(frame: DataFrame) -> DataFrame:
    """One row for each place in ``tokens`` and each mask: ``at`` and ``seed``, a hash of the words that count."""
    places = F.when(F.size("tokens") >= SPAN, F.sequence(F.lit(0), F.size("tokens") - SPAN))
    placed = frame.select("*", F.explode_outer(places).alias("at"))
    seeds = [F.xxhash64(F.lit(n), *(F.col("tokens")[F.col("at") + i] for i, used in enumerate(mask) if used == "1")) for n, mask in enumerate(MASKS)]
    return placed.select("*", F.explode_outer(F.when(F.col("at").isNotNull(), F.array(*seeds))).alias("seed"))


def _replaced(words: Column) -> Column:
    """How many words of an item with so many words can be replaced."""
    return F.coalesce(*(F.when(words >= least, F.lit(count)) for least, count in REPLACED.items()), F.lit(0))


def _runs(frame: DataFrame, sizes: list[int]) -> DataFrame:
    """One row for each run of ``sizes`` words in ``tokens``: ``at``, ``run`` (its size) and ``seed``, a hash of its words."""
    def found(size: int) -> Column:
        places = F.when(F.size("tokens") >= size, F.sequence(F.lit(0), F.size("tokens") - size)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda at: F.struct(at.alias("at"), F.lit(size).alias("run"), F.xxhash64(F.lit(size), F.slice("tokens", at + 1, F.lit(size))).alias("seed")))

    return frame.select("*", F.inline(F.concat(*map(found, sizes))))


def _small(items: DataFrame) -> DataFrame:
    return F.broadcast(items) if items.count() <= BROADCAST_SEEDS else items


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the benchmark items that each text shares a passage with.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns
    are ignored.  Returns a row for each text and item: ``doc_id``, ``item_id``, ``equal_words``
    (the most equal words among 14 in a row), ``text_key`` (a hash of the text, which stands
    for it where ids are null or repeated) and ``passage_words`` (14, or the words of a shorter item).

    Words are compared without case and punctuation.  Fixed masks skip some words of each
    run of eleven, so a replaced word leaves other runs intact.  Where a text and an item
    share such a seed, both are laid side by side there and compared word by word.

    Items with fewer than 14 words must be there whole, with two words replaced at most,
    one below 11 words and none below 6.  Cut into one part more than that, an item keeps
    one part unchanged, so runs of a part's size are its seeds.  An item of one word is
    found in every text with that word.  Null and empty texts and items share nothing.
    """
    read = benchmark.select("item_id", _tokens(F.col("text")).alias("tokens"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _tokens(F.col("text")).alias("tokens"))
    seeded = ["item_id", "seed", F.col("at").alias("item_at"), F.col("tokens").alias("item_tokens")]
    items = _small(_seeds(read.where(F.size("tokens") >= WINDOW)).where("seed is not null").select(*seeded).distinct())
    placed = _seeds(texts).join(items, "seed").drop("seed")

    part = F.floor(F.size("tokens") / (_replaced(F.size("tokens")) + 1)).cast("int")
    short = read.where((F.size("tokens") > 0) & (F.size("tokens") < WINDOW)).withColumn("part", part)
    sizes = sorted(row["part"] for row in short.select("part").distinct().collect())  # five at most
    if sizes:
        items = _small(_runs(short, sizes).where("run = part").select(*seeded).distinct())
        placed = placed.unionByName(_runs(texts, sizes).drop("run").join(items, "seed").drop("seed"))
    shift = F.col("at") - F.col("item_at")  # where the item's first word would stand in the text
    hits = placed.select(
        "doc_id", "text_key", "item_id", shift.alias("shift"),
        F.slice("tokens", F.greatest(shift, F.lit(0)) + 1, F.size("item_tokens")).alias("here"),
        F.slice("item_tokens", F.greatest(-shift, F.lit(0)) + 1, F.size("item_tokens")).alias("there"),
        F.least(F.size("item_tokens"), F.lit(WINDOW)).alias("window"),
        F.when(F.size("item_tokens") < WINDOW, _replaced(F.size("item_tokens"))).otherwise(WINDOW - EQUAL).alias("replaced"))
    # a shared passage has many seeds: it is laid beside its item once
    laid = hits.groupBy("doc_id", "text_key", "item_id", "shift").agg(
        F.first("window").alias("window"), F.first("replaced").alias("replaced"), F.zip_with(F.first("here"), F.first("there"), lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0))).alias("equal"))
    windows = F.transform(F.sequence(F.lit(1), F.greatest(F.size("equal") - F.col("window") + 1, F.lit(1))),
                          lambda i: F.aggregate(F.slice("equal", i, F.col("window")), F.lit(0), lambda s, x: s + x))
    return (
        laid.select("doc_id", "text_key", "item_id", "window", "replaced", F.array_max(windows).alias("equal_words"))
        .where(F.col("equal_words") >= F.col("window") - F.col("replaced"))
        .groupBy("doc_id", "text_key", "item_id").agg(F.max("equal_words").alias("equal_words"), F.max("window").alias("passage_words"))
        .select("doc_id", "item_id", "equal_words", "text_key", "passage_words")
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_DROPPED) -> DataFrame:
    """The rows of ``docs`` whose text shares no passage with the benchmark, with all their columns.

    Items of fewer than ``least_words`` words drop nothing: clean texts hold them by chance.
    """
    long = benchmark.where(F.size(_tokens(F.col("text"))) >= least_words)
    shared = benchmark_overlaps(docs, long).select(F.col("text_key").alias("_text_key")).distinct()
    return docs.join(shared, F.xxhash64(docs["text"]) == shared["_text_key"], "left_anti")


def document_benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the ``documents`` table that contain passages of the ``benchmark`` table."""
    return benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
