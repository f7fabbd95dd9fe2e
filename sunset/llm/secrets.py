"""Credentials in texts: known forms, and strings that look random."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sunset.llm.staging import stage
from sunset.sources import read_table

#: Known forms: a value assigned to a telling name, an access key, a long hexadecimal string.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")

#: Strings that are tested for randomness.
CANDIDATE = r"[A-Za-z0-9+/_-]{24,}"

#: Encodings by the characters that occur: their letters and digits in order, the first that fits counts.
#: The last stands for base62 and both forms of base64: in all three, letters and digits are equally frequent.
ENCODINGS = {
    r"^[0-9a-f]+$": "0123456789abcdef",
    r"^[0-9A-F]+$": "0123456789ABCDEF",
    r"^[A-Z0-9]+$": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    r"^[a-z0-9]+$": "0123456789abcdefghijklmnopqrstuvwxyz",
    r"": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
}

#: Share of random strings that may be among those dismissed as ordinary text.
FALSE_DISMISSALS = 0.01

#: Steps per power of ten, and powers of ten, in the histogram of p-values.
STEPS, POWERS = 20, 60

_SPANS = "struct<at:int,spans:array<struct<start:int,end:int,rank:int,part:string,value:int>>>"


def _spans(text: Column, pattern: str, rank: int, group: int = 0) -> Column:
    """All matches of a pattern from left to right: code points, kind, matched text, length of ``group``.

    Built-in functions give matches without their places.  The pieces between the
    matches give those: each match starts where the pieces and matches before it end.
    """
    parts, values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.slice(F.split(text, pattern), F.lit(1), F.size(parts))
    pieces = F.arrays_zip(gaps.alias("gap"), parts.alias("part"), values.alias("value"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["part"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(rank).alias("rank"), piece["part"].alias("part"), F.length(piece["value"]).alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans")).cast(_SPANS)

    none = F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(_SPANS)
    found = F.aggregate(pieces, none, step, lambda state: state["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(none["spans"])


def _upper_tail(z: Column) -> Column:
    """Chance of a standard normal value above ``z`` (logistic approximation, error below 0.0002)."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _randomness(part: Column) -> Column:
    """Combined p-value of three tests that a string is random in its encoding; null if it can't be a key.

    The tests: are the symbols equally frequent (chi-squared), do symbols above and
    below the alphabet's middle alternate as often as by chance (runs), and is a
    symbol independent of the one before (serial correlation).  They look at letters and
    digits only, so it doesn't matter which other symbols the encoding has, or whether a
    key has a prefix or a frame of dashes.  If there are other symbols, a fourth test
    asks whether they are more than base64 has, as between the words of a path.
    """
    symbols = F.lit(ENCODINGS[""])
    for pattern, alphabet in reversed([e for e in ENCODINGS.items() if e[0]]):
        symbols = F.when(part.rlike(pattern), F.lit(alphabet)).otherwise(symbols)

    def coded(alphabet: Column) -> Column:
        codes = F.transform(F.split(part, ""), lambda c: F.instr(alphabet, c).cast("double") - 1)
        return F.struct(F.filter(codes, lambda c: c >= 0).alias("codes"), F.length(alphabet).cast("double").alias("size"))

    mixed, others = part.rlike("[0-9]") & part.rlike("[A-Za-z]"), F.length(F.regexp_replace(part, "[A-Za-z0-9]", ""))
    tested = _bound(_bound(symbols, coded), lambda x: _bound(_tests(x["codes"], x["size"]), _combined))
    crowded = _upper_tail(2 * (F.sqrt(others - F.lit(0.5)) - F.sqrt(F.length(part) / 32)))  # 2 of base64's 64 symbols
    return F.when(mixed & (others > 0), _bound(tested * F.greatest(crowded, F.lit(1e-90)), _combined)).when(mixed, tested)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _tests(codes: Column, size: Column) -> Column:
    """Product of two p-values of symbol numbers below ``size``: of chi-squared, and of runs and serial correlation."""
    length, middle = F.size(codes).cast("double"), (size - 1) / 2
    squares = F.aggregate(codes, F.lit(0.0), lambda s, c: s + F.size(F.filter(codes, lambda x: x == c)).cast("double"))
    # Chi-squared counts the pairs of equal symbols.  Their exact mean, variance and skew give the curve, as short strings are far from the usual one.
    couples, chance = length * (length - 1) / 2, 1 / size
    variance = couples * chance * (1 - chance)
    skewed = variance * (1 - 2 * chance) + length * (length - 1) * (length - 2) * chance * chance * (1 - chance)
    free = 8 * F.pow(variance, F.lit(3)) / (skewed * skewed)
    excess = F.greatest(1 + ((squares - length - 1) / 2 - couples * chance) * F.sqrt(2 / (free * variance)), F.lit(0.0))
    uniform = _upper_tail((F.pow(excess, F.lit(1 / 3)) - 1 + 2 / (9 * free)) / F.sqrt(2 / (9 * free)))

    pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    turns = F.size(F.filter(pairs, lambda p: (p["a"] > middle) != (p["b"] > middle))).cast("double")
    high = F.size(F.filter(codes, lambda c: c > middle)).cast("double")
    expected = 2 * high * (length - high) / length
    runs = 2 * _upper_tail(F.abs(turns - expected) / F.sqrt(F.greatest(expected * (expected - 1) / (length - 1), F.lit(0.01))))

    product = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - middle) * (p["b"] - middle))
    serial = 2 * _upper_tail(F.abs(product) * 12 / (size * size - 1) / F.sqrt(length - 1))
    order = F.least(2 * F.least(runs, serial), F.lit(1.0))  # the two look at the same neighbours, so they count as one test
    return F.greatest(uniform, F.lit(1e-90)) * F.greatest(order, F.lit(1e-90))


def _combined(product: Column) -> Column:
    """Fisher's combination of two p-values, from their product."""
    return product * (1 - F.ln(product))


def _cutoff(counts: dict[int, int]) -> int:
    """The step of p-values from which on strings are dismissed, given how many strings each step has."""
    total, below, cutoff = sum(counts.values()), 0, STEPS * POWERS + 1
    for step in sorted(counts, reverse=True):
        below += counts[step]
        if 10 ** (-step / STEPS) * total <= FALSE_DISMISSALS * below:
            cutoff = step
    return cutoff


def find_secrets(docs: DataFrame) -> DataFrame:
    """Find credentials in every text; returns ``doc_id`` and ``secrets``.

    ``secrets`` lists spans by start and then kind: ``start`` and ``end`` (code points, end
    exclusive), ``rank`` (the kind's place in ``KINDS``).  A null text has none.

    Strings of 24 or more symbols with letters and digits that no known form covers
    are tested for randomness.  Most are ordinary text and get a tiny p-value.  They
    are dismissed by the rule of Benjamini and Hochberg, so that at most ``FALSE_DISMISSALS``
    of the dismissed are random; the rest are secrets.  Tests tell more about long strings than about
    short ones, so the rule is applied to the strings of each length band (24 to 31 symbols, 32 to 63, and so on)
    in all rows: many short words can't decide about the few long keys, nor the other way round.  The
    rule needs counts of p-values in fixed steps only, so it costs one small aggregation at any size.
    """
    return _with_secrets(docs, ["doc_id"]).select("row.doc_id", "secrets")


def _with_secrets(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` in one column ``row``, where their names can't clash with others, and ``secrets``."""
    text = F.coalesce("text", F.lit(""))
    assign = F.filter(_spans(text, ASSIGN, 0, 2), lambda s: s["value"] >= 6)
    known = F.array_sort(F.transform(F.concat(assign, _spans(text, ACCESS, 1), _spans(text, HEX, 2)),
                                     lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["rank"].alias("rank"))))
    found = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), known.alias("_known"), _spans(text, CANDIDATE, 3).alias("_others"))
    others = F.filter("_others", lambda s: ~F.exists("_known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    weighed = F.transform(others, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["rank"].alias("rank"),
        F.least(F.lit(STEPS * POWERS), F.floor(-STEPS * F.log10(F.greatest(_randomness(s["part"]), F.lit(1e-300))))).alias("step")))
    found = stage(found.withColumn("_others", F.filter(weighed, lambda s: s["step"].isNotNull())), "secrets")

    band = lambda s: F.floor(F.log2(s["end"] - s["start"])).cast("int")
    counts = found.select(F.explode("_others").alias("s")).groupBy(band(F.col("s")).alias("band"), "s.step").count().collect()  # a row for each band and step at most
    cutoffs = F.array(*(F.lit(_cutoff({c["step"]: c["count"] for c in counts if c["band"] == b})) for b in range(32)))
    random = F.transform(F.filter("_others", lambda s: s["step"] < cutoffs[band(s)]), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["rank"].alias("rank")))
    return found.select("row", F.array_sort(F.concat("_known", random)).alias("secrets"))


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Replace each credential in ``text`` by ``mark`` and set ``n_chars`` anew; no row is lost."""
    columns = docs.columns
    found, text = _with_secrets(docs, columns), F.col("row.text")

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        new = F.struct(span["end"].alias("at"), F.concat(state["done"], gap, F.lit(mark)).alias("done"))
        longer = F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["done"].alias("done"))
        return F.when(span["start"] >= state["at"], new).otherwise(longer)

    whole = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("done")), step,
                        lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    changed = F.size("secrets") > 0
    new = found.withColumn("_text", F.when(changed, whole).otherwise(text))
    values = {"text": F.col("_text"), "n_chars": F.when(changed, F.length("_text")).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType) if "n_chars" in columns else None}
    return new.select(*(values[c].alias(c) if c in values else F.col(f"row.`{c}`") for c in columns))


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in the ``documents`` table: counts by known form, a digest of those, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents"))
    count = lambda rank: F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")
    known = F.filter("secrets", lambda s: s["rank"] < 3)
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_written(known), 256).alias("base_sha256"), _written(F.col("secrets")).alias("spans"))
