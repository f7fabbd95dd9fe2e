"""Personal data in texts: exact forms, and what a document repeats of them in other forms."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from math import atanh, log, tanh
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sunset.llm import words
from sunset.sources import read_table

KINDS = ("email", "ip", "card", "phone", "linked")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
_EDGES = "\"'()[]{}<>,;:!?.*"

#: Shapes of tokens share this many weights.
SHAPES = 4096

#: Coupling of neighbouring tokens and of repeated ones, and the evidence that an exact form gives.
CHAIN, SKIP, CERTAIN = 0.3, 1.5, 6.0

#: Rounds of message passing at most; it ends once no message changes by more than a hundredth.
ROUNDS = 30

Span = tuple[int, int, int]  # start, end, kind


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def exact_forms(text: str) -> list[Span]:
    """E-mail addresses, IP addresses, card and phone numbers, by start and kind (positions in code points)."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            found.append((start, free, 0))
        at = text.find("@", max(free, at + 1))
    found += [(*m.span(), 1) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), 2))
    found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[0], s[2]))


def _shape(token: str) -> int:
    """A weight's number for the token's form: runs of letters, digits and other characters."""
    form = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]{7,}", "9+", re.sub(r"(?<![0-9])[0-9]{1,6}(?![0-9])", "9", token)))
    return crc32(form[:24].encode()) % SHAPES


def _tokens(text: str, known: list[Span]) -> list[tuple[int, int, str, bool]]:
    """Tokens without punctuation around them: start, end, text, whether an exact form covers them."""
    found, at = [], 0
    for m in _TOKEN.finditer(text):
        core = m[0].strip(_EDGES)
        start = m.start() + m[0].find(core) if core else m.start()
        while at < len(known) and known[at][1] <= start:
            at += 1
        found.append((start, start + len(core), core, at < len(known) and known[at][0] < start + len(core)))
    return found


def _keys(token: str) -> list[str]:
    """What makes two tokens similar: the same number of seven or more digits, or the same name part of an address."""
    digits = re.sub(r"[^0-9]", "", token)
    name = token.split("@")[0].lower()
    return [digits[-9:]] * (len(digits) >= 7) + [name] * (len(name) >= 6 and not name.isalpha() and not name.isdigit())


def linked_forms(text: str, known: list[Span], weights: np.ndarray) -> list[Span]:
    """Tokens that a skip-chain field labels as personal data although they have no exact form.

    Each token is a variable, personal or not, with a weight for its shape.  Neighbours
    are coupled weakly, similar tokens anywhere in the text strongly, in a ring per
    group of similar ones so that many repeats stay cheap.  Messages pass along all
    couplings until they settle.  Only tokens that are similar to a known form and
    hold a digit or an address sign can be labelled, so a text without known forms
    has none, whatever the weights.
    """
    tokens = _tokens(text, known)
    groups = defaultdict(list)
    for n, (start, end, token, _) in enumerate(tokens):
        if any(c.isdigit() or c == "@" for c in token):
            for key in _keys(token):
                groups[key].append(n)
    for start, end, _ in known:  # a number with spaces is several tokens: its first one stands for it
        inside = [n for n, t in enumerate(tokens) if t[0] < end and start < t[1]] if end - start > 0 and " " in text[start:end] else []
        for key in _keys(text[start:end].replace(" ", "")) if inside else []:
            groups[key].append(inside[0])
    groups = {k: sorted(set(g)) for k, g in groups.items() if len(set(g)) > 1 and any(tokens[n][3] for n in g) and not all(tokens[n][3] for n in g)}
    if not groups:
        return []
    couplings: dict[tuple[int, int], float] = defaultdict(float)
    for group in groups.values():
        for a, b in zip(group, group[1:] + group[:1], strict=True):
            couplings[min(a, b), max(a, b)] = SKIP
    for n in {n for g in groups.values() for n in g}:
        for m in (n - 1, n + 1):
            if 0 <= m < len(tokens):
                couplings.setdefault((min(m, n), max(m, n)), CHAIN)
    field = {n: CERTAIN if tokens[n][3] else float(weights[_shape(tokens[n][2])]) for edge in couplings for n in edge}
    around = defaultdict(list)
    for (a, b), strength in couplings.items():
        around[a].append((b, strength))
        around[b].append((a, strength))
    messages = {(a, b): 0.0 for a in around for b, _ in around[a]}
    for _ in range(ROUNDS):
        belief = {n: field[n] + sum(messages[m, n] for m, _ in around[n]) for n in around}
        new = {(a, b): 2 * atanh(tanh(s) * tanh((belief[a] - messages[b, a]) / 2)) for a in around for b, s in around[a]}
        moved = max(abs(new[e] - messages[e]) for e in new)
        messages = {e: (new[e] + messages[e]) / 2 for e in new}
        if moved < 0.01:
            break
    belief = {n: field[n] + sum(messages[m, n] for m, _ in around[n]) for n in around}
    members = {n for g in groups.values() for n in g}
    return [(*tokens[n][:2], 4) for n in sorted(members) if belief[n] > 0 and not tokens[n][3]]


def _with_digits(texts: pa.Array) -> np.ndarray:
    """Whether each text of a slice has a digit or an address sign; the others need no search."""
    data, offsets = words.utf8(texts)
    hits = np.concatenate(([0], np.cumsum(((data >= 48) & (data <= 57)) | (data == 64))))
    return hits[offsets[1:]] > hits[offsets[:-1]]


def _shape_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    inside, outside = Counter(), Counter()
    for batch in batches:
        for _, part in words.slices(batch.column(0)):
            for n in np.flatnonzero(_with_digits(part)).tolist():
                text = part[n].as_py()
                if known := exact_forms(text):
                    for _, _, token, covered in _tokens(text, known):
                        (inside if covered else outside)[_shape(token)] += 1
    shapes = sorted(inside | outside)
    yield pa.RecordBatch.from_arrays([pa.array(shapes, pa.int32()), pa.array([inside[s] for s in shapes], pa.int64()), pa.array([outside[s] for s in shapes], pa.int64())], ["shape", "inside", "outside"])


def fit_shapes(docs: DataFrame) -> np.ndarray:
    """Log-odds that a token of each shape belongs to an exact form, from all texts that have one."""
    counts = docs.select("text").mapInArrow(_shape_counts, "shape int, inside long, outside long")
    weights = np.zeros(SHAPES)
    for row in counts.groupBy("shape").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect():  # at most SHAPES
        weights[row["shape"]] = max(-4.0, min(4.0, log((row["inside"] + 0.5) / (row["outside"] + 0.5))))
    return weights


def _scan(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, part in words.slices(batch.column(1)):
            found: list[list[dict]] = [[] for _ in range(len(part))]
            for n in np.flatnonzero(_with_digits(part)).tolist():
                text = part[n].as_py()
                if known := exact_forms(text):
                    spans = sorted([*known, *linked_forms(text, known, weights)], key=lambda s: (s[0], s[2]))
                    found[n] = [{"start": a, "end": b, "kind": KINDS[k]} for a, b, k in spans]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(part)), pa.array(found, kind)], ["doc_id", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``spans``: ``start``, ``end`` (code points, end exclusive) and ``kind`` by start, then
    kind.  Exact forms always stay.  ``linked`` spans are other forms of the same data in the same
    text, such as a phone number without its country code.  A null text has none.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_scan, weights=fit_shapes(docs)), f"doc_id {id_type}, spans array<struct<start:int,end:int,kind:string>>")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the ``documents`` table: counts by exact form, a digest of those, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]]
    exact = F.filter("spans", lambda s: s["kind"] != "linked")
    return found.select("doc_id", *counts, F.sha2(written(exact), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
