"""Exact packing, phrases and spelling variants on small tables made here, against plain versions."""

import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from sunset.llm import bloom, cutting_stock, spelling
from sunset.llm.packing import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, n long, word string, chunk string, ids string, rest long, part long"
STEMS = ["harbour", "lantern", "meadow", "window", "garden", "éclair", "straße", "winter", "of", "the", "a"]


def texts() -> list[tuple[int | None, str | None, str | None]]:
    """Made-up texts with repeated phrases and misspelled words, and odd rows."""
    pick, rows = np.random.default_rng(3), []
    for n in range(150):
        words = [str(w) for w in pick.choice(STEMS, 40)]
        for at in pick.choice(40, 4, replace=False):
            place = pick.integers(len(words[at]))
            words[at] = words[at][:place] + str(pick.choice(["", "e", "ü"])) + words[at][place + 1 :]
        words[10:10] = ["New", "harbour\twall  at", "dawn."]
        rows.append((n, " ".join(words), ["en", "de", None][n % 3]))
    odd = [None, "", " \n\t ", "one", "a.b,c!!\n\n d", "<|endoftext|> and more", "x" * 3000, " ".join(rows[0][1] for _ in range(60)), "ÀÉ×÷ harbourharbour"]
    return [*rows, *rows[:20], *((1000 + n, text, "en") for n, text in enumerate(odd)), (None, "harbour without an id", "en"), (None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, lang, 1, "w", "c", "i", 0, 0) for i, text, lang in texts()], SCHEMA).repartition(3)


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_exact_packing_keeps_every_token_without_padding(docs):
    from tokenizers import Tokenizer

    path, length = tokenizer_file("word_bpe_49k.json"), 64
    rows, tokenizer = cutting_stock.pack_exactly(docs, path, 1, length).collect(), Tokenizer.from_file(path)
    pieces, sequences = Counter(), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length > 0
        for n, token in enumerate(np.frombuffer(bytes(r.ids), "<u4").tolist()):
            pieces[r.doc_id, r.doc_tokens, r.start + n, token] += 1
    expected = Counter()
    for i, text, _ in texts():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((i, len(ids), n, token) for n, token in enumerate(ids))
    assert pieces == expected
    for held in sequences.values():
        held.sort()
        total = sum(n for _, n in held)
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]
        assert total == length or total < length and total & (total - 1) == 0


def test_patterns_use_most_pieces_whole():
    histogram = np.bincount(np.minimum(np.random.default_rng(1).geometric(0.01, 50_000), 511), minlength=512)
    planned = cutting_stock.plan(histogram, 512)
    assert (planned.whole <= histogram).all() and planned.whole.sum() > 0.9 * histogram.sum()
    filled = np.zeros(planned.sequences, np.int64)
    for size, first, end, sequence, _ in planned.runs:
        filled[sequence : sequence + end - first] += size
    assert (filled == 512).all()


def test_linear_program_finds_the_patterns_that_leave_nothing():
    found = cutting_stock.fit_patterns(np.array([30, 10, 20]), np.array([2, 3, 5]), (10,))
    used = sum(times * pattern for pattern, times in found)
    assert (used <= [30.001, 10.001, 20.001]).all() and used @ [2, 3, 5] > 180


@pytest.mark.parametrize("typo", [None, 7])
def test_spelling_variants_match_brute_force(spark, docs, monkeypatch, typo):
    monkeypatch.setattr(bloom, "MOST_BLOCKS", 40)  # so that the filter is used part by part
    counts = Counter()
    for i, text, _ in texts():
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = lowered(word)
            hashed = crc32(f"{'' if i is None else i}:{word}".encode())
            if typo and hashed % typo == 0:
                word = word[: hashed % len(word)] + word[hashed % len(word) + 1 :]
            counts[word] += 1
    known = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return abs(len(a) - len(b)) == 1 and min(a, b, key=len) in {max(a, b, key=len)[:i] + max(a, b, key=len)[i + 1 :] for i in range(max(len(a), len(b)))}

    around = {word: [other for other in known if near(word, other)] for word in known}
    form = {word: best for word, others in around.items() if others and known[best := min(others, key=lambda w: (-known[w], w))] >= 5 * known[word]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    expected = {(word, form.get(word), root(word), n, len(around[word]), known.get(form.get(word))) for word, n in known.items()}
    found = [tuple(r) for r in spelling.spelling_variants(spelling.vocabulary(docs, typo)).collect()]
    assert len(found) == len(expected) and set(found) == expected and form


def test_chains_of_forms_end_at_their_root(spark):
    words = ["abcdefgh", "abcdefgi", "abcdefji", "abcdekji", "abcdlkji", "abcmlkji"]
    rows = [(word, 5 * 6**n) for n, word in enumerate(words)]
    found = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert all(found[word].root == words[-1] for word in words) and [found[word].form for word in words] == [*words[1:], None]
