"""Collocations against a direct count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.conftest import ODD_TEXTS
from tickframe.llm import collocations as module
from tickframe.llm.collocations import collocations, frequent_phrases, plain_phrases


def pieces(text: str | None) -> list[list[str]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [words for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered) if (words := re.findall(r"[^\x20\x09]+", piece))]


def strongest(rows: list[tuple[str | None, str | None]], shortest: int, longest: int, least: int, share: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        f = counts.setdefault(lang or "und", Counter())
        for words in pieces(text):
            f.update(tuple(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        total = sum(n for phrase, n in f.items() if len(phrase) == 1)
        candidates = {p: a for p, a in f.items() if len(p) >= shortest and a >= least}
        found = []
        for p, a in candidates.items():
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            around = [b for q, b in candidates.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= share * a for b in around):
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, total, -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def texts(seed: int) -> list[tuple[str | None, str | None]]:
    """Made-up texts in which some words keep company."""
    rng = random.Random(seed)
    phrases = ["new york city", "new york", "Café au lait", "ab", "x", "日本 語", "in spite of it", "of", "of of", "it"]
    return [(rng.choice(["", " ", "."]) + "".join(rng.choice(phrases) + rng.choice([" ", " ", "\t ", ", ", "\n", " !? "])
                                                    for _ in range(rng.randint(0, 30))), rng.choice(["en", "de", None])) for _ in range(150)]


@pytest.mark.parametrize(("shortest", "longest", "least", "share", "shards", "slots"),
                         [(2, 3, 10, 50, 4, 1 << 24), (2, 4, 3, 80, 3, 40_000), (3, 3, 5, 50, 1, 7), (2, 3, 1, 101, 5, 3)])
def test_phrases_equal_a_direct_count(spark, shortest, longest, least, share, shards, slots):
    rows = texts(least)
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, n int, words int").repartition(3)
    for top in (2000, 7):
        got = collocations(docs, shortest, longest, least, share, top, shards, slots).collect()
        assert sorted(map(tuple, got)) == strongest(rows, shortest, longest, least, share, top)


def test_every_frequent_phrase_is_counted_over_all_shards(spark):
    rows = texts(1) * 2
    docs = spark.createDataFrame([(text, "en") for text, _ in rows], "text string, lang string").repartition(2)
    direct = Counter(tuple(w[k:k + n]) for text, _ in rows for w in pieces(text) for n in (1, 2, 3) for k in range(len(w) - n + 1))
    want = {(len(p), " ".join(p), n) for p, n in direct.items() if n >= 10}
    want.add((0, "", sum(n for p, n in direct.items() if len(p) == 1)))
    for shards in (1, 4, 20):
        assert {(r.words, r.phrase, r.n) for r in frequent_phrases(docs, 3, 10, shards).collect()} == want


def test_phrases_of_words_that_become_frequent_late(spark):
    # Made-up rows: dealt to four shards in turn, so only the last shard has the phrases of three
    # words. By then the many pairs of the others have filled nearly all of the few slots.
    pairs = " ".join(f"{a} {b}." for a in "abcdefghijklmnop" for b in "abcdefghijklmnop") * 3
    late = " ".join(f"{k}x {k}y {k}z." for k in range(8)) * 12
    docs = spark.createDataFrame([(text, "en") for text in (pairs, pairs, pairs, late)], "text string, lang string").coalesce(1)
    found = {(r.phrase, r.n) for r in frequent_phrases(docs, 3, 10, 4, 150).where("words = 3").collect()}
    assert found == {(f"{k}x {k}y {k}z", 12) for k in range(8)}


def test_odd_rows(odd_docs, no_docs):
    rows = [(text, "en") for _, text in ODD_TEXTS]
    assert sorted(map(tuple, collocations(odd_docs, min_count=2).collect())) == strongest(rows, 2, 3, 2, 50, 2000)
    assert collocations(no_docs).count() == 0
    got = plain_phrases(pa.array([None, "", " A\t b,C", "!", "d"]))
    assert got.to_pylist() == ["", "", "a b\nc\n", "", "d\n"]


def test_longest_phrases_bring_no_further_scans(spark, monkeypatch):
    # Made-up rows: words are frequent after the first scan, pairs after the second, and the
    # phrase of three words after the third. Two shards after the second scan, all is counted.
    steps, scan = [], module.scan
    monkeypatch.setattr(module, "scan", lambda corpus, step, *rest: steps.append(step) or scan(corpus, step, *rest))
    docs = spark.createDataFrame([("a b c. " * 5, "en")] * 4, "text string, lang string").coalesce(1)
    assert {(r.phrase, r.n) for r in frequent_phrases(docs, 3, 10, 2).where("words = 3").collect()} == {("a b c", 20)}
    assert steps == [0, 1, 2, 3]
