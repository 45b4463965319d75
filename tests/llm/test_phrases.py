"""Phrase mining against counting every phrase of every piece."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tillroll.llm.phrases import collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def by_counting(rows: list[tuple], max_words: int, min_count: int, within: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        found = []
        for p, a in frequent.items():
            if any(
                len(q) > len(p) and 100 * b >= within * a and any(q[i : i + len(p)] == p for i in range(len(q)))
                for q, b in frequent.items()
            ):
                continue
            cuts = [(1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_rows(seed: int) -> list[tuple]:
    """Made-up texts of few words, with set phrases, odd white space and breaks between them."""
    rnd = random.Random(seed)
    words = ["a", "b", "The", "the", "Éa", "éa", "x-y", "c d", "\x00", "(z)"]
    phrases = ["new York city hall", "a b a b a", "the the the", "b  \t x-y"]
    rows = [(None, None), ("de", ""), ("de", " \t "), ("de", "..,,"), (None, "the the.the the"), ("en", "a b " * 3000)]
    for _ in range(150):
        parts = [rnd.choice(words + phrases) + rnd.choice([" "] * 8 + ["  ", "\t", ". ", ",", "\n", " ! ", "\r"]) for _ in range(rnd.randint(1, 60))]
        rows.append((rnd.choice(["de", "en", None]), "".join(parts)))
    return rows + rows[-20:] * 2


@pytest.mark.parametrize("seed, max_words, min_count, within, top", [(1, 5, 12, 100, 2000), (2, 4, 5, 70, 25), (3, 2, 9, 100, 7)])
def test_same_as_counting_all_phrases(spark, seed, max_words, min_count, within, top):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, word string, doc int").repartition(5)
    found = collocations(docs, max_words, min_count, within, top)
    assert found.columns == COLUMNS
    want = by_counting(rows, max_words, min_count, within, top)
    assert len(want) > 10
    assert sorted(map(tuple, found.collect())) == want


def test_products_beyond_64_bits_stay_exact(spark):
    rows = [("en", "p q " * 40_000), ("en", "r s. " * 70_001 + "r. " * 3)] * 40
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = {r.phrase: r for r in collocations(docs, 2, 100).collect()}
    n = 40 * (80_000 + 140_002 + 3)
    for phrase, a, left, right in [("p q", 1_600_000, 1_600_000, 1_600_000), ("r s", 2_800_040, 2_800_160, 2_800_040)]:
        row = found[phrase]
        assert 1000 * a * n > 1 << 53 and (row.a, row.l, row.r, row.n) == (a, left, right, n)
        assert row.score == 1000 * a * n // (left * right)


def test_no_rows_and_no_tables_left(spark):
    before = {t.name for t in spark.catalog.listTables()}
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert {t.name for t in spark.catalog.listTables()} == before
