"""Repeat removal against a count of every string of the wanted length."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from tillroll.llm.jobs import repeated_text
from tillroll.llm.repeats import without_repeats


def by_counting(texts: list[str | None], size: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + size] for t in data for i in range(len(t) - size + 1))
    out = []
    for text in data:
        gone = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if seen[text[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return out


def corpus(seed: int) -> list[str | None]:
    """Made-up texts that share passages cut at random places, with odd ones among them."""
    rnd = random.Random(seed)
    letters = lambda n: "".join(rnd.choice("abcdefghij éß") for _ in range(n))
    passages = [letters(rnd.randint(400, 1500)) for _ in range(8)]
    texts = [None, "", "x" * 399, "x" * 400, "y" * 401, "z" * 3000, "ab" * 600, "q" * 500 + letters(300)]
    for _ in range(60):
        parts = []
        for _ in range(rnd.randint(1, 4)):
            passage, start = rnd.choice(passages), rnd.randint(0, 300)
            parts.append(passage[start : rnd.randint(start + 50, len(passage))])
            parts.append(letters(rnd.randint(0, 500)))
        texts.append("".join(parts))
    return texts + texts[20:24]


@pytest.mark.parametrize("size", [400, 192, 60])
def test_same_as_counting_all_strings(spark, size):
    texts = corpus(size)
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string, n_bytes string"), size)
    got = {r.row.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()}
    assert [got[i] for i in range(len(texts))] == by_counting(texts, size)
    assert found.first().row.n_bytes == "kept"


def test_text_output_drops_halved_characters(spark):
    shared = "é" * 20
    rows = [(1, "a" + shared + "b"), (2, "xy" + shared)]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 31, as_text=True)
    assert {r.row.doc_id: r.kept for r in found.collect()} == {1: "ab", 2: "xy"}


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_job_returns_the_text_that_is_left(spark, scratch_dir):
    shared = "".join(chr(97 + i * i % 23) + str(i) for i in range(150)) + "é"
    rows = [(1, "start " + shared + " end"), (2, shared), (3, None), (4, "é alone"), (5, "ê" + shared[:-1] + "è")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r for r in repeated_text(spark, scratch_dir).collect()}
    # The last text shares the first byte of its last letter, too.
    assert {i: r.text for i, r in found.items()} == {1: "start  end", 2: "", 3: "", 4: "é alone", 5: "ê\ufffd"}
    assert found[1].kept_sha256 == hashlib.sha256(b"start  end").hexdigest()
