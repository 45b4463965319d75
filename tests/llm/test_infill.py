"""Fill-in-the-middle texts: same cuts as splitting by hand, and exact round trips."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tillroll.llm.infill import fill_in_middle, restored_text

#: Made up for the test: line ends of all kinds, markers, wide characters.
TEXTS = [None, "", "\n", "\n\n\n", "one line", "one line\n", "a\nb\nc", "a\r\nb\x0b\x0cc d\n\ne", "🙂\né\n" * 5,
         "has <P> inside\nx", "<S>", "x\n<M>\n", "<P\n>", "<<\nS>\n<", "ends with <\nP>\n", "x" * 300_000, "y\n" * 100_000]


def by_hand(doc_id, text, seed: int, changed: int, spm: int) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= changed:
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < spm:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("seed, changed, spm", [(7, 100, 50), (8, 60, 0), (9, 100, 100)])
def test_same_as_cutting_by_hand(spark, seed, changed, spm):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 5)] + [(None, "a\nb\nc\n", "y")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    made = fill_in_middle(docs, seed=seed, changed_percent=changed, suffix_first_percent=spm)
    found = made.withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    for (doc_id, text, form), r in zip(rows, found):
        assert tuple(r.row) == (doc_id, form)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == by_hand(doc_id, text, seed, changed, spm)
        assert r.restored == (text or "")


def test_other_units_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "abcdef")], "doc_id long, text string")
    assert fill_in_middle(docs, unit="..").first().n == 3
    assert fill_in_middle(docs.where("false")).count() == 0
