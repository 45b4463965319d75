"""Exact search and snapshot removal against plain loops over small made-up rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.chats import format_chats
from tillroll.llm.topk import top_scores


def test_top_scores_match_a_full_scan(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(0, 0.3, 12).tolist()) for i in range(700)]
    rows += [(1000 + i, rows[3][1]) for i in range(60)]  # ties
    odd = [(2000, None), (2020, [1.0, None]), (2040, [float("nan")] * 12), (2060, [float("inf")]), (2080, []), (2100, [0.5])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    got = {}
    for r in top_scores(df.repartition(5), F.col("vec_id") % 20 == 0, k=20).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    usable = {i: np.floor(64 * np.array(v + [0.0] * (12 - len(v)))) for i, v in rows + [(2080, []), (2100, [0.5])]}
    want = {}
    for q in (i for i in usable if i % 20 == 0):
        scored = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:20]
        want[q] = [(n + 1, i, -s) for n, (s, i) in enumerate(scored)]
    assert {q: sorted(v) for q, v in got.items()} == want


def test_large_components_stay_exact(spark, monkeypatch):
    """Far-apart vectors with close neighbours: rounded distances must not rule out a match."""
    monkeypatch.setattr("tillroll.llm.topk.BLOCK_QUERIES", 7)
    for size in (1_000, 150_000, 1_000_000):
        rng = np.random.default_rng(size)
        centres = rng.normal(0, size, (12, 8))
        rows = [(i, (centres[i % 12] + rng.normal(0, 1, 8)).tolist()) for i in range(600)]
        vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        got = {}
        for r in top_scores(vectors, F.col("vec_id") % 20 == 0, k=20, scale=1).collect():
            got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
        whole = {i: [int(np.floor(x)) for x in v] for i, v in rows}
        for q in range(0, 600, 20):
            scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:20]
            assert got[q] == {n: (i, -s) for n, (s, i) in enumerate(scored, 1)}


def test_a_repeated_query_gets_all_its_places(spark):
    rows = [(0, [1.0, 0.0])] * 2 + [(i, [i / 64, 1.0]) for i in range(1, 9)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_scores(vectors, F.col("vec_id") == 0, k=4).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in found] == [(1, 8), (2, 7), (3, 6), (4, 5)]


def test_no_vectors_and_no_queries(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_scores(empty, F.col("vec_id") % 20 == 0).count() == 0
    one = spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<float>")
    assert top_scores(one, F.col("vec_id") % 20 == 0).count() == 0


def test_only_maximal_conversations_stay(spark):
    """The turns are made up for the test: logs after each turn, copies and odd rows."""
    rnd = random.Random(4)
    rows, chats = [], {}
    for number in range(60):
        turns = [("user" if t % 2 == 0 else "assistant", rnd.choice("abc")) for t in range(rnd.randint(1, 5))]
        chats[number] = turns
        rows += [(number, t + 3 * (number % 2), role, text) for t, (role, text) in enumerate(turns)]
    long = [("user", str(t)) for t in range(1300)]
    chats[100], chats[101] = long, long[:700]
    rows += [(c, t, role, text) for c in (100, 101) for t, (role, text) in enumerate(chats[c])]
    odd = [(None, 0, "user", "a"), (200, None, "user", "a"), (201, 0, None, None)]
    df = spark.createDataFrame(rows + odd + rows[:3], "conv_id long, turn long, role string, text string")
    got = {}
    for r in format_chats(df.withColumn("part", F.lit(9))).orderBy("conv_id", "part").collect():
        got[r.conv_id] = got.get(r.conv_id, "") + r.text
    chats[201] = [("", "")]
    prefixes = {tuple(t[:i]) for t in chats.values() for i in range(1, len(t))}
    want = {}
    for number, turns in sorted(chats.items()):
        if tuple(turns) not in prefixes and turns not in [chats[w] for w in want]:
            want[number] = "".join(f"<|{role}|>\n{text}<|end|>\n" for role, text in turns)
    assert got == want


def test_no_conversations(spark):
    assert format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
