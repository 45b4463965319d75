"""Stages from raw documents to training sequences, on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

from corpus_pipeline import STAGES, cut_repeated_passages, keep_good, keep_one_of_each_group
from corpus_pipeline import keep_without_benchmarks, run


def prose(rnd: random.Random, n: int) -> str:
    """Made-up words of two to eight letters."""
    return " ".join("".join(rnd.choices("abcdefghijklmnop", k=rnd.randint(2, 8))) for _ in range(n))


def test_a_passage_of_51_words_in_two_documents_is_cut(spark):
    rnd = random.Random(5)
    shared = prose(rnd, 51)
    assert len(shared) < 400
    own = [prose(rnd, 80) for _ in range(4)]
    rows = [(1, f"{own[0]}\n{shared}\n{own[1]}"), (2, f"{own[2]}\n{shared}\n{own[3]}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.text for r in cut_repeated_passages(spark, docs, "").collect()}
    assert kept == {1: own[0] + own[1], 2: own[2] + own[3]}


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rnd = random.Random(6)
    a, b, c, d, e = (prose(rnd, 120) for _ in range(5))
    rows = [(4, a), (4, a), (None, b), (None, b), (7, c), (3, c), (None, c), (4, d), (9, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(4, a), (None, b), (3, c), (4, d), (9, e)], key=str)


def test_poor_documents_go(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    kept = {r.doc_id for r in keep_good(spark, docs, sf_small).select("doc_id").collect()}
    right = Counter((r.quality, r.doc_id in kept) for r in labels.join(docs, "doc_id", "left_semi").collect())
    assert right[1, True] >= 0.95 * (right[1, True] + right[1, False])
    assert right[0, False] >= 0.9 * (right[0, True] + right[0, False])


def test_documents_with_benchmark_items_go(spark, sf_tiny):
    rnd = random.Random(7)
    item = spark.read.parquet(f"{sf_tiny}/benchmark.parquet").where("length(text) > 100").first().text
    clean = prose(rnd, 90)
    rows = [(1, f"{prose(rnd, 50)} {item} {prose(rnd, 50)}"), (2, clean), (2, clean), (3, None), (4, ""), (5, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in keep_without_benchmarks(spark, docs, sf_tiny).collect()) == [2, 2, 3, 4]


def test_every_stage_takes_odd_rows_and_no_rows(spark, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    whole = {c: None for c in docs.columns}
    texts = [(None, None), (1, None), (2, ""), (3, " \n"), (4, "x" * 100_000), (4, "x" * 100_000), (None, "one"), (5, "one")]
    odd = spark.createDataFrame([tuple((whole | {"doc_id": i, "text": t}).values()) for i, t in texts], docs.schema)
    for name, stage in STAGES:
        given = Counter(r.doc_id for r in odd.collect())
        found = stage(spark, odd, sf_tiny)
        assert set(r.doc_id for r in found.collect()) <= set(given), name
        assert stage(spark, odd.limit(0), sf_tiny).count() == 0, name
        if name != STAGES[-1][0]:
            assert found.columns == docs.columns, name


def test_whole_run_packs_each_kept_document_once(spark, sf_tiny):
    pieces = run(spark, sf_tiny).collect()
    lengths = Counter()
    for p in pieces:
        lengths[p.doc_id, p.doc_tokens] += p.length
    assert pieces and all(n == total for (_, total), n in lengths.items())
    assert len({doc for doc, _ in lengths}) == len(lengths)
