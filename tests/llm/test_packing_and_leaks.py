"""Packing by round trip, and decontamination with replaced words."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.decontaminate import SEEDS, find_leaks, words_of
from tillroll.llm.packing import pack_documents

FOLDER = os.environ.get("TOKENIZER_DIR", "")
ODD_TEXTS = [None, "", " ", "a  b\n\n c\t", "It's 12,5 % — œuvre 日本語  x\u0085y", "<|endoftext|> no end",
             "🙂🙂 é", "\x00\x1c﻿", "word " * 3000, "=" * 5000]


def test_pieces_join_to_the_tokenizer_s_ids(spark):
    rnd = random.Random(1)
    texts = ODD_TEXTS + ["".join(rnd.choice("abc \n'sé1 .") for _ in range(rnd.randint(0, 4000))) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, part string")
    pieces = pack_documents(docs.repartition(6), os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), 512).collect()
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == i)
        ids = np.frombuffer(b"".join(x for _, x in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert {p.doc_tokens for p in pieces if p.doc_id == i} == {len(ids)}
    places = sorted((p.sequence_id * 512 + p.offset, p.length) for p in pieces)
    assert all(p.offset + p.length <= 512 for p in pieces)
    assert [a for a, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist()


def test_packing_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(empty, os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).count() == 0


def test_seeds_survive_a_fifth_of_replaced_words():
    for size in range(8, 14):
        for changed in combinations(range(size), size // 5):
            assert any(
                not {start + p for p in seed} & set(changed) for seed in SEEDS for start in range(size - seed[-1])
            )


def test_leaks_are_found_despite_replaced_words(spark):
    rnd = random.Random(6)
    words = [f"w{i}" for i in range(5000)]
    items = [(i, " ".join(rnd.choices(words, k=rnd.randint(8, 60)))) for i in range(50)]
    rows, want = [], set()
    for doc in range(120):
        text = rnd.choices(words, k=rnd.randint(0, 200))
        if doc % 3 == 0:
            item, passage = items[doc % 50][0], items[doc % 50][1].split()
            for i in range(3, len(passage), 9):
                passage[i] = "other"
            at = rnd.randint(0, len(text))
            text[at:at] = [w.upper() + "," for w in passage]
            want.add((doc, item))
        rows.append((doc, " ".join(text), "x"))
    rows += [(900, None, "x"), (901, "", "x")]
    odd = [(60, None), (61, ""), (62, "w1 w2"), (None, None)]
    found = find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string, leaks string"),
        spark.createDataFrame(items + odd, "item_id long, text string"),
    ).collect()
    assert len(found) == len(rows)
    assert {(r.row.doc_id, leak.item_id) for r in found for leak in r.leaks} == want


def leaks_by_all_alignments(items: list[tuple], text: str | None) -> dict[int, float]:
    """Lay every item over the text at every offset and compare word by word."""
    words, best = words_of(text), {}
    for item_id, item in items:
        own = words_of(item)
        window = min(13, len(own))
        for offset in range(-len(own), len(words) + 1) if len(own) >= 4 else ():
            for first in range(len(own) - window + 1):
                places = range(first, first + window)
                if 0 <= first + offset and places[-1] + offset < len(words):
                    share = sum(own[p] == words[p + offset] for p in places) / window
                    if share >= (0.8 if len(own) >= 8 else 1):
                        best[item_id] = max(share, best.get(item_id, 0))
    return best


def test_leaks_equal_every_alignment(spark):
    rnd = random.Random(12)
    letters = "ab"
    # Made-up words and Han characters; few different ones, so that many windows nearly agree.
    items = [(i, " ".join(rnd.choices(letters, k=rnd.randint(1, 30)))) for i in range(12)]
    items += [(20 + i, "".join(rnd.choices("天地玄黄宇宙洪荒", k=rnd.randint(2, 25)))) for i in range(8)]
    texts = [None, "", "天", " ".join(rnd.choices(letters, k=400)), "x " * 20_000 + items[3][1]]
    for _ in range(60):
        parts = [rnd.choice(items)[1] if rnd.random() < 0.6 else " ".join(rnd.choices("abcd天地", k=9)) for _ in range(4)]
        parts = [p.replace("a", "z", 1) if rnd.random() < 0.3 else p for p in parts]
        texts.append(rnd.choice(["，", " ", "。\n"]).join(parts))
    texts += texts[5:8]  # Repeated rows.
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(texts)
    for r in found:
        want = leaks_by_all_alignments(items, texts[r.row.doc_id]) if r.row.doc_id != 4 else {}
        got = {x.item_id: x.agreement for x in r.leaks}
        if r.row.doc_id == 4:
            assert items[3][0] in got or len(words_of(items[3][1])) < 4
        else:
            assert got == want
    assert find_leaks(docs.where("false"), docs.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_blocks_of_items_give_the_same_leaks(spark, monkeypatch):
    items = [(i, " ".join(f"k{i}x{j}" for j in range(20))) for i in range(9)]
    docs = spark.createDataFrame([(i, f"start {t} end") for i, t in items], "doc_id long, text string")
    monkeypatch.setattr("tillroll.llm.decontaminate.BLOCK_ITEMS", 2)
    found = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"), keep_text=True).collect()
    assert {r.row.doc_id: [x.item_id for x in r.leaks] for r in found} == {i: [i] for i, _ in items}
    assert all(r.row.text.startswith("start") for r in found)
    none = find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).collect()
    assert len(none) == 9 and not any(r.leaks for r in none)
