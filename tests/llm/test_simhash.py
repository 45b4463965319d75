"""SimHash groups against all pairs, and the Gray-order index on its own."""

from __future__ import annotations

import random

import numpy as np

from tillroll.llm.simhash import GrayIndex, fingerprint, linked_pairs, near_duplicates, near_links


def groups_by_pairs(ids: list[int], codes: np.ndarray, bits: int) -> list[int]:
    label = list(ids)
    changed = True
    while changed:
        changed = False
        for i in range(len(ids)):
            near = np.flatnonzero(np.bitwise_count(codes ^ codes[i]) <= bits)
            low = min(label[j] for j in near)
            for j in near:
                if label[j] != low:
                    label[j], changed = low, True
    return label


def test_groups_match_all_pairs(spark):
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "one two", "One\tTWO"]
    for _ in range(40):
        base = rnd.choices(words, k=rnd.randint(3, 300))
        for _ in range(rnd.randint(1, 4)):
            copy = list(base)
            copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts.append(" ".join(copy))
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(7, texts[7], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    codes = np.array([fingerprint((t or "").encode()) for t in texts], np.uint64)
    want = groups_by_pairs(list(range(len(texts))), codes, 4)
    assert all(r.component_id == want[r.doc_id] and int(r.fingerprint, 16) == codes[r.doc_id] for r in got)


def test_no_link_is_lost_at_any_place_of_the_bits(spark):
    rng = np.random.default_rng(0)
    pairs = []
    for _ in range(200):
        code = int(rng.integers(0, 1 << 63))
        other = code
        for bit in rng.choice(64, 4, replace=False):
            other ^= 1 << int(bit)
        pairs.append(frozenset(int(np.uint64(c).view(np.int64)) for c in (code, other)))
    codes = spark.createDataFrame([(c,) for pair in pairs for c in pair], "fp long")
    found = {frozenset((r.a, r.b)) for r in near_links(codes, 4).collect()}
    assert set(pairs) <= found


def test_index_connects_a_dense_group():
    rng = np.random.default_rng(1)
    codes = np.unique(np.array([7 ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 64, (900, 2))], np.uint64))
    links = linked_pairs(codes, 4)
    assert len(links) == len(codes) - 1
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    index = GrayIndex(codes)
    near = {int(index.codes[i]) for i in index.take_near(codes[5], 2)}
    assert near == {int(c) for c in codes if (int(c) ^ int(codes[5])).bit_count() <= 2}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_without_an_id_hold_their_group_together(spark, monkeypatch):
    """A chain in which the middle text has no id, and a pair without any."""
    codes = {"a": 0b0, "b": 0b1111, "c": 0b11111111, "d": 0xFFFFF << 40, "e": (0xFFFFF << 40) + 1, "f": 0xFFFF << 20}
    prints = spark.createDataFrame([(9, codes["a"]), (None, codes["b"]), (5, codes["c"]), (None, codes["d"]), (None, codes["e"]), (1, codes["f"])], "doc_id long, fp long")
    monkeypatch.setattr("tillroll.llm.simhash.fingerprints", lambda *_: prints)
    found = {int(r.fingerprint, 16): r.component_id for r in near_duplicates(None).collect()}
    assert found == {codes["a"]: 5, codes["b"]: 5, codes["c"]: 5, codes["d"]: None, codes["e"]: None, codes["f"]: 1}
