"""Benchmark decontamination with spaced seeds.

A seed looks at some words of a short stretch and ignores the others, so a
passage whose words were partly replaced still shares seeds with the original.
Seed hashes of the test items are joined to those of the training texts; around
each hit the item is laid over the text at that offset and the words are
compared one by one, replacements allowed.

The test items go out to all tasks in blocks of bounded size, one pass over the
texts per block, so neither side is shuffled and both may be of any size.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import with_columns_from_text

#: Scripts written without spaces (Thai to Khmer, kana, Han): each character counts as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORDS = re.compile(f"[{UNSPACED}]|[^\\W{UNSPACED}]+")
#: Word places that each seed compares.  In 8 to 13 words of which a fifth differ
#: at most, one of these always finds its four words unchanged.
SEEDS = ((0, 1, 2, 3), (0, 1, 2, 4))
#: Words of an item that have to be found, and the share of them that must agree.
WINDOW, AGREEMENT = 13, 0.8
#: From so many words on an item may differ in some; shorter ones have to stand in the text whole.
LEAST_TOLERANT = 8
#: Items with fewer words, such as a bare answer, are no evidence of a leak.
LEAST_WORDS = 4
BLOCK_ITEMS = 5_000
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)

LEAKS = "array<struct<item_id:bigint,agreement:double>>"


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def seed_hashes(ids: np.ndarray, places: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Starts whose seeded words are all known, and the seeds' hashes."""
    count = len(ids) - places[-1]
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    known = ids > 0
    starts = np.flatnonzero(np.logical_and.reduce([known[p : p + count] for p in places]))
    hashes = sum(ids[starts + p].astype(np.uint64) * f for p, f in zip(places, _FACTORS))
    return starts, hashes


class SeedTable:
    """Seeds of a block of test items, sorted by hash, and the items' words."""

    def __init__(self, items: Iterable[tuple[int, str]]):
        self.vocabulary: dict[str, int] = {}
        self.names, self.items = [], []
        for item_id, text in items:
            words = words_of(text)
            if len(words) >= LEAST_WORDS:
                ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
                self.names.append(item_id)
                self.items.append(np.array(ids, np.int64))
        self.seeds = []
        for places in SEEDS:
            found = [(i, *seed_hashes(ids, places)) for i, ids in enumerate(self.items)]
            hashes = np.concatenate([np.zeros(0, np.uint64), *(h for _, _, h in found)])
            owner = np.concatenate([np.zeros(0, np.int64), *(np.full(len(s), i) for i, s, _ in found)])
            start = np.concatenate([np.zeros(0, np.int64), *(s for _, s, _ in found)])
            order = np.argsort(hashes, kind="stable")
            self.seeds.append((places, hashes[order], owner[order], start[order]))

    def alignments(self, ids: np.ndarray) -> np.ndarray:
        """Distinct (item, offset in the text) at which a seed agrees."""
        pairs = [np.zeros((0, 2), np.int64)]
        for places, hashes, owner, start in self.seeds:
            at, found = seed_hashes(ids, places)
            low = np.searchsorted(hashes, found)
            times = np.searchsorted(hashes, found, side="right") - low
            hit = times > 0
            at, low, times = at[hit], low[hit], times[hit]
            step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            row = np.repeat(low, times) + step
            pairs.append(np.stack([owner[row], np.repeat(at, times) - start[row]], axis=1))
        return np.unique(np.concatenate(pairs), axis=0)

    def leaks(self, text: str | None) -> list[dict]:
        """Items of which a window, or all if shorter, agrees well enough with the text."""
        get = self.vocabulary.get
        ids = np.array([get(w, 0) for w in words_of(text)], np.int64)
        best: dict[int, float] = {}
        for item, offset in self.alignments(ids).tolist():
            words = self.items[item]
            window = min(WINDOW, len(words))
            first, last = max(0, -offset), min(len(words), len(ids) - offset)
            if last - first < window:
                continue
            same = np.cumsum(np.r_[0, words[first:last] == ids[first + offset : last + offset]])
            agreement = float((same[window:] - same[:-window]).max() / window)
            if agreement >= (AGREEMENT if len(words) >= LEAST_TOLERANT else 1):
                best[item] = max(best.get(item, 0.0), agreement)
        return [{"item_id": self.names[i], "agreement": a} for i, a in sorted(best.items())]


def find_leaks(docs: DataFrame, benchmark: DataFrame, keep_text: bool = False) -> DataFrame:
    """``row`` (the columns of ``docs``) and ``leaks``, the test items found in the text.

    ``benchmark`` has ``item_id`` and ``text``.  An item is found if 80 % of any 13
    successive words of it (of all, if it has 8 to 12) stand in the text at the
    same distances; case and punctuation don't count.  Items of 4 to 7 words are found
    where all their words stand together; shorter and null items never are.  In scripts
    without spaces each character counts as a word.  Null and empty texts hold no item,
    and repeated rows each get their own list.  An empty benchmark leaves every list empty.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("text is not null").distinct()
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    names = [c for c in docs.columns if keep_text or c != "text"]
    state = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), "text", F.array().cast(LEAKS).alias("leaks")
    )
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        table = spark.sparkContext.broadcast(SeedTable((r.item_id, r.text) for r in mine.collect()))
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("agreement", pa.float64())]))
        found = with_columns_from_text(
            state,
            lambda texts, table=table: [pa.array([table.value.leaks(t) for t in texts], kind)],
            f"more {LEAKS}",
            keep_text=block < blocks - 1,
        )
        kept = ["row.text"] if block < blocks - 1 else []
        state = found.select("row.row", *kept, F.concat("row.leaks", "more").alias("leaks"))
    return state
