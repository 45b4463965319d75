"""Language identification by known words, with n-grams for the others.

A word seen in training votes with its log frequency in each language.  For any
other word the longest character n-grams that training knows take its place:
five letters first, then four, and so on.  Votes add up over the whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import with_columns_from_text

LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 5
UNKNOWN = "und"


def word_counts(text: str | None) -> Counter:
    return Counter(LETTERS.findall((text or "").lower()))


def grams(word: str, length: int) -> list[str]:
    """Character n-grams of a word with its ends marked."""
    marked = f"<{word}>"
    return [marked[i : i + length] for i in range(len(marked) - length + 1)]


class VoteTable:
    """Log frequency of each key in each language, with half a count added."""

    def __init__(self, counts: dict[str, np.ndarray], languages: int):
        self.place = {key: i for i, key in enumerate(counts)}
        table = np.array(list(counts.values()), float).reshape(len(counts), languages) + 0.5
        self.votes = np.log(table / np.maximum(table.sum(axis=0), 1)).astype(np.float32)


@dataclass
class LanguageModel:
    """Votes of words, and of the n-grams that stand in for other words."""

    languages: list[str]
    words: VoteTable
    grams: VoteTable

    def back_off(self, word: str) -> list[int]:
        """Rows of the longest n-grams of a new word that training knows."""
        get = self.grams.place.get
        for length in range(LONGEST_GRAM, 0, -1):
            found = [i for g in grams(word, length) if (i := get(g)) is not None]
            if found:
                return found
        return []

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the likelihood."""
        counts = word_counts(text)
        if not counts or not self.languages:
            return UNKNOWN, 0.0
        get, words = self.words.place.get, list(counts)
        times = np.fromiter(counts.values(), np.float32, len(words))
        rows = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        known = rows >= 0
        total = (times[known] @ self.words.votes[rows[known]]).astype(float)
        parts, shares = [], []
        for i in np.flatnonzero(~known).tolist():
            found = self.back_off(words[i])
            parts += found
            shares += [times[i] / len(found)] * len(found) if found else []
        total += np.array(shares, float) @ self.grams.votes[np.array(parts, np.int64)]
        share = np.exp(total - total.max())
        best = int(share.argmax())
        return self.languages[best], float(share[best] / share.sum())


def fit_languages(labelled: DataFrame, texts_each: int = 2_000, words_each: int = 15_000) -> LanguageModel:
    """Learn from ``(text, lang)`` rows; those with a null in either are left out.

    About ``texts_each`` texts of each language take part, chosen by a hash of the
    text, and its ``words_each`` most frequent words.  Both bound what the driver gets
    for a language and sends to the tasks; more languages don't shorten any vocabulary.
    """
    known = labelled.where("text is not null and lang is not null").select("text", F.col("lang").cast("string").alias("lang"))
    sizes = known.groupBy("lang").count()
    share = F.least(F.lit(1_000_000), F.lit(1_000_000 * texts_each) / F.col("count"))
    chosen = known.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Counter] = {}
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                found.setdefault(lang, Counter()).update(word_counts(text))
            rows = [(lang, w, n) for lang, counts in found.items() for w, n in counts.items()]
            columns = list(zip(*rows)) or [(), (), ()]
            kinds = (pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "word", "n"])

    counted = chosen.select("text", "lang").mapInArrow(count, "lang string, word string, n bigint")
    counted = counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    languages = sorted(r.lang for r in sizes.select("lang").collect())
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = counted.withColumn("rank", rank).where(F.col("rank") <= words_each)
    place = {lang: i for i, lang in enumerate(languages)}
    words: dict[str, np.ndarray] = {}
    parts: dict[str, np.ndarray] = {}
    for lang, word, n in top.select("lang", "word", "n").toPandas().itertuples(index=False):
        words.setdefault(word, np.zeros(len(languages)))[place[lang]] += n
        for length in range(1, LONGEST_GRAM + 1):
            for gram in grams(word, length):
                parts.setdefault(gram, np.zeros(len(languages)))[place[lang]] += n
    parts = {gram: n for gram, n in parts.items() if n.sum() > 1}
    return LanguageModel(languages, VoteTable(words, len(languages)), VoteTable(parts, len(languages)))


def identify_languages(docs: DataFrame, model: LanguageModel, keep_text: bool = False) -> DataFrame:
    """``row`` (the columns of ``docs``), ``lang_pred`` and ``score`` from 0 to 1.

    Only the text is looked at, all of it.  A text that is null or has no letter
    gets ``und`` with score 0; ties go to the language first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: list[str | None]) -> list[pa.Array]:
        found = [shared.value.predict(t) for t in texts]
        return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

    return with_columns_from_text(docs, run, "lang_pred string, score double", keep_text)
