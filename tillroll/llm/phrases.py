"""Phrases whose words occur together far more often than by chance.

Occurrences are mined as relations.  A sorted table holds where each frequent word
occurs.  A merge-join of the table with itself, by document and adjacent position,
gives the pairs; they are grouped and counted, and only occurrences of frequent
pairs are kept for the next length.  So it goes on: two phrases of k words that
overlap in all but one word make one of k + 1 words, and no phrase is counted whose
parts are rare.  The tables are bucketed by document, so these joins move no rows.
"""

from __future__ import annotations

import uuid
from contextlib import AbstractContextManager
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import stored
from tillroll.settings import setting

#: Characters that end a piece of text; no phrase reaches across them.
BREAKS = ".,;:!?\n\x0b\x0c\r"
#: Up to this size a table of frequent phrases is sent to all tasks.
SMALL_TABLE_BYTES = 64 << 20
#: Parts in which the phrases of one language are ranked before they meet.
RANKING_PARTS = 64


def words_of(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """``(lang, doc, pos, word)`` for every word; a break takes a position of its own, so
    only words of the same piece are adjacent.  With ``parts``, the rows are dealt by ``doc``."""
    plain = F.translate(
        F.coalesce("text", F.lit("")), ascii_uppercase + BREAKS + "\t", ascii_lowercase + "." * len(BREAKS) + " "
    )
    texts = docs.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.monotonically_increasing_id().alias("doc"), plain.alias("text")
    )
    if parts:
        texts = texts.repartition(parts, "doc")
    tokens = F.array_remove(F.split(F.replace("text", F.lit("."), F.lit(" . ")), " +"), "")
    return texts.select("lang", "doc", F.posexplode(tokens).alias("pos", "word")).where("word <> '.'")


def _joins_by_bucket(spark: SparkSession) -> AbstractContextManager[None]:
    """Let joins on the document and more columns use the buckets of the document alone."""
    return setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")


def _of_frequent(rows: DataFrame, frequent: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """``(doc, pos, id)`` of the rows whose ``keys`` are in ``frequent``, dealt by document.

    ``rows`` have to be dealt so already.  A small table of keys is sent to them, so that
    they stay where they are; for a large one they travel to it and back.
    """
    size = frequent.agg(F.sum(32 + sum(F.octet_length(F.col(k).cast("string")) for k in keys))).first()[0] or 0
    if size <= SMALL_TABLE_BYTES:
        return rows.join(F.broadcast(frequent), keys).select("doc", "pos", "id")
    return rows.join(frequent, keys).select("doc", "pos", "id").repartition(buckets, "doc")


class _Occurrences:
    """A sorted table ``(doc, pos, id)`` of the occurrences of frequent phrases of one length;
    its rows have to be dealt by document into as many parts as there are ``buckets``."""

    def __init__(self, rows: DataFrame, buckets: int):
        self.spark, self.name = rows.sparkSession, f"phrase_occurrences_{uuid.uuid4().hex}"
        (
            rows.write.bucketBy(buckets, "doc")
            .sortBy("doc", "pos")
            .option("compression", "zstd")
            .saveAsTable(self.name)
        )

    def adjacent(self) -> DataFrame:
        """``(doc, pos, left, right)``: phrases at one position and at the next."""
        here, there = self.spark.table(self.name), self.spark.table(self.name)
        there = there.select(F.col("doc").alias("_doc"), (F.col("pos") - 1).alias("_pos"), F.col("id").alias("right"))
        joined = here.hint("merge").join(there, (F.col("doc") == F.col("_doc")) & (F.col("pos") == F.col("_pos")))
        return joined.select("doc", "pos", F.col("id").alias("left"), "right")

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE {self.name}")


def frequent_phrases(docs: DataFrame, max_words: int = 5, min_count: int = 100) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``max_words`` words that occur ``min_count`` times or more in their
    language, as ``(lang, words, n_words, f)``, and ``(lang, n)``, the words of each language."""
    spark, keys = docs.sparkSession, ["lang", "word"]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = stored(words_of(docs).groupBy(*keys).agg(F.count(F.lit(1)).alias("f")), "word-counts")
    number = F.monotonically_increasing_id().alias("id")
    level = stored(counts.where(F.col("f") >= min_count).select(number, "lang", F.array("word").alias("words"), "f"), "phrases")
    found = [level]
    known = level.select("lang", F.col("words")[0].alias("word"), "id")
    table = _Occurrences(_of_frequent(words_of(docs, buckets), known, keys, buckets), buckets)
    for size in range(2, max_words + 1):
        with _joins_by_bucket(spark):
            pairs = table.adjacent().groupBy("left", "right").agg(F.count(F.lit(1)).alias("f"))
            pairs = stored(pairs.where(F.col("f") >= min_count).select(number, "left", "right", "f"), "pairs")
            if size < max_words:
                longer = _Occurrences(_of_frequent(table.adjacent(), pairs, ["left", "right"], buckets), buckets)
                table.drop()
                table = longer
        left = level.select(F.col("id").alias("left"), "lang", F.col("words").alias("start"))
        right = level.select(F.col("id").alias("right"), F.slice("words", -1, 1).alias("last"))
        named = pairs.join(left, "left").join(right, "right")
        level = stored(named.select("id", "lang", F.concat("start", "last").alias("words"), "f"), "phrases")
        found.append(level)
    table.drop()
    phrases = reduce(DataFrame.union, found).select("lang", "words", F.size("words").alias("n_words"), "f")
    return phrases, counts.groupBy("lang").agg(F.sum("f").alias("n"))


def collocations(
    docs: DataFrame, max_words: int = 5, min_count: int = 100, within_percent: int = 100, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase of two to ``max_words`` words that occurs ``a >= min_count`` times is cut in
    two where that explains it best: ``l`` and ``r`` are the occurrences of its parts,
    and the score ``floor(1000 * a * n / (l * r))``, with the language's ``n`` words, is
    the lowest of all cuts (the first of equal ones).  Phrases inside a longer one that
    occurs at least ``within_percent`` percent as often are left out.  Equal scores are
    ranked by ``a``, then by the phrase's bytes.

    A null language counts as ``und``, a null text as empty, repeated rows each count, and
    other columns are ignored.  An empty table gives an empty result.
    """
    phrases, totals = frequent_phrases(docs, max_words, min_count)
    text = F.array_join("words", " ")
    counted = phrases.select("lang", text.alias("phrase"), "f")
    longer = phrases.where("n_words > 1").select("lang", text.alias("phrase"), "words", "n_words", F.col("f").alias("a"))

    # Every run of at least two words inside a phrase, with the phrase's own count.
    inside = longer.where("n_words > 2").select(
        "lang", "words", "n_words", "a", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)).alias("size")
    ).select("lang", "words", "a", "size", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("size") + 1)).alias("at"))
    inside = inside.groupBy("lang", F.array_join(F.slice("words", F.col("at"), F.col("size")), " ").alias("phrase")).agg(
        F.max("a").alias("around")
    )
    own = longer.join(inside, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < within_percent * F.col("a"))
    )

    cuts = own.select("lang", "phrase", "words", "n_words", "a", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
    cuts = cuts.select(
        "lang",
        "phrase",
        "a",
        "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, F.col("n_words") - F.col("k")), " ").alias("rest"),
    )
    scored = (
        cuts.join(counted.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
        .join(counted.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
        .join(totals, "lang")
    )
    # Products of counts pass 64 bits; decimals of 38 digits hold them exactly.
    score = F.expr(
        "(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(19, 0)))"
        " div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"
    )
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scores = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of each part of a language, so that no task ranks all its phrases.
    part = F.pmod(F.hash("phrase"), F.lit(RANKING_PARTS))
    leading = scores.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)))
    leading = leading.where(F.col("rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
