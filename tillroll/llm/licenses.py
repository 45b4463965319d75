"""Licence scan of source trees: notices in files, and licences of directories.

Lines are compared to notices of one line, and whole blocks (a file's header, the
text of a licence file) to notices of several lines, by the cosine of their TF-IDF
vectors.  A file without a notice of its own takes over the licence of the
nearest directory above it that has a licence file.

A line or block can only reach the wanted similarity if it shares one of a notice's
telling words: those left when the commonest words, which together carry too
little of the notice's weight, are set aside.  Only such ones are taken apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import stored

LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([._-].*)?$"
#: Comments at the top of a file, with the white space between them.
COMMENTS = r'(?s)\A(?:\s++|(?:#|//|--|;|%)[^\n]*+|/\*.*?\*/|<!--.*?-->|""".*?""")*+'
#: Parts that files are dealt into, so that a line that most files share is scored in each
#: of them instead of in one task.
FILE_PARTS = 64


def words(text: Column | str) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def weighted_notices(texts: DataFrame, notices: DataFrame) -> DataFrame:
    """``(license, notice, block, word, idf, rare, weight)``, a unit vector per notice; ``block``
    tells those of several lines, and ``rare`` is the idf of words that no notice has.  Document frequencies count all ``texts``."""
    block = F.trim("text").contains("\n").alias("block")
    terms = notices.withColumn("notice", F.xxhash64("license", "text")).select(
        "license", "notice", block, F.explode(words("text")).alias("word")
    )
    counted = terms.groupBy("license", "notice", "block", "word").agg(F.count(F.lit(1)).alias("tf"))
    vocabulary = F.broadcast(terms.agg(F.collect_set("word").alias("vocabulary")))
    seen = (
        texts.crossJoin(vocabulary)
        .select(F.explode(F.array_intersect(words("text"), "vocabulary")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("df"))
    )
    total = texts.agg((F.log(F.count(F.lit(1)) + 1) + 1).alias("rare"))
    idf = (F.col("rare") - F.log(F.coalesce("df", F.lit(0)) + 1)).alias("idf")
    weighted = counted.join(seen, "word", "left").crossJoin(F.broadcast(total)).select("*", idf)
    norm = F.sqrt(F.sum((F.col("tf") * F.col("idf")) ** 2).over(Window.partitionBy("notice")))
    return weighted.select(
        "license", "notice", "block", "word", "idf", "rare", (F.col("tf") * F.col("idf") / norm).alias("weight")
    )


def telling_words(notices: DataFrame, least: float) -> DataFrame:
    """One row with the words of which a line needs one to come near a notice."""
    commonest = Window.partitionBy("notice").orderBy("idf", "word")
    common = F.sum(F.col("weight") ** 2).over(commonest) < least**2 - 1e-9
    return notices.withColumn("common", common).where(~F.col("common")).agg(
        F.collect_set("word").alias("telling")
    )


def similar_parts(parts: DataFrame, notices: DataFrame, known: DataFrame, least: float) -> DataFrame:
    """``(name, license, score)`` of the texts in ``parts`` (``name``, ``line``): the most
    similar notice of each name.  ``known`` has the ``idf`` of the words of all notices."""
    terms = parts.dropDuplicates(["name"]).select("name", F.explode(words("line")).alias("word"))
    counted = terms.groupBy("name", "word").agg(F.count(F.lit(1)).alias("tf"))
    rare = notices.agg(F.first("rare").alias("rare"))
    weighted = counted.join(F.broadcast(known), "word", "left").crossJoin(F.broadcast(rare)).select(
        "name", "word", (F.col("tf") * F.coalesce("idf", "rare")).alias("value")
    )
    norms = weighted.groupBy("name").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("norm"))
    dots = (
        weighted.join(F.broadcast(notices), "word")
        .groupBy("name", "license", "notice")
        .agg(F.sum(F.col("value") * F.col("weight")).alias("dot"))
    )
    scored = dots.join(norms, "name").withColumn("score", F.round(F.col("dot") / F.col("norm"), 9))
    best = F.max(F.struct("score", "license")).alias("best")
    return scored.where(F.col("score") >= least).groupBy("name").agg(best).select("name", "best.*")


def blocks(text: Column | str, path: Column | str, lengths: Column | str) -> Column:
    """What may be a notice of several lines: the comments at the top, as much of the top as
    each notice is long, and the whole text of a licence file."""
    whole = F.when(F.element_at(F.split(path, "/"), -1).rlike(LICENCE_FILE), F.col(text))
    tops = F.transform(lengths, lambda n: F.substring(text, F.lit(1), n))
    return F.array_distinct(F.array_compact(F.concat(tops, F.array(F.regexp_extract(text, COMMENTS, 0), whole))))


def with_telling_words(texts: DataFrame, column: str, notices: DataFrame, least: float) -> DataFrame:
    """Rows of ``texts`` that have a word without which no notice can be near."""
    telling = F.broadcast(telling_words(notices, least))
    return texts.crossJoin(telling).where(F.arrays_overlap(words(column), "telling")).drop("telling")


def with_notices(parts: DataFrame, notices: DataFrame, known: DataFrame, least: float) -> DataFrame:
    """``parts`` (lines or blocks, in column ``line``) that are similar to a notice."""
    near = with_telling_words(parts, "line", notices, least).withColumn("name", F.xxhash64("line", "part"))
    return near.drop("line").join(similar_parts(near, notices, known, least), "name")


def scan_licences(files: DataFrame, notices: DataFrame, least: float = 0.7) -> DataFrame:
    """The licence of every file, and where it comes from.

    ``files`` has ``file_id``, ``path`` (parts divided by ``/``) and ``text``;
    ``notices`` has ``license`` and ``text``, of one line or several, and is small.  Returns
    ``file_id``, ``path``, ``license``, ``score`` and ``origin``:

    * ``own``: a line of the file, its header (comments, or as much of the top as a
      notice is long) or, in a licence file, its whole text
      has a cosine of ``least`` or more to a notice; the most similar counts, and of equal ones the license last in the alphabet;
    * ``inherited``: the nearest directory above has a licence file (named like
      LICENSE, COPYING or NOTICE) with a notice; the best notice there counts;
    * null: neither.

    A null text has no notice, a null path no directory but the top one.  Rows that
    repeat are files of their own.  Without notices every license is null.
    """
    rows = files.select("file_id", F.coalesce("path", F.lit("")).alias("path"), "text")
    weighted = stored(weighted_notices(rows.select("text"), notices.where("text is not null")), "notices")
    part = F.pmod(F.monotonically_increasing_id(), F.lit(FILE_PARTS)).alias("part")
    hopeful = stored(with_telling_words(rows, "text", weighted, least).select("*", part), "hopeful")
    lines = hopeful.select("file_id", "path", "part", F.explode(F.split("text", "\n")).alias("line"))
    lengths = notices.where(F.trim("text").contains("\n")).agg(F.collect_set(F.length("text")).alias("lengths"))
    whole = hopeful.crossJoin(F.broadcast(lengths)).select(
        "file_id", "path", "part", F.explode(blocks("text", "path", "lengths")).alias("line")
    )
    best = F.max(F.struct("score", "license")).alias("best")
    known = weighted.select("word", "idf").distinct()
    similar = with_notices(lines, weighted.where("not block"), known, least).unionByName(
        with_notices(whole, weighted.where("block"), known, least)
    )
    own = stored(similar.groupBy("file_id", "path").agg(best), "own")
    parts = F.split("path", "/")
    folder = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    folders = own.where(F.element_at(parts, -1).rlike(LICENCE_FILE)).groupBy(folder.alias("folder")).agg(
        F.max("best").alias("best")
    )
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("folder")
    ))
    places = rows.select("path").distinct().select("path", F.inline(above))
    inherited = places.join(folders, "folder").groupBy("path").agg(F.max_by("best", "depth").alias("above"))
    found = rows.select("file_id", "path").join(
        own.select(F.col("file_id").alias("id"), F.col("path").alias("at"), "best"),
        F.col("file_id").eqNullSafe(F.col("id")) & (F.col("path") == F.col("at")), "left",
    ).join(inherited, "path", "left")
    origin = F.when(F.col("best").isNotNull(), "own").when(F.col("above").isNotNull(), "inherited")
    chosen = F.coalesce("best", "above")
    return found.select(
        "file_id", "path", chosen["license"].alias("license"), chosen["score"].alias("score"), origin.alias("origin")
    )
