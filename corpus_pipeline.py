"""From raw documents to packed training sequences.

Five stages, each working on what the one before it kept: poor documents go, one
document of each group of near duplicates stays, passages that occur again are
cut out, documents that hold benchmark items go, and the rest is packed into
sequences.  Each result is written to shared storage before the next stage
starts, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import jobs
from tillroll.llm.common import stored
from tillroll.llm.decontaminate import find_leaks
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality import score_quality
from tillroll.llm.repeats import without_repeats
from tillroll.llm.simhash import near_duplicates

#: Length from which a repeated passage is cut out; 51 words of prose are longer.
PASSAGE_BYTES = 192


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.  Null and empty texts are judged like any
    other, as an empty text; rows that repeat stay or go together."""
    scored = score_quality(docs, jobs.quality_model(spark, sf_dir), keep_text=True)
    return scored.where(F.col("score") >= jobs.GOOD).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id, rows without
    an id last.  Rows are told apart by a key of their own, as ids can repeat or be null."""
    rows = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")), "rows")
    groups = near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"), shingle_words=4, max_bits=4)
    first = F.min(F.struct(F.col("id").isNull(), "id", "key"))["key"].alias("key")
    ids = rows.select("key", F.col("row.doc_id").alias("id"))
    chosen = groups.select(F.col("doc_id").alias("key"), "component_id").join(ids, "key")
    return rows.join(chosen.groupBy("component_id").agg(first).select("key"), "key", "left_semi").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur again; those of which nothing is left go."""
    cut = without_repeats(docs, PASSAGE_BYTES, as_text=True)
    fields = [F.col("kept" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns]
    return cut.where("n_bytes = 0 or n_removed < n_bytes").select(fields)


def keep_without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item is found.  Null and empty texts hold none and stay;
    rows that repeat stay or go together."""
    found = find_leaks(docs, jobs.table(spark, sf_dir, "benchmark"), keep_text=True)
    return found.where(F.size("leaks") == 0).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens.  A null or empty text is its end token
    alone, and each of several equal rows is packed."""
    return pack_documents(docs, jobs.ranks_path(), 2048)


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", keep_without_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
