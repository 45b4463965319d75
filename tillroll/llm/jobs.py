"""Runnable corpus jobs: ``(spark, tables_dir) -> DataFrame`` with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.chats import format_chats
from tillroll.llm.decontaminate import find_leaks
from tillroll.llm.infill import fill_in_middle, restored_text
from tillroll.llm.language import fit_languages, identify_languages
from tillroll.llm.packing import pack_documents
from tillroll.llm.phrases import collocations
from tillroll.llm.quality import QualityModel, fit_quality, score_quality
from tillroll.llm.repeats import without_repeats
from tillroll.llm.shards import assign_shards
from tillroll.llm.simhash import near_duplicates
from tillroll.llm.topk import top_scores

#: Score from which a document counts as good.
GOOD = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(parts: int) -> F.Column:
    """A document's fold, from its id written as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold test items: one row per document and item, with the best
    agreement over a window of the item's words."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, table(spark, tables_dir, "benchmark"))
    return found.select("row.doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur again.

    ``text`` shows halves of characters that a cut leaves as U+FFFD; ``kept_sha256`` is of the exact bytes.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeats(docs, 400).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def ranks_path() -> str:
    """The rank file of the 50k byte-pair vocabulary in the folder of TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    pieces = pack_documents(table(spark, tables_dir, "documents"), ranks_path(), 2048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def quality_model(spark: SparkSession, tables_dir: str) -> QualityModel:
    """Model of the quality labels; every fifth document is held out."""
    labels = table(spark, tables_dir, "labels").select("doc_id", "quality").where(fold(5) != 0)
    texts = table(spark, tables_dir, "documents").select("doc_id", "text")
    return fit_quality(texts.join(labels, "doc_id"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, and whether it counts as good."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, quality_model(spark, tables_dir)).select("row.doc_id", "score")
    return scored.select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return near_duplicates(table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document; every fourth document is held out from training."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(fold(4) != 2))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("row.doc_id", "lang_pred", "score").select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score"
    )


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training text of each logged conversation that no other one continues."""
    return format_chats(table(spark, tables_dir, "conversations"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return top_scores(vectors, F.col("vec_id") % 20 == 0, k=20, scale=64)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in eight shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(docs, 8).select(
        "row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document as a fill-in-the-middle text, with hashes of it and of the text rebuilt from it."""
    made = fill_in_middle(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return made.select(
        "row.doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations(table(spark, tables_dir, "documents").select("lang", "text"))
