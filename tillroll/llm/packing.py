"""Packing of tokenised documents into training sequences of fixed length.

All documents form one long stream of token ids that is cut at every multiple of
the sequence length, so only the last sequence needs padding.  The stream never
exists in one place.  A first pass tokenises each partition and notes where each
document starts within it; a prefix sum over the partitions' totals, one small
row each, gives every partition its place in the stream; a second pass cuts the
documents where sequences end, with a record for each piece.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import map_texts, stored

#: How the vocabulary's text is split before its merges apply.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=2)
def encoder(path: str) -> tiktoken.Encoding:
    """The byte-pair encoder of a rank file (one base64 token and rank per line)."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding(
        os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


def tokenised(docs: DataFrame, ranks_path: str, end_id: int) -> DataFrame:
    """Ids of each document with ``end_id`` after it, and its start in its partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before = encoder(ranks_path).encode, TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                some = batch.slice(first, 256)
                ids = [
                    np.array([*encode(t or "", allowed_special="all"), end_id], "<u4")
                    for t in some.column(1).to_pylist()
                ]
                sizes = np.array([len(x) for x in ids], np.int64)
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                # Most vocabularies fit two bytes, which halves what is stored.
                narrow = [x.astype("<u2").tobytes() if x.max() < 65536 else x.tobytes() for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(starts),
                     pa.array(sizes), pa.array(narrow, pa.binary())],
                    ["doc_id", "part", "before", "doc_tokens", "ids"],
                )

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id bigint, part int, before bigint, doc_tokens bigint, ids binary")


def pack_documents(
    docs: DataFrame, ranks_path: str, sequence_tokens: int = 2048, end_id: int = 1
) -> DataFrame:
    """Cut all documents, one after the other, into sequences of ``sequence_tokens``.

    Returns a row for each piece of a document: ``doc_id``, ``start`` (ids of the
    document before the piece), ``length``, ``doc_tokens`` (all ids of the
    document, the end id included), ``sequence_id`` and ``offset`` (where the
    piece stands), and ``ids`` (little-endian unsigned 32-bit numbers).

    A null text counts as empty and gives its end id alone.  Repeated rows are
    packed as often as they occur.  An empty table gives an empty result.
    """
    stream = stored(tokenised(docs, ranks_path, end_id), "tokens")
    totals = stream.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    placed = stream.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("before")).alias("at"), "doc_tokens", "ids"
    )

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [[] for _ in range(7)]
        for doc_id, at, size, data in zip(*(c.to_pylist() for c in batch.columns)):
            ids = np.frombuffer(data, "<u2" if len(data) == 2 * size else "<u4").astype("<u4")
            ends = range(at - at % sequence_tokens + sequence_tokens, at + size, sequence_tokens)
            edges = [at, *ends, at + size]
            for a, b in zip(edges, edges[1:]):
                piece = (doc_id, a - at, b - a, size, *divmod(a, sequence_tokens), ids[a - at : b - at].tobytes())
                for column, value in zip(rows, piece):
                    column.append(value)
        kinds = [pa.int64()] * 6 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(r, k) for r, k in zip(rows, kinds)], names)

    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    return map_texts(placed, cut, ", ".join(f"{n} bigint" for n in names[:-1]) + ", ids binary")
