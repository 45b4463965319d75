"""Exact top-k search by inner product, with a pivot table.

The distance of every vector to a fixed set of pivots is worked out once and
stored.  For a query, the largest difference between its own pivot distances and
a candidate's bounds their distance from below, and hence their inner product
from above.  Candidates are evaluated in the order of that bound until it falls
below the k-th best score found, which leaves the result exact.

Queries go out to all tasks in blocks of bounded size.  Each task keeps the best
scores of its own candidates, and one ranking per query merges them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import stored

PIVOTS = 32
BLOCK_QUERIES = 8_192
CHUNK = 4_096
#: Candidates evaluated first; each later batch is four times as large.
FIRST_BATCH = 64


def whole_numbers(lists: pa.Array, scale: int, size: int) -> np.ndarray:
    """Rows of floor(scale * x), as exact doubles, padded with zeros to ``size``."""
    lengths = np.diff(lists.offsets.to_numpy())
    values = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    rows = np.zeros((len(lists), size))
    rows[np.arange(size) < lengths[:, None]] = values
    return rows


def distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (rows**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(square, 0))


class Best:
    """The k best (score, id) of each query so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, pivots: np.ndarray, k: int):
        self.ids, self.rows, self.table, self.k = ids, rows, distances(rows, pivots).astype(np.float32), k
        self.norms = (rows**2).sum(1)
        self.longest_pivot = np.sqrt((pivots**2).sum(1).max())
        self.found = [(np.zeros(0), np.zeros(0, np.int64)) for _ in ids]

    def offer(self, ids: np.ndarray, rows: np.ndarray, table: np.ndarray) -> None:
        norms, columns = (rows**2).sum(1), np.ascontiguousarray(table.T, np.float32)
        gap, longest = np.empty(len(ids), np.float32), np.sqrt(norms.max(initial=0))
        # Whole numbers below 2^24, sums included, are exact in single precision too.
        small = norms.max(initial=0) * self.norms.max(initial=0) < 2.0**48
        queries, rows = (x.astype(np.float32 if small else np.float64) for x in (self.rows, rows))
        for q in range(len(self.ids)):
            bound = np.zeros(len(ids), np.float32)
            for own, column in zip(self.table[q], columns):
                np.subtract(column, own, out=gap)
                np.abs(gap, out=gap)
                np.maximum(bound, gap, out=bound)
            # Rounding makes distances wrong by less than a millionth of the vectors' lengths.
            slack = 1e-2 + 1e-6 * (longest + self.longest_pivot + np.sqrt(self.norms[q]))
            near = np.maximum(bound.astype(np.float64) * (1 - 1e-5) - slack, 0)
            self._evaluate(q, queries[q], ids, rows, ((norms + self.norms[q]) * (1 + 1e-12) - near**2) / 2)

    def _evaluate(
        self, q: int, query: np.ndarray, ids: np.ndarray, rows: np.ndarray, limit: np.ndarray
    ) -> None:
        scores, names = self.found[q]
        rest = np.arange(len(ids))
        if len(scores) == self.k:
            rest = np.flatnonzero(limit >= scores[-1])
        size = FIRST_BATCH
        while len(rest):
            # The next candidates in the order of the bound; the others stay unsorted.
            if len(rest) > size:
                split = np.argpartition(-limit[rest], size)
                some, rest = rest[split[:size]], rest[split[size:]]
            else:
                some, rest = rest, rest[:0]
            # Reading all rows in a line is faster than picking out a good part of them.
            dense = 8 * len(some) > len(ids)
            new = (rows @ query)[some] if dense else rows[some] @ query
            some = ids[some]
            keep = some != self.ids[q]
            if len(scores) == self.k:
                keep &= new >= scores[-1]
            scores, names = np.r_[scores, new[keep]], np.r_[names, some[keep]]
            best = np.lexsort((names, -scores))[: self.k]
            scores, names = scores[best], names[best]
            if len(scores) == self.k:
                rest = rest[limit[rest] >= scores[-1]]
            size *= 4
        self.found[q] = (scores, names)


def top_scores(
    vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64
) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``.  Components become whole numbers,
    floor(scale * x), and the score is their inner product, exact below 2^53.
    Queries are the rows for which ``is_query`` holds, candidates all rows with
    another id; ties go to the smaller id.  Vectors that are null or hold a null or
    non-finite component take no part, nor do rows without an id.  Shorter vectors
    count as padded with zeros.  Repeated rows are candidates of their own, but one
    query: of different vectors with the same id, the smallest is searched for.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("embedding"),
        F.coalesce(is_query, F.lit(False)).alias("query"),
    ).where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    facts = rows.agg(F.max(F.size("embedding")).alias("size"), F.count_if("query").alias("queries")).first()
    size, blocks = max(1, facts["size"] or 0), -(-facts["queries"] // BLOCK_QUERIES)
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).select("embedding").toArrow()
    pivots = np.zeros((1, size))
    if sample.num_rows:
        pivots = whole_numbers(sample.column("embedding").combine_chunks(), scale, size)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = distances(whole_numbers(batch.column(1), scale, size), pivots).astype(np.float32)
            flat = pa.FixedSizeListArray.from_arrays(pa.array(table.ravel()), table.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, flat.cast(pa.list_(pa.float32()))], [*batch.schema.names, "pivots"]
            )

    measured = stored(
        rows.mapInArrow(measure, "vec_id bigint, embedding array<double>, query boolean, pivots array<float>"),
        "pivots",
    )
    part = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks)))

    def search(block: int) -> DataFrame:
        queries = measured.where(F.col("query") & (part == block))
        mine = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).toArrow()
        ids = mine.column("vec_id").to_numpy()
        shared = spark.sparkContext.broadcast(
            (ids, whole_numbers(mine.column("embedding").combine_chunks(), scale, size))
        )

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Best(*shared.value, pivots, k)
            for batch in batches:
                for start in range(0, batch.num_rows, CHUNK):
                    some = batch.slice(start, CHUNK)
                    table = some.column(2).flatten().to_numpy().reshape(some.num_rows, -1)
                    best.offer(some.column(0).to_numpy(), whole_numbers(some.column(1), scale, size), table)
            for query, (scores, names) in zip(best.ids, best.found):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(names), query)), pa.array(names), pa.array(scores.astype(np.int64))],
                    ["query_id", "vec_id", "score"],
                )

        found = measured.select("vec_id", "embedding", "pivots").mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        best = stored(ranked.select("query_id", "rank", "vec_id", "score"), "best-scores")
        shared.unpersist()  # One block of queries is out at a time.
        return best

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    nothing = spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    return reduce(DataFrame.union, [search(b) for b in range(blocks)], nothing)
