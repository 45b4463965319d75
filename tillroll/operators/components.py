"""Connected components of an edge table, without a bound on chain length.

The edges are rewritten round by round until every record points straight at
the smallest id of its component.  A round is two steps: each node hands its
larger neighbours to its smallest neighbour, then each node hands its smaller
neighbours to the smallest of them.  The distance to the smallest id shrinks
geometrically, so a chain of a million records takes about twenty rounds.  No
group is gathered: minima are pre-aggregated, and the joins back to the edges
are plain equi-joins whose hot keys Spark splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.numbering import ensure_checkpoint_dir


def _with_smallest(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Edges with the smallest neighbour of their ``src``.  The join has a key of its own,
    so that Spark deals both sides anew and can split the edges of a node with very many."""
    key = F.col("src").bitwiseXOR(F.lit(1)).alias("_key")
    return edges.select("src", "dst", key).join(smallest.select(key, "_low"), "_key")


def _to_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours get linked to its smallest neighbour."""
    both = edges.union(edges.select("dst", "src")).distinct()
    smallest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("_low"))
    return (
        _with_smallest(both, smallest)
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("_low").alias("dst"))
        .distinct()
    )


def _smaller_side_to_smallest(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours get linked to the smallest of them."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("_low"))
    handed = _with_smallest(edges, smallest).where(F.col("dst") != F.col("_low"))
    return (
        handed.select(F.col("dst").alias("src"), F.col("_low").alias("dst"))
        .union(smallest.select("src", F.col("_low").alias("dst")))
        .distinct()
    )


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node of ``edges`` that has a link.

    ``edges`` holds pairs of BIGINT ids in either direction; repeats, loops and
    NULL ends are ignored.  ``component`` is the smallest id that can be reached.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    now = (
        edges.select(F.col(src).cast("bigint").alias("a"), F.col(dst).cast("bigint").alias("b"))
        .where("a <> b")
        .select(F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        digest = now.agg(
            F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("src", "dst")).alias("x")
        ).first()
        if tuple(digest) == state or not digest["n"]:
            break
        state = tuple(digest)
        now = _smaller_side_to_smallest(_to_smallest_neighbour(now)).checkpoint()
    return now.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
        now.select("dst", "dst").distinct()
    )
