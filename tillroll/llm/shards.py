"""Even shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard stands at many places of a ring, and a row belongs to the first shard
clockwise of its key's place.  No shard takes more than its equal share: what
reaches a full shard continues clockwise to the next one with room.  Row counts
then differ by one at most, and with another shard or other rows most rows stay
where they were.

The walk round the ring needs no rows, only how many lie at each place.  Rows are
served in ring order, so each stop of the walk takes one unbroken range of ranks,
and a row finds its shard from its rank alone.  All tables of places, ranks and
stops have a fixed size, however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import stored

#: Places on the ring.
PLACES = 4096
#: Parts into which the rows of one place are dealt, so that a repeated key is no hot spot.
PARTS = 4


def virtual_nodes(spark: SparkSession, shards: int, points: int) -> DataFrame:
    """``(place, shard)``: a shard's places are the same whatever the number of shards."""
    shard = F.floor(F.col("id") / points).cast("int")
    return spark.range(shards * points).select(
        F.pmod(F.xxhash64(shard, F.col("id") % points), F.lit(PLACES)).alias("place"), shard.alias("shard")
    )


def _stops(counts: DataFrame, shards: int, points: int) -> DataFrame:
    """``(first, shard, held)`` per stop of the walk that takes rows: the rank of the first
    row it takes, and the rows its shard held before."""
    nodes = virtual_nodes(counts.sparkSession, shards, points)
    merged = counts.select("place", "n", F.lit(None).cast("int").alias("shard")).unionByName(
        nodes.select("place", F.lit(0).cast("bigint").alias("n"), "shard")
    )
    # Rows at the place of a node belong to it, so a place counts up to its end.
    arrived = merged.select("place", "shard", F.sum("n").over(Window.orderBy("place")).alias("arrived"), "n")
    ring = arrived.agg(
        F.array_sort(F.collect_list(F.when(F.col("shard").isNotNull(), F.struct("place", "shard", "arrived")))).alias("nodes"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
    )
    # A second round places the rows that lie behind the last node or found every node full.
    again = F.transform("nodes", lambda node: node.withField("arrived", F.col("total")))
    start = F.expr(
        f"named_struct('served', 0L, 'held', array_repeat(0L, {shards}),"
        " 'stops', cast(array() as array<struct<first: bigint, shard: int, held: bigint>>))"
    )

    def visit(state: Column, node: Column) -> Column:
        shard, served, held = node["shard"], state["served"], F.get(state["held"], node["shard"])
        share = F.floor(F.col("total") / shards) + (shard < F.col("total") % shards).cast("bigint")
        taken = F.least(share - held, node["arrived"] - served)
        stop = F.struct(served.alias("first"), shard.alias("shard"), held.alias("held"))
        return F.when(taken <= 0, state).otherwise(
            F.struct(
                (served + taken).alias("served"),
                F.transform(state["held"], lambda n, i: F.when(i == shard, n + taken).otherwise(n)).alias("held"),
                F.concat(state["stops"], F.array(stop)).alias("stops"),
            )
        )

    return ring.select(F.inline(F.aggregate(F.concat("nodes", again), start, visit)["stops"]))


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id", points: int = 64) -> DataFrame:
    """``row`` (a struct of all columns of ``rows``), its ``shard`` (from 0) and its ``slot``
    in that shard (0, 1, 2, ... without gaps).

    Row counts of two shards differ by one at most.  Rows without a key are spread
    over the ring, equal keys and repeated rows each count as rows of their own, and
    no column can clash with the new ones.  Where a shard fills up in the middle of a
    place, the order of ``rows`` decides which of that place's rows continue.  With
    fewer rows than shards some shards stay empty; no rows give an empty result.
    """
    numbered = stored(
        rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.monotonically_increasing_id().alias("at")),
        "ring-rows",
    )
    place = F.xxhash64(F.col("row")[key], F.when(F.col("row")[key].isNull(), F.col("at")))
    placed = numbered.select(
        "row", "at", F.pmod(place, F.lit(PLACES)).alias("place"), (F.col("at") % PARTS).alias("part")
    )
    counts = placed.groupBy("place", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("place", "part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("place", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rank"))

    # Cut the parts where the shard changes: a range begins where a part or a stop does.
    begins = ranks.select("rank", F.struct("place", "part", "rank").alias("of"), F.lit(None).alias("stop"))
    stops = _stops(counts.groupBy("place").agg(F.sum("n").alias("n")), shards, points)
    begins = begins.union(stops.select("first", F.lit(None), F.struct("first", "shard", "held")))
    order = Window.orderBy("rank", F.col("of").isNull())
    ranges = begins.select(
        F.last("of", True).over(order).alias("of"),
        F.last("stop", True).over(order).alias("stop"),
        "rank",
        F.lead("rank").over(order).alias("end"),
    ).select(
        "of.place",
        "of.part",
        (F.col("rank") - F.col("of.rank")).alias("low"),
        (F.col("end") - F.col("of.rank")).alias("high"),
        "stop.shard",
        (F.col("stop.held") + F.col("of.rank") - F.col("stop.first")).alias("shift"),
    )
    within = F.row_number().over(Window.partitionBy("place", "part").orderBy("at")).cast("bigint") - 1
    return (
        placed.withColumn("within", within)
        .join(F.broadcast(ranges), ["place", "part"])
        .where("within >= low and (high is null or within < high)")
        .select("row", "shard", (F.col("within") + F.col("shift")).alias("slot"))
    )
