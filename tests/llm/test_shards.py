"""Even shards: exact balance, limited movement, odd keys."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.llm.shards import assign_shards, virtual_nodes


def check_shards(found, rows: int, shards: int) -> None:
    sizes = Counter(r.shard for r in found)
    assert len(found) == rows and set(sizes) <= set(range(shards))
    counts = [sizes[i] for i in range(shards)]
    assert max(counts) - min(counts) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(size))


@pytest.mark.parametrize("rows, shards", [(1, 8), (5, 8), (8, 8), (1003, 8), (4000, 1), (999, 13)])
def test_shards_are_even_and_slots_have_no_gaps(spark, rows, shards):
    ids = spark.range(rows).select((F.col("id") * 7919).alias("doc_id"), F.lit("x").alias("shard"), F.lit(1).alias("slot"))
    found = assign_shards(ids, shards).collect()
    check_shards(found, rows, shards)
    assert {r.row.doc_id for r in found} == {i * 7919 for i in range(rows)}
    assert found[0].row.shard == "x"


def test_one_more_shard_moves_few_rows(spark):
    ids = spark.range(20_000).withColumnRenamed("id", "doc_id")
    old, new = ({r.row.doc_id: r.shard for r in assign_shards(ids, n).collect()} for n in (8, 9))
    moved = sum(old[i] != new[i] for i in old) / len(old)
    assert 1 / 9 - 0.001 <= moved < 0.35


def test_rows_with_room_stay_on_the_first_node_clockwise(spark):
    """Only full shards send rows on: the others hold every row whose place is theirs."""
    ids = spark.range(6000).select("id", F.col("id").alias("doc_id"))
    nodes = sorted(map(tuple, virtual_nodes(spark, 8, 64).collect()))
    places = {r.id: r.place for r in ids.select("id", F.pmod(F.xxhash64("doc_id", F.lit(None).cast("long")), F.lit(4096)).alias("place")).collect()}
    home = {i: next((s for p, s in nodes if p >= place), nodes[0][1]) for i, place in places.items()}
    found = assign_shards(ids, 8).collect()
    stayed = sum(home[r.row.id] == r.shard for r in found) / len(found)
    assert stayed > 0.75


def test_null_and_repeated_keys_and_rows(spark):
    rows = [(None, "a")] * 700 + [(5, "b")] * 700 + [(i, "c") for i in range(600)] + [(None, None)]
    found = assign_shards(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), 8).collect()
    check_shards(found, len(rows), 8)
    assert Counter(tuple(r.row) for r in found) == Counter(rows)


def test_no_rows(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long"), 8).count() == 0
