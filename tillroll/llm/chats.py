"""Chat formatting of logged conversations, without their earlier snapshots.

Chat logs often hold the same conversation many times, once after each turn.  A
rolling hash over a conversation's turns names each of its prefixes; one whose
full hash names a shorter prefix of another is a snapshot and goes.  The rest
are rendered as training text.

Prefix hashes are running XORs of turn hashes that include the turn's place.
Long conversations are worked on in blocks of turns, so that none has to fit
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import stored

#: Turns that one task handles, and one rendered row holds, at most.
BLOCK_TURNS = 512


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """One row per conversation and turn, with its place from 0 and its hash."""
    turns = conversations.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).where("conv_id is not null and turn is not null")
    first = turns.groupBy("conv_id").agg(F.min("turn").alias("first"))
    placed = turns.distinct().join(first, "conv_id")
    return placed.select("conv_id", (F.col("turn") - F.col("first")).alias("place"), "role", "text")


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``(conv_id, place, prefix, other)``: two hashes of the turns up to each place."""
    hashes = turns.groupBy("conv_id", "place").agg(
        F.bit_xor(F.xxhash64("place", "role", "text")).alias("a"),
        F.bit_xor(F.xxhash64("text", "place", "role", F.lit(1))).alias("b"),
    ).withColumn("block", F.floor(F.col("place") / BLOCK_TURNS))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = hashes.groupBy("conv_id", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    carried = blocks.select(
        "conv_id", "block", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}0") for c in "ab")
    )
    inside = Window.partitionBy("conv_id", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    running = hashes.select("conv_id", "block", "place", *(F.bit_xor(c).over(inside).alias(c) for c in "ab"))
    return running.join(carried, ["conv_id", "block"]).select(
        "conv_id", "place", F.expr("a ^ a0").alias("prefix"), F.expr("b ^ b0").alias("other")
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, last, copies)`` of conversations that no other one continues; of
    equal ones the smallest id stays, with their number."""
    prefixes = stored(prefix_hashes(turns), "prefixes")
    last = prefixes.groupBy("conv_id").agg(F.max("place").alias("last"))
    marked = prefixes.join(last, "conv_id")
    name = ["place", "prefix", "other"]
    whole = marked.where(F.col("place") == F.col("last")).groupBy(*name).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies")
    )
    continued = marked.where(F.col("place") < F.col("last")).select(*name).distinct()
    return whole.join(continued, name, "left_anti").select("conv_id", F.col("place").alias("last"), "copies")


def format_chats(conversations: DataFrame) -> DataFrame:
    """Render each conversation that no other one continues.

    ``conversations`` has ``conv_id, turn, role, text``.  Returns ``conv_id``,
    ``part``, ``n_turns``, ``copies`` (equal conversations, itself included) and
    ``text``, in which each turn is ``<|role|>``, a line break, its text and
    ``<|end|>``.  A conversation has one part for each 512 turn numbers.

    Turns count from the first one logged.  Repeated rows count once; different
    rows with the same turn number all stay, in order of role and text.  Null
    roles and texts count as empty; rows without an id or turn number are left out.
    """
    turns = numbered_turns(conversations)
    kept = turns.join(maximal_conversations(turns), "conv_id")

    def line(turn: F.Column) -> F.Column:
        return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("<|end|>\n"))

    parts = kept.groupBy("conv_id", F.floor(F.col("place") / BLOCK_TURNS).alias("part")).agg(
        F.count(F.lit(1)).alias("n_turns"),
        F.first("copies").alias("copies"),
        F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("turns"),
    )
    return parts.select("conv_id", "part", "n_turns", "copies", F.concat_ws("", F.transform("turns", line)).alias("text"))
