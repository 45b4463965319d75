"""Dense numbering without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task,
and ``monotonically_increasing_id`` alone is neither dense nor repeatable; a
window over one very large group has the same problem.  The replacements:

* :func:`prefix_offsets` / :func:`dense_ids` number rows by a unique numeric key.
  Rows fall into key ranges of about equal size; each range is numbered on its
  own, and a small table of per-range totals (at most ``RANGES`` rows, hence safe
  to broadcast) supplies the offsets.  Everything is a function of
  the key values, so recomputation after a lost executor gives the same ids.
* :func:`global_positions` numbers rows by an arbitrary sort order.  A global
  ``orderBy`` range-partitions the rows (its sampling splits hot values too,
  because the order ends with a unique key), the sorted result is checkpointed
  to the cluster's checkpoint folder so that positions are fixed, and per-part
  counts (one row per shuffle partition) give the offsets.
* :func:`rank_within` and :func:`last_before` rank rows inside groups and look
  up the latest earlier value in a group (an as-of lookup).  Each group is cut
  into the same fixed key ranges; ranges are handled independently and a small
  per-(group, range) summary carries counts or values across ranges, so a group
  holding a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Number of key ranges; the offsets table never has more rows.
RANGES = 1 << 8

_LOW_33 = (1 << 33) - 1


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; one in the warehouse where none is configured."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", f"{warehouse}/_checkpoints"))
    return sc.getCheckpointDir()


def range_limits(df: DataFrame, key: str) -> list[int]:
    """Distinct approximate quantiles of ``key``; between two of them lie about equally
    many rows, however unevenly the keys are spread."""
    shares = [i / RANGES for i in range(1, RANGES)]
    found = df.agg(F.percentile_approx(key, shares, 10 * RANGES)).first()[0]
    return sorted(set(found or []))


def _bucketed(df: DataFrame, key: str) -> DataFrame:
    """Add ``_b``: how many range limits lie below the key, by binary search.

    The limits are fixed values in the plan, so every use of the result and every
    repeated task sees the same ranges.
    """
    limits = range_limits(df, key)
    steps = [1 << i for i in reversed(range(len(limits).bit_length()))]
    if not steps:
        return df.withColumn("_b", F.lit(0))
    # One text that Spark turns into one constant; hundreds of literals would slow planning.
    table = F.split(F.lit(" ".join(map(str, limits))), " ").cast("array<bigint>")

    def step(at: Column, size: Column) -> Column:
        return F.when(F.get(table, at + size - 1) < F.col(key), at + size).otherwise(at)

    return df.withColumn("_b", F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), step))


def prefix_offsets(df: DataFrame, key: str, size: Column | str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``size`` over all rows with a smaller ``key``.

    ``key`` must be unique and non-NULL.  Used to hand out blocks of new ids, one
    block of ``size`` ids per row, in key order.
    """
    size_col = F.col(size) if isinstance(size, str) else size
    keyed = _bucketed(df.withColumn("_size", size_col.cast("bigint")), key)
    within = F.coalesce(
        F.sum("_size").over(
            Window.partitionBy("_b")
            .orderBy(key)
            .rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0).cast("bigint"),
    )
    keyed = keyed.withColumn("_within", within)
    totals = keyed.groupBy("_b").agg(F.sum("_size").alias("_total"))
    offsets = totals.select(
        "_b",
        F.coalesce(
            F.sum("_total").over(
                Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0).cast("bigint"),
        ).alias("_off"),
    )
    return (
        keyed.join(F.broadcast(offsets), "_b")
        .withColumn(name, F.col("_off") + F.col("_within"))
        .drop("_b", "_size", "_within", "_off")
    )


def dense_ids(df: DataFrame, key: str, base: Column, name: str) -> DataFrame:
    """Add ``name`` = base + 1, base + 2, ... in ``key`` order (``key`` unique)."""
    out = prefix_offsets(df, key, F.lit(1), "_rank0")
    return out.withColumn(name, (base + F.col("_rank0") + F.lit(1)).cast("bigint")).drop(
        "_rank0"
    )


def max_id(df: DataFrame, column: str, alias: str = "_base") -> DataFrame:
    """One-row frame holding the largest id (0 for an empty table)."""
    top = F.greatest(F.coalesce(F.max(column), F.lit(0)), F.lit(0))
    return df.agg(top.cast("bigint").alias(alias))


def last_id(df: DataFrame, column: str, alias: str = "_base", known: int | None = None) -> DataFrame:
    """One-row frame holding the last id given out: ``known``, or the largest in ``df``."""
    if known is None:
        return max_id(df, column, alias)
    return df.sparkSession.range(1).select(F.lit(int(known)).cast("bigint").alias(alias))


def global_positions(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name`` = 1..n in the given total order (its last term must be unique)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    tagged = (
        df.orderBy(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit(_LOW_33))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("bigint"),
        ).alias("_off"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_off") + F.col("_pos") + F.lit(1))
        .drop("_mid", "_part", "_pos", "_off")
    )


def last_before(
    df: DataFrame, group: list[str], key: str, value: str, name: str
) -> DataFrame:
    """Add ``name``: the ``value`` of the row with the largest ``key`` below this
    row's ``key`` in the same ``group`` that has a non-NULL ``value``.

    An as-of lookup that stays balanced when one group holds a large share of
    the rows: rows are cut into fixed ranges of ``key`` inside each group; each
    (group, range) piece finds its own running value, and a carry from earlier
    ranges comes from a per-(group, range) summary that has at most
    ``RANGES`` rows for any one group.  ``key`` must be unique within a group.
    """
    keyed = _bucketed(df, key)
    piece = group + ["_b"]
    inside = F.last(value, ignorenulls=True).over(
        Window.partitionBy(*piece).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    )
    keyed = keyed.withColumn("_inside", inside)
    summary = keyed.groupBy(*piece).agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(key))).alias("_last"))
    carry = summary.select(
        *piece,
        F.last("_last", ignorenulls=True)
        .over(Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    return (
        keyed.join(carry, piece, "left")
        .withColumn(name, F.coalesce(F.col("_inside"), F.col("_carry")))
        .drop("_b", "_inside", "_carry")
    )


def rank_within(
    df: DataFrame, group: list[str], key: str, name: str, descending: bool = False
) -> DataFrame:
    """Add ``name`` = 1, 2, ... inside each group in ``key`` order (``key`` unique
    within the group), balanced even when one group is very large."""
    keyed = _bucketed(df, key)
    piece = group + ["_b"]
    order_key = F.col(key).desc() if descending else F.col(key).asc()
    keyed = keyed.withColumn(
        "_inside", F.row_number().over(Window.partitionBy(*piece).orderBy(order_key))
    )
    sizes = keyed.groupBy(*piece).agg(F.count(F.lit(1)).alias("_cnt"))
    bucket_order = F.col("_b").desc() if descending else F.col("_b").asc()
    offsets = sizes.select(
        *piece,
        F.coalesce(
            F.sum("_cnt").over(
                Window.partitionBy(*group)
                .orderBy(bucket_order)
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0).cast("bigint"),
        ).alias("_off"),
    )
    return (
        keyed.join(offsets, piece)
        .withColumn(name, F.col("_off") + F.col("_inside"))
        .drop("_b", "_inside", "_off")
    )
