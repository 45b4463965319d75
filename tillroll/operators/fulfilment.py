"""What happened to orders after the sale, and the stock that is left."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import day_of
from tillroll.sources.tables import Tables

MICROS_A_MINUTE = 60_000_000

#: Statuses with a screen label; any other is shown as it is.
STATUS_LABELS = {
    "pending": "Pending",
    "processing": "Processing",
    "completed": "Completed",
    "cancelled": "Cancelled",
}


def order_status(changes: DataFrame) -> DataFrame:
    """Current status of every order that any change names.

    The change with the latest time wins, ties to the highest ``change_id``, so
    copies and late deliveries of older changes alter nothing.
    """
    last = F.max(F.struct("changed_at", "change_id", "status"))
    label = F.coalesce(*[F.when(F.col("_last.status") == s, F.lit(shown)) for s, shown in STATUS_LABELS.items()])
    return changes.groupBy("order_id").agg(last.alias("_last")).select(
        "order_id",
        F.col("_last.status").alias("status"),
        F.coalesce(label, "_last.status").alias("status_label"),
        F.col("_last.changed_at").alias("changed_at"),
    )


def _median_by_day(minutes: DataFrame) -> DataFrame:
    """Exact median of ``_micros`` per ``order_date``, as minutes.

    Times are counted per whole minute first.  The counts tell which minute holds
    the middle, so no task ever sorts all the times of a busy day.
    """
    counts = (
        minutes.groupBy("order_date", "_micros")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_minute", F.floor(F.col("_micros") / MICROS_A_MINUTE))
    )
    day = Window.partitionBy("order_date")
    whole = counts.groupBy("order_date", "_minute").agg(F.sum("_n").alias("_in_minute")).select(
        "order_date",
        "_minute",
        F.sum("_in_minute").over(day).alias("_all"),
        (F.sum("_in_minute").over(day.orderBy("_minute")) - F.col("_in_minute")).alias("_before"),
        "_in_minute",
    )
    # Positions of the middle two values; both are the same one when the number is odd.
    low, high = F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1")
    last = F.col("_before") + F.col("_in_minute")
    middle = whole.where((last >= low) & (F.col("_before") < high))
    upto = F.sum("_n").over(Window.partitionBy("order_date", "_minute").orderBy("_micros"))
    placed = counts.join(middle, ["order_date", "_minute"]).withColumn("_last", F.col("_before") + upto)

    def value_at(position):
        held = (F.col("_last") >= position) & (F.col("_last") - F.col("_n") < position)
        return F.max(F.when(held, F.col("_micros")))

    return placed.groupBy("order_date").agg(
        ((value_at(low) + value_at(high)) / (2.0 * MICROS_A_MINUTE)).alias("median_minutes")
    )


def fulfilment_report(t: Tables) -> DataFrame:
    """Per day of ordering: orders by outcome, time to completion, money lost to cancellations."""
    changes = t.order_status_changes
    done = changes.where("status = 'completed'").groupBy("order_id").agg(F.min("changed_at").alias("_done_at"))
    tracked = order_status(changes).select("order_id", "status").join(done, "order_id", "left")
    orders = (
        t.shop_orders.where(F.col("order_date").isNotNull())
        .join(tracked, "order_id", "left")
        .select(
            day_of("order_date").alias("order_date"),
            "status",
            "total_amount",
            F.when(
                F.col("status") == "completed", F.timestamp_diff("MICROSECOND", F.col("order_date"), F.col("_done_at"))
            ).alias("_micros"),
        )
    )
    cancelled = F.col("status") == "cancelled"
    days = orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(F.col("status") == "completed").alias("completed_count"),
        F.count_if(cancelled).alias("cancelled_count"),
        F.count_if(F.col("status").isin("pending", "processing")).alias("open_count"),
        F.count_if(F.col("status").isNull()).alias("untracked_count"),
        F.coalesce(F.sum(F.when(cancelled, F.col("total_amount"))), F.lit(0))
        .cast("decimal(22,2)")
        .alias("cancelled_amount"),
        F.try_divide(
            F.sum(F.col("_micros").cast("decimal(20,0)")).cast("double"), F.count("_micros") * F.lit(MICROS_A_MINUTE)
        ).alias("avg_minutes"),
    )
    medians = _median_by_day(orders.where(F.col("_micros").isNotNull()))
    return days.join(medians, "order_date", "left").orderBy("order_date")


def inventory_levels(t: Tables) -> DataFrame:
    """Stock on hand per product: the last shelf count, plus deliveries, less waste and
    sales since then; without a count, all of them."""
    moves = t.stock_movements
    counts = (
        moves.where("kind = 'count' AND quantity IS NOT NULL")
        .groupBy("product_id")
        .agg(F.max(F.struct("moved_at", "movement_id", "quantity")).alias("_count"))
    )
    products = t.products.join(counts, "product_id", "left").select(
        "product_id",
        "name",
        F.col("_count.moved_at").alias("counted_at"),
        F.col("_count.quantity").alias("counted"),
    )
    moved = (
        moves.where(F.col("kind").isin("delivery", "waste"))
        .dropDuplicates(["movement_id"])
        .select("product_id", F.col("moved_at").alias("_at"), "kind", "quantity")
    )
    sold = (
        t.order_items.select("order_id", "product_id", "quantity")
        .join(t.shop_orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date"), "order_id")
        .select("product_id", F.col("order_date").alias("_at"), F.lit("sale").alias("kind"), "quantity")
    )
    # The join has a key of its own, so that Spark can split the moves of the best seller and
    # adds them up in each task before they meet.
    key = F.xxhash64("product_id").alias("_key")
    counted = products.select(F.col("product_id").alias("_product"), "counted_at", key)
    since = moved.unionByName(sold).select("*", key).join(counted, "_key").where("product_id = _product")
    since = since.where(F.col("counted_at").isNull() | (F.col("_at") > F.col("counted_at")))
    sums = since.groupBy("product_id").agg(
        *[
            F.sum(F.when(F.col("kind") == kind, F.col("quantity"))).alias(name)
            for kind, name in (("delivery", "delivered"), ("waste", "wasted"), ("sale", "sold"))
        ]
    )
    zero = F.lit(0).cast("bigint")
    levels = products.join(sums, "product_id", "left").select(
        "product_id", "name", "counted_at", "counted",
        *[F.coalesce(c, zero).alias(c) for c in ("delivered", "wasted", "sold")],
    )
    on_hand = F.coalesce(F.col("counted").cast("bigint"), zero) + F.col("delivered") - F.col("wasted") - F.col("sold")
    return levels.withColumn("on_hand", on_hand)


# Reference SQL (DuckDB).

ORDER_STATUS_SQL = """
SELECT order_id, status,
       CASE WHEN status IN ('pending', 'processing', 'completed', 'cancelled')
            THEN upper(status[1]) || status[2:] ELSE status END AS status_label,
       changed_at
FROM (SELECT DISTINCT ON (order_id) * FROM order_status_changes
      ORDER BY order_id, changed_at DESC, change_id DESC)
"""

FULFILMENT_REPORT_SQL = f"""
WITH s AS ({ORDER_STATUS_SQL}),
o AS (
  SELECT CAST(o.order_date AS DATE) AS d, o.total_amount, s.status,
         CASE WHEN s.status = 'completed' THEN date_diff('microsecond', o.order_date,
           (SELECT min(c.changed_at) FROM order_status_changes c
            WHERE c.order_id = o.order_id AND c.status = 'completed')) / 6e7 END AS m
  FROM shop_orders o LEFT JOIN s ON o.order_id = s.order_id
  WHERE o.order_date IS NOT NULL
)
SELECT d AS order_date, count(*) AS order_count,
       count(*) FILTER (WHERE status = 'completed') AS completed_count,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled_count,
       count(*) FILTER (WHERE status IN ('pending', 'processing')) AS open_count,
       count(*) FILTER (WHERE status IS NULL) AS untracked_count,
       CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'cancelled'), 0) AS DECIMAL(22,2))
           AS cancelled_amount,
       avg(m) AS avg_minutes, median(m) AS median_minutes
FROM o GROUP BY d
"""

INVENTORY_LEVELS_SQL = """
WITH m AS (SELECT DISTINCT ON (movement_id) * FROM stock_movements),
c AS (SELECT DISTINCT ON (product_id) product_id, moved_at, quantity FROM m
      WHERE kind = 'count' AND quantity IS NOT NULL
      ORDER BY product_id, moved_at DESC, movement_id DESC),
p AS (SELECT p.product_id, p.name, c.moved_at AS counted_at, c.quantity AS counted
      FROM products p LEFT JOIN c ON p.product_id = c.product_id),
moved AS (SELECT p.product_id, sum(quantity) FILTER (WHERE kind = 'delivery') AS delivered,
                 sum(quantity) FILTER (WHERE kind = 'waste') AS wasted
          FROM m JOIN p ON m.product_id = p.product_id
          WHERE counted_at IS NULL OR moved_at > counted_at GROUP BY 1),
sales AS (SELECT p.product_id, sum(quantity) AS sold
          FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
          JOIN p ON i.product_id = p.product_id
          WHERE o.order_date IS NOT NULL AND (counted_at IS NULL OR o.order_date > counted_at)
          GROUP BY 1)
SELECT p.product_id, p.name, counted_at, counted,
       CAST(coalesce(delivered, 0) AS BIGINT) AS delivered,
       CAST(coalesce(wasted, 0) AS BIGINT) AS wasted, CAST(coalesce(sold, 0) AS BIGINT) AS sold,
       CAST(coalesce(counted, 0) + coalesce(delivered, 0) - coalesce(wasted, 0)
            - coalesce(sold, 0) AS BIGINT) AS on_hand
FROM p LEFT JOIN moved ON p.product_id = moved.product_id
LEFT JOIN sales ON p.product_id = sales.product_id
"""
