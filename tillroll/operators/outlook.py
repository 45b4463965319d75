"""Loyalty scores of customers and the sales to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import as_date_literal, day_of
from tillroll.operators.numbering import ensure_checkpoint_dir, prefix_offsets
from tillroll.sources.tables import Tables

STANDARD_FORECAST_START = "2025-12-01"
#: Past weeks that a forecast looks at.
WEEKS = 8


def _fifth(values: DataFrame, key: Column, rows: int) -> Column:
    """Score 1 to 5 of ``key``: by the share of rows whose key is strictly smaller.

    Equal keys are counted together and the counts summed over key ranges, so no
    task sorts all rows.  Only the smallest key of each score comes back.
    """
    counted = values.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    below = prefix_offsets(counted, "_key", "_n", "_below")
    score = F.floor(F.lit(5) * F.col("_below") / F.lit(rows)) + 1
    starts = below.groupBy(score.alias("score")).agg(F.min("_key").alias("start")).collect()
    found = F.lit(1)
    for row in sorted(starts, key=lambda r: r.score):
        found = F.when(key >= F.lit(row.start), F.lit(row.score)).otherwise(found)
    return found.cast("int")


def customer_loyalty_scores(t: Tables) -> DataFrame:
    """Every buying customer, scored 1 to 5 by how recently, how often and for how much
    they ordered; later, more and higher is better, and equal values score the same."""
    ensure_checkpoint_dir(t.spark)
    buyers = (
        t.shop_orders.where("order_date IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count(F.lit(1)).alias("order_count"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(22,2)").alias("total_spent"),
        )
        .join(t.customers.select("customer_id"), "customer_id", "left_semi")
        .checkpoint()
    )
    rows = buyers.count()
    keys = {
        "recency_score": F.unix_micros(F.col("last_order_date").cast("timestamp")),
        "frequency_score": F.col("order_count"),
        "monetary_score": (F.col("total_spent") * 100).cast("bigint"),
    }
    return buyers.select("*", *[_fifth(buyers, key, rows).alias(name) for name, key in keys.items()])


def sales_forecast(t: Tables, as_of: str | dt.date = STANDARD_FORECAST_START, days: int = 30) -> DataFrame:
    """Orders and sales to expect on each of ``days`` days from ``as_of`` on.

    A day is expected to be like the median of the same weekday in the eight weeks
    before ``as_of``, which follows the shop's week and ignores single odd days.
    Days without orders count as 0; days before the first order do not count.
    """
    start = as_date_literal(as_of)
    past = t.shop_orders.where(F.col("order_date") < start.cast("timestamp_ntz"))
    opened = past.agg(F.min(day_of("order_date")).alias("_opened"))
    sold = (
        past.where(F.col("order_date") >= F.date_sub(start, 7 * WEEKS).cast("timestamp_ntz"))
        .groupBy(day_of("order_date").alias("order_date"))
        .agg(F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_sales"))
    )

    def calendar(first: int, count: int) -> DataFrame:
        numbers = t.spark.range(first, first + count, numPartitions=1)
        return numbers.select(F.date_add(start, F.col("id").cast("int")).alias("order_date"))

    weekdays = (
        calendar(-7 * WEEKS, 7 * WEEKS)
        .join(F.broadcast(opened), F.col("order_date") >= F.col("_opened"))
        .join(sold, "order_date", "left")
        .groupBy(F.weekday("order_date").alias("_weekday"))
        .agg(
            F.median(F.coalesce("_orders", F.lit(0))).alias("_orders"),
            F.median(F.coalesce(F.col("_sales").cast("double"), F.lit(0.0))).alias("_sales"),
        )
    )
    # A shop open for less than a week has weekdays without a past: they get the mean of the others.
    usual = weekdays.agg(F.avg("_orders").alias("_usual_orders"), F.avg("_sales").alias("_usual_sales"))

    def expected(name: str) -> Column:
        return F.greatest(F.coalesce(f"_{name}", f"_usual_{name}", F.lit(0.0)), F.lit(0.0)).alias(f"expected_{name}")

    return (
        calendar(0, days)
        .withColumn("_weekday", F.weekday("order_date"))
        .join(weekdays, "_weekday", "left")
        .crossJoin(F.broadcast(usual))
        .select("order_date", expected("orders"), expected("sales"))
    )


# Reference SQL (DuckDB).

CUSTOMER_LOYALTY_SCORES_SQL = """
WITH b AS (
  SELECT c.customer_id, max(o.order_date) AS last_order_date, count(*) AS order_count,
         CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(22,2)) AS total_spent
  FROM customers c JOIN shop_orders o ON c.customer_id = o.customer_id
  WHERE o.order_date IS NOT NULL GROUP BY 1)
SELECT *,
  CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM b
"""
