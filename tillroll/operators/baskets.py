"""Products bought together, and products to recommend."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import as_timestamp_literal
from tillroll.operators.numbering import global_positions
from tillroll.sources.tables import Tables

STANDARD_CUTOFF = "2025-10-01"


def product_affinity(t: Tables) -> DataFrame:
    """Every pair of products that share an order: how often, and how much more often
    than by chance (``lift`` above 1).

    Orders are reduced to their distinct products before they are paired, and pairs
    are counted where they arise, so only one count per pair and task is shuffled.
    """
    lines = t.order_items.where("order_id IS NOT NULL AND product_id IS NOT NULL")
    baskets = lines.select("order_id", "product_id").distinct()
    pairs = (
        baskets.withColumnRenamed("product_id", "product_a")
        .join(baskets.withColumnRenamed("product_id", "product_b"), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets_together"))
    )
    holding = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    total = baskets.agg(F.count_distinct("order_id").alias("_all"))
    together = F.col("baskets_together").cast("double")
    return (
        pairs.join(holding.toDF("product_a", "_a"), "product_a")
        .join(holding.toDF("product_b", "_b"), "product_b")
        .crossJoin(F.broadcast(total))
        .select(
            "product_a",
            "product_b",
            "baskets_together",
            (together / F.col("_a")).alias("confidence_ab"),
            (together / F.col("_b")).alias("confidence_ba"),
            (together / F.col("_a") * F.col("_all") / F.col("_b")).alias("lift"),
        )
    )


def recommend_products(t: Tables, cutoff: str | dt.date = STANDARD_CUTOFF, k: int = 5) -> DataFrame:
    """The ``k`` best-selling active products that each customer has not bought yet.

    Learned from purchases before ``cutoff`` only.  Products are numbered by their
    sales once; what a customer gets are the first numbers missing among those of
    the products bought, found without pairing customers with the catalog.
    """
    before = t.shop_orders.where(F.col("order_date") < as_timestamp_literal(str(cutoff)))
    bought = (
        t.order_items.where("product_id IS NOT NULL")
        .select("order_id", "product_id")
        .join(before.where("customer_id IS NOT NULL").select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id", "product_id")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    sales = bought.groupBy("product_id").agg(F.sum("_lines").alias("_sales"))
    active = t.products.where("is_active = 'Y'").select("product_id").join(sales, "product_id", "left")
    order = [F.col("_sales").desc_nulls_last(), F.col("product_id")]
    ranked = global_positions(active, order, "_rank").select("product_id", F.col("_rank").cast("int"))
    owned = (
        bought.select("customer_id", "product_id")
        .join(ranked, "product_id", "left")
        .groupBy("customer_id")
        .agg(F.collect_set("_rank").alias("_owned"))
    )
    # Among the first k + n numbers, at least k are not one of the n owned.
    first = F.sequence(F.lit(1), F.size("_owned") + F.lit(k))
    free = F.slice(F.array_except(first, F.col("_owned")), 1, k)
    return (
        owned.select("customer_id", F.posexplode(free).alias("_at", "_rank"))
        .join(ranked, "_rank")
        .select("customer_id", (F.col("_at") + 1).cast("int").alias("position"), "product_id")
    )


# Reference SQL (DuckDB).

PRODUCT_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS c
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT p.a AS product_a, p.b AS product_b, p.c AS baskets_together,
       p.c / na.n AS confidence_ab, p.c / nb.n AS confidence_ba,
       CAST(p.c AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / na.n / nb.n AS lift
FROM p JOIN n na ON p.a = na.product_id JOIN n nb ON p.b = nb.product_id
"""

RECOMMEND_PRODUCTS_SQL = f"""
WITH b AS (SELECT o.customer_id, i.product_id
           FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
           WHERE o.customer_id IS NOT NULL AND i.product_id IS NOT NULL
             AND o.order_date < DATE '{STANDARD_CUTOFF}'),
s AS (SELECT p.product_id, (SELECT count(*) FROM b WHERE b.product_id = p.product_id) AS n
      FROM products p WHERE is_active = 'Y'),
c AS (SELECT DISTINCT customer_id FROM b),
r AS (SELECT c.customer_id, s.product_id,
             row_number() OVER (PARTITION BY c.customer_id ORDER BY s.n DESC, s.product_id) AS position
      FROM c CROSS JOIN s ANTI JOIN b ON b.customer_id = c.customer_id AND b.product_id = s.product_id)
SELECT customer_id, CAST(position AS INTEGER) AS position, product_id FROM r WHERE position <= 5
"""
