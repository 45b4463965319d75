"""Carts: consolidation, final state from an event log, totals and reorders.

A cart line is (cart_id, product_id, milk_type, ice_level) with NULL options
equal to each other; line joins therefore use null-safe equality.  Events are
applied in ``seq`` order whatever the file order: the final state only needs,
per line, the last remove and, per cart, the last clear, both plain maxima.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import Tables

LINE = ["cart_id", "product_id", "milk_type", "ice_level"]


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per seq; repeated deliveries are identical copies."""
    return events.dropDuplicates(["seq"])


def _additions(events: DataFrame) -> DataFrame:
    adds = events.where((F.col("action") == F.lit("add")) & F.col("product_id").isNotNull())
    return distinct_events(adds)


def _line_totals(adds: DataFrame) -> DataFrame:
    return adds.groupBy(*LINE).agg(
        F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
        F.min("seq").alias("first_seq"),
    )


def consolidate_cart(t: Tables) -> DataFrame:
    """Merge additions of the same product and options; quantities are not capped."""
    return _line_totals(_additions(t.cart_events))


def cart_lines(events: DataFrame) -> DataFrame:
    """Final lines: adds after the line's last remove and the cart's last clear.

    Only adds are summed, so only their repeated deliveries have to go; a maximum
    ignores copies.
    """
    adds = _additions(events)
    removes = (
        events.where(F.col("action") == F.lit("remove"))
        .groupBy(*LINE)
        .agg(F.max("seq").alias("_removed"))
    )
    clears = (
        events.where(F.col("action") == F.lit("clear"))
        .groupBy(F.col("cart_id").alias("_cart"))
        .agg(F.max("seq").alias("_cleared"))
    )
    a, r = adds.alias("a"), removes.alias("r")
    cond = [F.col(f"a.{c}").eqNullSafe(F.col(f"r.{c}")) for c in LINE]
    with_removes = a.join(r, cond, "left").select("a.*", "r._removed")
    live = with_removes.join(clears, F.col("cart_id").eqNullSafe(F.col("_cart")), "left").where(
        F.col("seq") > F.greatest(
            F.coalesce("_removed", F.lit(-(1 << 62))), F.coalesce("_cleared", F.lit(-(1 << 62)))
        )
    )
    return _line_totals(live)


def cart_state(t: Tables) -> DataFrame:
    return cart_lines(t.cart_events)


def cart_totals(t: Tables) -> DataFrame:
    """Per final cart: lines, items, total at current prices and unknown lines."""
    lines = cart_lines(t.cart_events)
    prices = t.products.select("product_id", "price")
    joined = lines.join(prices, "product_id", "left")
    known = F.col("price").isNotNull()
    return joined.groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("item_count"),
        F.sum(F.when(known, F.col("price") * F.col("quantity"))).cast("decimal(38,2)").alias(
            "cart_total"
        ),
        F.count_if(~known).alias("unknown_lines"),
    )


def reorder_cart(t: Tables, order_ids=None) -> DataFrame:
    """Past order lines as a cart: old unit price and the current price charged now."""
    lines = t.order_items
    if order_ids is not None:
        if isinstance(order_ids, DataFrame):
            lines = lines.join(
                order_ids.select(F.col(order_ids.columns[0]).cast("bigint").alias("order_id")),
                "order_id",
                "left_semi",
            )
        else:
            lines = lines.where(F.col("order_id").isin([int(i) for i in order_ids]))
    catalog = t.products.select(
        "product_id", F.col("name").alias("product_name"), F.col("price").alias("current_price")
    )
    return lines.join(catalog, "product_id").select(
        "order_id",
        "order_item_id",
        "product_id",
        "product_name",
        "quantity",
        F.col("unit_price").alias("old_unit_price"),
        "current_price",
        (F.col("current_price") * F.col("quantity")).alias("checkout_amount"),
    )


def basket_totals(t: Tables) -> DataFrame:
    """Per order present in order_items: line count and the sum of line amounts."""
    return (
        t.order_items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("line_amount").cast("decimal(20,2)").alias("basket_total"),
        )
    )


# Reference SQL (DuckDB).

_EVENTS_SQL = "(SELECT DISTINCT ON (seq) * FROM cart_events ORDER BY seq)"

CONSOLIDATE_CART_SQL = f"""
SELECT cart_id, product_id, milk_type, ice_level, CAST(sum(quantity) AS BIGINT) AS quantity,
       min(seq) AS first_seq
FROM {_EVENTS_SQL} WHERE action = 'add' AND product_id IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

CART_STATE_SQL = f"""
WITH e AS {_EVENTS_SQL}
SELECT a.cart_id, a.product_id, a.milk_type, a.ice_level,
       CAST(sum(a.quantity) AS BIGINT) AS quantity, min(a.seq) AS first_seq
FROM e a
WHERE a.action = 'add' AND a.product_id IS NOT NULL
  AND a.seq > coalesce((SELECT max(r.seq) FROM e r WHERE r.action = 'remove'
                        AND r.cart_id = a.cart_id
                        AND r.product_id IS NOT DISTINCT FROM a.product_id
                        AND r.milk_type IS NOT DISTINCT FROM a.milk_type
                        AND r.ice_level IS NOT DISTINCT FROM a.ice_level), -1)
  AND a.seq > coalesce((SELECT max(c.seq) FROM e c WHERE c.action = 'clear'
                        AND c.cart_id = a.cart_id), -1)
GROUP BY 1, 2, 3, 4
"""

CART_TOTALS_SQL = f"""
WITH s AS ({CART_STATE_SQL})
SELECT s.cart_id, count(*) AS line_count, CAST(sum(s.quantity) AS BIGINT) AS item_count,
       CAST(sum(p.price * s.quantity) AS DECIMAL(38,2)) AS cart_total,
       count(*) FILTER (WHERE p.product_id IS NULL) AS unknown_lines
FROM s LEFT JOIN products p ON s.product_id = p.product_id
GROUP BY s.cart_id
"""

REORDER_CART_SQL = """
SELECT i.order_id, i.order_item_id, i.product_id, p.name AS product_name, i.quantity,
       i.unit_price AS old_unit_price, p.price AS current_price,
       CAST(p.price * i.quantity AS DECIMAL(21,2)) AS checkout_amount
FROM order_items i JOIN products p ON i.product_id = p.product_id
"""

BASKET_TOTALS_SQL = """
SELECT order_id, count(*) AS line_count, CAST(sum(line_amount) AS DECIMAL(20,2)) AS basket_total
FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
"""
