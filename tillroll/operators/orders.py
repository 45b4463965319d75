"""Orders: listings, line details, pricing, payment choice, intake and corrections.

Order intake takes a whole batch of raw requests and answers all of them with
joins and aggregates: customers are resolved as if requests were handled one
at a time in request_id order, each item is priced from the current catalog,
and new order and line ids are handed out in request order with range-bucketed
prefix sums instead of a single-task window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import clamp_quantity
from tillroll.functions.text import is_blank
from tillroll.operators.identity import resolve_order_customer
from tillroll.operators.members import newest_preference
from tillroll.operators.numbering import dense_ids, ensure_checkpoint_dir, last_id, prefix_offsets
from tillroll.operators.sales import calendar_date, day_start
from tillroll.sources.requests import parse_order_requests
from tillroll.sources.tables import Tables

#: Default purge cutoff: orders dated before it are removed.
DEFAULT_PURGE_CUTOFF = "2025-02-01"


def _ids_filter(df: DataFrame, ids, column: str) -> DataFrame:
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        keys = ids.select(F.col(ids.columns[0]).cast("bigint").alias(column))
        return df.join(keys, column, "left_semi")
    return df.where(F.col(column).isin([int(i) for i in ids]))


def order_history(t: Tables, ids=None) -> DataFrame:
    """Orders of existing customers with name, date, payment and total (NULL as 0)."""
    orders = _ids_filter(t.shop_orders, ids, "customer_id")
    names = _ids_filter(
        t.customers.select("customer_id", F.col("name").alias("customer_name")), ids, "customer_id"
    )
    return (
        orders.join(names, "customer_id")
        .select(
            "order_id",
            "customer_name",
            "order_date",
            "payment_method",
            F.coalesce(F.col("total_amount"), F.lit(0).cast("decimal(12,2)")).alias(
                "total_amount"
            ),
        )
        .orderBy(F.col("order_date").desc_nulls_last(), "order_id")
    )


def order_details(t: Tables, order_ids=None) -> DataFrame:
    """Lines of known products with the current product name and stored amounts."""
    lines = _ids_filter(t.order_items, order_ids, "order_id")
    names = t.products.select("product_id", F.col("name").alias("product_name"))
    return lines.join(names, "product_id").select(
        "order_item_id",
        "order_id",
        "product_id",
        "product_name",
        "quantity",
        "unit_price",
        "line_amount",
    )


def clamped_quantities(t: Tables, delta: int = 1) -> DataFrame:
    """Each line's quantity stepped by ``delta`` and kept within 1..99."""
    return t.order_items.select(
        "order_item_id", clamp_quantity("quantity", delta).alias("new_quantity")
    )


def price_order_lines(t: Tables, parsed: DataFrame) -> DataFrame:
    """One row per item of each well-formed request, priced from the current catalog."""
    items = parsed.where(~F.col("malformed")).select(
        "request_id", F.posexplode("items").alias("item_index", "item")
    )
    prices = t.products.select("product_id", F.col("price").alias("unit_price"))
    flat = items.select(
        "request_id",
        F.col("item_index").cast("int").alias("item_index"),
        F.col("item.product_id").alias("product_id"),
        F.col("item.quantity").alias("quantity"),
        F.col("item.coffee_options.milk_type").alias("milk_type"),
        F.col("item.coffee_options.ice_level").alias("ice_level"),
    )
    return flat.join(prices, "product_id", "left").select(
        "request_id",
        "item_index",
        "product_id",
        "quantity",
        "milk_type",
        "ice_level",
        "unit_price",
        (F.col("unit_price") * F.col("quantity")).cast("decimal(21,2)").alias("line_amount"),
        F.col("unit_price").isNotNull().alias("priced"),
    )


def choose_payment(
    t: Tables, reqs: DataFrame, preference_type: str = "default_pay"
) -> DataFrame:
    """Stated method, else the customer's newest preference of the type, else 'cash'.

    ``reqs`` has request_id, customer_id and payment_method.
    """
    pref = newest_preference(t, preference_type).withColumnRenamed(
        "preference_value", "_pref"
    )
    joined = reqs.join(pref, "customer_id", "left")
    stated = ~is_blank("payment_method")
    from_pref = F.col("_pref").isNotNull() & (F.col("_pref") != F.lit(""))
    return joined.select(
        "request_id",
        F.when(stated, F.col("payment_method"))
        .when(from_pref, F.col("_pref"))
        .otherwise(F.lit("cash"))
        .alias("payment_method"),
        F.when(stated, F.lit("stated"))
        .when(from_pref, F.lit("preference"))
        .otherwise(F.lit("default"))
        .alias("source"),
    )


def resolve_payment(t: Tables, preference_type: str = "default_pay") -> DataFrame:
    """Payment choice for every well-formed order request, by its stated customer_id."""
    parsed = parse_order_requests(t.order_requests).where(~F.col("malformed"))
    return choose_payment(
        t, parsed.select("request_id", "customer_id", "payment_method"), preference_type
    )


def order_intake(
    t: Tables,
    preference_type: str = "default_pay",
    last_ids: dict[str, int] | None = None,
) -> dict[str, DataFrame]:
    """Answer a batch of raw order requests.

    Returns a dict of DataFrames: ``results`` (one row per request_id with its
    status), ``customers``, ``shop_orders`` and ``order_items`` (rows to append),
    and ``rejects`` (requests that placed no order, with their status).
    ``last_ids`` gives the last id given out per table, that of removed rows
    included; tables without one are scanned for their largest id.
    """
    last = last_ids or {}
    ensure_checkpoint_dir(t.spark)
    parsed = parse_order_requests(t.order_requests)
    n_items = F.size(F.coalesce("items", F.array()))
    status0 = F.when(F.col("malformed"), F.lit("malformed")).when(
        n_items == 0, F.lit("empty_cart")
    )
    # Materialise the decoded batch and each decision stage once: every later
    # step joins back to them, and re-deriving them would multiply the plan.
    parsed = parsed.withColumn("_status0", status0).checkpoint(eager=True)
    carts = parsed.where(F.col("_status0").isNull())

    resolution, new_customers = resolve_order_customer(
        t, carts, last.get("customers"), materialized=True
    )
    lines = price_order_lines(t, carts)
    per_request = lines.groupBy("request_id").agg(
        F.bool_and("priced").alias("_all_priced"),
        F.sum("line_amount").alias("_total"),
        F.count(F.lit(1)).cast("int").alias("_lines"),
    )
    decided = (
        carts.select("request_id", "received_at", "payment_method")
        .join(resolution, "request_id")
        .join(per_request, "request_id")
        .checkpoint(eager=True)
    )
    stopped = F.col("match_rule").isin("name_required", "verification_required")
    placed_cond = ~stopped & F.col("_all_priced")
    placed = decided.where(placed_cond)

    order_base = last_id(t.shop_orders, "order_id", known=last.get("shop_orders"))
    placed = dense_ids(
        placed.crossJoin(F.broadcast(order_base)), "request_id", F.col("_base"), "order_id"
    ).drop("_base")
    item_base = last_id(t.order_items, "order_item_id", "_item_base", last.get("order_items"))
    placed = prefix_offsets(placed, "request_id", "_lines", "_line_offset").crossJoin(
        F.broadcast(item_base)
    )
    pay = choose_payment(
        t, placed.select("request_id", "customer_id", "payment_method"), preference_type
    ).select("request_id", F.col("payment_method").alias("_chosen"))
    placed = placed.join(pay, "request_id").checkpoint(eager=True)

    orders = placed.select(
        "order_id",
        "customer_id",
        F.col("received_at").alias("order_date"),
        F.col("_chosen").alias("payment_method"),
        F.coalesce(F.col("_total"), F.lit(0)).cast("decimal(22,2)").alias("_total22"),
        "request_id",
        "_item_base",
        "_line_offset",
    )
    items = lines.join(
        orders.select("request_id", "order_id", "_item_base", "_line_offset"), "request_id"
    ).select(
        (F.col("_item_base") + F.col("_line_offset") + F.col("item_index") + F.lit(1)).alias(
            "order_item_id"
        ),
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "line_amount",
    )

    outcome = decided.select(
        "request_id",
        F.when(stopped, F.col("match_rule"))
        .when(~F.col("_all_priced"), F.lit("rejected"))
        .otherwise(F.lit("placed"))
        .alias("_status1"),
        "customer_id",
    )
    results = (
        parsed.select("request_id", "_status0")
        .join(outcome, "request_id", "left")
        .join(
            orders.select(
                "request_id", "order_id", "order_date", "payment_method", "_total22"
            ),
            "request_id",
            "left",
        )
        .join(per_request.select("request_id", "_lines"), "request_id", "left")
        .select(
            "request_id",
            F.coalesce("_status0", "_status1").alias("status"),
            "customer_id",
            "order_id",
            "order_date",
            "payment_method",
            F.col("_total22").alias("total_amount"),
            F.when(F.col("order_id").isNotNull(), F.col("_lines")).alias("line_count"),
        )
    )
    new_orders = orders.select(
        "order_id",
        "customer_id",
        "order_date",
        "payment_method",
        F.col("_total22").alias("total_amount"),
    )
    return {
        "results": results,
        "customers": new_customers,
        "shop_orders": new_orders,
        "order_items": items,
        "rejects": results.where(F.col("status") != F.lit("placed")),
    }


def restamp_orders(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Next orders table with order_date replaced by order_id where a correction exists.

    ``changes`` has order_id and new_date; NULL new dates and unknown ids change
    nothing, and repeated corrections of one id keep the latest date.
    """
    fixes = (
        changes.where(F.col("new_date").isNotNull())
        .groupBy("order_id")
        .agg(F.max("new_date").alias("_new"))
    )
    return orders.join(fixes, "order_id", "left").select(
        "order_id",
        "customer_id",
        F.coalesce(F.col("_new"), F.col("order_date")).alias("order_date"),
        "payment_method",
        "total_amount",
    )


def purge_orders(
    t: Tables, cutoff: str | dt.date = DEFAULT_PURGE_CUTOFF
) -> tuple[DataFrame, DataFrame]:
    """Next shop_orders and order_items without orders dated before ``cutoff``.

    Orders with NULL dates stay; lines whose order_id is NULL or names no order
    stay; customers are untouched.
    """
    old = F.col("order_date") < day_start(calendar_date(cutoff))
    orders = t.shop_orders
    kept_orders = orders.where(~F.coalesce(old, F.lit(False)))
    gone = orders.where(old).select("order_id")
    kept_items = t.order_items.join(gone, "order_id", "left_anti")
    return kept_orders, kept_items


# Reference SQL (DuckDB).

ORDER_HISTORY_SQL = """
SELECT o.order_id, c.name AS customer_name, o.order_date, o.payment_method,
       coalesce(o.total_amount, CAST(0 AS DECIMAL(12,2))) AS total_amount
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
"""

ORDER_DETAILS_SQL = """
SELECT i.order_item_id, i.order_id, i.product_id, p.name AS product_name, i.quantity,
       i.unit_price, i.line_amount
FROM order_items i JOIN products p ON i.product_id = p.product_id
"""

CLAMP_QUANTITY_SQL = """
SELECT order_item_id,
       CASE WHEN quantity IS NOT NULL
            THEN CAST(greatest(1, least(99, CAST(quantity AS BIGINT) + 1)) AS INTEGER)
       END AS new_quantity
FROM order_items
"""

_PURGE_TS = f"TIMESTAMP '{DEFAULT_PURGE_CUTOFF} 00:00:00'"

PURGE_ORDERS_SQL = f"""
WITH gone AS (SELECT order_id FROM shop_orders WHERE order_date < {_PURGE_TS})
SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM gone) AS rows_removed,
       (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM gone) AS rows_after
UNION ALL
SELECT 'order_items',
       (SELECT count(*) FROM order_items WHERE order_id IN (SELECT order_id FROM gone)),
       (SELECT count(*) FROM order_items
        WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM gone))
"""
