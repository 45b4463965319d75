"""Caller-supplied, parameterised SQL over the shop tables."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from tillroll.functions.sql import register_functions
from tillroll.schema import STORED_TABLES
from tillroll.sources.tables import Tables

#: Monthly revenue and order count per category since a date, as an example of
#: a parameterised ad-hoc query over the shop tables.
MONTHLY_CATEGORY_REVENUE_SQL = """
SELECT c.category_name,
       date_trunc('MONTH', o.order_date) AS month,
       count(DISTINCT o.order_id) AS orders,
       sum(i.line_amount) AS revenue
FROM order_items i
JOIN shop_orders o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
LEFT JOIN categories c ON p.category_id = c.category_id
WHERE o.order_date >= :since
GROUP BY c.category_name, date_trunc('MONTH', o.order_date)
"""


def run_sql(t: Tables, query: str, params: dict[str, Any] | None = None) -> DataFrame:
    """Run ``query`` with ``params`` over the stored tables, which are its temporary views.

    The shop's own expressions (``name_key``, ``format_money`` and so on) are SQL functions.
    """
    register_functions(t.spark)
    for name in STORED_TABLES:
        t[name].createOrReplaceTempView(name)
    return t.spark.sql(query, args=params or {})
