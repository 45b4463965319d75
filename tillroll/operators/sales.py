"""Sales, payment and headline reports over ``shop_orders``.

Date bounds are applied to the raw timestamp (``order_date >= start`` and
``order_date < end + 1 day``) rather than to ``to_date(order_date)``, which is
the same selection but lets the bound reach the Parquet scan as a pushed filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import day_of, order_date_fields
from tillroll.functions.money import format_money, mean_of
from tillroll.functions.text import payment_label
from tillroll.sources.tables import Tables

DateLike = str | dt.date | None

#: Report date used by the standard report runs and their reference SQL.
STANDARD_AS_OF = "2025-12-31"
#: Day shown by the standard dashboard run.
STANDARD_TODAY = "2025-06-30"
#: Range of the standard daily report with totals.
STANDARD_RANGE = ("2025-06-01", "2025-06-30")
#: Range of the standard order listing.
STANDARD_LISTING_RANGE = ("2025-03-01", "2025-03-31")


def _zero_money():
    return F.lit(0).cast("decimal(22,2)")


def calendar_date(value: DateLike) -> dt.date | None:
    """A date argument as a date; None for None or '' (no bound)."""
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def day_start(day: dt.date) -> Column:
    """Midnight of ``day`` as a zone-less timestamp literal."""
    return F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")


def date_bounds(ts: Column, start: DateLike = None, end: DateLike = None) -> Column | None:
    """Predicate for an inclusive calendar-day range on a timestamp; None without bounds."""
    lo, hi = calendar_date(start), calendar_date(end)
    cond = None
    if lo is not None:
        cond = ts >= day_start(lo)
    if hi is not None:
        upper = ts < day_start(hi + dt.timedelta(days=1))
        cond = upper if cond is None else cond & upper
    return cond


def _of_months(orders: DataFrame, lo: dt.date | None, hi: dt.date | None) -> DataFrame:
    """Where orders are laid out by ``order_month``, read only the months of the range.

    The column exists for this alone and goes afterwards.
    """
    if "order_month" not in orders.columns:
        return orders
    if lo is not None:
        orders = orders.where(F.col("order_month") >= F.lit(lo.replace(day=1)))
    if hi is not None:
        orders = orders.where(F.col("order_month") <= F.lit(hi))
    return orders.drop("order_month")


def orders_in_range(orders: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Orders whose calendar date lies within optional inclusive bounds ('' = no bound)."""
    orders = _of_months(orders, calendar_date(start), calendar_date(end))
    cond = date_bounds(F.col("order_date"), start, end)
    return orders if cond is None else orders.where(cond)


def orders_trailing(orders: DataFrame, as_of: DateLike, days: int) -> DataFrame:
    """Orders dated on or after ``as_of - days``; no upper bound, so future orders count."""
    first = calendar_date(as_of) - dt.timedelta(days=days)
    return _of_months(orders, first, None).where(F.col("order_date") >= day_start(first))


def _day_aggregates(orders: DataFrame) -> DataFrame:
    return orders.groupBy(day_of("order_date").alias("order_date")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").alias("_sum"),
        F.count("total_amount").alias("_n"),
    )


def daily_sales(t: Tables, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Per calendar day: order_count, total_sales and avg_order_value, newest first.

    NULL totals count as orders but not as sales; days without totals show 0.
    """
    days = _day_aggregates(orders_in_range(t.shop_orders, start, end))
    return days.select(
        "order_date",
        "order_count",
        F.coalesce(F.col("_sum"), _zero_money()).cast("decimal(22,2)").alias("total_sales"),
        F.coalesce(mean_of("_sum", "_n"), F.lit(0.0)).alias("avg_order_value"),
    ).orderBy(F.col("order_date").desc_nulls_last())


def daily_sales_with_total(t: Tables, start: DateLike, end: DateLike) -> DataFrame:
    """Daily sales plus one total row whose average is total sales / total orders."""
    orders = orders_in_range(t.shop_orders, start, end).select(
        day_of("order_date").alias("_day"), "total_amount"
    )
    rolled = orders.rollup("_day").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").alias("_sum"),
        F.count("total_amount").alias("_n"),
        F.grouping("_day").alias("_g"),
    )
    is_total = F.col("_g") == F.lit(1)
    sales = F.coalesce(F.col("_sum"), _zero_money()).cast("decimal(22,2)")
    avg = F.when(is_total, F.try_divide(sales.cast("double"), F.col("order_count"))).otherwise(
        F.coalesce(mean_of("_sum", "_n"), F.lit(0.0))
    )
    return rolled.select(
        F.col("_day").alias("order_date"),
        "order_count",
        sales.alias("total_sales"),
        F.coalesce(avg, F.lit(0.0)).alias("avg_order_value"),
        is_total.alias("is_total"),
    ).orderBy("is_total", F.col("order_date").desc_nulls_last())


def sales_trend(t: Tables, as_of: DateLike, days: int = 30) -> DataFrame:
    """Daily count, sales and mean over the trailing window, oldest first; NULLs kept."""
    agg = _day_aggregates(orders_trailing(t.shop_orders, as_of, days))
    return agg.select(
        "order_date",
        "order_count",
        F.col("_sum").cast("decimal(22,2)").alias("total_sales"),
        mean_of("_sum", "_n").alias("avg_order_value"),
    ).orderBy("order_date")


def sales_trend_summary(t: Tables, as_of: DateLike, days: int = 30) -> DataFrame:
    """total_revenue, avg_daily_sales, total_orders, avg_daily_orders over trend days."""
    trend = sales_trend(t, as_of, days)
    agg = trend.agg(
        F.sum("total_sales").alias("_sum"),
        F.count("total_sales").alias("_n"),
        F.sum("order_count").alias("total_orders"),
        F.count(F.lit(1)).alias("_days"),
    )
    return agg.where(F.col("_days") > 0).select(
        F.coalesce(F.col("_sum"), F.lit(0)).cast("decimal(32,2)").alias("total_revenue"),
        mean_of("_sum", "_n").alias("avg_daily_sales"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.try_divide(F.col("total_orders").cast("double"), F.col("_days")).alias(
            "avg_daily_orders"
        ),
    )


def payment_methods(t: Tables) -> DataFrame:
    """Per exact payment_method value (NULL left out): count, revenue, mean."""
    agg = (
        t.shop_orders.where(F.col("payment_method").isNotNull())
        .groupBy("payment_method")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("total_amount").alias("_sum"),
            F.count("total_amount").alias("_n"),
        )
    )
    return agg.select(
        "payment_method",
        "order_count",
        F.col("_sum").cast("decimal(22,2)").alias("total_revenue"),
        mean_of("_sum", "_n").alias("avg_order_value"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), "payment_method")


def payment_summary(t: Tables) -> DataFrame:
    """Number of methods, the one with most revenue, total orders and revenue."""
    pm = payment_methods(t)
    rev = F.col("total_revenue")
    agg = pm.agg(
        F.count(F.lit(1)).alias("total_payment_methods"),
        F.min_by("payment_method", F.struct(rev.isNull(), -rev, F.col("payment_method"))).alias(
            "most_popular"
        ),
        F.sum("order_count").alias("total_orders"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    return agg.where(F.col("total_payment_methods") > 0).select(
        "total_payment_methods",
        "most_popular",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("total_revenue").cast("decimal(32,2)").alias("total_revenue"),
    )


def payment_share(t: Tables) -> DataFrame:
    """Each method's unrounded percentage of the revenue of all methods."""
    pm = payment_methods(t).select("payment_method", "total_revenue")
    total = pm.agg(F.sum("total_revenue").cast("double").alias("_all"))
    share = F.try_divide(F.col("total_revenue").cast("double") * F.lit(100.0), F.col("_all"))
    return (
        pm.crossJoin(F.broadcast(total))
        .select(
            "payment_method",
            "total_revenue",
            F.when(F.col("_all") == F.lit(0.0), F.lit(None).cast("double"))
            .otherwise(share)
            .alias("share_percent"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), "payment_method")
    )


def executive_summary(t: Tables, as_of: DateLike) -> DataFrame:
    """One row of headline figures; a single pass over orders with conditional sums."""
    recent = F.col("order_date") >= day_start(calendar_date(as_of) - dt.timedelta(days=7))
    orders = t.shop_orders.agg(
        F.sum("total_amount").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("active_customers"),
        F.count("total_amount").alias("_n"),
        F.count_if(recent).alias("orders_last_7_days"),
        F.sum(F.when(recent, F.col("total_amount"))).alias("revenue_last_7_days"),
    )
    customers = t.customers.agg(F.count(F.lit(1)).alias("total_customers"))
    products = t.products.agg(
        F.count_if(F.col("is_active") == F.lit("Y")).alias("total_products")
    )
    return orders.crossJoin(customers).crossJoin(products).select(
        F.col("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
        "total_orders",
        "total_customers",
        "active_customers",
        mean_of("total_revenue", "_n").alias("avg_order_value"),
        "total_products",
        "orders_last_7_days",
        F.col("revenue_last_7_days").cast("decimal(22,2)").alias("revenue_last_7_days"),
    )


def dashboard_today(t: Tables, as_of: DateLike) -> DataFrame:
    """That day's sales, orders and mean (zeros when none) and the customer count."""
    day = orders_in_range(t.shop_orders, as_of, as_of).agg(
        F.sum("total_amount").alias("_sum"),
        F.count(F.lit(1)).alias("today_orders"),
        F.count("total_amount").alias("_n"),
    )
    customers = t.customers.agg(F.count(F.lit(1)).alias("total_customers"))
    return day.crossJoin(customers).select(
        F.coalesce(F.col("_sum"), _zero_money()).cast("decimal(22,2)").alias("today_sales"),
        "today_orders",
        F.coalesce(mean_of("_sum", "_n"), F.lit(0.0)).alias("today_avg"),
        "total_customers",
    )


def dataset_summary(t: Tables) -> DataFrame:
    """Whole-data sales, orders, mean order and customers with at least one order."""
    orders = t.shop_orders.agg(
        F.sum("total_amount").alias("_sum"), F.count(F.lit(1)).alias("total_orders")
    )
    buyers = t.shop_orders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    active = t.customers.join(buyers, "customer_id", "left_semi").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sales = F.coalesce(F.col("_sum"), _zero_money()).cast("decimal(22,2)")
    return orders.crossJoin(active).select(
        sales.alias("total_sales"),
        "total_orders",
        F.coalesce(F.try_divide(sales.cast("double"), F.col("total_orders")), F.lit(0.0)).alias(
            "avg_order_value"
        ),
        "active_customers",
    )


def approx_daily_active_customers(t: Tables, lg_config_k: int = 14) -> DataFrame:
    """Per day: exact order count and an HLL estimate of distinct customers.

    The DataSketches HLL sketch counts small sets exactly (coupon mode) and keeps
    a relative standard error of about 1.04 / sqrt(2 ** lg_config_k) beyond.
    The sketches are mergeable, so the same state also serves weekly rollups.
    """
    return (
        t.shop_orders.where(F.col("order_date").isNotNull())
        .groupBy(day_of("order_date").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k))
            .cast("double")
            .alias("approx_customers"),
        )
        .orderBy("order_date")
    )


def payment_labels(t: Tables) -> DataFrame:
    """Screen label of each order's payment method."""
    return t.shop_orders.select("order_id", payment_label("payment_method").alias("payment_label"))


def money_texts(t: Tables) -> DataFrame:
    """Order totals as '$' text with two decimals; NULL as '$0.00'."""
    return t.shop_orders.select("order_id", format_money("total_amount").alias("total_text"))


def order_dates(t: Tables, as_of: str | dt.datetime) -> DataFrame:
    """Calendar day, text forms, a shifted day and elapsed days per order."""
    return order_date_fields(t.shop_orders, as_of)


# Reference SQL (DuckDB) for the standard runs; each states what its query returns.

DAILY_SALES_SQL = """
SELECT CAST(order_date AS DATE) AS order_date,
       count(*) AS order_count,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS total_sales,
       coalesce(CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0), 0.0)
           AS avg_order_value
FROM shop_orders
GROUP BY 1
"""

DAILY_SALES_WITH_TOTAL_SQL = f"""
WITH sel AS (
  SELECT * FROM shop_orders
  WHERE CAST(order_date AS DATE) BETWEEN DATE '{STANDARD_RANGE[0]}' AND DATE '{STANDARD_RANGE[1]}'
), d AS (
  SELECT CAST(order_date AS DATE) AS order_date, count(*) AS order_count,
         CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS total_sales,
         coalesce(CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0), 0.0)
             AS avg_order_value,
         false AS is_total
  FROM sel GROUP BY 1
)
SELECT * FROM d
UNION ALL
SELECT NULL, sum(order_count), CAST(sum(total_sales) AS DECIMAL(22,2)),
       CAST(sum(total_sales) AS DOUBLE) / sum(order_count), true
FROM d HAVING count(*) > 0
"""

SALES_TREND_SQL = f"""
SELECT CAST(order_date AS DATE) AS order_date, count(*) AS order_count,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_sales,
       CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_order_value
FROM shop_orders
WHERE CAST(order_date AS DATE) >= DATE '{STANDARD_AS_OF}' - INTERVAL 30 DAY
GROUP BY 1
"""

SALES_TREND_SUMMARY_SQL = f"""
WITH trend AS ({SALES_TREND_SQL})
SELECT CAST(coalesce(sum(total_sales), 0) AS DECIMAL(32,2)) AS total_revenue,
       CAST(sum(total_sales) AS DOUBLE) / nullif(count(total_sales), 0) AS avg_daily_sales,
       CAST(sum(order_count) AS BIGINT) AS total_orders,
       CAST(sum(order_count) AS DOUBLE) / count(*) AS avg_daily_orders
FROM trend HAVING count(*) > 0
"""

ORDERS_IN_RANGE_SQL = f"""
SELECT * FROM shop_orders
WHERE CAST(order_date AS DATE) BETWEEN DATE '{STANDARD_LISTING_RANGE[0]}'
                                   AND DATE '{STANDARD_LISTING_RANGE[1]}'
"""

ORDERS_TRAILING_SQL = f"""
SELECT * FROM shop_orders
WHERE CAST(order_date AS DATE) >= DATE '{STANDARD_AS_OF}' - INTERVAL 30 DAY
"""

PAYMENT_METHODS_SQL = """
SELECT payment_method, count(*) AS order_count,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_order_value
FROM shop_orders WHERE payment_method IS NOT NULL
GROUP BY 1
"""

PAYMENT_SUMMARY_SQL = f"""
WITH pm AS ({PAYMENT_METHODS_SQL})
SELECT count(*) AS total_payment_methods,
       arg_min(payment_method, (total_revenue IS NULL, -total_revenue, payment_method))
           AS most_popular,
       CAST(sum(order_count) AS BIGINT) AS total_orders,
       CAST(sum(total_revenue) AS DECIMAL(32,2)) AS total_revenue
FROM pm HAVING count(*) > 0
"""

PAYMENT_SHARE_SQL = f"""
WITH pm AS ({PAYMENT_METHODS_SQL}), tot AS (SELECT CAST(sum(total_revenue) AS DOUBLE) AS s FROM pm)
SELECT payment_method, total_revenue,
       CASE WHEN s = 0 THEN NULL ELSE CAST(total_revenue AS DOUBLE) * 100.0 / s END
           AS share_percent
FROM pm, tot
"""

EXECUTIVE_SUMMARY_SQL = f"""
SELECT CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       count(*) AS total_orders,
       (SELECT count(*) FROM customers) AS total_customers,
       count(DISTINCT customer_id) AS active_customers,
       CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_order_value,
       (SELECT count(*) FROM products WHERE is_active = 'Y') AS total_products,
       count(*) FILTER (WHERE CAST(order_date AS DATE) >= DATE '{STANDARD_AS_OF}' - INTERVAL 7 DAY)
           AS orders_last_7_days,
       CAST(sum(total_amount) FILTER (
           WHERE CAST(order_date AS DATE) >= DATE '{STANDARD_AS_OF}' - INTERVAL 7 DAY)
           AS DECIMAL(22,2)) AS revenue_last_7_days
FROM shop_orders
"""

DASHBOARD_TODAY_SQL = f"""
SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS today_sales,
       count(*) AS today_orders,
       coalesce(CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0), 0.0)
           AS today_avg,
       (SELECT count(*) FROM customers) AS total_customers
FROM shop_orders WHERE CAST(order_date AS DATE) = DATE '{STANDARD_TODAY}'
"""

DATASET_SUMMARY_SQL = """
SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS total_sales,
       count(*) AS total_orders,
       coalesce(CAST(coalesce(sum(total_amount), 0) AS DOUBLE) / nullif(count(*), 0), 0.0)
           AS avg_order_value,
       (SELECT count(*) FROM customers c
        WHERE EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id))
           AS active_customers
FROM shop_orders
"""

PAYMENT_LABELS_SQL = """
SELECT order_id,
       CASE payment_method WHEN 'cash' THEN 'Cash' WHEN 'card' THEN 'Card'
            WHEN 'alipay' THEN 'Alipay' WHEN 'wechat' THEN 'WeChat Pay'
            ELSE payment_method END AS payment_label
FROM shop_orders
"""

FORMAT_MONEY_SQL = """
SELECT order_id,
       '$' || CAST(CAST(coalesce(total_amount, 0) AS DECIMAL(22,2)) AS VARCHAR) AS total_text
FROM shop_orders
"""

ORDER_DATE_FIELDS_SQL = f"""
SELECT order_id, CAST(order_date AS DATE) AS order_day,
       strftime(order_date, '%Y-%m-%d %H:%M:%S') AS order_text,
       CAST(month(order_date) AS VARCHAR) || '/' || CAST(day(order_date) AS VARCHAR) || '/'
           || CAST(year(order_date) AS VARCHAR) AS us_date,
       CAST(CAST(order_date AS DATE) - INTERVAL 7 DAY AS DATE) AS week_before,
       date_sub('day', order_date, TIMESTAMP '{STANDARD_AS_OF} 00:00:00') AS elapsed_days
FROM shop_orders
"""

STREAM_DAILY_SALES_SQL = DAILY_SALES_SQL.replace(
    "FROM shop_orders", "FROM shop_orders WHERE order_date IS NOT NULL"
)


def hourly_sales_profile(t: Tables) -> DataFrame:
    """Orders, sales and mean order per ISO weekday (1 = Monday) and hour of day."""
    dated = t.shop_orders.where(F.col("order_date").isNotNull())
    return (
        dated.groupBy(
            (F.weekday("order_date") + F.lit(1)).alias("day_of_week"),
            F.hour("order_date").alias("hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("total_amount").alias("_sum"),
            F.count("total_amount").alias("_n"),
        )
        .select(
            "day_of_week",
            "hour",
            "order_count",
            F.coalesce(F.col("_sum"), _zero_money()).cast("decimal(22,2)").alias("total_sales"),
            F.coalesce(mean_of("_sum", "_n"), F.lit(0.0)).alias("avg_order_value"),
        )
        .orderBy("day_of_week", "hour")
    )


HOURLY_SALES_PROFILE_SQL = """
SELECT CAST(isodow(order_date) AS INTEGER) AS day_of_week,
       CAST(hour(order_date) AS INTEGER) AS hour, count(*) AS order_count,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS total_sales,
       coalesce(CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0), 0.0)
           AS avg_order_value
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1, 2
"""
