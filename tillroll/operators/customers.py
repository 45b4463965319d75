"""Customer reports, histograms and customer-level projections.

Orders are reduced to one row per customer_id first (map-side partial
aggregation absorbs the walk-in account that holds a large share of all
orders), and only then joined to ``customers``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import elapsed_whole_days
from tillroll.functions.money import mean_of
from tillroll.functions.text import email_from_name, is_blank, name_key
from tillroll.operators.numbering import global_positions, last_before
from tillroll.sources.tables import Tables


def _zero_money():
    return F.lit(0).cast("decimal(22,2)")


def _ids_filter(df: DataFrame, ids: list[int] | DataFrame | None, column: str) -> DataFrame:
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        keys = ids.select(F.col(ids.columns[0]).cast("bigint").alias(column))
        return df.join(keys, column, "left_semi")
    return df.where(F.col(column).isin([int(i) for i in ids]))


def order_aggregates(orders: DataFrame) -> DataFrame:
    """One row per non-NULL customer_id with counts, sums and first/last times."""
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("total_amount").alias("_sum"),
            F.count("total_amount").alias("_n"),
            F.max("order_date").alias("last_order_date"),
            F.min("order_date").alias("first_order_date"),
        )
    )


def _with_orders(t: Tables) -> DataFrame:
    cust = t.customers.select(
        "customer_id", F.col("name").alias("customer_name"), "customer_type"
    )
    return cust.join(order_aggregates(t.shop_orders), "customer_id", "left")


def customer_report(t: Tables) -> DataFrame:
    """Every customer with order count, spend, mean order and last order; zeros filled.

    Sorted by the spend before filling, so customers without orders come last.
    """
    return (
        _report_columns(_with_orders(t))
        .orderBy(F.col("_raw").desc_nulls_last(), "customer_id")
        .drop("_raw")
    )


def _report_columns(joined: DataFrame) -> DataFrame:
    """customer_report's columns plus ``_raw``, the unfilled sum used for ordering."""
    return joined.select(
        "customer_id",
        "customer_name",
        "customer_type",
        F.coalesce(F.col("order_count"), F.lit(0).cast("bigint")).alias("order_count"),
        F.coalesce(F.col("_sum"), _zero_money()).cast("decimal(22,2)").alias("total_spent"),
        F.coalesce(mean_of("_sum", "_n"), F.lit(0.0)).alias("avg_order_value"),
        "last_order_date",
        F.col("_sum").alias("_raw"),
    )


def _analysed(t: Tables) -> DataFrame:
    """customer_analysis's rows in no order, for reports that build on them."""
    return _with_orders(t).select(
        "customer_id",
        "customer_name",
        "customer_type",
        F.coalesce(F.col("order_count"), F.lit(0).cast("bigint")).alias("order_count"),
        F.col("_sum").cast("decimal(22,2)").alias("total_spent"),
        mean_of("_sum", "_n").alias("avg_order_value"),
        "last_order_date",
        "first_order_date",
        F.coalesce(
            elapsed_whole_days("first_order_date", "last_order_date"),
            F.lit(0).cast("bigint"),
        ).alias("customer_lifetime_days"),
    )


def customer_analysis(t: Tables) -> DataFrame:
    """Every customer's orders, spend (NULL kept), first/last order and lifetime days."""
    return _analysed(t).orderBy(F.col("total_spent").desc_nulls_last(), "customer_id")


def lifetime_vs_spend(t: Tables) -> DataFrame:
    """Lifetime days and total spent of customers whose lifetime is above zero."""
    return (
        _analysed(t)
        .where(F.col("customer_lifetime_days") > 0)
        .select("customer_id", "customer_lifetime_days", "total_spent")
    )


def _round2(c: Column) -> Column:
    # Half-to-even on the double, as x * 100 rounded then / 100.
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def customer_type_stats(t: Tables) -> DataFrame:
    """Per stored customer type: mean spend of spenders, their number, mean order count."""
    a = _analysed(t).where(F.col("customer_type").isNotNull())
    return (
        a.groupBy("customer_type")
        .agg(
            F.sum("total_spent").alias("_sum"),
            F.count("total_spent").alias("customers_with_spend"),
            F.avg("order_count").alias("_orders"),
        )
        .select(
            "customer_type",
            _round2(mean_of("_sum", "customers_with_spend")).alias("avg_spending"),
            "customers_with_spend",
            _round2(F.col("_orders")).alias("avg_order_count"),
        )
        .orderBy("customer_type")
    )


def equal_width_histogram(values: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width histogram over lo..hi with exact bin indexes.

    x falls in min(floor((x - lo) * bins / (hi - lo)), bins - 1), computed with
    exact integer or decimal division; when lo = hi every value goes to bin
    bins div 2 and the edges span lo - 0.5 .. hi + 0.5.  All bins are returned,
    empty ones included; no rows when there are no values.
    """
    if bins < 1:
        raise ValueError("bins must be positive")
    spark = values.sparkSession
    v = values.select(F.col(column).alias("x"))
    stats = v.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count("x").alias("n")).where(
        F.col("n") > 0
    )
    nb = F.lit(bins)
    idx = F.when(
        F.col("hi") == F.col("lo"), F.lit(bins // 2)
    ).otherwise(
        F.least(
            F.expr(f"((x - lo) * {bins}) div (hi - lo)"),
            F.lit(bins - 1).cast("bigint"),
        )
    )
    counts = (
        v.crossJoin(F.broadcast(stats))
        .select(idx.cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    lo_d = F.col("lo").cast("double")
    hi_d = F.col("hi").cast("double")
    first = F.when(F.col("hi") == F.col("lo"), lo_d - F.lit(0.5)).otherwise(lo_d)
    last = F.when(F.col("hi") == F.col("lo"), hi_d + F.lit(0.5)).otherwise(hi_d)
    edges = stats.select(first.alias("_first"), last.alias("_last"))
    step = (F.col("_last") - F.col("_first")) / nb
    b = F.col("bin")
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(edges)
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (F.col("_first") + b.cast("double") * step).alias("lower"),
            F.when(b == F.lit(bins - 1), F.col("_last"))
            .otherwise(F.col("_first") + (b + F.lit(1)).cast("double") * step)
            .alias("upper"),
            F.coalesce(F.col("customers"), F.lit(0).cast("bigint")).alias("customers"),
        )
        .orderBy("bin")
    )


def spend_histogram(t: Tables, bins: int = 20) -> DataFrame:
    """Equal-width histogram of total_spent over customers who spent more than 0."""
    spent = _analysed(t).where(F.col("total_spent") > 0)
    return equal_width_histogram(spent, "total_spent", bins)


def order_frequency_histogram(t: Tables, bins: int = 15) -> DataFrame:
    """Equal-width histogram of order_count over customers with at least one order."""
    active = _analysed(t).where(F.col("order_count") > 0)
    return equal_width_histogram(active, "order_count", bins)


def customer_summary(t: Tables) -> DataFrame:
    """Customers, active customers, mean spending and the top spender."""
    a = _analysed(t)
    spent = F.col("total_spent")
    key = F.when(spent.isNotNull(), F.struct(-spent, F.col("customer_id")))
    return a.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("order_count") > 0).alias("active_customers"),
        mean_of(F.sum(spent), F.count(spent)).alias("avg_spending"),
        F.min_by("customer_name", key).alias("top_customer"),
    )


def customer_ranking(t: Tables) -> DataFrame:
    """customer_report with rank 1..n by unfilled spend, no-spend customers last."""
    report = _report_columns(_with_orders(t))
    ranked = global_positions(
        report, [F.col("_raw").desc_nulls_last(), F.col("customer_id").asc()], "rank"
    )
    return ranked.drop("_raw")


def customer_order_stats(t: Tables, ids: list[int] | DataFrame | None = None) -> DataFrame:
    """Per selected customer: total orders, total spent (0) and last order (NULL)."""
    cust = _ids_filter(t.customers.select("customer_id"), ids, "customer_id")
    orders = _ids_filter(t.shop_orders, ids, "customer_id")
    return cust.join(order_aggregates(orders), "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("order_count"), F.lit(0).cast("bigint")).alias("total_orders"),
        F.coalesce(F.col("_sum"), _zero_money()).cast("decimal(22,2)").alias("total_spent"),
        "last_order_date",
    )


def customer_name_keys(t: Tables) -> DataFrame:
    """Each customer's matching key (ASCII upper-case, no trimming)."""
    return t.customers.select("customer_id", "name", name_key("name").alias("name_key"))


def generated_emails(t: Tables, domain: str = "example.com") -> DataFrame:
    """Login email derived from each customer's name."""
    return t.customers.select(
        "customer_id", email_from_name("name", domain).alias("generated_email")
    )


def display_labels(t: Tables) -> DataFrame:
    """Type badge and contact fields with 'N/A' for NULL or ''."""

    def label(c: str) -> Column:
        return F.when(is_blank(c), F.lit("N/A")).otherwise(F.col(c))

    return t.customers.select(
        "customer_id",
        F.when(F.col("customer_type") == F.lit("member"), F.lit("Member"))
        .otherwise(F.lit("Regular"))
        .alias("type_label"),
        label("phone").alias("phone_label"),
        label("email").alias("email_label"),
        label("address").alias("address_label"),
    )


# Reference SQL (DuckDB).

_AGG_SQL = """
SELECT customer_id, count(*) AS order_count, sum(total_amount) AS s, count(total_amount) AS n,
       max(order_date) AS last_order_date, min(order_date) AS first_order_date
FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_REPORT_SQL = f"""
SELECT c.customer_id, c.name AS customer_name, c.customer_type,
       coalesce(a.order_count, 0) AS order_count,
       CAST(coalesce(a.s, 0) AS DECIMAL(22,2)) AS total_spent,
       coalesce(CAST(a.s AS DOUBLE) / nullif(a.n, 0), 0.0) AS avg_order_value,
       a.last_order_date
FROM customers c LEFT JOIN ({_AGG_SQL}) a ON c.customer_id = a.customer_id
"""

CUSTOMER_ANALYSIS_SQL = f"""
SELECT c.customer_id, c.name AS customer_name, c.customer_type,
       coalesce(a.order_count, 0) AS order_count,
       CAST(a.s AS DECIMAL(22,2)) AS total_spent,
       CAST(a.s AS DOUBLE) / nullif(a.n, 0) AS avg_order_value,
       a.last_order_date, a.first_order_date,
       coalesce(date_sub('day', a.first_order_date, a.last_order_date), 0)
           AS customer_lifetime_days
FROM customers c LEFT JOIN ({_AGG_SQL}) a ON c.customer_id = a.customer_id
"""

LIFETIME_VS_SPEND_SQL = f"""
SELECT customer_id, customer_lifetime_days, total_spent
FROM ({CUSTOMER_ANALYSIS_SQL}) WHERE customer_lifetime_days > 0
"""

CUSTOMER_TYPE_STATS_SQL = f"""
SELECT customer_type,
       round_even(CAST(sum(total_spent) AS DOUBLE) / nullif(count(total_spent), 0) * 100, 0)
           / 100 AS avg_spending,
       count(total_spent) AS customers_with_spend,
       round_even(avg(order_count) * 100, 0) / 100 AS avg_order_count
FROM ({CUSTOMER_ANALYSIS_SQL}) WHERE customer_type IS NOT NULL GROUP BY customer_type
"""


def _histogram_sql(values_sql: str, bins: int) -> str:
    return f"""
WITH v AS ({values_sql}),
s AS (SELECT min(x) AS lo, max(x) AS hi FROM v HAVING count(*) > 0),
e AS (SELECT CASE WHEN hi = lo THEN CAST(lo AS DOUBLE) - 0.5 ELSE CAST(lo AS DOUBLE) END AS f,
             CASE WHEN hi = lo THEN CAST(hi AS DOUBLE) + 0.5 ELSE CAST(hi AS DOUBLE) END AS l
      FROM s),
c AS (SELECT CAST(CASE WHEN hi = lo THEN {bins // 2}
                  ELSE least(floor((x - lo) * {bins} / (hi - lo)), {bins - 1}) END AS INTEGER)
             AS bin, count(*) AS customers
      FROM v, s GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range({bins}))
SELECT g.bin, e.f + CAST(g.bin AS DOUBLE) * ((e.l - e.f) / {bins}) AS lower,
       CASE WHEN g.bin = {bins - 1} THEN e.l
            ELSE e.f + CAST(g.bin + 1 AS DOUBLE) * ((e.l - e.f) / {bins}) END AS upper,
       coalesce(c.customers, 0) AS customers
FROM g CROSS JOIN e LEFT JOIN c ON g.bin = c.bin
"""


SPEND_HISTOGRAM_SQL = _histogram_sql(
    f"SELECT CAST(total_spent AS DECIMAL(38,2)) AS x FROM ({CUSTOMER_ANALYSIS_SQL}) "
    "WHERE total_spent > 0",
    20,
)

ORDER_FREQUENCY_HISTOGRAM_SQL = _histogram_sql(
    f"SELECT order_count AS x FROM ({CUSTOMER_ANALYSIS_SQL}) WHERE order_count > 0", 15
)

CUSTOMER_SUMMARY_SQL = f"""
SELECT count(*) AS total_customers,
       count(*) FILTER (WHERE order_count > 0) AS active_customers,
       CAST(sum(total_spent) AS DOUBLE) / nullif(count(total_spent), 0) AS avg_spending,
       arg_min(customer_name, (-total_spent, customer_id))
           FILTER (WHERE total_spent IS NOT NULL) AS top_customer
FROM ({CUSTOMER_ANALYSIS_SQL})
"""

CUSTOMER_RANKING_SQL = f"""
SELECT r.*, row_number() OVER (ORDER BY a.s DESC NULLS LAST, r.customer_id) AS rank
FROM ({CUSTOMER_REPORT_SQL}) r LEFT JOIN ({_AGG_SQL}) a ON r.customer_id = a.customer_id
"""

CUSTOMER_ORDER_STATS_SQL = f"""
SELECT c.customer_id, coalesce(a.order_count, 0) AS total_orders,
       CAST(coalesce(a.s, 0) AS DECIMAL(22,2)) AS total_spent, a.last_order_date
FROM customers c LEFT JOIN ({_AGG_SQL}) a ON c.customer_id = a.customer_id
"""

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = _LOWER.upper()

CUSTOMER_NAME_KEYS_SQL = f"""
SELECT customer_id, name, translate(name, '{_LOWER}', '{_UPPER}') AS name_key FROM customers
"""

EMAIL_FROM_NAME_SQL = """
SELECT customer_id, replace(lower(name), ' ', '.') || '@example.com' AS generated_email
FROM customers
"""

DISPLAY_LABELS_SQL = """
SELECT customer_id,
       CASE WHEN customer_type = 'member' THEN 'Member' ELSE 'Regular' END AS type_label,
       CASE WHEN phone IS NULL OR phone = '' THEN 'N/A' ELSE phone END AS phone_label,
       CASE WHEN email IS NULL OR email = '' THEN 'N/A' ELSE email END AS email_label,
       CASE WHEN address IS NULL OR address = '' THEN 'N/A' ELSE address END AS address_label
FROM customers
"""


def customer_cohorts(t: Tables) -> DataFrame:
    """Monthly cohorts of first orders and how many of each return in later months.

    A buyer is any non-NULL customer_id on a dated order.  Orders are first
    reduced to one row per (customer, month), so the walk-in account counts
    once per month like anyone else.
    """
    dated = t.shop_orders.where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    active = dated.select(
        "customer_id", F.trunc(F.to_date("order_date"), "month").alias("month")
    ).distinct()
    firsts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(firsts, "customer_id")
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since_first"),
        )
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .join(F.broadcast(sizes), "cohort_month")
        .select(
            "cohort_month",
            "months_since_first",
            "cohort_size",
            "active_customers",
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        )
        .orderBy("cohort_month", "months_since_first")
    )


CUSTOMER_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
           FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort_month,
       CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS months_since_first,
       s.cohort_size, count(*) AS active_customers,
       count(*) / s.cohort_size AS retention
FROM a JOIN f USING (customer_id) JOIN s USING (cohort_month)
GROUP BY f.cohort_month, 2, s.cohort_size
"""


def repeat_purchase_interval(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Per customer with two or more dated orders: whole days between consecutive orders.

    Columns: order_count, gap_count (order_count - 1), mean_gap_days and
    median_gap_days (``percentile_approx``, the lower median).  The previous
    order of each order comes from a range-bucketed as-of lookup rather than a
    window over the customer, so a customer holding a large share of all orders
    is still spread over many tasks; orders at the same instant form one row
    with a count and contribute zero-day gaps.
    """
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    stamps = (
        t.shop_orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_us", F.timestamp_diff("MICROSECOND", epoch, F.col("order_date")))
    )
    prev = last_before(stamps, ["customer_id"], "_us", "order_date", "_prev")
    step = F.when(
        F.col("_prev").isNotNull(), F.array(F.timestamp_diff("DAY", F.col("_prev"), F.col("order_date")))
    ).otherwise(F.array().cast("array<bigint>"))
    same = F.array_repeat(F.lit(0).cast("bigint"), (F.col("_n") - F.lit(1)).cast("int"))
    gaps = prev.select(
        "customer_id", "_n", F.explode_outer(F.concat(step, same)).alias("gap")
    )
    return (
        gaps.groupBy("customer_id")
        .agg(
            F.count("gap").alias("gap_count"),
            F.avg("gap").alias("mean_gap_days"),
            F.percentile_approx("gap", 0.5, accuracy).alias("median_gap_days"),
        )
        .where(F.col("gap_count") > 0)
        .select(
            "customer_id",
            (F.col("gap_count") + F.lit(1)).alias("order_count"),
            "gap_count",
            "mean_gap_days",
            "median_gap_days",
        )
    )
