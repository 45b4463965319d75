"""Member data: preferences, favourites, profiles, registration and upserts.

"Newest" preference everywhere means latest created_date, NULL created_date
oldest, ties to the smallest preference_id; it is taken with ``max_by`` over a
sort struct, so each customer's choice is a partial aggregate, not a window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import as_timestamp_literal
from tillroll.functions.text import (
    credential_hash,
    is_blank,
    preference_type_label,
    preference_value_label,
)
from tillroll.operators.customers import order_aggregates
from tillroll.operators.numbering import dense_ids, last_id
from tillroll.sources.requests import distinct_requests
from tillroll.sources.tables import Tables

PIVOT_TYPES = ("payment_method", "milk_type", "ice_level")

PREFERENCE_ITEM = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("created_date", T.TimestampNTZType()),
    ]
)
FAVORITE_ITEM = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("total_quantity", T.LongType()),
        T.StructField("line_count", T.LongType()),
    ]
)


def newest_key() -> Column:
    """Sort struct: larger means newer (created_date, NULL oldest; then smaller id)."""
    created = F.col("created_date")
    return F.struct(
        created.isNotNull().alias("has_date"),
        F.coalesce(created, F.lit(dt.datetime(1, 1, 1)).cast("timestamp_ntz")).alias("at"),
        (-F.col("preference_id")).alias("id"),
    )


def _ids_filter(df: DataFrame, ids, column: str = "customer_id") -> DataFrame:
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        keys = ids.select(F.col(ids.columns[0]).cast("bigint").alias(column))
        return df.join(keys, column, "left_semi")
    return df.where(F.col(column).isin([int(i) for i in ids]))


def member_preferences(t: Tables, ids=None) -> DataFrame:
    """Each customer's preferences, position 1 for the newest."""
    prefs = _ids_filter(t.preferences.where(F.col("customer_id").isNotNull()), ids)
    w = Window.partitionBy("customer_id").orderBy(
        F.col("created_date").desc_nulls_last(), F.col("preference_id").asc()
    )
    return prefs.select(
        "customer_id",
        "preference_id",
        "preference_type",
        "preference_value",
        "created_date",
        F.row_number().over(w).alias("position"),
    )


def preference_pivot(t: Tables) -> DataFrame:
    """One row per customer with the newest payment_method, milk_type and ice_level."""
    prefs = t.preferences.where(
        F.col("customer_id").isNotNull() & F.col("preference_type").isin(*PIVOT_TYPES)
    )
    key = newest_key()
    return prefs.groupBy("customer_id").agg(
        *[
            F.max_by(
                "preference_value", F.when(F.col("preference_type") == F.lit(p), key)
            ).alias(p)
            for p in PIVOT_TYPES
        ]
    )


def newest_preference(t: Tables, preference_type: str) -> DataFrame:
    """customer_id and value of the newest preferences row of exactly that type."""
    return (
        t.preferences.where(
            F.col("customer_id").isNotNull() & (F.col("preference_type") == preference_type)
        )
        .groupBy("customer_id")
        .agg(F.max_by("preference_value", newest_key()).alias("preference_value"))
    )


def favorite_products(t: Tables, k: int = 5, ids=None) -> DataFrame:
    """Top k products per customer (of ``ids``, if given) by quantity, then line count,
    then product_id.

    Lines are first reduced to one row per (customer, product); a customer's
    candidates are therefore bounded by the catalog, and the per-customer
    limit runs as a partial top-k before the shuffle.
    """
    lines = t.order_items.where(F.col("order_id").isNotNull()).select(
        "order_id", "product_id", "quantity"
    )
    owners = _ids_filter(
        t.shop_orders.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id"), ids
    )
    per_pair = (
        lines.join(owners, "order_id")
        .groupBy("customer_id", "product_id")
        .agg(
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )
    catalog = t.products.select("product_id", "name", "price")
    w = Window.partitionBy("customer_id").orderBy(
        F.col("total_quantity").desc_nulls_last(),
        F.col("line_count").desc(),
        F.col("product_id").asc(),
    )
    return (
        per_pair.join(catalog, "product_id")
        .withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select(
            "customer_id",
            F.col("position").cast("int").alias("position"),
            "product_id",
            "name",
            "price",
            "total_quantity",
            "line_count",
        )
    )


def _empty(schema: T.StructType) -> Column:
    return F.array().cast(T.ArrayType(schema))


def member_profile(t: Tables, ids=None) -> DataFrame:
    """One nested row per member: contacts, dates, preferences, favourites, stats.

    Each side is aggregated to one row per customer before the joins, and every
    list is bounded per customer (their preferences, at most five favourites).
    """
    members = _ids_filter(t.customers.where(F.col("customer_type") == F.lit("member")), ids)
    dates = t.members.select("customer_id", "date_of_birth", "registration_date")
    prefs = (
        member_preferences(t, ids)
        .groupBy("customer_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        F.col("position").alias("p"),
                        F.struct(
                            F.col("preference_type").alias("type"),
                            F.col("preference_value").alias("value"),
                            "created_date",
                        ).alias("v"),
                    )
                )
            ).alias("_prefs")
        )
        .select("customer_id", F.transform("_prefs", lambda e: e["v"]).alias("preferences"))
    )
    favs = (
        favorite_products(t, 5, members.select("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        F.col("position").alias("p"),
                        F.struct(
                            "product_id", "name", "price", "total_quantity", "line_count"
                        ).alias("v"),
                    )
                )
            ).alias("_favs")
        )
        .select("customer_id", F.transform("_favs", lambda e: e["v"]).alias("favorites"))
    )
    stats = order_aggregates(t.shop_orders).select(
        "customer_id", "order_count", "_sum", "last_order_date"
    )
    joined = (
        members.join(dates, "customer_id", "left")
        .join(prefs, "customer_id", "left")
        .join(favs, "customer_id", "left")
        .join(stats, "customer_id", "left")
    )
    return joined.select(
        "customer_id",
        "name",
        "phone",
        "email",
        "address",
        "customer_type",
        "date_of_birth",
        "registration_date",
        F.coalesce("preferences", _empty(PREFERENCE_ITEM)).alias("preferences"),
        F.coalesce("favorites", _empty(FAVORITE_ITEM)).alias("favorites"),
        F.struct(
            F.coalesce("order_count", F.lit(0).cast("bigint")).alias("total_orders"),
            F.coalesce(F.col("_sum"), F.lit(0)).cast("decimal(22,2)").alias("total_spent"),
            "last_order_date",
        ).alias("order_stats"),
    )


def apply_preferences(t: Tables, lines: DataFrame, category: str = "Coffee") -> DataFrame:
    """Fill unset milk and ice options of lines in ``category`` from member preferences.

    ``lines`` has request_id, item_index, product_id, milk_type, ice_level and
    customer_id.  Unset means NULL or ''; fallbacks are 'regular' and 'hot'.
    """
    in_scope = (
        t.products.join(F.broadcast(t.categories), "category_id")
        .where(F.col("category_name") == F.lit(category))
        .select("product_id", F.lit(True).alias("_scope"))
    )
    member_prefs = (
        preference_pivot(t)
        .join(
            t.customers.where(F.col("customer_type") == F.lit("member")).select("customer_id"),
            "customer_id",
            "left_semi",
        )
        .select("customer_id", F.col("milk_type").alias("_milk"), F.col("ice_level").alias("_ice"))
    )
    joined = lines.join(in_scope, "product_id", "left").join(member_prefs, "customer_id", "left")
    scope = F.coalesce(F.col("_scope"), F.lit(False))

    def fill(option: str, pref: str, fallback: str) -> Column:
        chosen = F.when(is_blank(pref), F.lit(fallback)).otherwise(F.col(pref))
        return F.when(scope & is_blank(option), chosen).otherwise(F.col(option))

    return joined.select(
        "request_id",
        "item_index",
        "product_id",
        fill("milk_type", "_milk", "regular").alias("milk_type"),
        fill("ice_level", "_ice", "hot").alias("ice_level"),
    )


def upsert_preferences(
    t: Tables, requests: DataFrame, now: str | dt.datetime, last_preference: int | None = None
) -> DataFrame:
    """Next preferences table after merging change requests (last request wins).

    The oldest-id row of each (customer, type) key takes the new value and time;
    keys without rows get a new row with an id above every existing one, or above
    ``last_preference``, the last id given out, that of removed rows included.
    """
    now_col = as_timestamp_literal(now)
    valid = distinct_requests(requests).where(
        F.col("customer_id").isNotNull()
        & ~is_blank("preference_type")
        & ~is_blank("preference_value")
    )
    winners = valid.groupBy("customer_id", "preference_type").agg(
        F.max_by("preference_value", "request_id").alias("_value"),
        F.max("request_id").alias("_request"),
    )
    prefs = t.preferences
    firsts = prefs.groupBy("customer_id", "preference_type").agg(
        F.min("preference_id").alias("preference_id")
    )
    updates = firsts.join(winners, ["customer_id", "preference_type"]).select(
        "preference_id", "_value"
    )
    updated = prefs.join(updates, "preference_id", "left").select(
        "preference_id",
        "customer_id",
        "preference_type",
        F.coalesce(F.col("_value"), F.col("preference_value")).alias("preference_value"),
        F.when(F.col("_value").isNotNull(), now_col)
        .otherwise(F.col("created_date"))
        .alias("created_date"),
    )
    inserts = winners.join(firsts, ["customer_id", "preference_type"], "left_anti")
    base = last_id(prefs, "preference_id", known=last_preference)
    inserted = dense_ids(
        inserts.crossJoin(F.broadcast(base)), "_request", F.col("_base"), "preference_id"
    ).select(
        "preference_id",
        "customer_id",
        "preference_type",
        F.col("_value").alias("preference_value"),
        now_col.alias("created_date"),
    )
    return updated.unionByName(inserted)


def credential_hashes(t: Tables) -> DataFrame:
    """Hex SHA-256 of each registration password (NULL for NULL)."""
    return distinct_requests(t.signup_requests).select(
        "request_id", credential_hash("password").alias("password_hash")
    )


def strict_iso_date(c: str) -> Column:
    """Text read strictly as yyyy-MM-dd; NULL for other forms or impossible dates."""
    col = F.col(c)
    return F.when(
        col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(col, "yyyy-MM-dd")
    )


def register_members(
    t: Tables, now: str | dt.datetime, last_customer: int | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Registration results plus the customers and members rows to append.

    Valid requests (name, email and password present) get new customer ids in
    request order; existing names or emails are not refused.  Ids follow the largest
    one, or ``last_customer``, the last id given out, that of removed rows included.
    """
    now_col = as_timestamp_literal(now)
    reqs = distinct_requests(t.signup_requests).where(F.col("kind") == F.lit("register"))
    valid = ~(is_blank("name") | is_blank("email") | is_blank("password"))
    reqs = reqs.withColumn("_valid", valid)
    base = last_id(t.customers, "customer_id", known=last_customer)
    ids = dense_ids(
        reqs.where("_valid").select("request_id").crossJoin(F.broadcast(base)),
        "request_id",
        F.col("_base"),
        "_new_id",
    ).drop("_base")
    out = reqs.join(ids, "request_id", "left")
    results = out.select(
        "request_id",
        F.when(F.col("_valid"), F.lit("registered")).otherwise(F.lit("invalid")).alias("status"),
        F.col("_new_id").alias("customer_id"),
        F.when(F.col("_valid"), credential_hash("password")).alias("password_hash"),
        F.when(F.col("_valid"), strict_iso_date("date_of_birth")).alias("date_of_birth"),
        F.when(F.col("_valid"), now_col).alias("registration_date"),
    )
    registered = out.where("_valid")
    new_customers = registered.select(
        F.col("_new_id").alias("customer_id"),
        "name",
        F.coalesce("phone", F.lit("")).alias("phone"),
        F.coalesce("email", F.lit("")).alias("email"),
        F.coalesce("address", F.lit("")).alias("address"),
        F.lit("member").alias("customer_type"),
    )
    new_members = registered.select(
        F.col("_new_id").alias("customer_id"),
        credential_hash("password").alias("password_hash"),
        strict_iso_date("date_of_birth").alias("date_of_birth"),
        now_col.alias("registration_date"),
    )
    return results, new_customers, new_members


def append_customers(t: Tables, last_customer: int | None = None) -> tuple[DataFrame, DataFrame]:
    """New-customer requests under new ids, with no duplicate check.

    Returns (results per request, rows to append).  A NULL name creates nothing;
    NULL contacts are stored as '' and a NULL type as 'regular'.  Ids follow the largest one,
    or ``last_customer``, the last id given out, that of removed rows included.
    """
    reqs = distinct_requests(t.signup_requests).where(F.col("kind") == F.lit("customer"))
    base = last_id(t.customers, "customer_id", known=last_customer)
    ids = dense_ids(
        reqs.where(F.col("name").isNotNull()).select("request_id").crossJoin(F.broadcast(base)),
        "request_id",
        F.col("_base"),
        "customer_id",
    ).drop("_base")
    results = reqs.join(ids, "request_id", "left").select(
        "request_id",
        "customer_id",
        "name",
        F.coalesce("phone", F.lit("")).alias("phone"),
        F.coalesce("email", F.lit("")).alias("email"),
        F.coalesce("address", F.lit("")).alias("address"),
        F.coalesce("customer_type", F.lit("regular")).alias("customer_type"),
    )
    new_rows = results.where(F.col("customer_id").isNotNull()).drop("request_id")
    return results, new_rows


def preference_labels(t: Tables) -> DataFrame:
    """Readable type and value labels for every stored preference."""
    return t.preferences.select(
        "preference_id",
        preference_type_label("preference_type").alias("type_label"),
        preference_value_label("preference_type", "preference_value").alias("value_label"),
    )


# Reference SQL (DuckDB).

_NEWEST_ORDER = "created_date DESC NULLS LAST, preference_id"

MEMBER_PREFERENCES_SQL = f"""
SELECT customer_id, preference_id, preference_type, preference_value, created_date,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY {_NEWEST_ORDER}) AS INTEGER)
           AS position
FROM preferences WHERE customer_id IS NOT NULL
"""

PREFERENCE_PIVOT_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY customer_id, preference_type
                                        ORDER BY {_NEWEST_ORDER}) AS rn
           FROM preferences
           WHERE customer_id IS NOT NULL
             AND preference_type IN ('payment_method', 'milk_type', 'ice_level'))
SELECT customer_id,
       max(preference_value) FILTER (WHERE preference_type = 'payment_method') AS payment_method,
       max(preference_value) FILTER (WHERE preference_type = 'milk_type') AS milk_type,
       max(preference_value) FILTER (WHERE preference_type = 'ice_level') AS ice_level
FROM r WHERE rn = 1 GROUP BY customer_id
"""

FAVORITE_PRODUCTS_SQL = """
WITH pp AS (
  SELECT o.customer_id, i.product_id, CAST(sum(i.quantity) AS BIGINT) AS total_quantity,
         count(*) AS line_count
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  JOIN products p ON i.product_id = p.product_id
  WHERE o.customer_id IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT pp.*, row_number() OVER (PARTITION BY customer_id
          ORDER BY total_quantity DESC NULLS LAST, line_count DESC, product_id) AS position
      FROM pp)
SELECT r.customer_id, CAST(r.position AS INTEGER) AS position, r.product_id, p.name, p.price,
       r.total_quantity, r.line_count
FROM r JOIN products p ON r.product_id = p.product_id WHERE r.position <= 5
"""

CREDENTIAL_HASH_SQL = """
SELECT DISTINCT request_id, sha256(password) AS password_hash FROM signup_requests
"""



def member_conversion(t: Tables) -> DataFrame:
    """Per registration month: members registered, those who had ordered before
    registering, and their mean whole days from first order to registration.

    Orders are reduced to each customer's first order before the join, so the
    walk-in account and other heavy buyers weigh one row each.
    """
    firsts = (
        t.shop_orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("_first"))
    )
    regs = t.members.where(F.col("registration_date").isNotNull()).select(
        "customer_id", "registration_date"
    )
    joined = regs.join(firsts, "customer_id", "left")
    converted = F.col("_first").isNotNull() & (F.col("_first") < F.col("registration_date"))
    days = F.when(converted, F.timestamp_diff("DAY", F.col("_first"), F.col("registration_date")))
    return (
        joined.groupBy(F.trunc(F.to_date("registration_date"), "month").alias("registration_month"))
        .agg(
            F.count(F.lit(1)).alias("members_registered"),
            F.count_if(converted).alias("converted_after_ordering"),
            F.avg(days).alias("avg_days_to_register"),
        )
        .orderBy("registration_month")
    )


MEMBER_CONVERSION_SQL = """
WITH f AS (SELECT customer_id, min(order_date) AS first_order FROM shop_orders
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1),
j AS (SELECT m.registration_date, f.first_order,
             f.first_order IS NOT NULL AND f.first_order < m.registration_date AS converted
      FROM members m LEFT JOIN f ON m.customer_id = f.customer_id
      WHERE m.registration_date IS NOT NULL)
SELECT date_trunc('month', registration_date)::DATE AS registration_month,
       count(*) AS members_registered,
       count(*) FILTER (WHERE converted) AS converted_after_ordering,
       avg(CASE WHEN converted THEN date_sub('day', first_order, registration_date) END)
           AS avg_days_to_register
FROM j GROUP BY 1
"""
