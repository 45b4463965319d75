"""Seeded synthetic customers and orders, generated in parallel.

Every draw is a hash of (seed, row id, purpose), so the output depends only
on the seed and the inputs, never on partitioning or task retries.  Picking a
random existing customer or product is an equi-join on a dense index (1..n),
not a driver-side list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import credential_hash, email_from_name
from tillroll.operators.numbering import dense_ids, max_id
from tillroll.sources.tables import Tables

# Invented name pools; small, so that names repeat as they do in a real shop.
FIRST_NAMES = ["Anouk", "Bram", "Chidi", "Dilara", "Edda", "Farid", "Greta", "Hamza", "Ines", "Jonas", "Kaito", "Lumi"]
LAST_NAMES = ["Abara", "Bergdal", "Castellan", "Dvorsky", "Eskola", "Fontane", "Grimaldo", "Hoshino"]
DISTRICTS = ["Harbour Side", "Mill Quarter", "North Gate", "Old Town"]
PAYMENT_CODES = ["cash", "card", "alipay", "wechat"]
# Password and birth date given to generated members.
MEMBER_PASSWORD = "generated-member"
MEMBER_BIRTH_DATE = dt.date(1985, 7, 3)
DEFAULT_SEED = 1


def draw(seed: int, row: Column, purpose: str, modulus: int | Column) -> Column:
    """Deterministic integer in [0, modulus) for this row and purpose."""
    m = modulus if isinstance(modulus, Column) else F.lit(modulus)
    return F.pmod(F.xxhash64(F.lit(seed), row, F.lit(purpose)), m.cast("bigint"))


def unit(seed: int, row: Column, purpose: str) -> Column:
    """Deterministic double in [0, 1)."""
    return draw(seed, row, purpose, 1 << 30).cast("double") / F.lit(float(1 << 30))


def _pick(pool: list[str], idx: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in pool]), (idx + F.lit(1)).cast("int"))


def generate_customers(
    t: Tables, n: int, member_ratio: float = 0.4, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """``n`` new customers above the existing ids, and member rows for about 40%."""
    spark = t.spark
    base = max_id(t.customers, "customer_id")
    rows = spark.range(n).crossJoin(F.broadcast(base))
    rid = F.col("id")
    name = F.concat(
        _pick(FIRST_NAMES, draw(seed, rid, "first", len(FIRST_NAMES))),
        F.lit(" "),
        _pick(LAST_NAMES, draw(seed, rid, "last", len(LAST_NAMES))),
    )
    customers = rows.select(
        (F.col("_base") + rid + F.lit(1)).alias("customer_id"),
        name.alias("name"),
        F.concat(
            F.lit("13"), (draw(seed, rid, "phone", 900000000) + F.lit(100000000)).cast("string")
        ).alias("phone"),
        email_from_name(name).alias("email"),
        _pick(DISTRICTS, draw(seed, rid, "district", len(DISTRICTS))).alias("address"),
        F.when(unit(seed, rid, "member") < F.lit(member_ratio), F.lit("member"))
        .otherwise(F.lit("regular"))
        .alias("customer_type"),
    )
    members = customers.where(F.col("customer_type") == "member").select(
        "customer_id",
        credential_hash(F.lit(MEMBER_PASSWORD)).alias("password_hash"),
        F.lit(MEMBER_BIRTH_DATE).alias("date_of_birth"),
        F.lit(None).cast("timestamp_ntz").alias("registration_date"),
    )
    return customers, members


def generate_orders(
    t: Tables,
    n: int,
    start: str = "2025-09-16",
    end: str = "2025-10-15",
    seed: int = DEFAULT_SEED,
    customers: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """``n`` seeded orders priced from the active catalog, with their lines.

    Each order draws a customer uniformly, 1-4 active products with quantity
    1-3 (a repeated product keeps its first draw), a payment code, a day in
    [start, end] and a time between 08:00 and 20:59:59.
    """
    spark = t.spark
    pool = customers if customers is not None else t.customers
    people = dense_ids(pool.select("customer_id"), "customer_id", F.lit(0), "_idx")
    catalog = t.products.where(F.col("is_active") == F.lit("Y")).select("product_id", "price")
    menu = dense_ids(catalog, "product_id", F.lit(0), "_idx")
    sizes = people.agg(F.count(F.lit(1)).alias("_np")).crossJoin(
        menu.agg(F.count(F.lit(1)).alias("_nm"))
    )
    order_base = max_id(t.shop_orders, "order_id", "_ob")
    item_base = max_id(t.order_items, "order_item_id", "_ib")
    day0 = dt.date.fromisoformat(start)
    span = (dt.date.fromisoformat(end) - day0).days + 1

    rid = F.col("id")
    heads = spark.range(n).crossJoin(F.broadcast(sizes)).crossJoin(F.broadcast(order_base))
    heads = heads.where(F.col("_np") > 0).where(F.col("_nm") > 0).select(
        "id",
        (F.col("_ob") + rid + F.lit(1)).alias("order_id"),
        (draw(seed, rid, "customer", F.col("_np")) + F.lit(1)).alias("_cust_idx"),
        (draw(seed, rid, "draws", 4) + F.lit(1)).alias("_draws"),
        "_nm",
        _pick(PAYMENT_CODES, draw(seed, rid, "pay", 4)).alias("payment_method"),
        F.timestamp_add(
            "SECOND",
            draw(seed, rid, "day", span) * F.lit(86400)
            + (draw(seed, rid, "hour", 13) + F.lit(8)) * F.lit(3600)
            + draw(seed, rid, "minute", 60) * F.lit(60)
            + draw(seed, rid, "second", 60),
            F.lit(dt.datetime.combine(day0, dt.time())).cast("timestamp_ntz"),
        ).alias("order_date"),
    )
    draws = heads.select(
        "id", "order_id", "_nm", F.explode(F.sequence(F.lit(1), F.col("_draws"))).alias("_d")
    )
    key = F.col("id") * F.lit(8) + F.col("_d")
    draws = draws.select(
        "order_id",
        "_d",
        (draw(seed, key, "product", F.col("_nm")) + F.lit(1)).alias("_idx"),
        (draw(seed, key, "quantity", 3) + F.lit(1)).cast("int").alias("quantity"),
    )
    picked = draws.join(menu, "_idx").groupBy("order_id", "product_id").agg(
        F.min_by("quantity", "_d").alias("quantity"),
        F.min("_d").alias("_d"),
        F.first("price").alias("price"),
    )
    lines = picked.select(
        (F.col("order_id") * F.lit(4) + F.col("_d")).alias("_slot"),
        "order_id",
        "product_id",
        "quantity",
        F.col("price").alias("unit_price"),
        (F.col("price") * F.col("quantity")).cast("decimal(10,2)").alias("line_amount"),
    )
    lines = dense_ids(lines, "_slot", F.lit(0), "_rank")
    lines = lines.crossJoin(F.broadcast(item_base)).select(
        (F.col("_ib") + F.col("_rank")).alias("order_item_id"),
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "line_amount",
    )
    totals = lines.groupBy("order_id").agg(F.sum("line_amount").alias("_total"))
    orders = (
        heads.join(people.withColumnRenamed("_idx", "_cust_idx"), "_cust_idx")
        .join(totals, "order_id")
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "payment_method",
            F.col("_total").cast("decimal(12,2)").alias("total_amount"),
        )
    )
    return orders, lines
