"""Repairs of the stored tables: broken references and customers recorded twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import is_blank
from tillroll.operators.identity import duplicate_customer_groups
from tillroll.operators.numbering import ensure_checkpoint_dir
from tillroll.operators.quality import FOREIGN_KEYS
from tillroll.schema import STORED_TABLES
from tillroll.sources.tables import Tables


def _with_broken_rule(rows: DataFrame, name: str, kept: dict[str, DataFrame]) -> DataFrame:
    """Add ``_broken``: the first rule that keeps a row out, NULL for rows that stay.

    The keys that point nowhere are found among the distinct keys.  They are few,
    so a key that most rows share costs no more than any other.
    """
    broken: list[Column] = []
    if name == "categories":
        first = rows.groupBy("category_name").agg(F.min("category_id").alias("_first"))
        rows = rows.join(first, "category_name", "left")
        broken.append(F.when(F.col("category_id") > F.col("_first"), F.lit("unique category_name")))
    for child, column, parent, key in FOREIGN_KEYS:
        if child != name:
            continue
        used = rows.where(F.col(column).isNotNull()).select(column).distinct()
        lost = used.join(kept[parent].select(F.col(key).alias(column)), column, "left_anti")
        rows = rows.join(lost.withColumn(f"_no_{column}", F.lit(True)), column, "left")
        broken.append(F.when(F.col(f"_no_{column}"), F.lit(f"foreign key {column}")))
    reason = F.coalesce(*broken) if broken else F.lit(None).cast("string")
    return rows.select(*STORED_TABLES[name].names, reason.alias("_broken"))


def repaired_tables(t: Tables) -> tuple[dict[str, DataFrame], DataFrame]:
    """The stored tables with rows that break a key rule set aside and amounts recomputed.

    Returns every table with ``_corrected`` (whether the row's amount changed), and the
    rows set aside as JSON with the rule they break.  A row that points to a row set
    aside goes as well.  Line amounts become price times quantity where both are known,
    order totals the sum of their lines.
    """
    ensure_checkpoint_dir(t.spark)
    kept: dict[str, DataFrame] = {}
    aside: list[DataFrame] = []
    for name, schema in STORED_TABLES.items():
        judged = _with_broken_rule(t[name], name, kept)
        if any(child == name for child, *_ in FOREIGN_KEYS):
            judged = judged.checkpoint()
        kept[name] = judged.where("_broken IS NULL").drop("_broken")
        aside.append(
            judged.where("_broken IS NOT NULL").select(
                F.lit(name).alias("table_name"),
                F.col(schema.names[0]).alias("row_id"),
                F.col("_broken").alias("broken_rule"),
                F.to_json(F.struct(*schema.names)).alias("row_json"),
            )
        )
    priced = F.coalesce(F.col("unit_price") * F.col("quantity"), F.col("line_amount")).cast("decimal(21,2)")
    lines = _amended(kept["order_items"], "line_amount", priced)
    sums = lines.where("order_id IS NOT NULL").groupBy("order_id").agg(F.sum("line_amount").alias("_lines"))
    total = F.coalesce("_lines", F.lit(0)).cast("decimal(22,2)")
    orders = _amended(kept["shop_orders"].join(sums, "order_id", "left"), "total_amount", total)
    tables = {name: rows.withColumn("_corrected", F.lit(False)) for name, rows in kept.items()}
    tables |= {
        "order_items": lines.select(*STORED_TABLES["order_items"].names, "_corrected"),
        "shop_orders": orders.select(*STORED_TABLES["shop_orders"].names, "_corrected"),
    }
    return tables, reduce(DataFrame.unionByName, aside)


def _amended(rows: DataFrame, column: str, value: Column) -> DataFrame:
    changed = rows.withColumn("_new", value).withColumn("_corrected", ~F.col("_new").eqNullSafe(F.col(column)))
    return changed.drop(column).withColumnRenamed("_new", column)


def merged_customers(t: Tables) -> tuple[DataFrame, DataFrame]:
    """One customer per person, and the map from every old ``customer_id`` to ``kept_id``.

    Members rank first in a group, then higher ids; the first is kept.  Contact
    fields are the first filled ones in that order, else the kept customer's own.
    """
    ensure_checkpoint_dir(t.spark)
    groups = duplicate_customer_groups(t).select("customer_id", "group_id")
    members = t.members.select("customer_id", F.lit(True).alias("_has_row"))
    orders = t.shop_orders.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"))
    rank = F.struct(F.coalesce(F.col("customer_type") == "member", F.lit(False)), F.col("customer_id"))
    people = (
        t.customers.join(groups, "customer_id")
        .join(members, "customer_id", "left")
        .join(orders, "customer_id", "left")
        .withColumn("_rank", rank)
        .checkpoint()
    )

    def first(column: str, among: Column | None = None) -> Column:
        return F.max_by(column, F.col("_rank") if among is None else F.when(among, F.col("_rank")))

    contacts = [
        F.coalesce(first(c, ~is_blank(c)), first(c)).alias(c) for c in ("phone", "email", "address")
    ]
    kept = people.groupBy("group_id").agg(
        first("customer_id").alias("kept_id"),
        first("name").alias("name"),
        *contacts,
        first("customer_type").alias("customer_type"),
        first("customer_id", F.col("_has_row")).alias("member_from"),
        F.count(F.lit(1)).alias("merged_count"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("order_count"),
    ).checkpoint()
    id_map = people.select("customer_id", "group_id").join(kept.select("group_id", "kept_id"), "group_id")
    result = kept.drop("group_id").withColumnRenamed("kept_id", "customer_id")
    return result, id_map.select("customer_id", "kept_id")


def tables_after_merge(t: Tables, merged: DataFrame, id_map: DataFrame) -> dict[str, DataFrame]:
    """Next customers, members, preferences and orders under the kept ids.

    Only ids that change are looked up; all other rows, those of unknown customers
    included, stay as they are.
    """
    moved = id_map.where("customer_id <> kept_id")

    def under_kept_id(name: str) -> DataFrame:
        rows = t[name].join(moved, "customer_id", "left")
        return rows.withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(*STORED_TABLES[name].names)

    chosen = merged.where("member_from IS NOT NULL").select(
        F.col("member_from").alias("_from"), F.col("customer_id").alias("_to")
    )
    known = id_map.select(F.col("customer_id").alias("_known"))
    members = (
        t.members.join(chosen, F.col("customer_id") == F.col("_from"), "left")
        .join(known, F.col("customer_id") == F.col("_known"), "left")
        .where("_to IS NOT NULL OR _known IS NULL")
        .withColumn("customer_id", F.coalesce("_to", "customer_id"))
    )
    return {
        "customers": merged.select(*STORED_TABLES["customers"].names),
        "members": members.select(*STORED_TABLES["members"].names),
        "preferences": under_kept_id("preferences"),
        "shop_orders": under_kept_id("shop_orders"),
    }
