"""Catalog tables: defaults, refused seed rows, joins without a shuffle, pruned months."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duckdb_over, rows_of_spark
from tillroll.operators import carts, members, sales
from tillroll.plans.catalog import CREATE_TABLES_SQL, catalog_tables, create_tables, lay_out_orders
from tillroll.schema import STORED_TABLES
from tillroll.sources.tables import load_tables, tables_from_frames

NOW = dt.datetime(2026, 1, 1)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _seed(spark):
    rows = {
        "categories": [(1, "Tea", None), (2, "Tea", "again"), (3, "tea", ""), (4, "Cake", "x")],
        "products": [(1, "A", 1, None, 1), (2, "B", 2, "N", 2), (3, "C", 3, "", None), (4, "D", 4, None, 9)],
        "customers": [(5, "Ann", None, None, None, None), (6, "Bo", "", "", "", "member"), (7, "Cy", None, None, None, "")],
        "members": [(6, "x", None, None), (7, "y", None, dt.datetime(2025, 1, 1)), (8, "z", None, None)],
    }
    frames = {
        n: spark.createDataFrame(r, ", ".join(f"{f.name} {'int' if f.name == 'price' else f.dataType.simpleString()}" for f in STORED_TABLES[n]))
        for n, r in rows.items()
    }
    frames["products"] = frames["products"].withColumn("price", F.col("price").cast("decimal(10,2)"))
    return tables_from_frames(spark, **frames)


def test_seed_rows_get_defaults_and_bad_ones_are_set_apart(spark, scratch_dir):
    for _ in range(2):  # The second run gives the same tables; the first one's files stay.
        report = create_tables(_seed(spark), "fresh_shop", scratch_dir, NOW)
        assert {tuple(r) for r in report.collect()} == {
            ("categories", 3, 1, 0), ("products", 2, 2, 1), ("customers", 3, 0, 1), ("members", 2, 1, 1),
            ("preferences", 0, 0, 0), ("shop_orders", 0, 0, 0), ("order_items", 0, 0, 0),
        }
        t = catalog_tables(spark, "fresh_shop")
        assert {n: t[n].dtypes for n in STORED_TABLES} == {n: spark.createDataFrame([], s).dtypes for n, s in STORED_TABLES.items()}
        assert {r.customer_id: r.customer_type for r in t.customers.collect()} == {5: "regular", 6: "member", 7: ""}
        assert {r.product_id: r.is_active for r in t.products.collect()} == {1: "Y", 3: ""}
        assert {r.customer_id: r.registration_date for r in t.members.collect()} == {6: NOW, 7: dt.datetime(2025, 1, 1)}
        assert [r.customer_id for r in spark.table("fresh_shop.refused_members").collect()] == [8]
        assert {r.product_id for r in spark.table("fresh_shop.refused_products").collect()} == {2, 4}
    assert len(os.listdir(scratch_dir)) == 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_seed_report_matches_sql(spark, data_root, scratch_dir, folder):
    source = os.path.join(data_root, folder)
    report = create_tables(load_tables(spark, source), "seeded_shop", scratch_dir, NOW)
    assert_same_rows(report, duckdb_over(source), CREATE_TABLES_SQL)
    # New ids lie above every seeded one.
    t = catalog_tables(spark, "seeded_shop")
    feed = load_tables(spark, source).signup_requests
    added, _ = members.append_customers(t.replace(signup_requests=feed))
    assert added.agg(F.min("customer_id")).first()[0] > t.customers.agg(F.max("customer_id")).first()[0]


def test_later_rows_may_leave_columns_out(spark, scratch_dir):
    create_tables(_seed(spark), "open_shop", scratch_dir, NOW)
    start = spark.sql("SELECT localtimestamp() AS t").first().t
    for table, columns, row in [
        ("customers", "customer_id, name", "9, 'Di'"), ("products", "product_id, name, price", "9, 'E', 5"),
        ("members", "customer_id, password_hash", "9, 'h'"), ("shop_orders", "order_id, customer_id", "1, 9"),
        ("preferences", "preference_id, customer_id, preference_type, preference_value", "1, 9, 'milk_type', 'oat'"),
    ]:
        spark.sql(f"INSERT INTO open_shop.{table} ({columns}) VALUES ({row})")
    t = catalog_tables(spark, "open_shop")
    assert t.customers.where("customer_id = 9").first().customer_type == "regular"
    assert t.products.where("product_id = 9").first().is_active == "Y"
    for table, column in [("members", "registration_date"), ("shop_orders", "order_date"), ("preferences", "created_date")]:
        newest = t[table].agg(F.max(column)).first()[0]
        assert start <= newest <= start + dt.timedelta(minutes=5)


def test_managed_tables_are_never_dropped(spark, scratch_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS own_shop")
    spark.range(3).write.mode("overwrite").saveAsTable("own_shop.categories")
    with pytest.raises(ValueError, match="external"):
        create_tables(_seed(spark), "own_shop", scratch_dir, NOW)
    assert spark.table("own_shop.categories").count() == 3


@pytest.fixture(scope="module")
def laid_out(spark, sf_tiny, tmp_path_factory):
    t = load_tables(spark, sf_tiny)
    counts = lay_out_orders(t, "report_shop", str(tmp_path_factory.mktemp("layout")))
    assert {tuple(r) for r in counts.collect()} == {(n, t[n].count()) for n in ("shop_orders", "order_items")}
    orders = catalog_tables(spark, "report_shop")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # As with tables too large to send around.
    yield t, t.replace(shop_orders=orders.shop_orders, order_items=orders.order_items)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.mark.parametrize("report", [members.favorite_products, carts.basket_totals])
def test_orders_and_lines_meet_without_a_shuffle(laid_out, report):
    plain, bucketed = laid_out
    assert "hashpartitioning(order_id" in _plan(report(plain))
    assert "hashpartitioning(order_id" not in _plan(report(bucketed))
    assert sorted(rows_of_spark(report(bucketed)), key=str) == sorted(rows_of_spark(report(plain)), key=str)


def test_date_ranges_read_only_their_months(laid_out):
    plain, monthly = (t.shop_orders for t in laid_out)
    ranged = lambda orders: sales.orders_in_range(orders, "2025-03-15", "2025-04-02")
    trailing = lambda orders: sales.orders_trailing(orders, "2025-12-31", 7)
    everything = lambda orders: sales.orders_in_range(orders, "", None)
    for select in (ranged, trailing, everything):
        found = select(monthly)
        assert found.columns == plain.columns
        assert sorted(rows_of_spark(found), key=str) == sorted(rows_of_spark(select(plain)), key=str)
    for select in (ranged, trailing):
        assert "PartitionFilters: [isnotnull(order_month" in _plan(select(monthly))
    assert everything(monthly).where("order_date is null").count() == plain.where("order_date is null").count() > 0
