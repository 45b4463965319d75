"""Repairing and merging stored tables, the status stream and the sales forecast.

All names, contacts and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import fixture as FX
from tests.oracle import rows_of_spark
from tests.test_streams import _feed, _same, _split
from tillroll import schema as S
from tillroll.operators import fulfilment, outlook
from tillroll.plans.jobs import publish_merged, publish_repaired
from tillroll.plans.store import TableStore
from tillroll.sources.tables import load_tables
from tillroll.streaming import order_status


def _rows(df):
    return sorted(rows_of_spark(df), key=str)


def test_repair_cascades_and_corrects(spark, scratch_dir):
    t = FX.shop(spark)
    extra = [
        (7, 99, FX.RECEIVED, "cash", Decimal("1.00")),  # no such customer
        (8, None, FX.RECEIVED, "cash", None),  # unknown customer is allowed
    ]
    lines = [(8, 7, 1, 1, Decimal("2.00"), Decimal("2.00")), (9, 8, 1, 3, Decimal("2.00"), None)]
    t = t.replace(
        categories=t.categories.union(spark.createDataFrame([(9, "Coffee", None)], S.CATEGORIES)),
        shop_orders=t.shop_orders.union(spark.createDataFrame(extra, S.SHOP_ORDERS)),
        order_items=t.order_items.union(spark.createDataFrame(lines, S.ORDER_ITEMS)),
    )
    done = {r.table_name: tuple(r)[1:] for r in publish_repaired(t, scratch_dir).collect()}
    assert done["categories"] == (3, 1, 0)
    assert done["shop_orders"] == (7, 1, 1)
    assert done["order_items"] == (8, 1, 1)
    store = TableStore(spark, scratch_dir)
    aside = store.read("quarantined_rows").select("table_name", "row_id", "broken_rule")
    assert _rows(aside) == [
        ("categories", 9, "unique category_name"),
        ("order_items", 8, "foreign key order_id"),
        ("shop_orders", 7, "foreign key customer_id"),
    ]
    assert store.read("shop_orders").where("order_id = 8").first().total_amount == Decimal("6.00")


def test_merge_by_hand(spark, scratch_dir):
    t = FX.shop(spark)
    strangers = [(77, "x", None, None)]
    t = t.replace(members=t.members.union(spark.createDataFrame(strangers, S.MEMBERS)))
    kept = {r.customer_id: r for r in publish_merged(t, scratch_dir).collect()}
    # Customers 1 and 2 share name and email; 3 has neither contact and stays apart.
    assert sorted(kept) == [2, 3, 4, 5]
    assert (kept[2].phone, kept[2].member_from, kept[2].merged_count, kept[2].order_count) == ("222", 2, 2, 4)
    store = TableStore(spark, scratch_dir)
    assert {r.customer_id for r in store.read("members").collect()} == {2, 77}
    assert store.read("shop_orders").where("customer_id = 2").count() == 4
    assert _rows(store.read("customer_map"))[:2] == [(1, 2), (2, 2)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merging_again_changes_nothing(spark, data_root, scratch_dir, folder):
    t = load_tables(spark, os.path.join(data_root, folder))
    first = publish_merged(t, f"{scratch_dir}/one")
    assert first.agg(F.sum("merged_count")).first()[0] == t.customers.count()
    merged = TableStore(spark, f"{scratch_dir}/one")
    frames = {n: merged.read(n) for n in ("customers", "members", "preferences", "shop_orders")}
    assert frames["shop_orders"].count() == t.shop_orders.count()
    assert frames["preferences"].count() == t.preferences.count()
    publish_merged(t.replace(**frames), f"{scratch_dir}/two")
    again = TableStore(spark, f"{scratch_dir}/two")
    for name, frame in frames.items():
        _same(again.read(name), frame)


def test_status_stream_with_restart(spark, sf_tiny, scratch_dir):
    changes = load_tables(spark, sf_tiny).order_status_changes
    paths = _split(changes, os.path.join(scratch_dir, "slices"), 4, "change_id", True)
    source, out, checkpoint = (os.path.join(scratch_dir, x) for x in ("src", "out", "ckpt"))
    _feed(paths[:2], source)
    order_status.start_order_status_stream(spark, source, out, checkpoint, 1).awaitTermination()
    _feed(paths[2:], source)
    order_status.start_order_status_stream(spark, source, out, checkpoint, 1).awaitTermination()
    _same(order_status.read_order_status(spark, out), fulfilment.order_status(changes))
    order_status.fold_order_status(spark, out)
    _same(order_status.read_order_status(spark, out), fulfilment.order_status(changes))


def _mean_error(got, real):
    return sum(abs(g - r) for g, r in zip(got, real)) / len(real)


@pytest.mark.parametrize("as_of", ["2025-08-01", "2025-12-01"])
def test_forecast_beats_repeating_the_last_week(tables_small, as_of):
    start = dt.date.fromisoformat(as_of)
    got = outlook.sales_forecast(tables_small, as_of, 30).orderBy("order_date").collect()
    days = [start + dt.timedelta(i) for i in range(-7, 30)]
    assert [r.order_date for r in got] == days[7:]
    real = tables_small.shop_orders.groupBy(F.to_date("order_date").alias("d")).agg(
        F.count("*").alias("n"), F.sum("total_amount").cast("double").alias("s")
    )
    by_day = {r.d: r for r in real.collect()}
    for column, name in (("n", "expected_orders"), ("s", "expected_sales")):
        values = [(by_day[d][column] or 0) if d in by_day else 0 for d in days]
        naive = [values[i % 7] for i in range(30)]
        assert _mean_error([r[name] for r in got], values[7:]) <= 1.1 * _mean_error(naive, values[7:])


def test_forecast_without_a_past(spark):
    t = FX.shop(spark)
    got = outlook.sales_forecast(t, "2020-01-01", 3).collect()
    assert [(r.expected_orders, r.expected_sales) for r in got] == [(0.0, 0.0)] * 3
    young = outlook.sales_forecast(t, "2025-03-02", 7).collect()
    assert len(young) == 7 and all(r.expected_orders >= 0 for r in young)
