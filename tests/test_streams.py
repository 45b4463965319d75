"""Streams equal their batch twins over several micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.fixture import order_request, shop
from tests.oracle import rows_of_spark
from tillroll.operators import carts, sales
from tillroll.plans import jobs
from tillroll.plans.store import TableStore, adopt_tables
from tillroll.schema import CART_EVENTS, ORDER_STATUS_CHANGES, SHOP_ORDERS, STORED_TABLES
from tillroll.sources.tables import load_tables, table_path
from tillroll.streaming import cart_state as cart_stream
from tillroll.streaming import daily_sales as sales_stream
from tillroll.streaming import order_intake as intake_stream


def _split(df, folder, parts, order_col, shuffle=False):
    """Write ``df`` as ``parts`` files, in order or shuffled, one folder per slice."""
    key = F.xxhash64(order_col) if shuffle else F.col(order_col)
    bounded = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(key)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"slice{i:03d}")
        bounded.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(paths, source):
    """Move slices into the stream's source folder one by one (as new files arrive)."""
    os.makedirs(source, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(source, os.path.basename(p) + "-" + f))


def _same(a, b):
    assert sorted(rows_of_spark(a), key=str) == sorted(rows_of_spark(b), key=str)


def test_daily_sales_stream_with_restart(spark, sf_tiny, scratch_dir):
    t = load_tables(spark, sf_tiny)
    paths = _split(t.shop_orders, os.path.join(scratch_dir, "slices"), 6, "order_id", True)
    source, out, ckpt = (os.path.join(scratch_dir, x) for x in ("src", "out", "ckpt"))
    _feed(paths[:3], source)
    sales_stream.start_daily_sales_stream(spark, source, out, ckpt, 1).awaitTermination()
    _feed(paths[3:], source)
    sales_stream.start_daily_sales_stream(spark, source, out, ckpt, 2).awaitTermination()
    want = sales.daily_sales(t).where(F.col("order_date").isNotNull())
    _same(sales_stream.read_daily_sales(spark, out), want)


def test_days_close_behind_the_watermark(spark, scratch_dir):
    # Each batch: (order_id, day of January); the watermark of a batch follows from those before.
    batches = [[(1, 1), (2, 10)], [(3, 1), (4, 9), (5, 10)], [(6, 20)], [(7, 10), (8, 18), (9, None)]]
    counts = {None: {1: 2, 9: 1, 10: 3, 18: 1, 20: 1}, "3 days": {1: 1, 9: 1, 10: 2, 18: 1, 20: 1}}
    for watermark, want in counts.items():
        base = os.path.join(scratch_dir, str(watermark))
        source, out, ckpt = (os.path.join(base, x) for x in ("src", "out", "ckpt"))
        for batch in batches:
            rows = [(i, 1, day and dt.datetime(2025, 1, day, 23), "cash", Decimal(i)) for i, day in batch]
            spark.createDataFrame(rows, SHOP_ORDERS).coalesce(1).write.mode("append").parquet(source)
            query = sales_stream.start_daily_sales_stream(spark, source, out, ckpt, watermark=watermark)
            query.awaitTermination()
        found = {r.order_date.day: r.order_count for r in sales_stream.read_daily_sales(spark, out).collect()}
        assert found == want
        kept = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]][-1]
        assert kept == (2 if watermark else 5)


def test_cart_stream_out_of_order_with_restart(spark, sf_tiny, scratch_dir):
    t = load_tables(spark, sf_tiny)
    # Shuffled slices: events of one cart arrive in any order and across batches.
    paths = _split(t.cart_events, os.path.join(scratch_dir, "slices"), 5, "seq", True)
    source, out, ckpt = (os.path.join(scratch_dir, x) for x in ("src", "out", "ckpt"))
    _feed(paths[:2], source)
    cart_stream.start_cart_state_stream(spark, source, out, ckpt, 1).awaitTermination()
    _feed(paths[2:], source)
    cart_stream.start_cart_state_stream(spark, source, out, ckpt, 1).awaitTermination()
    _same(cart_stream.read_cart_state(spark, out), carts.cart_state(t))


def _cart_events(spark, rows):
    """Made-up events: (cart_id, seq, action, product_id, quantity, milk_type)."""
    full = [(c, s, dt.datetime(2025, 1, 1), a, p, q, m, None) for c, s, a, p, q, m in rows]
    return spark.createDataFrame(full, CART_EVENTS)


def test_cart_stream_keeps_carts_without_an_id_and_late_events(spark, scratch_dir):
    parts = [
        [(None, 9, "remove", 1, None, "oat"), (None, 4, "add", 2, 3, None), (7, 23, "clear", None, None, None)],
        [(None, 5, "add", 1, 2, "oat"), (None, 10, "add", 1, 4, "oat"), (None, 4, "add", 2, 3, None)],
        [(7, 22, "add", 1, 1, None), (7, 25, "add", 1, None, None), (None, 11, "add", None, 1, None)],
        [(7, 24, "remove", 1, None, None), (None, 12, "add", 2, 1, None), (8, 31, "add", 5, 1, None)],
        [(None, 3, "clear", None, None, None), (None, 2, "add", 9, 1, None), (8, 32, "clear", None, None, None)],
        [(None, 10, "clear", None, None, None)],
    ]
    source, out, ckpt = (os.path.join(scratch_dir, x) for x in ("src", "out", "ckpt"))
    for rows in parts:  # A restart for each part.
        _cart_events(spark, rows).coalesce(1).write.mode("append").parquet(source)
        cart_stream.start_cart_state_stream(spark, source, out, ckpt).awaitTermination()
    every = _cart_events(spark, [row for rows in parts for row in rows])
    _same(cart_stream.read_cart_state(spark, out), carts.cart_lines(every))
    assert cart_stream.read_cart_state(spark, out).where("cart_id is null").count() == 1


def test_idle_carts_expire_only_when_told_to(spark, scratch_dir):
    # Days of the events of each batch by cart; cart 1 comes back in time, cart 2 doesn't.
    days = [{1: 1, 2: 2}, {1: 5, 3: 6}, {1: 9, 3: 10}]
    for idle_after, left in ((None, {1, 2, 3}), ("5 days", {1, 3})):
        base = os.path.join(scratch_dir, str(idle_after))
        source, out, ckpt = (os.path.join(base, x) for x in ("src", "out", "ckpt"))
        for i, batch in enumerate(days):
            rows = [(c, 10 * i + c, dt.datetime(2025, 1, d), "add", 1, 1, None, None) for c, d in batch.items()]
            spark.createDataFrame(rows, CART_EVENTS).coalesce(1).write.mode("append").parquet(source)
            cart_stream.start_cart_state_stream(spark, source, out, ckpt, idle_after=idle_after).awaitTermination()
        assert {r.cart_id for r in cart_stream.read_cart_state(spark, out).collect()} == left


def test_order_intake_stream_equals_batch(spark, sf_tiny, scratch_dir):
    t = load_tables(spark, sf_tiny)
    batch_store = TableStore(spark, os.path.join(scratch_dir, "batch"))
    adopt_tables(batch_store, sf_tiny)
    intake_stream.intake_batch(spark, batch_store.root, t.order_requests, "all")
    want = TableStore(spark, batch_store.root).read("intake_results")

    paths = _split(t.order_requests, os.path.join(scratch_dir, "slices"), 4, "request_id")
    store = TableStore(spark, os.path.join(scratch_dir, "stream"))
    adopt_tables(store, sf_tiny)
    source, ckpt = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "ckpt")
    _feed(paths[:2], source)
    intake_stream.start_order_intake_stream(spark, source, store.root, ckpt, 1).awaitTermination()
    _feed(paths[2:], source)
    intake_stream.start_order_intake_stream(spark, source, store.root, ckpt, 1).awaitTermination()
    fresh = TableStore(spark, store.root)
    _same(fresh.read("intake_results"), want)
    # A replayed micro-batch adds nothing.
    before = fresh.read("shop_orders").count()
    last = [r.commit_id for r in fresh.log() if r.commit_id.startswith("stream-")][-1]
    assert intake_stream.intake_batch(spark, store.root, t.order_requests, last) is None
    assert TableStore(spark, store.root).read("shop_orders").count() == before


def test_redelivered_requests_are_handled_once(spark, sf_tiny, scratch_dir):
    t = load_tables(spark, sf_tiny)
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    adopt_tables(store, sf_tiny)
    first = t.order_requests.where(F.col("request_id") % 2 == 0)
    intake_stream.intake_batch(spark, store.root, first, "b1")
    # The second delivery repeats every request of the first.
    intake_stream.intake_batch(spark, store.root, t.order_requests, "b2")
    results = TableStore(spark, store.root).read("intake_results")
    assert results.count() == results.select("request_id").distinct().count()
    assert results.count() == t.order_requests.select("request_id").distinct().count()


def _write_folders(spark, root):
    """Write made-up tables as folders of several files; returns them."""
    seen = dt.datetime(2025, 4, 2)
    cart_events = [(i % 3, i, seen, "add", i % 2, 1, None, None) for i in range(12)]
    requests = [order_request(i, {"customer_name": f"Guest {i}", "items": [{"product_id": 1, "quantity": 1}]})
                for i in range(4)]
    t = shop(spark, cart_events=cart_events, order_requests=requests)
    changes = spark.createDataFrame([(i, i % 3, "completed", seen) for i in range(6)],
                                    "change_id bigint, order_id bigint, status string, changed_at timestamp_ntz")
    t = t.replace(order_status_changes=changes.select(*ORDER_STATUS_CHANGES.names))
    for name in (*STORED_TABLES, "cart_events", "order_requests", "order_status_changes"):
        t[name].repartition(2).write.parquet(table_path(root, name))
    return t


def test_cart_stream_reads_a_table_of_several_files(spark, scratch_dir):
    t = _write_folders(spark, os.path.join(scratch_dir, "tables"))
    _same(jobs.stream_cart_state(spark, os.path.join(scratch_dir, "tables")), carts.cart_state(t))


def test_other_streams_read_tables_of_several_files(spark, scratch_dir):
    root = os.path.join(scratch_dir, "tables")
    t = _write_folders(spark, root)
    _same(jobs.stream_daily_sales(spark, root), sales.daily_sales(t).where("order_date is not null"))
    assert jobs.stream_order_status(spark, root).count() == 3
    assert jobs.stream_order_intake(spark, root).count() == 4
