"""Cases in which rows must not get lost: restarts, repeats, large amounts, odd bodies.

All names, contacts and requests are made up for the tests.
"""

from __future__ import annotations

import json
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tests import fixture as FX
from tillroll import schema as S
from tillroll.operators import identity, members, orders
from tillroll.plans.jobs import quarantine_requests
from tillroll.plans.sql import run_sql
from tillroll.plans.store import TableStore, publish_tables
from tillroll.sources.requests import parse_order_requests
from tillroll.streaming import cart_state, order_intake


def _requests(spark, *bodies):
    return [FX.order_request(i, body) for i, body in enumerate(bodies, 1)]


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_a_new_checkpoint_does_not_hide_new_orders(spark, scratch_dir):
    root, source = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "src")
    publish_tables(FX.shop(spark), root)
    for run in (1, 2):
        body = json.dumps({"customer_name": f"New {run}", "items": [{"product_id": 1, "quantity": 1}]})
        _write(spark, [FX.order_request(run, body)], S.ORDER_REQUESTS, source)
        order_intake.start_order_intake_stream(
            spark, source, root, os.path.join(scratch_dir, f"checkpoint{run}")
        ).awaitTermination()
    results = TableStore(spark, root).read("intake_results")
    assert [(r.request_id, r.status) for r in results.orderBy("request_id").collect()] == [(1, "placed"), (2, "placed")]


def test_a_new_checkpoint_rebuilds_carts(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    for run in (1, 2):
        _write(spark, [(run, run, FX.RECEIVED, "add", 2, 1, None, None)], S.CART_EVENTS, source)
        cart_state.start_cart_state_stream(
            spark, source, out, os.path.join(scratch_dir, f"checkpoint{run}")
        ).awaitTermination()
    assert {r.cart_id for r in cart_state.read_cart_state(spark, out).collect()} == {1, 2}


def test_every_publication_writes(spark, scratch_dir):
    t = FX.shop(spark)
    publish_tables(t, scratch_dir)
    one = t.replace(customers=t.customers.limit(1))
    counts = {r.table_name: r.row_count for r in publish_tables(one, scratch_dir).collect()}
    assert counts["customers"] == TableStore(spark, scratch_dir).read("customers").count() == 1


def test_large_amounts_and_rejects_are_stored(spark, scratch_dir):
    publish_tables(FX.shop(spark), scratch_dir)
    big = {"customer_name": "Bo Li", "items": [{"product_id": 1, "quantity": 2_000_000_000}]}
    requests = _requests(spark, big, {"items": []}, "{broken", {"items": [{"product_id": 1}]})
    order_intake.intake_batch(spark, scratch_dir, spark.createDataFrame(requests, S.ORDER_REQUESTS), "one")
    store = TableStore(spark, scratch_dir)
    assert store.read("shop_orders").agg(F.max("total_amount")).first()[0] == Decimal("40000000000.00")
    assert store.read("order_items").agg(F.max("line_amount")).first()[0] == Decimal("40000000000.00")
    rejects = {r.request_id: r.status for r in store.read("order_rejects").collect()}
    assert rejects == {2: "empty_cart", 3: "malformed", 4: "name_required"}


def test_long_chains_of_duplicates_end(spark):
    # Each customer shares the email with the one before or the phone with the one after.
    rows = [(i, "Same Name", f"p{i // 2}", f"e{(i + 1) // 2}", "", "regular") for i in range(1, 101)]
    t = FX.shop(spark).replace(customers=spark.createDataFrame(rows, S.CUSTOMERS))
    got = identity.duplicate_customer_groups(t).select("group_id", "group_size").distinct().collect()
    assert [tuple(r) for r in got] == [(1, 100)]


def test_invalid_requests_are_set_aside(spark, scratch_dir):
    t = FX.shop(spark, order_requests=_requests(spark, {"items": []}, {"items": [{"product_id": 1}]}))
    assert quarantine_requests(t, scratch_dir).count() == 2
    kept = TableStore(spark, scratch_dir).read("invalid_requests").collect()
    assert [(r.feed, r.request_id, r.missing_fields) for r in kept] == [("order_requests", 1, ["items"])]


def test_bodies_are_one_object_each(spark):
    good = '{"items":[{"product_id":1}]}'
    bodies = ["\n\t " + good + " \n", good + " junk", good + good, '{"items":[1,2]}', '{"items":{}}', "[" + good + "]"]
    t = FX.shop(spark, order_requests=_requests(spark, *bodies))
    got = {r.request_id: (r.malformed, r["items"] and len(r["items"])) for r in parse_order_requests(t.order_requests).collect()}
    assert got == {1: (False, 1), 2: (True, None), 3: (True, None), 4: (False, 2), 5: (True, None), 6: (True, None)}


def test_unset_options_follow_preferences(spark):
    lines = spark.createDataFrame(
        [(1, 0, 1, None, "", 2), (1, 1, 3, None, None, 2), (2, 0, 2, "soy", None, None), (3, 0, 1, None, None, 5)],
        "request_id long, item_index int, product_id long, milk_type string, ice_level string, customer_id long",
    )
    got = {(r.request_id, r.item_index): (r.milk_type, r.ice_level) for r in members.apply_preferences(FX.shop(spark), lines).collect()}
    assert got == {(1, 0): ("oat", "hot"), (1, 1): (None, None), (2, 0): ("soy", "hot"), (3, 0): ("regular", "hot")}


def test_sql_takes_parameters(spark):
    got = run_sql(FX.shop(spark), "select count(*) n from shop_orders where total_amount > :least", {"least": 50})
    assert got.first().n == 2


def test_lines_are_priced_from_the_catalog(spark):
    body = {"items": [{"product_id": 3, "quantity": 2, "price": 1}, {"product_id": 99, "quantity": 1}, {"product_id": 1}]}
    t = FX.shop(spark, order_requests=_requests(spark, body))
    got = [(r.item_index, r.unit_price, r.line_amount) for r in orders.price_order_lines(t, parse_order_requests(t.order_requests)).orderBy("item_index").collect()]
    assert got[0] == (0, Decimal("15.25"), Decimal("30.50"))
    assert got[1] == (1, None, None) and got[2][1] == Decimal("20.00")


def test_odd_order_bodies(spark):
    """Bodies made up for the test, with what they should decode to; each is parsed once."""
    nothing = (None, None)
    bodies = {
        '{"customer_id": "12", "items": [{"product_id": 1, "quantity": "2"}]} ': (12, [(1, 2, *nothing)]),
        '{"customer_id": 1, "customer_id": 2, "items": []}': (2, []),
        '{"items": [null, "x", {"product_id": "7", "coffee_options": {"milk_type": 3}}, {"coffee_options": "no"}]}':
            (None, [(None, None, *nothing), (None, None, *nothing), (7, None, "3", None), (None, None, *nothing)]),
        '\n{"customer_id": "", "items": null}\n': (None, []),
        "{}": (None, []),
    }
    broken = ['{"a": 1} x', '{"a": 1}, {"b": 2}', '{"a": 1}, null', "[1]", "[{}]", "", " ", "null", "3", '{"items": {}}',
              '{"items": "[1]"}', '{"items": 0}', '{"a": 1', "{}]", "], [", "{} // note"]
    rows = [FX.order_request(i, body) for i, body in enumerate([*bodies, *broken])]
    found = parse_order_requests(spark.createDataFrame(rows, S.ORDER_REQUESTS))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
    got = {r.request_id: r for r in found.collect()}
    for i, (customer_id, items) in enumerate(bodies.values()):
        flat = [(x.product_id, x.quantity, *x.coffee_options) for x in got[i]["items"]]
        assert (got[i].malformed, got[i].customer_id, flat) == (False, customer_id, items)
    for i, body in enumerate(broken, len(bodies)):
        assert got[i].malformed and got[i]["items"] is None, body
