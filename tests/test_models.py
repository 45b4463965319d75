"""Operators without reference SQL, checked against plain-Python models."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import re
import string
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests import fixture as FX
from tillroll.operators import generate, identity, members, sales
from tillroll.plans.store import TableStore
from tillroll.sources.requests import parse_order_requests
from tillroll.sources.tables import load_tables

_UP = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def _blank(v):
    return v is None or v == ""


def _tables(spark, data_root, folder):
    return load_tables(spark, os.path.join(data_root, folder))


def _distinct(rows, key="request_id"):
    seen = {}
    for r in rows:
        seen.setdefault(r[key], r)
    return list(seen.values())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    return _tables(spark, data_root, request.param)


def _model_parse(body):
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    items = obj.get("items")
    if items is not None and not isinstance(items, list):
        return None
    return obj


def test_parse_order_requests(tables):
    got = {r.request_id: r for r in parse_order_requests(tables.order_requests).collect()}
    raw = _distinct([r.asDict() for r in tables.order_requests.collect()])
    assert len(got) == len(raw)
    for r in raw:
        g = got[r["request_id"]]
        obj = _model_parse(r["body"])
        assert g.malformed == (obj is None), r["body"]
        if obj is None:
            assert g.items is None and g.customer_name is None
            continue
        assert g.customer_name == obj.get("customer_name")
        for f in ("customer_phone", "customer_email", "customer_address"):
            assert getattr(g, f) == (obj.get(f) if obj.get(f) is not None else "")
        assert g.force_regular == bool(obj.get("force_regular") is True)
        items = obj.get("items") or []
        assert len(g.items) == len(items)
        for gi, mi in zip(g.items, items):
            assert gi.product_id == mi.get("product_id")
            assert gi.quantity == mi.get("quantity")


def test_upsert_preferences(tables):
    now = dt.datetime(2026, 1, 1)
    got = sorted(tuple(r) for r in members.upsert_preferences(
        tables, tables.preference_requests, now).collect())
    prefs = [r.asDict() for r in tables.preferences.collect()]
    winners = {}
    for r in sorted(_distinct([x.asDict() for x in tables.preference_requests.collect()]),
                    key=lambda r: r["request_id"]):
        if r["customer_id"] is None or _blank(r["preference_type"]) or _blank(
                r["preference_value"]):
            continue
        winners[(r["customer_id"], r["preference_type"])] = (r["preference_value"], r["request_id"])
    first = {}
    for p in prefs:
        k = (p["customer_id"], p["preference_type"])
        first[k] = min(first.get(k, p["preference_id"]), p["preference_id"])
    out = []
    for p in prefs:
        k = (p["customer_id"], p["preference_type"])
        if k in winners and first[k] == p["preference_id"]:
            out.append((p["preference_id"], p["customer_id"], p["preference_type"],
                        winners[k][0], now))
        else:
            out.append(tuple(p.values()))
    next_id = max(p["preference_id"] for p in prefs)
    for k, (value, _rid) in sorted(
            ((k, v) for k, v in winners.items() if k not in first), key=lambda kv: kv[1][1]):
        next_id += 1
        out.append((next_id, k[0], k[1], value, now))
    def order(x):
        return tuple((v is None, str(v)) for v in x)

    assert sorted(got, key=order) == sorted(out, key=order)


def test_register_members(tables):
    now = dt.datetime(2026, 1, 1)
    results, new_customers, new_members = members.register_members(tables, now)
    got = {r.request_id: r for r in results.collect()}
    base = max(r.customer_id for r in tables.customers.collect())
    reqs = sorted((r for r in _distinct([x.asDict() for x in tables.signup_requests.collect()])
                   if r["kind"] == "register"), key=lambda r: r["request_id"])
    assert len(got) == len(reqs)
    for r in reqs:
        g = got[r["request_id"]]
        valid = not (_blank(r["name"]) or _blank(r["email"]) or _blank(r["password"]))
        assert g.status == ("registered" if valid else "invalid")
        if not valid:
            assert g.customer_id is None and g.password_hash is None
            continue
        base += 1
        assert g.customer_id == base
        assert g.password_hash == hashlib.sha256(r["password"].encode()).hexdigest()
        dob = r["date_of_birth"]
        want_dob = None
        if dob and re.fullmatch(r"\d{4}-\d{2}-\d{2}", dob):
            try:
                want_dob = dt.date.fromisoformat(dob)
            except ValueError:
                want_dob = None
        assert g.date_of_birth == want_dob
        assert g.registration_date == now
    assert new_customers.count() == new_members.count() == sum(
        1 for g in got.values() if g.status == "registered")


def test_append_customers(tables):
    results, new_rows = members.append_customers(tables)
    got = {r.request_id: r for r in results.collect()}
    base = max(r.customer_id for r in tables.customers.collect())
    for r in sorted((r for r in _distinct([x.asDict() for x in tables.signup_requests.collect()])
                     if r["kind"] == "customer"), key=lambda r: r["request_id"]):
        g = got[r["request_id"]]
        if r["name"] is None:
            assert g.customer_id is None
            continue
        base += 1
        assert g.customer_id == base and g.name == r["name"]
        assert g.phone == (r["phone"] if r["phone"] is not None else "")
        assert g.customer_type == (r["customer_type"] if r["customer_type"] is not None
                                   else "regular")


def test_ids_of_removed_newest_rows_do_not_return(spark, tables, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.commit("load", {name: (getattr(tables, name), "replace") for name in ("customers", "preferences")})
    newest = tables.customers.agg({"customer_id": "max"}).first()[0]
    newest_preference = tables.preferences.agg({"preference_id": "max"}).first()[0]
    store.commit("remove", {
        "customers": (tables.customers.where(F.col("customer_id") < newest - 5), "replace"),
        "preferences": (tables.preferences.where(F.col("preference_id") < newest_preference - 5), "replace"),
    })
    left = tables.replace(customers=store.read("customers"), preferences=store.read("preferences"))
    now, last = dt.datetime(2026, 1, 1), store.high_water("customers")
    _, joined, _ = members.register_members(left, now, last)
    _, added = members.append_customers(left, last)
    for rows in (joined, added):
        assert min(r.customer_id for r in rows.collect()) == newest + 1
    merged = members.upsert_preferences(left, tables.preference_requests, now, store.high_water("preferences"))
    ids = {r.preference_id for r in merged.collect()}
    assert newest_preference + 1 in ids and newest_preference not in ids


def test_preference_labels(spark):
    rows = [(1, 1, "milk_type", "oat", None), (2, 1, "ice_level", "light-ice", None),
            (3, 1, "payment_method", "wechat", None), (4, 1, "payment_method", "Card", None),
            (5, 1, "default_pay", "card", None), (6, 1, "a_b_c", "x-y", None),
            (7, 1, "milk_type", "", None), (8, 1, "ice_level", "no-ice-at-all", None),
            (9, 1, "2nd_pick", "é-x", None)]
    from tillroll import schema as S
    t = FX.shop(spark).replace(preferences=spark.createDataFrame(rows, S.PREFERENCES))
    got = {r.preference_id: (r.type_label, r.value_label)
           for r in members.preference_labels(t).collect()}
    assert got == {
        1: ("Milk Type", "Oat"), 2: ("Ice Level", "Light ice"), 3: ("Payment Method", "WeChat Pay"),
        4: ("Payment Method", "Card"), 5: ("Default Pay", "card"), 6: ("A B_c", "x-y"),
        7: ("Milk Type", ""), 8: ("Ice Level", "No ice-at-all"), 9: ("2nd Pick", "é-x"),
    }


def _components(customers):
    parent = {c["customer_id"]: c["customer_id"] for c in customers}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    hubs = defaultdict(list)
    for c in customers:
        k = None if c["name"] is None else c["name"].translate(_UP)
        if k is None:
            continue
        if not _blank(c["email"]):
            hubs[("e", k, c["email"])].append(c["customer_id"])
        if not _blank(c["phone"]):
            hubs[("p", k, c["phone"])].append(c["customer_id"])
    for ids in hubs.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for cid in parent:
        groups[find(cid)].append(cid)
    return {cid: (min(ids), len(ids)) for ids in groups.values() for cid in ids}


def test_duplicate_customer_groups(tables):
    got = {r.customer_id: (r.group_id, r.group_size)
           for r in identity.duplicate_customer_groups(tables).collect()}
    assert got == _components([r.asDict() for r in tables.customers.collect()])


def test_duplicate_groups_follow_chains(spark):
    from tillroll import schema as S
    # Made-up records: a chain linked alternately by email and by phone.
    rows = [(1, "Kim Li", "1", "a@x", "", "regular"), (2, "KIM LI", "2", "a@x", "", "regular"),
            (3, "kim li", "2", "b@x", "", "regular"), (4, "Kim Li", "3", "b@x", "", "regular"),
            (5, "Kim Li ", "3", "b@x", "", "regular"), (6, "Kim Li", "", "", "", "regular")]
    t = FX.shop(spark).replace(customers=spark.createDataFrame(rows, S.CUSTOMERS))
    got = {r.customer_id: (r.group_id, r.group_size)
           for r in identity.duplicate_customer_groups(t).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1), 6: (6, 1)}


def test_approx_daily_customers_within_bounds(spark, data_root):
    t = _tables(spark, data_root, "sf0.1")
    got = {r.order_date: (r.order_count, r.approx_customers)
           for r in sales.approx_daily_active_customers(t).collect()}
    exact = defaultdict(set)
    counts = defaultdict(int)
    for r in t.shop_orders.select("order_date", "customer_id").collect():
        if r.order_date is None:
            continue
        counts[r.order_date.date()] += 1
        if r.customer_id is not None:
            exact[r.order_date.date()].add(r.customer_id)
    assert set(got) == set(counts)
    for day, (n, est) in got.items():
        true = len(exact[day])
        assert n == counts[day]
        if true < 100:
            assert est == true
        else:
            assert abs(est - true) <= 0.05 * true


def test_generated_data_is_seeded_and_in_range(spark, data_root):
    t = _tables(spark, data_root, "sf0.001")
    made, mem = generate.generate_customers(t, 500)
    again, _ = generate.generate_customers(t, 500)
    rows = made.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again.collect()))
    top = max(r.customer_id for r in t.customers.collect())
    assert min(r.customer_id for r in rows) == top + 1
    for r in rows:
        first, last = r.name.split(" ")
        assert first in generate.FIRST_NAMES and last in generate.LAST_NAMES
        assert r.email == r.name.lower().replace(" ", ".") + "@example.com"
        assert re.fullmatch(r"13[1-9]\d{8}", r.phone)
    share = sum(r.customer_type == "member" for r in rows) / len(rows)
    assert 0.3 < share < 0.5
    assert mem.count() == sum(r.customer_type == "member" for r in rows)

    orders, lines = generate.generate_orders(t, 300, "2025-09-16", "2025-10-15")
    o = orders.collect()
    items = lines.collect()
    assert len(o) == 300
    per_order = defaultdict(list)
    for i in items:
        per_order[i.order_id].append(i)
        assert 1 <= i.quantity <= 3 and i.line_amount == i.unit_price * i.quantity
    active = {r.product_id: r.price for r in t.products.collect() if r.is_active == "Y"}
    for r in o:
        ls = per_order[r.order_id]
        assert 1 <= len(ls) <= 4
        assert len({i.product_id for i in ls}) == len(ls)
        assert all(active[i.product_id] == i.unit_price for i in ls)
        assert r.total_amount == sum(i.line_amount for i in ls)
        assert dt.datetime(2025, 9, 16, 8) <= r.order_date < dt.datetime(2025, 10, 15, 21)
        assert 8 <= r.order_date.hour <= 20
    assert len({i.order_item_id for i in items}) == len(items)


def test_repeat_purchase_interval(tables):
    import math

    from tillroll.operators.customers import repeat_purchase_interval

    got = {r.customer_id: tuple(r)[1:] for r in repeat_purchase_interval(tables).collect()}
    by = defaultdict(list)
    for r in tables.shop_orders.collect():
        if r.customer_id is not None and r.order_date is not None:
            by[r.customer_id].append(r.order_date)
    want = {}
    for cid, days in by.items():
        days = sorted(days)
        if len(days) < 2:
            continue
        gaps = sorted(int((b - a).total_seconds() // 86400) for a, b in zip(days, days[1:]))
        want[cid] = (len(days), len(gaps), sum(gaps) / len(gaps), gaps[math.ceil(len(gaps) / 2) - 1])
    assert set(got) == set(want)
    for cid, w in want.items():
        g = got[cid]
        assert g[:2] == w[:2] and abs(g[2] - w[2]) < 1e-9 and g[3] == w[3]
