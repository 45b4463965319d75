"""Set-based customer resolution equals handling requests one at a time."""

from __future__ import annotations

import json
import os
import random
import string

import pytest
from pyspark.sql import functions as F

from tests import fixture as FX
from tillroll.operators.identity import resolve_order_customer
from tillroll.sources.requests import parse_order_requests
from tillroll.sources.tables import load_tables

_UP = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def _key(name):
    return None if name is None else name.translate(_UP)


def _blank(v):
    return v is None or v == ""


def sequential(customers, requests):
    """The reference behaviour: one request at a time, creations visible to later ones."""
    cust = [dict(c) for c in customers]
    next_id = max([c["customer_id"] for c in cust], default=0) + 1
    out = {}
    for r in sorted(requests, key=lambda r: r["request_id"]):
        rid = r["request_id"]
        if r["customer_id"] is not None:
            out[rid] = (r["customer_id"], "given")
            continue
        k = _key(r["customer_name"])
        if k is None:
            out[rid] = (None, "name_required")
            continue
        email = None if _blank(r["customer_email"]) else r["customer_email"]
        phone = None if _blank(r["customer_phone"]) else r["customer_phone"]
        if email is not None or phone is not None:
            cands = [
                c for c in cust
                if k is not None and _key(c["name"]) == k and (email is None or c["email"] == email)
            ]
            if cands:
                best = max(cands, key=lambda c: (c["customer_type"] == "member", c["customer_id"]))
                out[rid] = (best["customer_id"], "matched")
                continue
        elif not r["force_regular"] and k is not None and any(
            c["customer_type"] == "member" and _key(c["name"]) == k for c in cust
        ):
            out[rid] = (None, "verification_required")
            continue
        cust.append(
            {"customer_id": next_id, "name": r["customer_name"], "email": r["customer_email"],
             "customer_type": "regular"}
        )
        out[rid] = (next_id, "created")
        next_id += 1
    return out


def _compare(t):
    parsed = parse_order_requests(t.order_requests)
    carts = parsed.where(~F.col("malformed") & (F.size("items") > 0))
    resolution, new_customers = resolve_order_customer(t, carts)
    got = {r.request_id: (r.customer_id, r.match_rule) for r in resolution.collect()}
    customers = [r.asDict() for r in t.customers.select(
        "customer_id", "name", "email", "customer_type").collect()]
    want = sequential(customers, [r.asDict() for r in carts.collect()])
    assert got == want
    created = sorted(r.customer_id for r in new_customers.collect())
    assert created == sorted(v[0] for v in want.values() if v[1] == "created")


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_sequential_on_tables(spark, data_root, folder):
    _compare(load_tables(spark, os.path.join(data_root, folder)))


def test_matches_sequential_on_random_batches(spark):
    rnd = random.Random(7)
    # Made-up names that collide by case, plus blanks.
    names = ["Ada Wong", "ADA WONG", "ada wong", "Bo Li", "bo li", "Émile Roy", "émile roy",
             "Cy Ng", "", None]
    emails = ["ada@x.test", "bo@x.test", "", None, "cy@x.test", "ADA@x.test"]
    phones = ["111", "222", "", None]
    bodies = []
    for i in range(1, 401):
        body = {"items": [{"product_id": rnd.choice([1, 2, 3]), "quantity": 1}]}
        if rnd.random() < 0.1:
            body["customer_id"] = rnd.choice([0, 1, 2, 77])
        name = rnd.choice(names)
        if name is not None:
            body["customer_name"] = name
        roll = rnd.random()
        if roll < 0.4:
            body["customer_email"] = rnd.choice(emails)
        if roll > 0.3:
            body["customer_phone"] = rnd.choice(phones)
        if rnd.random() < 0.3:
            body["force_regular"] = rnd.random() < 0.5
        bodies.append(FX.order_request(i, json.dumps(body)))
    _compare(FX.shop(spark, order_requests=bodies))
