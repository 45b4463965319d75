"""Column expressions against plain-Python definitions, on generated values."""

from __future__ import annotations

import hashlib
import re
import string
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import fixture as FX
from tillroll.functions import money, text
from tillroll.operators import carts

_UP = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)
NAMES = st.text(alphabet=st.sampled_from(list("abzAZ éÉßı_-1 ")), max_size=12)


def _one(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), NAMES), min_size=1, max_size=30))
def test_name_key_is_ascii_upper_and_idempotent(spark, values):
    got = _one(spark, values, "v string", text.name_key("v"))
    assert got == [None if v is None else v.translate(_UP) for v in values]
    twice = _one(spark, values, "v string", text.name_key(text.name_key("v")))
    assert twice == got


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), NAMES), min_size=1, max_size=30))
def test_email_from_name_and_hash(spark, values):
    got = _one(spark, values, "v string", text.email_from_name("v", "shop.test"))
    assert got == [None if v is None else v.lower().replace(" ", ".") + "@shop.test"
                   for v in values]
    hashed = _one(spark, values, "v string", text.credential_hash("v"))
    assert hashed == [None if v is None else hashlib.sha256(v.encode()).hexdigest()
                      for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.decimals(min_value=-10**9, max_value=10**9, places=2,
                                                 allow_nan=False)), min_size=1, max_size=30))
def test_format_money(spark, values):
    got = _one(spark, values, "v decimal(12,2)", money.format_money("v"))
    assert got == ["$" + format(v if v is not None else Decimal(0), ".2f") for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)), min_size=1, max_size=30),
       st.integers(-200, 200))
def test_clamp_quantity(spark, values, delta):
    got = _one(spark, values, "v int", money.clamp_quantity("v", delta))
    assert got == [None if v is None else max(1, min(99, v + delta)) for v in values]


def _js_title(s):
    # The page's rule: first '_' to a space, then \b\w upper-cased (ASCII word chars).
    s = s.replace("_", " ", 1)
    return re.sub(r"(?<![A-Za-z0-9_])[a-z]", lambda m: m.group(0).upper(), s)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab_z 9é-")), max_size=10), min_size=1,
                max_size=20))
def test_preference_type_label(spark, values):
    got = _one(spark, values, "v string", text.preference_type_label("v"))
    assert got == [_js_title(v) for v in values]


def test_payment_labels_exact_codes(spark):
    values = ["cash", "card", "alipay", "wechat", "Card", "", None, " cash"]
    got = _one(spark, values, "v string", text.payment_label("v"))
    assert got == ["Cash", "Card", "Alipay", "WeChat Pay", "Card", "", None, " cash"]


def test_cart_log_with_odd_events(spark):
    ts = FX.RECEIVED
    events = [  # (cart_id, seq, event_time, action, product_id, quantity, milk, ice)
        (1, 5, ts, "add", 1, 2, None, None),
        (1, 3, ts, "add", 1, 1, None, None),      # arrives late, before a remove
        (1, 4, ts, "remove", 1, None, None, None),
        (1, 5, ts, "add", 1, 2, None, None),      # delivered twice
        (1, 6, ts, "add", 1, 1, "oat", None),      # other options: another line
        (1, 7, ts, "remove", 2, None, None, None),  # never added
        (1, 8, ts, "add", None, 1, None, None),    # no product
        (2, 1, ts, "add", 3, 1, None, "hot"),
        (2, 2, ts, "clear", None, None, None, None),
        (2, 9, ts, "add", 3, None, None, "hot"),   # NULL quantity
        (3, 1, ts, "add", 4, 1, None, None),
        (3, 2, ts, "clear", None, None, None, None),
    ]
    t = FX.shop(spark, cart_events=events)
    def key(row):
        return tuple((v is None, str(v)) for v in row)

    got = sorted((tuple(r) for r in carts.cart_state(t).collect()), key=key)
    assert got == sorted(
        [(1, 1, None, None, 2, 5), (1, 1, "oat", None, 1, 6), (2, 3, None, "hot", None, 9)], key=key
    )
    merged = [tuple(r) for r in carts.consolidate_cart(t).collect()]
    assert (1, 1, None, None, 3, 3) in merged and (2, 3, None, "hot", 1, 1) in merged
    totals = {r.cart_id: tuple(r) for r in carts.cart_totals(t).collect()}
    assert totals[1] == (1, 2, 3, Decimal("60.00"), 0)
    assert set(totals) == {1, 2}


def test_streamed_cart_state_matches_batch_on_odd_events(spark):
    from tillroll.streaming.cart_state import apply_events, current_lines
    import pandas as pd

    events = pd.DataFrame(
        [(1, 5, "add", 1, 2, None, None), (1, 3, "add", 1, 1, None, None),
         (1, 4, "remove", 1, None, None, None), (1, 5, "add", 1, 2, None, None),
         (1, 2, "clear", None, None, None, None), (1, 1, "add", 9, 1, None, None)],
        columns=["cart_id", "seq", "action", "product_id", "quantity", "milk_type", "ice_level"],
    )
    # Fold the events in two arbitrary halves, as two micro-batches would.
    doc = apply_events({}, events.iloc[[0, 3, 5]])
    doc = apply_events(doc, events.iloc[[1, 2, 4]])
    lines = current_lines(1, doc)
    assert [(int(r.product_id), int(r.quantity), int(r.first_seq)) for r in lines.itertuples()] == [
        (1, 2, 5)
    ]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.decimals(min_value=Decimal("0.01"), max_value=Decimal("5000"), places=2,
                            allow_nan=False), min_size=1, max_size=40),
       st.integers(1, 12))
def test_equal_width_histogram(spark, values, bins):
    from tillroll.operators.customers import equal_width_histogram

    df = spark.createDataFrame([(v,) for v in values], "x decimal(22,2)")
    got = [(r.bin, r.customers) for r in equal_width_histogram(df, "x", bins).collect()]
    lo, hi = min(values), max(values)
    counts = [0] * bins
    for v in values:
        b = bins // 2 if lo == hi else min(int((v - lo) * bins // (hi - lo)), bins - 1)
        counts[b] += 1
    assert got == list(enumerate(counts))
