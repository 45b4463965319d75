"""A small hand-checkable shop, built in memory, for the semantic edge cases.

All names, contacts and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from tillroll import schema as S
from tillroll.sources.tables import tables_from_frames

AS_OF = "2025-03-31"


def _ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


def _d(x):
    return None if x is None else Decimal(x)


CATEGORIES = [(1, "Coffee", "Espresso drinks"), (2, "Bakery", None), (3, "Unused", "")]
PRODUCTS = [
    (1, "Espresso", _d("20.00"), "Y", 1),
    (2, "Flat White", _d("30.50"), "Y", 1),
    (3, "Scone", _d("15.25"), "N", 2),
    (4, "Gift Card", _d("50.00"), "Y", None),
    (5, "Bagel", _d("10.00"), "Y", 2),
]
CUSTOMERS = [
    (1, "Ada Wong", "111", "ada@x.test", "", "regular"),
    (2, "ADA WONG", "222", "ada@x.test", "", "member"),
    (3, "ada wong", "", "", "", "regular"),
    (4, "Émile Roy", "444", None, "", "member"),
    (5, "Bo Li", "555", "bo@x.test", "", "regular"),
]
MEMBERS = [(2, "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855",
            dt.date(1991, 2, 3), _ts("2024-01-01 10:00:00"))]
PREFERENCES = [
    (1, 2, "default_pay", "card", _ts("2025-01-01 00:00:00")),
    (2, 2, "milk_type", "oat", _ts("2025-01-01 00:00:00")),
    (3, 4, "payment_method", "wechat", _ts("2025-01-01 00:00:00")),
]
ORDERS = [
    (1, 2, _ts("2025-02-28 23:59:59"), "card", _d("40.00")),
    (2, 2, _ts("2025-03-01 00:00:00"), "cash", _d("91.50")),
    (3, 1, _ts("2025-03-24 18:00:00"), "cash", _d("15.25")),
    (4, 1, _ts("2025-03-31 09:00:00"), None, _d("50.00")),
    (5, 3, _ts("2025-04-01 08:00:00"), "card", _d("100.00")),
    (6, 3, _ts("2025-03-31 10:00:00"), "cash", _d("20.00")),
]
ITEMS = [
    (1, 1, 1, 2, _d("20.00"), _d("40.00")),
    (2, 2, 2, 1, _d("30.50"), _d("30.50")),
    (3, 2, 2, 2, _d("30.50"), _d("61.00")),
    (4, 3, 3, 1, _d("15.25"), _d("15.25")),
    (5, 4, 4, 1, _d("50.00"), _d("50.00")),
    (6, 5, 1, 5, _d("20.00"), _d("100.00")),
    (7, 6, 1, 1, _d("20.00"), _d("20.00")),
]

RECEIVED = _ts("2025-04-02 12:00:00")


def order_request(request_id: int, body: dict | str):
    text = body if isinstance(body, str) else json.dumps(body)
    return (request_id, RECEIVED, text)


def shop(spark, **extra):
    frames = {
        "categories": spark.createDataFrame(CATEGORIES, S.CATEGORIES),
        "products": spark.createDataFrame(PRODUCTS, S.PRODUCTS),
        "customers": spark.createDataFrame(CUSTOMERS, S.CUSTOMERS),
        "members": spark.createDataFrame(MEMBERS, S.MEMBERS),
        "preferences": spark.createDataFrame(PREFERENCES, S.PREFERENCES),
        "shop_orders": spark.createDataFrame(ORDERS, S.SHOP_ORDERS),
        "order_items": spark.createDataFrame(ITEMS, S.ORDER_ITEMS),
    }
    feeds = {
        "signup_requests": S.SIGNUP_REQUESTS,
        "identity_checks": S.IDENTITY_CHECKS,
        "preference_requests": S.PREFERENCE_REQUESTS,
        "order_requests": S.ORDER_REQUESTS,
        "cart_events": S.CART_EVENTS,
    }
    for name, sch in feeds.items():
        frames[name] = spark.createDataFrame(extra.get(name, []), sch)
    return tables_from_frames(spark, **frames)
