"""Declared schemas of the shop tables and request feeds.

Every read in the library uses these schemas; nothing is inferred.  Money is
DECIMAL, times are zone-less TIMESTAMP_NTZ, ids are BIGINT.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CATEGORIES = _struct(("category_id", _L), ("category_name", _S), ("description", _S))

PRODUCTS = _struct(
    ("product_id", _L),
    ("name", _S),
    ("price", T.DecimalType(10, 2)),
    ("is_active", _S),
    ("category_id", _L),
)

CUSTOMERS = _struct(
    ("customer_id", _L),
    ("name", _S),
    ("phone", _S),
    ("email", _S),
    ("address", _S),
    ("customer_type", _S),
)

MEMBERS = _struct(
    ("customer_id", _L),
    ("password_hash", _S),
    ("date_of_birth", T.DateType()),
    ("registration_date", _TS),
)

PREFERENCES = _struct(
    ("preference_id", _L),
    ("customer_id", _L),
    ("preference_type", _S),
    ("preference_value", _S),
    ("created_date", _TS),
)

SHOP_ORDERS = _struct(
    ("order_id", _L),
    ("customer_id", _L),
    ("order_date", _TS),
    ("payment_method", _S),
    ("total_amount", T.DecimalType(12, 2)),
)

ORDER_ITEMS = _struct(
    ("order_item_id", _L),
    ("order_id", _L),
    ("product_id", _L),
    ("quantity", _I),
    ("unit_price", T.DecimalType(10, 2)),
    ("line_amount", T.DecimalType(10, 2)),
)

SIGNUP_REQUESTS = _struct(
    ("request_id", _L),
    ("received_at", _TS),
    ("kind", _S),
    ("name", _S),
    ("phone", _S),
    ("email", _S),
    ("address", _S),
    ("customer_type", _S),
    ("password", _S),
    ("date_of_birth", _S),
)

IDENTITY_CHECKS = _struct(
    ("request_id", _L), ("received_at", _TS), ("name", _S), ("email", _S), ("phone", _S)
)

PREFERENCE_REQUESTS = _struct(
    ("request_id", _L),
    ("received_at", _TS),
    ("customer_id", _L),
    ("preference_type", _S),
    ("preference_value", _S),
)

ORDER_REQUESTS = _struct(("request_id", _L), ("received_at", _TS), ("body", _S))

CART_EVENTS = _struct(
    ("cart_id", _L),
    ("seq", _L),
    ("event_time", _TS),
    ("action", _S),
    ("product_id", _L),
    ("quantity", _I),
    ("milk_type", _S),
    ("ice_level", _S),
)

ORDER_STATUS_CHANGES = _struct(
    ("change_id", _L), ("order_id", _L), ("changed_at", _TS), ("status", _S)
)

STOCK_MOVEMENTS = _struct(
    ("movement_id", _L), ("moved_at", _TS), ("product_id", _L), ("kind", _S), ("quantity", _I)
)

#: The seven stored tables, in dependency order.
STORED_TABLES: dict[str, T.StructType] = {
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "members": MEMBERS,
    "preferences": PREFERENCES,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
}

#: Request and event feeds.
FEEDS: dict[str, T.StructType] = {
    "signup_requests": SIGNUP_REQUESTS,
    "identity_checks": IDENTITY_CHECKS,
    "preference_requests": PREFERENCE_REQUESTS,
    "order_requests": ORDER_REQUESTS,
    "cart_events": CART_EVENTS,
}

ALL_TABLES: dict[str, T.StructType] = {**STORED_TABLES, **FEEDS}

#: Logs of what happened to orders and stock after the sale.
LOGS: dict[str, T.StructType] = {
    "order_status_changes": ORDER_STATUS_CHANGES,
    "stock_movements": STOCK_MOVEMENTS,
}

#: Columns that must be present for a row to load (besides the first column).
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "categories": ("category_name",),
    "products": ("name", "price"),
    "customers": ("name",),
    "members": ("password_hash",),
    "preferences": ("preference_type", "preference_value"),
    "shop_orders": (),
    "order_items": (),
    "signup_requests": ("received_at",),
    "identity_checks": ("received_at",),
    "preference_requests": ("received_at",),
    "order_requests": ("received_at",),
    "cart_events": (),
}

#: What a column holds when a new row leaves it out, as SQL.
COLUMN_DEFAULTS: dict[str, dict[str, str]] = {
    "customers": {"customer_type": "'regular'"},
    "products": {"is_active": "'Y'"},
    "members": {"registration_date": "localtimestamp()"},
    "preferences": {"created_date": "localtimestamp()"},
    "shop_orders": {"order_date": "localtimestamp()"},
}

#: Declared character limits of the stored text columns.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "customers": {"name": 100, "phone": 30, "email": 120, "address": 255, "customer_type": 10},
    "categories": {"category_name": 80, "description": 255},
    "products": {"name": 120},
    "preferences": {"preference_type": 20, "preference_value": 255},
    "shop_orders": {"payment_method": 20},
    "members": {"password_hash": 255},
}

# Parsed order request: the JSON body's declared shape.
COFFEE_OPTIONS = _struct(("milk_type", _S), ("ice_level", _S))
ORDER_ITEM = _struct(("product_id", _L), ("quantity", _I), ("coffee_options", COFFEE_OPTIONS))
ORDER_BODY = _struct(
    ("customer_id", _L),
    ("customer_name", _S),
    ("customer_phone", _S),
    ("customer_email", _S),
    ("customer_address", _S),
    ("payment_method", _S),
    ("force_regular", T.BooleanType()),
    ("items", T.ArrayType(ORDER_ITEM)),
)
