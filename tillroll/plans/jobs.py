"""Runnable jobs: each takes a session and the folder of the shop tables.

These are the entry points a scheduler calls.  Each reads the tables under
``tables_dir`` with their declared schemas, runs one operator with the shop's
standard parameters and returns the result as a DataFrame.  Jobs that write
(publishing next table versions, exports, streams) write into a new folder
under the session's checkpoint directory, which on a cluster is shared
storage, and return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import baskets, carts, customers, fulfilment, generate, identity, members
from tillroll.operators import orders, outlook, products, quality, sales, upkeep
from tillroll.operators.numbering import ensure_checkpoint_dir
from tillroll.plans import catalog, exports, sql
from tillroll.plans.store import TableStore, adopt_tables, new_run_folder, publish_tables, version_stamp
from tillroll.sources import loading
from tillroll.sources.requests import parse_order_requests as _parse
from tillroll.sources.tables import Tables, load_tables
from tillroll.streaming import table_source
from tillroll.streaming import cart_state as cart_stream
from tillroll.streaming import daily_sales as sales_stream
from tillroll.streaming import order_intake as intake_stream
from tillroll.streaming import order_status as status_stream

AS_OF = sales.STANDARD_AS_OF
#: Time stamped on registrations and preference changes by the standard runs.
STANDARD_NOW = "2026-01-01 00:00:00"
#: First day of the standard ad-hoc SQL run.
SQL_SINCE = "2025-01-01"


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return load_tables(spark, tables_dir)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one job run, under the session's checkpoint directory."""
    return new_run_folder(os.path.join(ensure_checkpoint_dir(spark), "runs"), name)


def store_from_tables(spark: SparkSession, tables_dir: str, name: str) -> TableStore:
    """A new table store for one run whose first version is the tables under ``tables_dir``."""
    store = TableStore(spark, run_folder(spark, name))
    adopt_tables(store, tables_dir)
    return store


# Sales and payments.

def daily_sales(spark, tables_dir) -> DataFrame:
    return sales.daily_sales(_t(spark, tables_dir))


def daily_sales_with_total(spark, tables_dir) -> DataFrame:
    return sales.daily_sales_with_total(_t(spark, tables_dir), *sales.STANDARD_RANGE)


def sales_trend(spark, tables_dir) -> DataFrame:
    return sales.sales_trend(_t(spark, tables_dir), AS_OF, 30)


def sales_trend_summary(spark, tables_dir) -> DataFrame:
    return sales.sales_trend_summary(_t(spark, tables_dir), AS_OF, 30)


def orders_in_range(spark, tables_dir) -> DataFrame:
    return sales.orders_in_range(_t(spark, tables_dir).shop_orders, *sales.STANDARD_LISTING_RANGE)


def orders_trailing(spark, tables_dir) -> DataFrame:
    return sales.orders_trailing(_t(spark, tables_dir).shop_orders, AS_OF, 30)


def executive_summary(spark, tables_dir) -> DataFrame:
    return sales.executive_summary(_t(spark, tables_dir), AS_OF)


def dashboard_today(spark, tables_dir) -> DataFrame:
    return sales.dashboard_today(_t(spark, tables_dir), sales.STANDARD_TODAY)


def dataset_summary(spark, tables_dir) -> DataFrame:
    return sales.dataset_summary(_t(spark, tables_dir))


def approx_daily_active_customers(spark, tables_dir) -> DataFrame:
    return sales.approx_daily_active_customers(_t(spark, tables_dir))


def hourly_sales_profile(spark, tables_dir) -> DataFrame:
    return sales.hourly_sales_profile(_t(spark, tables_dir))


def payment_methods(spark, tables_dir) -> DataFrame:
    return sales.payment_methods(_t(spark, tables_dir))


def payment_summary(spark, tables_dir) -> DataFrame:
    return sales.payment_summary(_t(spark, tables_dir))


def payment_share(spark, tables_dir) -> DataFrame:
    return sales.payment_share(_t(spark, tables_dir))


def payment_labels(spark, tables_dir) -> DataFrame:
    return sales.payment_labels(_t(spark, tables_dir))


def format_money(spark, tables_dir) -> DataFrame:
    return sales.money_texts(_t(spark, tables_dir))


def order_date_fields(spark, tables_dir) -> DataFrame:
    return sales.order_dates(_t(spark, tables_dir), AS_OF)


# Products.

def category_list(spark, tables_dir) -> DataFrame:
    return products.category_list(_t(spark, tables_dir))


def active_catalog(spark, tables_dir) -> DataFrame:
    return products.active_catalog(_t(spark, tables_dir))


def menu_by_category(spark, tables_dir) -> DataFrame:
    return products.menu_by_category(_t(spark, tables_dir))


def product_sales(spark, tables_dir) -> DataFrame:
    return products.product_sales(_t(spark, tables_dir))


def product_performance(spark, tables_dir) -> DataFrame:
    return products.product_performance(_t(spark, tables_dir))


def category_sales(spark, tables_dir) -> DataFrame:
    return products.category_sales(_t(spark, tables_dir))


def product_summary(spark, tables_dir) -> DataFrame:
    return products.product_summary(_t(spark, tables_dir))


def product_ranking(spark, tables_dir) -> DataFrame:
    return products.product_ranking(_t(spark, tables_dir))


def top_products_by_revenue(spark, tables_dir) -> DataFrame:
    return products.top_products_by_revenue(_t(spark, tables_dir), 10)


def top_products_by_avg_quantity(spark, tables_dir) -> DataFrame:
    return products.top_products_by_avg_quantity(_t(spark, tables_dir), 10)


# Customers.

def customer_report(spark, tables_dir) -> DataFrame:
    return customers.customer_report(_t(spark, tables_dir))


def customer_analysis(spark, tables_dir) -> DataFrame:
    return customers.customer_analysis(_t(spark, tables_dir))


def lifetime_vs_spend(spark, tables_dir) -> DataFrame:
    return customers.lifetime_vs_spend(_t(spark, tables_dir))


def customer_type_stats(spark, tables_dir) -> DataFrame:
    return customers.customer_type_stats(_t(spark, tables_dir))


def spend_histogram(spark, tables_dir) -> DataFrame:
    return customers.spend_histogram(_t(spark, tables_dir), 20)


def order_frequency_histogram(spark, tables_dir) -> DataFrame:
    return customers.order_frequency_histogram(_t(spark, tables_dir), 15)


def customer_summary(spark, tables_dir) -> DataFrame:
    return customers.customer_summary(_t(spark, tables_dir))


def customer_ranking(spark, tables_dir) -> DataFrame:
    return customers.customer_ranking(_t(spark, tables_dir))


def customer_order_stats(spark, tables_dir) -> DataFrame:
    return customers.customer_order_stats(_t(spark, tables_dir))


def customer_cohorts(spark, tables_dir) -> DataFrame:
    return customers.customer_cohorts(_t(spark, tables_dir))


def repeat_purchase_interval(spark, tables_dir) -> DataFrame:
    return customers.repeat_purchase_interval(_t(spark, tables_dir))


def customer_name_keys(spark, tables_dir) -> DataFrame:
    return customers.customer_name_keys(_t(spark, tables_dir))


def email_from_name(spark, tables_dir) -> DataFrame:
    return customers.generated_emails(_t(spark, tables_dir))


def display_labels(spark, tables_dir) -> DataFrame:
    return customers.display_labels(_t(spark, tables_dir))


# Identity.

def member_by_email(spark, tables_dir) -> DataFrame:
    return identity.member_by_email(_t(spark, tables_dir))


def member_by_id(spark, tables_dir) -> DataFrame:
    return identity.member_by_id(_t(spark, tables_dir))


def member_candidates(spark, tables_dir) -> DataFrame:
    return identity.member_candidates(_t(spark, tables_dir))


def match_customer(spark, tables_dir) -> DataFrame:
    return identity.match_customer(_t(spark, tables_dir))


def verify_identity(spark, tables_dir) -> DataFrame:
    return identity.verify_identity(_t(spark, tables_dir))


def verification_status(spark, tables_dir) -> DataFrame:
    return identity.verification_status(_t(spark, tables_dir))


def duplicate_customer_groups(spark, tables_dir) -> DataFrame:
    return identity.duplicate_customer_groups(_t(spark, tables_dir))


def resolve_order_customer(spark, tables_dir) -> DataFrame:
    """Resolve the customer of every order request and append created customers."""
    t = _t(spark, tables_dir)
    parsed = _parse(t.order_requests)
    carts_ = parsed.where(~F.col("malformed") & (F.size("items") > 0))
    resolution, new_customers = identity.resolve_order_customer(t, carts_)
    store = store_from_tables(spark, tables_dir, "resolve_order_customer")
    store.commit("resolve", {"customers": (new_customers, "append")})
    return resolution


# Members and preferences.

def member_preferences(spark, tables_dir) -> DataFrame:
    return members.member_preferences(_t(spark, tables_dir))


def preference_pivot(spark, tables_dir) -> DataFrame:
    return members.preference_pivot(_t(spark, tables_dir))


def favorite_products(spark, tables_dir) -> DataFrame:
    return members.favorite_products(_t(spark, tables_dir), 5)


def member_profile(spark, tables_dir) -> DataFrame:
    return members.member_profile(_t(spark, tables_dir))


def member_conversion(spark, tables_dir) -> DataFrame:
    return members.member_conversion(_t(spark, tables_dir))


def preference_labels(spark, tables_dir) -> DataFrame:
    return members.preference_labels(_t(spark, tables_dir))


def credential_hash(spark, tables_dir) -> DataFrame:
    return members.credential_hashes(_t(spark, tables_dir))


def apply_preferences(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    parsed = _parse(t.order_requests)
    lines = orders.price_order_lines(t, parsed).join(
        parsed.select("request_id", "customer_id"), "request_id"
    )
    return members.apply_preferences(t, lines)


def register_members(spark, tables_dir) -> DataFrame:
    """Register members and publish the next customers and members tables."""
    t = _t(spark, tables_dir)
    store = store_from_tables(spark, tables_dir, "register_members")
    results, new_customers, new_members = members.register_members(t, STANDARD_NOW, store.high_water("customers"))
    store.commit(
        "register",
        {"customers": (new_customers, "append"), "members": (new_members, "append")},
    )
    return results


def append_customers(spark, tables_dir) -> DataFrame:
    """Append new-customer requests and publish the next customers table."""
    t = _t(spark, tables_dir)
    store = store_from_tables(spark, tables_dir, "append_customers")
    results, new_rows = members.append_customers(t, store.high_water("customers"))
    store.commit("append", {"customers": (new_rows, "append")})
    return results


def upsert_preferences(spark, tables_dir) -> DataFrame:
    """Merge preference requests; the next version is published, the old one kept."""
    t = _t(spark, tables_dir)
    store = store_from_tables(spark, tables_dir, "upsert_preferences")
    nxt = members.upsert_preferences(t, t.preference_requests, STANDARD_NOW, store.high_water("preferences"))
    store.commit("upsert", {"preferences": (nxt, "replace")})
    return store.read("preferences")


# Carts.

def consolidate_cart(spark, tables_dir) -> DataFrame:
    return carts.consolidate_cart(_t(spark, tables_dir))


def cart_state(spark, tables_dir) -> DataFrame:
    return carts.cart_state(_t(spark, tables_dir))


def cart_totals(spark, tables_dir) -> DataFrame:
    return carts.cart_totals(_t(spark, tables_dir))


def reorder_cart(spark, tables_dir) -> DataFrame:
    return carts.reorder_cart(_t(spark, tables_dir))


def basket_totals(spark, tables_dir) -> DataFrame:
    return carts.basket_totals(_t(spark, tables_dir))


# Orders.

def order_history(spark, tables_dir) -> DataFrame:
    return orders.order_history(_t(spark, tables_dir))


def order_details(spark, tables_dir) -> DataFrame:
    return orders.order_details(_t(spark, tables_dir))


def clamp_quantity(spark, tables_dir) -> DataFrame:
    return orders.clamped_quantities(_t(spark, tables_dir), 1)


def parse_order_requests(spark, tables_dir) -> DataFrame:
    return _parse(_t(spark, tables_dir).order_requests)


def price_order_lines(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return orders.price_order_lines(t, _parse(t.order_requests))


def resolve_payment(spark, tables_dir) -> DataFrame:
    return orders.resolve_payment(_t(spark, tables_dir))


def order_intake(spark, tables_dir) -> DataFrame:
    """Take all order requests as one batch and publish the next table versions."""
    store = store_from_tables(spark, tables_dir, "order_intake")
    t = _t(spark, tables_dir)
    intake_stream.intake_batch(spark, store.root, t.order_requests, "intake")
    return TableStore(spark, store.root).read("intake_results")


def purge_orders(spark, tables_dir) -> DataFrame:
    """Purge orders before the default cutoff and publish the next tables."""
    t = _t(spark, tables_dir)
    kept_orders, kept_items = orders.purge_orders(t)
    store = store_from_tables(spark, tables_dir, "purge_orders")
    before = {
        "shop_orders": t.shop_orders.count(),
        "order_items": t.order_items.count(),
    }
    counts = store.commit(
        "purge",
        {"shop_orders": (kept_orders, "replace"), "order_items": (kept_items, "replace")},
    )
    rows = [(name, before[name] - counts[name], counts[name]) for name in before]
    return spark.createDataFrame(
        rows, "table_name string, rows_removed bigint, rows_after bigint"
    )


# Fulfilment, stock and what to expect.

def fulfilment_report(spark, tables_dir) -> DataFrame:
    return fulfilment.fulfilment_report(_t(spark, tables_dir))


def inventory_levels(spark, tables_dir) -> DataFrame:
    return fulfilment.inventory_levels(_t(spark, tables_dir))


def product_affinity(spark, tables_dir) -> DataFrame:
    return baskets.product_affinity(_t(spark, tables_dir))


def recommend_products(spark, tables_dir) -> DataFrame:
    return baskets.recommend_products(_t(spark, tables_dir))


def customer_loyalty_scores(spark, tables_dir) -> DataFrame:
    return outlook.customer_loyalty_scores(_t(spark, tables_dir))


def sales_forecast(spark, tables_dir) -> DataFrame:
    return outlook.sales_forecast(_t(spark, tables_dir))


# Table upkeep, exports and ad-hoc SQL.

def repair_shop_tables(spark, tables_dir) -> DataFrame:
    return publish_repaired(_t(spark, tables_dir), run_folder(spark, "repair_shop_tables"))


def publish_repaired(t: Tables, root: str) -> DataFrame:
    """Publish the repaired tables under ``root`` as one version, together with the rows
    set aside (``quarantined_rows``); returns the numbers of rows per table."""
    tables, aside = upkeep.repaired_tables(t)
    changes = {name: (rows, "replace") for name, rows in tables.items()}
    store = TableStore(t.spark, root)
    kept = store.commit(version_stamp(), {**changes, "quarantined_rows": (aside, "replace")})
    gone = store.read("quarantined_rows").groupBy("table_name").count().collect()
    quarantined = {r["table_name"]: r["count"] for r in gone}
    corrected = {
        name: tables[name].where("_corrected").count() for name in ("shop_orders", "order_items")
    }
    rows = [(name, kept[name], quarantined.get(name, 0), corrected.get(name, 0)) for name in tables]
    return t.spark.createDataFrame(
        rows, "table_name string, rows_kept bigint, rows_quarantined bigint, rows_corrected bigint"
    )


def merge_duplicate_customers(spark, tables_dir) -> DataFrame:
    return publish_merged(_t(spark, tables_dir), run_folder(spark, "merge_duplicate_customers"))


def publish_merged(t: Tables, root: str) -> DataFrame:
    """Publish the tables under the kept customer ids as one version under ``root``, with the
    map from old to kept ids (``customer_map``); returns the kept customers."""
    merged, id_map = upkeep.merged_customers(t)
    changes = {**upkeep.tables_after_merge(t, merged, id_map), "customer_map": id_map}
    TableStore(t.spark, root).commit(version_stamp(), {name: (rows, "replace") for name, rows in changes.items()})
    return merged.select(
        "customer_id", "name", "phone", "email", "address", "customer_type", "member_from", "merged_count", "order_count"
    )


def table_counts(spark, tables_dir) -> DataFrame:
    return quality.table_counts(_t(spark, tables_dir))


def audit_constraints(spark, tables_dir) -> DataFrame:
    return quality.audit_constraints(_t(spark, tables_dir))


def validate_requests(spark, tables_dir) -> DataFrame:
    """Check all request feeds; invalid requests go to a quarantine table of their own."""
    return quarantine_requests(_t(spark, tables_dir), run_folder(spark, "validate_requests"))


def quarantine_requests(t: Tables, root: str) -> DataFrame:
    """Publish invalid requests, with their missing fields, as table ``invalid_requests``
    under ``root``; returns the verdict on every request."""
    checked = quality.validate_requests(t)
    invalid = checked.where(~F.col("valid")).drop("valid")
    TableStore(t.spark, root).commit(version_stamp(), {"invalid_requests": (invalid, "replace")})
    return checked


def publish(spark, tables_dir) -> DataFrame:
    return publish_tables(_t(spark, tables_dir), run_folder(spark, "publish_tables"))


def init_tables(spark, tables_dir) -> DataFrame:
    database = "shop_" + version_stamp().replace("-", "_")
    return catalog.create_tables(_t(spark, tables_dir), database, run_folder(spark, "init_tables"), STANDARD_NOW)


def lay_out_orders(spark, tables_dir) -> DataFrame:
    database = "reports_" + version_stamp().replace("-", "_")
    return catalog.lay_out_orders(_t(spark, tables_dir), database, run_folder(spark, "lay_out_orders"))


def load_shop_tables(spark, tables_dir) -> DataFrame:
    return loading.load_shop_tables(spark, tables_dir, run_folder(spark, "load_shop_tables"))


def report_bundle(spark, tables_dir) -> DataFrame:
    return exports.report_bundle(_t(spark, tables_dir), run_folder(spark, "reports"), AS_OF)


def export_csv(spark, tables_dir) -> DataFrame:
    path = os.path.join(run_folder(spark, "export_csv"), "customer_analysis.csv")
    return exports.export_customer_analysis_csv(_t(spark, tables_dir), path)


def export_member_profiles_json(spark, tables_dir) -> DataFrame:
    path = os.path.join(run_folder(spark, "export_json"), "member_profiles.json")
    return exports.export_member_profiles_json(_t(spark, tables_dir), path)


def run_sql(spark, tables_dir) -> DataFrame:
    return sql.run_sql(
        _t(spark, tables_dir), sql.MONTHLY_CATEGORY_REVENUE_SQL, {"since": SQL_SINCE}
    )


def generate_customers(spark, tables_dir) -> DataFrame:
    """As many synthetic customers as the shop already has, above its ids."""
    t = _t(spark, tables_dir)
    n = t.customers.count()
    made, _members = generate.generate_customers(t, n)
    return made


def generate_orders(spark, tables_dir) -> DataFrame:
    """One synthetic order per existing customer on average, over the demo window."""
    t = _t(spark, tables_dir)
    n = t.customers.count()
    made, _lines = generate.generate_orders(t, n)
    return made


# Streams, run to completion over the tables' current files.

def stream_daily_sales(spark, tables_dir) -> DataFrame:
    run = run_folder(spark, "stream_daily_sales")
    q = sales_stream.start_daily_sales_stream(
        spark,
        table_source(tables_dir, "shop_orders"),
        os.path.join(run, "out"),
        os.path.join(run, "checkpoint"),
    )
    q.awaitTermination()
    return sales_stream.read_daily_sales(spark, os.path.join(run, "out"))


def stream_cart_state(spark, tables_dir) -> DataFrame:
    run = run_folder(spark, "stream_cart_state")
    q = cart_stream.start_cart_state_stream(
        spark,
        table_source(tables_dir, "cart_events"),
        os.path.join(run, "out"),
        os.path.join(run, "checkpoint"),
    )
    q.awaitTermination()
    return cart_stream.read_cart_state(spark, os.path.join(run, "out"))


def stream_order_status(spark, tables_dir) -> DataFrame:
    run = run_folder(spark, "stream_order_status")
    q = status_stream.start_order_status_stream(
        spark,
        table_source(tables_dir, "order_status_changes"),
        os.path.join(run, "out"),
        os.path.join(run, "checkpoint"),
    )
    q.awaitTermination()
    return status_stream.read_order_status(spark, os.path.join(run, "out"))


def stream_order_intake(spark, tables_dir) -> DataFrame:
    store = store_from_tables(spark, tables_dir, "stream_order_intake")
    q = intake_stream.start_order_intake_stream(
        spark,
        table_source(tables_dir, "order_requests"),
        store.root,
        os.path.join(store.root, "_stream_checkpoint"),
    )
    q.awaitTermination()
    return TableStore(spark, store.root).read("intake_results")
