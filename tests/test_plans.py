"""Plan shape: built-in expressions only, pushed-down filters, no single-task windows."""

from __future__ import annotations

import pytest

from tillroll.operators import customers, members, sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_bounds_reach_the_scan(tables_small):
    df = sales.orders_in_range(tables_small.shop_orders, "2025-03-01", "2025-03-31")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan


def test_scans_read_only_needed_columns(tables_small):
    plan = _plan(sales.payment_methods(tables_small))
    assert "ReadSchema: struct<payment_method:string,total_amount:decimal(12,2)>" in plan


def test_favorites_limit_per_customer_runs_before_the_shuffle(tables_small):
    plan = _plan(members.favorite_products(tables_small, 5))
    assert "WindowGroupLimit" in plan


def test_reports_built_on_a_sorted_one_do_not_sort(tables_small):
    for report in (customers.lifetime_vs_spend, customers.customer_summary):
        assert "rangepartitioning" not in _plan(report(tables_small))
