"""Invariants on generated data and independence from partitioning."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests import fixture as FX
from tests.oracle import rows_of_spark
from tillroll.operators import customers, generate, sales
from tillroll.sources.tables import load_tables


@pytest.fixture(scope="module")
def generated(spark, sf_tiny):
    base = load_tables(spark, sf_tiny)
    made, made_members = generate.generate_customers(base, 300, seed=11)
    # A shop made only of generated rows: its amounts are consistent by construction.
    shop = FX.shop(spark).replace(
        categories=base.categories, products=base.products, customers=made,
        members=made_members,
    )
    orders, lines = generate.generate_orders(shop, 2000, "2025-01-01", "2025-03-31", seed=11)
    return shop.replace(shop_orders=orders.cache(), order_items=lines.cache())


@pytest.mark.parametrize("build", [
    customers.customer_ranking, customers.customer_analysis,
    lambda t: sales.daily_sales(t),
])
def test_results_do_not_depend_on_partitioning(spark, odd_dir, build):
    t = load_tables(spark, odd_dir)
    spread = t.replace(**{n: t[n].repartition(13) for n in
                          ("customers", "shop_orders", "order_items", "products")})
    assert sorted(rows_of_spark(build(t)), key=str) == sorted(rows_of_spark(build(spread)), key=str)
