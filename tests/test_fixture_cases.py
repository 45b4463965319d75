"""Hand-checked answers on the small fixture shop."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests import fixture as FX
from tillroll.operators import customers as C
from tillroll.operators import identity as I
from tillroll.operators import members as M
from tillroll.operators import orders as O
from tillroll.operators import sales as S


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_trend_window_is_inclusive_and_open_ended(spark):
    t = FX.shop(spark)
    trend = S.sales_trend(t, FX.AS_OF, 30).collect()
    assert len(trend) == 4
    assert sum(r.order_count for r in trend) == 5
    assert sum(r.total_sales for r in trend) == Decimal("276.75")
    assert dt.date(2025, 4, 1) in [r.order_date for r in trend]


def test_executive_summary(spark):
    r = S.executive_summary(FX.shop(spark), FX.AS_OF).first()
    assert r.total_revenue == Decimal("316.75")
    assert (r.total_orders, r.total_customers, r.active_customers, r.total_products) == (6, 5, 3, 4)
    assert r.orders_last_7_days == 4 and r.revenue_last_7_days == Decimal("185.25")


def test_lifetime_counts_whole_days(spark):
    got = {r.customer_id: (r.customer_lifetime_days, r.total_spent)
           for r in C.customer_analysis(FX.shop(spark)).collect()}
    assert got[1][0] == 6
    assert got[2][0] == 0 and got[3][0] == 0
    assert got[4] == (0, None) and got[5] == (0, None)


def test_customer_report_fills_zeros(spark):
    got = {r.customer_id: r for r in C.customer_report(FX.shop(spark)).collect()}
    assert got[4].order_count == 0 and got[4].total_spent == Decimal("0.00")
    assert got[4].avg_order_value == 0.0 and got[4].last_order_date is None


def test_type_stats_round_half_even(spark):
    got = {r.customer_type: r for r in C.customer_type_stats(FX.shop(spark)).collect()}
    assert (got["member"].avg_spending, got["member"].customers_with_spend) == (131.5, 1)
    assert got["member"].avg_order_count == 1.0
    assert (got["regular"].avg_spending, got["regular"].customers_with_spend) == (92.62, 2)
    assert got["regular"].avg_order_count == 1.33


def test_favorites_count_lines(spark):
    favs = M.favorite_products(FX.shop(spark), 5).where("customer_id = 2").orderBy("position")
    assert [(r.name, r.total_quantity, r.line_count) for r in favs.collect()] == [
        ("Flat White", 3, 2),
        ("Espresso", 2, 1),
    ]


def test_most_popular_is_by_revenue(spark):
    r = S.payment_summary(FX.shop(spark)).first()
    assert r.most_popular == "card"


def test_member_by_id_left_join(spark):
    got = {r.customer_id: r.date_of_birth for r in I.member_by_id(FX.shop(spark)).collect()}
    assert got == {2: dt.date(1991, 2, 3), 4: None}


def _lookups(spark, reqs):
    return FX.shop(spark, identity_checks=[(i, FX.RECEIVED, *r) for i, r in enumerate(reqs, 1)])


def test_verification_status_cases(spark):
    t = _lookups(
        spark,
        [
            ("Ada Wong", "wrong@x.test", "222"),
            ("émile roy", None, None),
            ("", None, None),
            ("ada wong", None, None),
            ("Ada Wong", None, "222"),
            ("Ada Wong", "ada@x.test", None),
        ],
    )
    got = {r.request_id: (r.status, r.customer_id, r.candidate_count)
           for r in I.verification_status(t).collect()}
    assert got == {
        1: ("mismatch", None, 1),
        2: ("not_found", None, 0),
        3: ("name_required", None, None),
        4: ("requires_verification", None, 1),
        5: ("verified", 2, 1),
        6: ("verified", 2, 1),
    }


def test_match_customer_prefers_members(spark):
    t = _lookups(spark, [("ada wong", None, None), ("Ada Wong", "ada@x.test", None),
                        ("Ada Wong", "nobody@x.test", None)])
    got = {r.request_id: (r.customer_id, r.matched_by) for r in I.match_customer(t).collect()}
    assert got == {1: (2, "name"), 2: (2, "name_email"), 3: (None, "name_email")}


def _intake(spark, bodies):
    reqs = [FX.order_request(i, b) for i, b in enumerate(bodies, 1)]
    return FX.shop(spark, order_requests=reqs)


def test_resolution_rules(spark):
    t = _intake(
        spark,
        [
            {"customer_name": "Ada Wong", "customer_phone": "111", "items": [{"product_id": 1}]},
            {"customer_name": "Ada Wong", "items": [{"product_id": 1}]},
            {"customer_name": "Bo Li", "items": [{"product_id": 1}]},
            {"customer_name": "Ada Wong", "force_regular": True, "items": [{"product_id": 1}]},
        ],
    )
    out = O.order_intake(t)
    got = {r.request_id: (r.status, r.customer_id) for r in out["results"].collect()}
    assert got[1] == ("placed", 2)
    assert got[2] == ("verification_required", None)
    assert got[3] == ("placed", 6)
    assert got[4] == ("placed", 7)


def test_payment_choice(spark):
    t = _intake(
        spark,
        [
            {"customer_id": 2, "items": [{"product_id": 1, "quantity": 1}]},
            {"customer_id": 4, "items": [{"product_id": 1, "quantity": 1}]},
            {"customer_id": 4, "payment_method": "alipay", "items": [{"product_id": 1}]},
        ],
    )
    got = {r.request_id: (r.payment_method, r.source) for r in O.resolve_payment(t).collect()}
    assert got == {1: ("card", "preference"), 2: ("cash", "default"), 3: ("alipay", "stated")}


def test_unknown_product_rejects_order_but_keeps_customer(spark):
    t = _intake(
        spark,
        [{"customer_name": "New Person", "customer_email": "new@x.test",
          "items": [{"product_id": 1, "quantity": 2}, {"product_id": 99, "quantity": 1}]}],
    )
    out = O.order_intake(t)
    res = out["results"].first()
    assert res.status == "rejected" and res.customer_id == 6 and res.order_id is None
    assert out["order_items"].count() == 0
    assert [r.customer_id for r in out["customers"].collect()] == [6]


def test_placed_order_prices_from_catalog(spark):
    t = _intake(
        spark,
        [{"customer_id": 5, "items": [{"product_id": 2, "quantity": 2, "price": 1},
                                      {"product_id": 3, "quantity": 1},
                                      {"product_id": 2, "quantity": 1}]}],
    )
    out = O.order_intake(t)
    res = out["results"].first()
    assert res.status == "placed" and res.order_id == 7
    assert res.total_amount == Decimal("106.75") and res.line_count == 3
    lines = rows(out["order_items"], "order_item_id", "product_id", "line_amount")
    assert lines == [(8, 2, Decimal("61.00")), (9, 3, Decimal("15.25")), (10, 2, Decimal("30.50"))]


def test_empty_and_malformed_requests(spark):
    t = _intake(spark, [{"customer_id": 1, "items": []}, '{"customer_id": 1, "items": [',
                        {"customer_id": 1}])
    got = {r.request_id: r.status for r in O.order_intake(t)["results"].collect()}
    assert got == {1: "empty_cart", 2: "malformed", 3: "empty_cart"}
