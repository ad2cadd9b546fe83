"""What products and won customers bring in, on hand-made orders (all invented)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillroll import schemas
from tillroll.operators import analytics

from tests.rows import frame, orders, production


def test_orders_are_shared_among_their_lines(spark):
    line = lambda product, price, quantity=None: {"product_id": product, "price": price, "quantity": quantity}
    landed = orders(spark, [
        {"id": 1, "total_price": "90", "line_items": [line(10, "10", 2), line(11, "40")]},
        {"id": 2, "total_price": "8", "line_items": [line(10, "free"), line(99, None, 3)]},
        {"id": 3, "total_price": "5"}])
    made = production(spark, [{"id": "a", "metadata": {"shop_order_id": "1"}, "line_items": [{"cost": 3000, "quantity": 1}]}])
    products = frame(spark, schemas.SHOP_PRODUCTS, [
        {"id": i, "shop_id": 1, "title": f"Shirt {i}", "created_at": dt.datetime(2025, 1, 1)} for i in (10, 11)])
    found = {r.product_id: tuple(r)[2:] for r in analytics.product_profit(landed, made, products).collect()}
    assert found == {10: ("Shirt 10", 2, 3, pytest.approx(34), pytest.approx(10), pytest.approx(24), pytest.approx(4)),
                     11: ("Shirt 11", 1, 1, pytest.approx(60), pytest.approx(20), pytest.approx(40), 0),
                     None: (None, 2, 3, pytest.approx(9), 0, pytest.approx(9), pytest.approx(9))}


def _sold(id, day, customer, total, source=None, **more):
    return {"id": id, "created_at": f"{day}T10:00:00Z", "customer": {"id": customer} if customer else None, "total_price": total,
            "landing_site": f"/?utm_source={source}&utm_medium=cpc&utm_campaign=spring" if source else None, **more}


def test_customers_count_for_the_source_that_won_them(spark):
    landed = orders(spark, [
        _sold(1, "2025-01-01", 7, "10", "news"), _sold(2, "2025-02-01", 7, "20", "other"),
        # Exactly 90 days after the first order, and so outside the period.
        _sold(3, "2025-04-01", 7, "40"), _sold(4, "2025-01-05", 8, "5", "news"),
        # Too young to be judged, and a guest.
        _sold(5, "2025-04-02", 9, "99", "news"), _sold(6, "2025-06-01", None, "1", "news")])
    row, = [r for r in analytics.acquired_customer_value(landed).collect()]
    assert (row.utm_campaign, row.customers, row.repeat_customers) == ("spring", 2, 1)
    assert (row.first_revenue, row.revenue, row.revenue_per_customer) == (Decimal("15.00"), Decimal("35.00"), Decimal("17.50"))


def test_campaign_sums(spark):
    landed = orders(spark, [
        _sold(1, "2025-01-01", 7, "10", "news", total_discounts="1"), _sold(2, "2025-01-02", 7, "20", "news"),
        _sold(3, "2025-01-03", None, "5", "news"), _sold(4, "2025-01-03", 8, "7", "news", shipping_lines=[{"price": "bad"}])])
    row, = analytics.campaign_performance(landed).collect()
    assert (row.orders, row.revenue, row.net_revenue) == (3, Decimal("35.00"), Decimal("34.00"))
    assert (row.new_customer_orders, row.guest_orders) == (1, 1)
