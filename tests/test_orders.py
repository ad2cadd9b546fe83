"""Order rules on small hand-made orders (all names, e-mails and ids are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.operators import orders as ops
from tillroll.sources import shop_orders as source

from tests.rows import orders


def test_business_day_boundary(spark):
    df = orders(spark, [{"id": 1, "created_at": "2025-08-05T21:59:59Z"},
                        {"id": 2, "created_at": "2025-08-05T22:00:00Z"},
                        {"id": 3, "created_at": "2025-08-06T00:30:00+02:00"}])
    days = {r.order_id: r.day for r in ops.business_day(df).collect()}
    assert days == {1: dt.date(2025, 8, 5), 2: dt.date(2025, 8, 6), 3: dt.date(2025, 8, 6)}
    assert {r.order_id for r in ops.business_day(df, "2025-08-06", "2025-08-06").collect()} == {2, 3}


def test_latest_landing_decides_and_reasons_are_ordered(spark):
    later = dt.datetime(2025, 8, 11)
    df = orders(spark, [
        {"id": 1, "subtotal_price": "10.00"},
        {"id": 1, "subtotal_price": "N/A", "landed_at": later},        # newest landing is invalid
        {"id": 2, "created_at": "yesterday", "subtotal_price": "x"},   # first failing test wins
        {"id": 3, "total_tax": ""},
        {"id": 4, "total_discounts": "1,50"},
        {"id": 5, "total_price": " 12.345 "},                          # padded, rounded half-up
    ])
    reasons = {r.order_id: r.reject_reason for r in source.quarantine_shop_orders(df).collect()}
    assert reasons == {1: "bad_subtotal", 2: "bad_created_at", 3: "bad_tax", 4: "bad_discount"}
    valid = source.read_shop_orders(df).collect()
    assert [(r.order_id, r.total) for r in valid] == [(5, Decimal("12.35"))]


def test_financials_and_bad_shipping(spark):
    df = orders(spark, [
        {"id": 1, "total_price": "50.00", "total_discounts": "4.00",
         "shipping_lines": [{"price": "3.50"}, {"price": None}, {"price": "1.25"}]},
        {"id": 2, "shipping_lines": [{"price": "free"}]},
    ])
    rows = {r.order_id: r for r in ops.order_financials(df).collect()}
    assert set(rows) == {1}
    assert rows[1].shipping_cost == Decimal("4.75") and rows[1].net_revenue == Decimal("46.00")


def test_customer_identity_fallbacks(spark):
    df = orders(spark, [
        {"id": 1, "customer": {"id": 9, "email": "", "first_name": " Ana ", "last_name": None},
         "contact_email": "Ana@Example.org ", "order_number": 11},
        {"id": 2, "shipping_address": {"name": "Bo Li"}, "email": "bo@example.org"},
        {"id": 3, "shipping_address": {"first_name": "Cy", "last_name": ""}},
        {"id": 4, "order_number": 77},
    ])
    got = {r.order_id: (r.customer_email, r.customer_name) for r in ops.customer_identity(df).collect()}
    assert got == {1: ("Ana@Example.org ", "Ana"), 2: ("bo@example.org", "Bo Li"), 3: ("", "Cy"),
                   4: ("", "Guest Customer #77")}


def test_processing_days_floor_and_first_success_only(spark):
    df = orders(spark, [
        {"id": 1, "fulfillments": [{"status": "success", "created_at": "2025-08-07T09:00:00Z"}]},   # 47 h
        {"id": 2, "fulfillments": [{"status": "success", "created_at": "2025-08-05T09:00:00Z"}]},   # -1 h
        {"id": 3, "fulfillments": [{"status": "success", "created_at": None},
                                   {"status": "success", "created_at": "bad"},
                                   {"status": "success", "created_at": "2025-08-09T10:00:00Z"}]},
    ])
    got = {r.order_id: r.processing_days for r in ops.processing_days(df).collect()}
    assert got == {1: 1, 2: -1, 3: 0}


def test_value_tiers(spark):
    df = orders(spark, [{"id": i, "total_price": p} for i, p in enumerate(["29.99", "30", "80", "80.01", "-5"])])
    got = [r.aov_category for r in ops.order_value_tier(df).orderBy("order_id").collect()]
    assert got == ["Low", "Medium", "Medium", "High", "Low"]


def test_customer_type_ties_and_guests(spark):
    df = orders(spark, [
        {"id": 1, "customer": {"id": 5}, "created_at": "2025-08-05T10:00:00Z"},
        {"id": 2, "customer": {"id": 5}, "created_at": "2025-08-05T10:00:00Z"},
        {"id": 3, "customer": {"id": 5}, "created_at": "2025-08-06T10:00:00Z"},
        {"id": 4, "customer": {"id": 0}},
        {"id": 5, "customer": {"id": 5}, "shop_id": 2, "created_at": "2025-08-07T10:00:00Z"},
    ])
    got = {r.order_id: r.customer_type for r in ops.customer_type(df).collect()}
    assert got == {1: "New Customer", 2: "New Customer", 3: "Returning Customer", 4: "Guest", 5: "New Customer"}


def test_tags_and_categories(spark):
    from tests.rows import frame
    from tillroll import schemas
    products = frame(spark, schemas.SHOP_PRODUCTS, [
        {"id": 10, "shop_id": 1, "title": "T", "product_type": "Tee", "tags": "a, b,c, a"},
        {"id": 11, "shop_id": 1, "title": "G", "product_type": "", "tags": "Gift, gift,  "},
    ])
    df = orders(spark, [
        {"id": 1, "tags": "x, y,  z", "line_items": [{"product_id": 10}, {"product_id": 11}, {"product_id": None},
                                                     {"product_id": 99}]},
        {"id": 2, "tags": "", "line_items": [{"product_id": 99}]},
    ])
    cats = {r.order_id: r.product_categories for r in ops.order_product_categories(df, products).collect()}
    assert cats == {1: ["Gift", "Tee", "a", "b,c", "gift"], 2: []}
    tags = {r.order_id: r.tags for r in ops.order_attributes(df).collect()}
    assert tags == {1: ["x", "y", " z"], 2: []}


def test_customer_type_with_repeated_landings_in_history(spark):
    landed_twice = [{"id": 1, "customer": {"id": 5}}, {"id": 1, "customer": {"id": 5},
                                                      "landed_at": dt.datetime(2025, 8, 12)}]
    history = source.assess_orders(orders(spark, landed_twice))
    single = source.valid_orders(orders(spark, landed_twice))
    typed = ops.with_customer_type(single, history)
    assert typed.count() == 1 and typed.first().customer_type == "New Customer"
