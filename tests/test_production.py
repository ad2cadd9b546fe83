"""Production-cost rules on small hand-made production orders."""

from __future__ import annotations

from decimal import Decimal

from tillroll.operators import fulfillment as ops

from tests.rows import production, shops


def test_margins_example(spark):
    df = production(spark, [{"id": "a", "total_price": 5000, "total_tax": 200,
                             "line_items": [{"product_id": "p1", "quantity": 2, "cost": 1000, "shipping_cost": 300}]}])
    r = ops.fulfillment_margins(df).first()
    assert (r.product_cogs, r.shipping_cogs, r.total_cogs, r.gross_profit, r.net_profit) == \
        (Decimal("20.00"), Decimal("6.00"), Decimal("28.00"), Decimal("30.00"), Decimal("22.00"))
    assert (r.gross_margin, r.net_margin, r.average_item_cost) == (Decimal("60.0"), Decimal("44.0"), Decimal("20.00"))


def test_margins_defaults_and_no_revenue(spark):
    df = production(spark, [{"id": "b", "line_items": [{"product_id": "p", "quantity": None, "cost": 250},
                                                       {"product_id": "q", "quantity": 3, "cost": None}]},
                            {"id": "c"}])
    rows = {r.production_id: r for r in ops.fulfillment_margins(df).collect()}
    assert rows["b"].product_cogs == Decimal("2.50") and rows["b"].gross_margin == Decimal("0.0")
    assert rows["b"].average_item_cost == Decimal("1.25")
    assert rows["c"].average_item_cost == Decimal("0.00") and rows["c"].total_cogs == Decimal("0.00")


def test_lead_time_ratings(spark):
    base = "2025-08-01 00:00:00+00:00"
    sent = {"h24": "2025-08-02 00:00:00+00:00", "h24_01": "2025-08-02 00:00:36+00:00",
            "h72": "2025-08-04 00:00:00+00:00", "h73": "2025-08-04 01:00:00+00:00",
            "neg": "2025-07-31 23:00:00+00:00", "zero": base, "none": None, "bad": "soon"}
    df = production(spark, [{"id": k, "created_at": base, "sent_to_production_at": v} for k, v in sent.items()])
    got = {r.production_id: (r.lead_time_hours, r.provider_performance, r.processing_status)
           for r in ops.production_lead_time(df).collect()}
    assert got["h24"] == (Decimal("24.0"), "fast", "complete")
    assert got["h24_01"] == (Decimal("24.0"), "average", "complete")
    assert got["h72"][1] == "average" and got["h73"][1] == "slow"
    assert got["neg"] == (Decimal("-1.0"), "fast", "complete")
    assert got["zero"] == (Decimal("0.0"), "fast", "complete")
    assert got["none"] == (None, "unknown", "pending")
    assert got["bad"] == (None, "unknown", "complete")


def test_categories_providers_destinations(spark):
    df = production(spark, [
        {"id": "s", "line_items": [{"product_id": "p1", "title": "Cosy Sweatshirt", "print_provider_id": 39}],
         "address_to": {"first_name": " Ana", "last_name": None, "country": "US"}},
        {"id": "m", "line_items": [{"product_id": "", "title": "Hat", "print_provider_id": 5},
                                   {"product_id": "p2", "title": "Steel Mug", "print_provider_id": 777}],
         "address_to": {"country": "us", "region": "CA"}},
        {"id": "o", "line_items": [{"product_id": "abcdefghij", "title": None, "print_provider_id": None}],
         "address_to": {"country": ""}},
        {"id": "n"},
    ])
    cat = {r.production_id: (r.product_titles, r.primary_category) for r in ops.primary_category(df).collect()}
    assert cat == {"s": (["Cosy Sweatshirt"], "shirt"), "m": (["Steel Mug"], "shirt"),
                   "o": (["Product abcdefgh"], "other"), "n": ([], "other")}
    prov = {r.production_id: (r.print_provider, r.provider_name) for r in ops.provider_lookup(df).collect()}
    assert prov == {"s": ("39", "Printful"), "m": ("777", "Provider 777"), "o": ("", "Provider "),
                    "n": ("", "Provider ")}
    dest = {r.production_id: (r.customer_name, r.customer_country, r.customer_state, r.shipping_zone)
            for r in ops.shipping_destination(df).collect()}
    assert dest == {"s": ("Ana", "US", "", "domestic"), "m": ("Unknown", "us", "CA", "international"),
                    "o": ("Unknown", "", "", "unknown"), "n": ("Unknown", "Unknown", "", "unknown")}


def test_fulfillment_record_defaults(spark):
    df = production(spark, [{"id": "x", "line_items": [{"product_id": "p", "title": "Mug"}]}])
    r = ops.fulfillment_facts(df, shops(spark)).first()
    assert (r.status, r.fulfillment_type, r.order_type, r.shipping_method, r.shop_name) == \
        ("unknown", "ordinary", "regular", "standard", "Shop")
    assert (r.sent_to_production, r.shopify_order_id, r.blueprint_ids, r.variant_count) == ("", "", [""], 1)


def test_daily_cost_options(spark):
    from tillroll.operators.fulfillment import daily_cost_totals
    df = production(spark, [{"id": "a", "total_tax": 200, "sent_to_production_at": "2025-08-09 10:00:00+00:00",
                             "line_items": [{"product_id": "p", "quantity": 1, "cost": 2000, "shipping_cost": 600}]}])
    assert daily_cost_totals(df).first().printify_cogs == Decimal("28.00")
    assert daily_cost_totals(df, include_shipping=False).first().printify_cogs == Decimal("20.00")
    assert daily_cost_totals(df, include_shipping=False, include_tax=True).first().printify_cogs == Decimal("22.00")
    assert str(daily_cost_totals(df, date_field="fulfilled_at").first().day) == "2025-08-09"
    import pytest
    with pytest.raises(ValueError):
        daily_cost_totals(df, date_field="shipped_at")
