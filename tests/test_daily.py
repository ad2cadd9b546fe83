"""Daily KPI rules on small hand-made inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll import schemas
from tillroll.operators import daily

from tests.rows import LANDED, frame, orders, production, shops


def _fx(spark, rows):
    return frame(spark, schemas.FX_RATES, [{"base": "USD", "fetched_at": LANDED, **r} for r in rows])


def test_deductions_example(spark):
    df = orders(spark, [
        {"id": 1, "subtotal_price": "40", "total_price": "50", "total_discounts": "4",
         "refunds": [{"refund_line_items": [{"subtotal": "3"}]}]},
        {"id": 2, "subtotal_price": "60", "total_price": "70",
         "refunds": [{"refund_line_items": [{"subtotal": "2"}, {"subtotal": None}]}]},
    ])
    r = daily.daily_deductions(df, shops(spark), "2025-08-05", "2025-08-05").first()
    assert (r.shopify_discounts, r.shopify_refunds, r.shopify_fees) == (Decimal("-4.00"), Decimal("-5.00"),
                                                                        Decimal("4.08"))
    s = daily.daily_sales(df, shops(spark), "2025-08-05", "2025-08-05").first()
    assert (s.shopify_sales, s.shopify_orders, s.shopify_aov) == (Decimal("100.00"), 2, Decimal("50.00"))


def test_spine_zero_days_and_opened_on(spark):
    df = orders(spark, [{"id": 1, "created_at": "2025-08-03T10:00:00Z"}])
    shop_rows = [{"shop_id": 1, "domain": "a", "title": "A", "currency": "USD", "opened_on": dt.date(2025, 8, 1),
                  "position": 1},
                 {"shop_id": 2, "domain": "b", "title": "B", "currency": "EUR", "opened_on": dt.date(2025, 8, 3),
                  "position": 0}]
    got = daily.daily_sales(df, shops(spark, shop_rows), "2025-08-02", "2025-08-04").collect()
    assert sorted((r.shop_id, str(r.day), r.shopify_orders) for r in got) == [
        (1, "2025-08-02", 0), (1, "2025-08-03", 1), (1, "2025-08-04", 0), (2, "2025-08-03", 0), (2, "2025-08-04", 0)]


def test_new_and_returning(spark):
    df = orders(spark, [
        {"id": 1, "customer": {"id": 7}, "created_at": "2025-08-03T10:00:00Z"},
        {"id": 2, "customer": {"id": 7}, "created_at": "2025-08-03T12:00:00Z"},
        {"id": 3, "customer": {"id": 7}, "created_at": "2025-08-04T12:00:00Z"},
        {"id": 4, "customer": {"id": 8}, "created_at": "2025-08-04T12:00:00Z"},
        {"id": 5, "created_at": "2025-08-04T12:00:00Z"},
    ])
    got = {str(r.day): (r.new_customers, r.returning_customers)
           for r in daily.daily_new_returning(df, shops(spark), "2025-08-03", "2025-08-04").collect()}
    assert got == {"2025-08-03": (1, 0), "2025-08-04": (1, 1)}


def test_validation_rules(spark):
    assert _verdicts(spark, [("2025-08-05", "1000.00", 1)])["2025-08-05"] is None
    assert _verdicts(spark, [("2025-08-05", "1000.01", 1)])["2025-08-05"] == "suspicious_aov"
    assert _verdicts(spark, [("2025-08-05", "0", 1)])["2025-08-05"] == "suspicious_aov"
    got = _verdicts(spark, [("2025-08-04", "10", 1)], "2025-08-02", "2025-08-05")
    assert got == {"2025-08-02": None, "2025-08-03": None, "2025-08-04": None, "2025-08-05": "weekday_zero"}


def _verdicts(spark, rows, start="2025-08-05", end="2025-08-05"):
    df = orders(spark, [{"id": i, "created_at": f"{d}T10:00:00Z", "subtotal_price": s}
                        for i, (d, s, _) in enumerate(rows)])
    return {str(r.day): r.reject_reason for r in daily.validate_daily_sales(df, shops(spark), start, end).collect()}


def test_profit_example_and_rates(spark):
    ads = frame(spark, schemas.AD_INSIGHTS, [{"shop_id": 1, "day": dt.date(2025, 8, 5), "landed_at": LANDED,
                                              "data": [{"spend": "300", "actions": []}]}])
    prod = production(spark, [{"id": "p", "line_items": [{"product_id": "x", "quantity": 1, "cost": 45000}]}])
    df = orders(spark, [{"id": 1, "subtotal_price": "1500", "total_price": "1500"}])
    fx = _fx(spark, [{"day": dt.date(2025, 8, 4), "rates": {"EUR": Decimal("0.8")}}])
    r = daily.daily_profit(df, ads, prod, shops(spark), fx, "2025-08-05", "2025-08-05").first()
    assert (r.exchange_rate, r.meta_ad_spend_usd, r.profit_usd, r.profit_eur) == \
        (Decimal("0.800000"), Decimal("375.00"), Decimal("675.00"), Decimal("540.00"))
    fx0 = _fx(spark, [{"day": dt.date(2025, 8, 4), "rates": {"GBP": Decimal("0.7")}}])
    r0 = daily.daily_profit(df, ads, prod, shops(spark), fx0, "2025-08-05", "2025-08-05").first()
    assert (r0.exchange_rate, r0.meta_ad_spend_usd, r0.profit_usd, r0.profit_eur) == \
        (Decimal("0E-6"), Decimal("300.00"), Decimal("750.00"), Decimal("750.00"))


def test_rate_as_of_fallbacks(spark):
    fx = _fx(spark, [{"day": dt.date(2025, 8, 1), "rates": {"EUR": Decimal("0.9")}},
                     {"day": dt.date(2025, 8, 4), "rates": {"EUR": Decimal("0.8")}, "fetched_at": LANDED},
                     {"day": dt.date(2025, 8, 4), "rates": {"EUR": Decimal("0.7")},
                      "fetched_at": dt.datetime(2025, 8, 4, 9)}])
    got = {str(r.day): (str(r.rate_day), r.exchange_rate) for r in daily.fx_rate_as_of(fx, "2025-07-31", "2025-08-05")
           .collect()}
    assert got["2025-07-31"] == ("None", Decimal("1.000000"))
    assert got["2025-08-03"] == ("2025-08-01", Decimal("0.900000"))
    assert got["2025-08-05"] == ("2025-08-04", Decimal("0.800000"))


def test_roas_first_purchase_and_metrics(spark):
    ads = frame(spark, schemas.AD_INSIGHTS, [{"shop_id": 1, "day": dt.date(2025, 8, 5), "landed_at": LANDED,
                                              "data": [{"spend": "50", "impressions": "1000", "clicks": "10",
                                                        "actions": [{"action_type": "purchase", "value": "125"},
                                                                    {"action_type": "purchase", "value": "999"}]}]}])
    df = orders(spark, [{"id": 1}])
    r = daily.daily_ad_kpis(ads, df, shops(spark), "2025-08-05", "2025-08-05").first()
    assert (r.meta_roas, r.has_ads, r.meta_impressions) == (Decimal("2.50"), True, 1000)
    kpis = spark.createDataFrame([(1, dt.date(2025, 8, 5), Decimal("1500"), Decimal("0"), 0, Decimal("300"),
                                   Decimal("450"))], "shop_id long, day date, shopify_sales decimal(18,2), "
                                 "shopify_shipping decimal(18,2), shopify_orders long, meta_ad_spend decimal(18,2), "
                                 "printify_cogs decimal(18,2)")
    for column in ["shopify_aov", "new_customers", "returning_customers", "meta_impressions", "meta_clicks",
                   "meta_ctr", "meta_cpc", "meta_roas"]:
        from pyspark.sql import functions as F
        kpis = kpis.withColumn(column, F.lit(0))
    got = [r.metric_type for r in daily.to_platform_metrics(kpis).collect()]
    assert sorted(got) == ["Ad Spend", "COGS", "Revenue"]
