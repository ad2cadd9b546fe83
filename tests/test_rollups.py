"""Roll-ups over small hand-made rows with expected values."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from tillroll import schemas
from tillroll.operators import analytics, anomalies, daily, quality
from tillroll.plans import queries
from tillroll.sources.tables import Tables

from tests.rows import LANDED, frame, orders, shops


def _rates(spark, *days):
    return frame(spark, schemas.FX_RATES, [{"day": dt.date(2025, 8, d), "base": "USD", "fetched_at": LANDED,
                                            "rates": {"EUR": Decimal("0.5")}} for d in days])


def test_products_bought_together(spark):
    a, b, gone = 1, 2, 3
    baskets = [[a, b]] * 3 + [[a, gone]] + [[b, b]] * 2 + [[None]] + [[]] * 3
    df = orders(spark, [{"id": i, "line_items": [{"product_id": p} for p in basket]} for i, basket in enumerate(baskets)])
    products = frame(spark, schemas.SHOP_PRODUCTS, [{"id": a, "shop_id": 1}, {"id": b, "shop_id": 1}])
    assert [tuple(r) for r in analytics.products_bought_together(df, products).collect()] == [(1, a, b, 4, 5, 3, 1.5)]


def test_every_pair_of_a_long_order_counts(spark):
    df = orders(spark, [{"id": 1, "line_items": [{"product_id": p} for p in range(150)]}])
    products = frame(spark, schemas.SHOP_PRODUCTS, [{"id": p, "shop_id": 1} for p in range(150)])
    assert analytics.products_bought_together(df, products).count() == 150 * 149 // 2


def test_ad_payback(spark):
    df = orders(spark, [
        {"id": 1, "referring_site": "https://facebook.com/x", "source_name": "web", "customer": {"id": 5}},
        {"id": 2, "landing_site": "/?utm_source=Instagram", "source_name": "web", "total_price": "30"},
        {"id": 3, "source_name": "web"}])
    ads = frame(spark, schemas.AD_INSIGHTS, [{"shop_id": 1, "day": dt.date(2025, 8, 5), "landed_at": LANDED, "data": [
        {"spend": "20", "actions": [{"action_type": "purchase", "value": "50"}]}]}])
    row, = analytics.ad_payback(df, ads, shops(spark), _rates(spark, 1)).collect()
    assert row.asDict() == {
        "shop_id": 1, "month": dt.date(2025, 8, 1), "ad_spend": Decimal("20.00"), "ad_spend_usd": Decimal("40.00"),
        "reported_value": Decimal("50.00"), "reported_roas": Decimal("2.50"), "traced_orders": 2,
        "traced_revenue": Decimal("80.00"), "traced_roas": Decimal("2.00"), "new_customers": 1,
        "cost_per_new_customer": Decimal("40.00")}


def test_rate_history_ages(spark):
    def ages(max_age):
        rows = daily.fx_rate_history(orders(spark, []), shops(spark), _rates(spark, 8), "2025-08-07", "2025-08-11", max_age)
        return [(r.day.day, r.rate_age_days, r.stale) for r in sorted(rows.collect(), key=lambda r: r.day)]
    assert ages(2) == [(7, None, True), (8, 0, False), (9, 1, False), (10, 2, False), (11, 3, True)]
    assert ages(3)[-1] == (11, 3, False)


def test_unusual_days_finds_the_odd_day_only(spark):
    first = dt.date(2025, 1, 1)
    rows = [(shop, first + dt.timedelta(i), float(level * (3 if i % 7 == 5 else 1) + i % 3 + i * level // 200))
            for shop, level in ((1, 10), (2, 5000)) for i in range(150)]
    rows[120] = (1, rows[120][1], 90.0)
    rows[150 + 130] = (2, rows[280][1], 0.0)
    days = spark.createDataFrame(rows, "shop_id long, day date, sales double")
    found = anomalies.unusual_days(days, ["sales"]).collect()
    assert {(r.shop_id, r.day, r.score > 0) for r in found} == {(1, rows[120][1], True), (2, rows[280][1], False)}


def test_quarantine_records_match_the_summary_and_keep_content(spark, sf0001):
    t = Tables(spark, sf0001)
    sources = (t.shop_orders, t.production_orders, t.ad_insights, t.payout_responses)
    records = quality.quarantine_records(*sources).collect()
    counts = {}
    for r in records:
        counts[r.source, r.reason] = counts.get((r.source, r.reason), 0) + 1
        assert r.raw and r.record_key
    assert counts == {(r.source, r.reason): r.quarantined for r in quality.quarantine_summary(*sources).collect()}
    assert len({(r.source, r.record_key) for r in records}) == len(records)
    landed = {str(r.id): r for r in t.shop_orders.collect()}
    for r in records:
        if r.source == "shop_orders":
            raw = json.loads(r.raw)
            assert set(raw) == set(schemas.SHOP_ORDERS.fieldNames()) and raw["email"] == landed[r.record_key].email


def test_response_files(spark, tmp_path):
    """Made-up response files: one good ad day landed twice, one bad one, a blank and a cut-off line."""
    def ad(day, landed, spend):
        return json.dumps({"shop_id": 1, "day": day, "landed_at": landed, "response": {"data": [{"spend": spend}]}})
    (tmp_path / "ads.jsonl").write_text("\n".join([
        ad("2025-08-02", "2025-08-03T00:00:00.000002Z", "7.5"), ad("2025-08-02", "2025-08-03T00:00:00.000001Z", "1"), "",
        ad("2025-08-03", "2025-08-04T00:00:00.000000Z", "n/a"), '{"shop_id": 1, "day": "2025-']))
    (tmp_path / "rates.jsonl").write_text(
        '{"day":"2025-08-01","fetched_at":"2025-08-01T05:00:00Z","response":{"base":"USD","rates":{"EUR":0.912345}}}\n \n{"da')
    aside = str(tmp_path / "aside")
    row, = queries.load_ad_and_rate_files(spark, str(tmp_path / "ads.jsonl"), str(tmp_path / "rates.jsonl"), aside).collect()
    assert (row.day.day, row.spend, row.exchange_rate) == (2, Decimal("7.50"), Decimal("0.912345"))
    assert spark.read.parquet(f"{aside}/lines").count() == 2
    assert spark.read.parquet(f"{aside}/ad_insights").count() == 1
