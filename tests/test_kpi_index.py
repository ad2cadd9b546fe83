"""KPIs kept up to date landing by landing equal those computed from the whole input."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll import schemas
from tillroll.operators.kpi_index import KpiIndex

from tests.rows import frame, orders, production, shops


def _at(day, hour=12):
    return dt.datetime(2025, 8, day, hour)


def _order(id, day, landed, customer=None, price="40.00", **more):
    return {"id": id, "created_at": f"2025-08-{day:02}T10:00:00Z", "landed_at": landed, "subtotal_price": price,
            "customer": None if customer is None else {"id": customer}, **more}


def _tables(spark):
    """Made-up landings over three runs, with late, repeated, moved and withdrawn records."""
    landed = orders(spark, [
        _order(1, 5, _at(5), 7), _order(2, 6, _at(6), 7), _order(3, 7, _at(7), 8), _order(4, 7, _at(7)), _order(4, 7, _at(7)),
        # Second run: an earlier order of customer 7, a restated order and one that can't be used any more.
        _order(5, 3, _at(8), 7), _order(2, 6, _at(8), 7, "55.00"), _order(3, 7, _at(8), 8, "N/A"),
        # Third run: the first order moves to another day, an old landing comes again.
        _order(5, 8, _at(9), 7), _order(2, 6, _at(9, 1), 7, "1.00", refunds=[{"refund_line_items": [{"subtotal": "0.50"}]}]),
        _order(6, 6, _at(9), 9, shipping_lines=[{"price": "bad"}])])
    prints = production(spark, [
        {"id": "a", "created_at": "2025-08-05 10:00:00+00:00", "landed_at": _at(5), "line_items": [{"cost": 500, "quantity": 1}]},
        {"id": "a", "created_at": "2025-08-06 10:00:00+00:00", "landed_at": _at(9), "line_items": [{"cost": 700, "quantity": 1}]}])
    rates = frame(spark, schemas.FX_RATES, [
        {"day": dt.date(2025, 8, d), "base": "USD", "rates": {"EUR": Decimal(r)}, "fetched_at": _at(d)}
        for d, r in ((4, "0.9"), (8, "0.8"))])
    ads = frame(spark, schemas.AD_INSIGHTS, [
        {"shop_id": 1, "day": dt.date(2025, 8, 5), "landed_at": _at(d), "data": [{"spend": s, "impressions": "10", "clicks": "1", "ctr": "1", "cpc": "1"}]}
        for d, s in ((6, "5.00"), (9, "6.00"))])
    return landed, ads, prints, shops(spark), rates


def test_only_days_that_can_change_are_named(spark, tmp_path):
    index, none = KpiIndex(spark, str(tmp_path / "index")), production(spark, [])
    index.update(0, orders(spark, [_order(i, day, _at(9), 7) for i, day in enumerate((5, 6, 7, 8))]), none)
    # A late first order changes its own day and the day on which its customer seemed new.
    late = orders(spark, [_order(9, 3, _at(10), 7)])
    assert index.update(1, late, none) == [dt.date(2025, 8, 3), dt.date(2025, 8, 5)]
    assert index.update(2, late, none) == []
    row, = index.frame([dt.date(2025, 8, 5)], shops(spark), _tables(spark)[1], _tables(spark)[4]).collect()
    assert (row.new_customers, row.returning_customers) == (0, 1)
