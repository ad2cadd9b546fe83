"""Features of the repeat-purchase model on made-up orders."""

from __future__ import annotations

import datetime as dt

from tests import rows
from tillroll.operators import orders
from tillroll.operators.propensity import customer_features


def test_refunds_after_the_snapshot_are_not_seen(spark):
    refund = lambda day: [{"created_at": f"{day}T09:00:00Z"}]
    landed = rows.orders(spark, [
        {"id": 1, "customer": {"id": 7}, "created_at": "2025-08-01T10:00:00Z", "refunds": refund("2025-08-03")},
        {"id": 2, "customer": {"id": 7}, "created_at": "2025-08-02T10:00:00Z", "refunds": refund("2025-08-09")},
        {"id": 3, "customer": {"id": 8}, "created_at": "2025-08-02T10:00:00Z", "refunds": None},
    ])
    history = orders.with_attributes(orders.financial_orders(landed))
    share = lambda day: sorted(r.refund_share for r in customer_features(history, dt.date(2025, 8, day)).collect())
    assert share(5) == [0.0, 0.5]
    assert share(10) == [0.0, 1.0]
