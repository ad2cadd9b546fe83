"""Live daily tables over several runs: late, superseding and invalid landings correct the days they touch."""

from __future__ import annotations

import datetime as dt

from tests.rows import orders, production
from tillroll.streaming import live


def _landed(day: int) -> dt.datetime:
    return dt.datetime(2025, 8, day, 12)


def _order(id_, landed, created, subtotal="40.00", customer=7):
    created = f"2025-08-{created:02}T10:00:00Z" if created else "unreadable"
    return {"id": id_, "landed_at": _landed(landed), "created_at": created, "subtotal_price": subtotal,
            "customer": {"id": customer} if customer else None}


# Made-up orders of one shop. The second run restates order 1 and brings a late first order of its customer; the
# third brings an outdated landing of order 1 and one that makes order 2 unusable.
RUNS = [[_order(1, 10, 5), _order(1, 9, 5, "99.00"), _order(2, 10, 6), _order(4, 10, 6, customer=None)],
        [_order(1, 11, 5, "30.00"), _order(3, 11, 4)],
        [_order(1, 8, 2, "77.00"), _order(2, 12, None)]]


def _tables_after_runs(make, runs, folder, run, current):
    """The table after every run, as rows of (day of August, figures...)."""
    tables = []
    for i, rows in enumerate(runs):
        make(rows).write.parquet(f"{folder}/landing/{i}")
        run(f"{folder}/landing/*", f"{folder}/out", f"{folder}/checkpoint")
        tables.append(sorted((r.day.day, *(float(v) for v in r[2:])) for r in current(f"{folder}/out").collect()))
    return tables


def _state_operators(spark, checkpoint):
    return {r.operatorName for r in spark.read.format("state-metadata").load(checkpoint).collect()}


def test_daily_sales_follow_late_and_superseding_orders(spark, tmp_path):
    tables = _tables_after_runs(
        lambda rows: orders(spark, rows), RUNS, tmp_path, lambda *paths: live.run_daily_sales_stream(spark, *paths),
        lambda out: live.current_daily_sales(spark, out).select("shop_id", "day", "shopify_sales", "shopify_orders"))
    assert tables == [[(5, 40, 1), (6, 80, 2)], [(4, 40, 1), (5, 30, 1), (6, 80, 2)], [(4, 40, 1), (5, 30, 1), (6, 40, 1)]]
    # Spark's own aggregation keeps the state: a Python call per order would take hours over millions of orders.
    assert _state_operators(spark, f"{tmp_path}/checkpoint") == {"stateStoreSave"}


def test_production_costs_follow_superseding_orders(spark, tmp_path):
    def landing(id_, landed, price, created="2025-08-05 10:00:00+00:00"):
        return {"id": id_, "landed_at": _landed(landed), "total_tax": price, "created_at": created}

    runs = [[landing("a", 10, 500), landing("b", 10, 700)],
            [landing("a", 11, 600, "2025-08-06 10:00:00+00:00"), landing("b", 9, 100)], [landing("b", 12, 700, "unreadable")]]
    tables = _tables_after_runs(lambda rows: production(spark, rows), runs, tmp_path,
                                lambda *paths: live.run_production_cost_stream(spark, *paths),
                                lambda out: live.current_production_costs(spark, out))
    assert tables == [[(5, 12)], [(5, 7), (6, 6)], [(6, 6)]]
    assert _state_operators(spark, f"{tmp_path}/checkpoint") == {"stateStoreSave"}


def test_late_first_order_makes_later_days_returning(spark, tmp_path):
    tables = _tables_after_runs(lambda rows: orders(spark, rows), RUNS, tmp_path,
                                lambda *paths: live.run_new_returning_streams(spark, *paths),
                                lambda out: live.current_new_returning(spark, out))
    assert tables == [[(5, 1, 0), (6, 0, 1)], [(4, 1, 0), (5, 0, 1), (6, 0, 1)], [(4, 1, 0), (5, 0, 1)]]
    for stream in ("orders", "customers"):
        assert _state_operators(spark, f"{tmp_path}/checkpoint/{stream}") == {"stateStoreSave"}
