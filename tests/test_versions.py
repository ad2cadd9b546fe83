"""Status histories, the audit of stored pages and loading reports against plain Python over all versions."""

from __future__ import annotations

import datetime as dt
import json

from tillroll import schemas
from tillroll.operators import run_reports, versions
from tillroll.sources.tables import Tables

from tests.test_payouts import MONEY_FIELDS
from tests.rows import frame, orders, production


def at(day, hour=0):
    return dt.datetime(2025, 8, day, hour)


def _body(*nodes):
    """A made-up payout response with nodes of (id, status)."""
    amount = {"amount": "1.00", "currencyCode": "EUR"}
    summary = dict.fromkeys(MONEY_FIELDS, amount)
    return json.dumps({"data": {"shopifyPaymentsAccount": {"payouts": {"edges": [
        {"node": {"id": f"g/{i}", "legacyResourceId": i, "issuedAt": "2025-08-01T00:00:00Z", "status": status,
                  "net": amount, "summary": summary}} for i, status in nodes]}}}})


def test_status_periods(spark):
    landed = orders(spark, [
        {"id": 1, "landed_at": at(1), "financial_status": "pending"},
        {"id": 1, "landed_at": at(1), "financial_status": "pending"},
        {"id": 1, "landed_at": at(2), "financial_status": "pending", "total_price": "bad"},
        {"id": 1, "landed_at": at(3), "financial_status": "paid"},
        {"id": 1, "landed_at": at(4), "financial_status": "pending", "shop_id": 2},
        {"id": 2, "landed_at": at(5), "fulfillment_status": None},
        {"id": 2, "landed_at": at(6), "fulfillment_status": ""}])
    got = sorted(tuple(r) for r in versions.order_status_history(landed).drop("fulfillment_status").collect())
    assert [(s, o, f, a.day, b and b.day) for s, o, f, a, b in got if o == 1] == [
        (1, 1, "paid", 3, 4), (1, 1, "pending", 1, 3), (2, 1, "pending", 4, None)]
    assert len([r for r in got if r[1] == 2]) == 2


def test_status_history_equals_plain_python(spark, sf0001):
    landed = Tables(spark, sf0001).shop_orders
    by_order = {}
    for r in landed.select("id", "landed_at", "financial_status", "fulfillment_status").distinct().collect():
        by_order.setdefault(r[0], []).append(tuple(r)[1:])
    expected = set()
    for order, rows in by_order.items():
        rows.sort(key=lambda r: r[0])
        starts = [r for i, r in enumerate(rows) if i == 0 or rows[i - 1][1:] != r[1:]]
        ends = [r[0] for r in starts[1:]] + [None]
        expected |= {(order, f, s, start, end) for (start, f, s), end in zip(starts, ends)}
    got = versions.order_status_history(landed).drop("shop_id").collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_audit_findings(spark):
    landed = orders(spark, [
        {"id": 1, "landed_at": at(1), "financial_status": "paid"},
        {"id": 2, "landed_at": at(1), "financial_status": "paid"},
        {"id": 2, "landed_at": at(9), "financial_status": "refunded"},
        {"id": 3, "landed_at": at(6), "financial_status": None},
        {"id": 3, "landed_at": at(7), "financial_status": "paid"},
        {"id": 4, "landed_at": at(2), "financial_status": None}])
    payouts = frame(spark, schemas.PAYOUT_RESPONSES, [
        {"response_id": 1, "shop_id": 1, "landed_at": at(1), "body": _body(("7", "PAID"))},
        {"response_id": 2, "shop_id": 1, "landed_at": at(1), "body": _body(("7", "FAILED"), ("8", "PAID"))},
        {"response_id": 3, "shop_id": 1, "landed_at": at(9), "body": _body(("7", "FAILED"))}])
    page = {"database": "orders", "created_time": at(5), "archived": False}
    pages = frame(spark, schemas.SINK_PAGES, [
        {"page_id": "a", "title": "1"}, {"page_id": "b", "title": "1"},
        {"page_id": "c", "title": "2"},                              # refunded after it was stored
        {"page_id": "d", "title": "3"},                              # stored before any version landed
        {"page_id": "e", "title": "4"}, {"page_id": "f", "title": "4 "},
        {"page_id": "g", "title": "99", "archived": True}, {"page_id": "h", "title": "99", "database": "kpis"},
        {"page_id": "i", "title": "7", "database": "payouts"}, {"page_id": "j", "title": "1", "database": "payouts"},
    ], page)
    found = versions.audit_target_store(pages, landed, production(spark, []), payouts)
    assert {r.page_id: r.finding for r in found.collect()} == {
        "b": "duplicate", "c": "outdated", "d": "outdated", "f": "unknown", "j": "unknown"}


def test_run_reports_equal_a_replay(spark, sf0001):
    t = Tables(spark, sf0001)
    reports = run_reports.run_reports(t.shop_orders, t.production_orders, t.payout_responses, t.sink_pages).collect()
    assert all(r.successful + r.skipped + r.failed == r.total and r.run_ok == (r.failed == 0) for r in reports)
    from tillroll.sources.production import assess_production
    runs = {}
    for r in assess_production(t.production_orders).select("id", "landed_at", "reject_reason").collect():
        keys = runs.setdefault(r.landed_at.date(), {})
        keys[r.id] = keys.get(r.id, False) or r.reject_reason is None
    stored = {r.title for r in t.sink_pages.filter("database = 'production_orders' AND NOT archived").collect()}
    expected = {}
    for day in sorted(runs):
        usable = {k for k, ok in runs[day].items() if ok}
        fresh = usable - stored
        expected[day] = (len(fresh), len(usable) - len(fresh), len(runs[day]) - len(usable), len(runs[day]))
        stored |= fresh
    assert {r.run_date: (r.successful, r.skipped, r.failed, r.total) for r in reports
            if r.database == "production_orders"} == expected


def test_a_day_of_rejected_responses_has_an_empty_report(spark):
    payouts = frame(spark, schemas.PAYOUT_RESPONSES, [
        {"response_id": 1, "shop_id": 1, "landed_at": at(1), "body": "{"},
        {"response_id": 2, "shop_id": 1, "landed_at": at(2), "body": _body(("7", "PAID"))}])
    none = frame(spark, schemas.SINK_PAGES, [])
    got = run_reports.run_reports(orders(spark, []), production(spark, []), payouts, none).collect()
    assert {(r.run_date.day, r.successful, r.total, r.run_ok) for r in got} == {(1, 0, 0, True), (2, 1, 1, True)}
