"""Payout responses: unwrapping, rejection, newest node per payout, records and summaries.

All response bodies are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from tillroll import schemas
from tillroll.operators import pages, payouts
from tillroll.sources import payouts as source

from tests.rows import frame

MONEY_FIELDS = ["chargesGross", "chargesFee", "refundsFeeGross", "refundsFee", "adjustmentsGross", "adjustmentsFee",
                "reservedFundsGross", "reservedFundsFee", "retriedPayoutsGross", "retriedPayoutsFee"]


def node(n, issued="2025-08-05T00:00:00Z", status="PAID", gross="100.00", fee="3.00", currency="USD", **amounts):
    summary = {f: {"amount": amounts.get(f, "0.00"), "currencyCode": currency} for f in MONEY_FIELDS}
    summary["chargesGross"]["amount"] = gross
    summary["chargesFee"]["amount"] = fee
    return {"id": f"gid://shopify/ShopifyPaymentsPayout/{n}", "legacyResourceId": str(n), "issuedAt": issued,
            "status": status, "transactionType": "DEPOSIT", "net": {"amount": "97.00", "currencyCode": currency},
            "summary": summary}


def responses(spark, bodies):
    rows = [{"response_id": i, "shop_id": 1, "landed_at": dt.datetime(2025, 8, 6, 0, 0, i), "body": b}
            for i, b in enumerate(bodies)]
    return frame(spark, schemas.PAYOUT_RESPONSES, rows)


def page(*nodes):
    return json.dumps({"data": {"shopifyPaymentsAccount": {"payouts": {"edges": [{"node": n} for n in nodes]}}}})


def test_unwrap_reject_and_latest(spark):
    df = responses(spark, [
        page(node(1, status="IN_TRANSIT"), node(2)),
        json.dumps({"data": {"node": node(1, status="PAID")}}),
        json.dumps({"errors": [{"message": "Throttled"}]}),
        '{"data": {"node": ',
        page(node(3, gross="abc")),
        json.dumps([1, 2]),
    ])
    rejected = {r.response_id: r.reject_reason for r in source.quarantine_payout_responses(df).collect()}
    assert rejected == {2: "api_error", 3: "bad_json"}
    got = {r.payout_id: r.status for r in source.read_payouts(df).collect()}
    assert got == {"1": "PAID", "2": "PAID"}
    assert [r.payout_id for r in source.quarantine_payouts(df).collect()] == ["3"]


def test_facts_fee_rate_and_midnight(spark):
    df = responses(spark, [page(node(1, issued="2025-08-05T00:00:00Z"), node(2, issued="2025-08-05T23:59:59Z",
                                                                           gross="0", fee="1"))])
    facts = {r.payout_id: r for r in payouts.payout_facts(df, "2025-09-01 00:00:00", "2025-08-05", "2025-08-05")
             .collect()}
    assert facts["1"].fee_rate_percent == Decimal("3.00") and facts["2"].fee_rate_percent == Decimal("0.00")
    assert facts["1"].settlement_date == "2025-08-05T00:00:00+00:00"
    assert payouts.payout_facts(df, "2025-09-01 00:00:00", "2025-08-04", "2025-08-04").count() == 0


def test_summary_weighted_and_idle_shops(spark):
    df = responses(spark, [page(node(1, gross="100", fee="3"), node(2, gross="900", fee="9"),
                                node(3, gross="50", fee="1", currency="EUR"))])
    shop_rows = frame(spark, schemas.SHOPS, [{"shop_id": 1}, {"shop_id": 2}])
    got = {(r.shop_id, r.currency): r for r in payouts.payout_summary(df, shop_rows, "2025-09-01", "2025-08-05")
           .collect()}
    assert got[(1, "USD")].average_fee_rate == Decimal("1.20") and got[(1, "USD")].total_payouts == 2
    assert got[(1, "EUR")].total_gross_sales == Decimal("50.00")
    assert got[(2, None)].total_payouts == 0 and got[(2, None)].date_range == "2025-08-05 to 2025-08-05"


def test_lookup_and_recent(spark):
    df = responses(spark, [page(node(7, issued="2025-08-01T10:00:00Z"), node(8, issued="2025-08-05T10:00:00Z"),
                                node(9, issued="2025-08-05T10:00:00Z"))])
    ids = spark.createDataFrame([("7",), ("7",), ("07",), ("8 ",)], "requested_id string")
    got = {r.requested_id: r.found for r in payouts.payout_lookup(df, ids).collect()}
    assert got == {"7": True, "07": False, "8 ": False}
    recent = [(r.position, r.payout_id) for r in payouts.recent_payouts(df, "2025-08-10", 7).collect()]
    assert recent == [(1, "8"), (2, "9")]


def test_payout_pages_round_trip(spark):
    df = responses(spark, [page(node(1, gross="100", fee="3", refundsFee="0.50"))])
    facts = payouts.payout_facts(df, "2025-09-01 00:00:00")
    encoded = pages.export_payout_pages(facts, "2025-09-01 00:00:00")
    props = json.loads(encoded.first().properties)
    assert props["Total Fees"] == {"number": 3.5} and props["Extraction Timestamp"] == {"date": {"start": "2025-09-01"}}
    decoded = pages.read_payout_pages(encoded, "2025-08-06", 7).first()
    assert (decoded.notion_id, decoded.payout_id, decoded.gross_sales, decoded.currency) == \
        ("1", "1", Decimal("100.00"), "USD")


def test_positions_over_all_of_history(spark):
    bodies = [page(*(node(1000 * i + j, issued=f"2025-08-{1 + j % 9:02}T00:00:00Z") for j in range(40))) for i in range(10)]
    found = payouts.recent_payouts(responses(spark, bodies).repartition(4), "1970-01-01").collect()
    expected = sorted(found, key=lambda r: (r.settlement_date_formatted, -int(r.payout_id)), reverse=True)
    assert len(found) == 400 and [r.position for r in expected] == list(range(1, 401))
    plan = payouts.recent_payouts(responses(spark, bodies), "1970-01-01")._jdf.queryExecution().optimizedPlan().toString()
    assert "issued_ts" not in "".join(line for line in plan.splitlines() if "Window [" in line)
