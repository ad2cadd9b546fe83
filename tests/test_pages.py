"""Typed page encodings: property sets and shapes, and decoding back."""

from __future__ import annotations

import json

from tillroll.plans import queries


def test_order_pages_omit_empty_email_and_lists(spark, sf0001):
    records = {r.order_id: r for r in queries.order_facts(spark, sf0001).collect()}
    for row in queries.export_order_pages(spark, sf0001).collect():
        page = json.loads(row.properties)
        record = records[row.order_id]
        assert ("Customer Email" in page) == (record.customer_email != "")
        assert ("Tags" in page) == any(t != "" for t in record.tags)
        assert len(page) <= 24


def test_fulfillment_pages_keep_nulls(spark, sf0001):
    pages = [json.loads(r.properties) for r in queries.export_fulfillment_pages(spark, sf0001).collect()]
    assert all(len(p) == 34 for p in pages)
    assert any(p["Sent to Production"] == {"date": None} for p in pages)
