"""Laws the jobs obey on the shared test tables: round trips, partitions of the input, error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

from tillroll.plans import queries
from tillroll.sources.tables import Tables

from tests.helpers import rows


def test_quarantine_and_valid_orders_partition_the_ids(spark, sf001):
    valid = {r.order_id for r in queries.read_shop_orders(spark, sf001).select("order_id").collect()}
    rejected = {r.order_id for r in queries.quarantine_shop_orders(spark, sf001).select("order_id").collect()}
    landed = {r.id for r in Tables(spark, sf001).shop_orders.select("id").distinct().collect()}
    assert not valid & rejected and valid | rejected == landed


def test_landing_duplicates_law(spark, sf001):
    for r in queries.landing_duplicates_report(spark, sf001).collect():
        assert r.rows == r.records + r.exact_copies + r.superseded and min(r.exact_copies, r.superseded) >= 0


def test_approximate_sketches_within_bounds(spark, sf001):
    orders = queries.read_shop_orders(spark, sf001).collect()
    exact = defaultdict(set)
    totals = defaultdict(list)
    for o in orders:
        totals[o.shop_id].append(o.total)
        if o.customer_id is not None:
            exact[(o.shop_id, o.day.replace(day=1))].add(o.customer_id)
    for r in queries.approx_distinct_customers(spark, sf001).collect():
        true = len(exact[(r.shop_id, r.month)])
        assert abs(r.approx_customers - true) <= 0.05 * true
    for r in queries.approx_order_value_quantiles(spark, sf001).collect():
        values = sorted(totals[r.shop_id])
        n = len(values)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_identity_graph_matches_union_find(spark, sf0001):
    from tillroll.operators.orders import customer_identity
    t = Tables(spark, sf0001)
    base = queries.read_shop_orders(spark, sf0001).select("shop_id", "order_id", "customer_id")
    emails = customer_identity(t.shop_orders).select("order_id", "customer_email")
    data = base.join(emails, "order_id").collect()
    parent = {r.order_id: r.order_id for r in data}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_by_key = {}
    for r in data:
        keys = []
        if r.customer_id is not None:
            keys.append(("c", r.shop_id, r.customer_id))
        email = r.customer_email.strip().lower()
        if email:
            keys.append(("e", r.shop_id, email))
        for k in keys:
            if k in first_by_key:
                a, b = find(first_by_key[k]), find(r.order_id)
                parent[max(a, b)] = min(a, b)
            else:
                first_by_key[k] = r.order_id
    members = defaultdict(list)
    for r in data:
        members[find(r.order_id)].append(r)
    want = {}
    for group in members.values():
        ident = min(r.order_id for r in group)
        customers = {r.customer_id for r in group if r.customer_id is not None}
        for r in group:
            want[r.order_id] = (ident, len(group), len(customers))
    got = {r.order_id: (r.identity_id, r.identity_orders, r.identity_customers)
           for r in queries.customer_identity_graph(spark, sf0001).collect()}
    assert got == want
