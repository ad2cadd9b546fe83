"""Identities of orders: what the graph of keys contains."""

from __future__ import annotations

from tests.rows import orders
from tillroll.operators import identity


def test_only_keys_that_first_appear_in_different_orders_are_linked(spark, monkeypatch):
    # Made-up people: customers 1 to 30 each keep one e-mail; customer 31 takes a second one, which a guest used before.
    rows = [{"id": 100 * c + n, "customer": {"id": c, "email": f"C{c}@shop.example "}} for c in range(1, 32) for n in (1, 2)]
    rows += [{"id": 50, "email": "other@shop.example"}, {"id": 51},
             {"id": 9000, "customer": {"id": 31, "email": "Other@shop.example"}}]
    links = []
    components = identity.connected_components

    def counted(edges):
        links.append(edges.filter("a <> b").count())
        return components(edges)

    monkeypatch.setattr(identity, "connected_components", counted)
    found = {r.order_id: tuple(r[2:]) for r in identity.customer_identity_graph(orders(spark, rows)).collect()}
    assert found == {100 * c + n: (100 * c + 1, 2, 1) for c in range(1, 31) for n in (1, 2)} | {51: (51, 1, 0)} | {
        order: (50, 4, 1) for order in (50, 3101, 3102, 9000)}
    assert links == [1]
