"""Connected components against a plain union-find."""

from __future__ import annotations

import random

from tillroll.operators.components import connected_components


def _expected(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_long_chain_is_one_component(spark):
    order = list(range(500))
    random.Random(3).shuffle(order)
    edges = list(zip(order, order[1:]))
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {x: 0 for x in range(500)}


def test_random_graph_with_self_links_and_repeats(spark):
    pick = random.Random(5)
    edges = [(pick.randrange(300), pick.randrange(300)) for _ in range(220)] * 2 + [(7, 7), (None, 3)]
    frame = spark.createDataFrame(edges, "a long, b long")
    found = [(r.node, r.component) for r in connected_components(frame).collect()]
    assert len(found) == len(dict(found))
    assert dict(found) == _expected([e for e in edges if e[0] is not None and e[0] != e[1]])


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
