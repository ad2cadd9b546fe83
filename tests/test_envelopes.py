"""Landed JSON envelopes read back into exactly the landed tables (round trip); corrupt lines set aside."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tillroll.schemas import PRODUCTION_ORDERS, SHOP_PRODUCTS
from tillroll.sources import envelopes
from tillroll.sources.tables import Tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_order_envelopes_round_trip(spark, sf0001):
    orders = Tables(spark, sf0001).shop_orders
    folder = tempfile.mkdtemp(prefix="envelopes-", dir="/tmp")
    envelopes.write_order_envelopes(orders, f"{folder}/orders")
    # A truncated line (made up for the test) must be set aside, not fail the read.
    with open(os.path.join(folder, "orders", "zz-truncated.txt"), "w") as handle:
        handle.write('{"shop_id": 1, "orders": [{"id": 5\n')
    rows, rejected = envelopes.read_order_envelopes(spark, f"{folder}/orders")
    assert _same(rows, orders.select(*rows.columns))
    assert rejected.count() == 1


def test_product_and_production_envelopes(spark, sf0001):
    t = Tables(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="envelopes-", dir="/tmp")
    t.shop_products.select(F.to_json(F.struct(F.struct(*SHOP_PRODUCTS.fieldNames()).alias("product")),
                                     envelopes.JSON_WRITE_OPTIONS).alias("value")).write.text(f"{folder}/products")
    products, _ = envelopes.read_product_envelopes(spark, f"{folder}/products")
    assert _same(products, t.shop_products)
    items = [c for c in PRODUCTION_ORDERS.fieldNames() if c not in ("shop_id", "landed_at")]
    (t.production_orders.groupBy("shop_id", "landed_at").agg(F.collect_list(F.struct(*items)).alias("data"))
     .select(F.to_json(F.struct("shop_id", "landed_at", "data"), envelopes.JSON_WRITE_OPTIONS).alias("value"))
     .write.text(f"{folder}/production"))
    production, rejected = envelopes.read_production_envelopes(spark, f"{folder}/production")
    assert _same(production, t.production_orders) and rejected.count() == 0
