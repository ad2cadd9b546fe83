"""Building small landed tables from partial rows for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import ArrayType, StructType

from tillroll import schemas


def _fill(value, kind):
    if isinstance(kind, StructType):
        if value is None:
            return None
        return tuple(_fill(value.get(f.name), f.dataType) for f in kind.fields)
    if isinstance(kind, ArrayType):
        if value is None:
            return None
        return [_fill(v, kind.elementType) for v in value]
    return value


def frame(spark, schema: StructType, rows: list[dict], defaults: dict | None = None):
    """A DataFrame of ``schema`` from dict rows; absent fields are null, ``defaults`` fill first."""
    full = []
    for row in rows:
        merged = {**(defaults or {}), **row}
        full.append(tuple(_fill(merged.get(f.name), f.dataType) for f in schema.fields))
    return spark.createDataFrame(full, schema)


LANDED = dt.datetime(2025, 8, 10, 12, 0, 0)

ORDER_DEFAULTS = {"shop_id": 1, "order_number": 1001, "created_at": "2025-08-05T10:00:00Z", "landed_at": LANDED,
                  "total_price": "50.00", "subtotal_price": "40.00", "line_items": [], "shipping_lines": [],
                  "fulfillments": [], "refunds": []}


def orders(spark, rows):
    return frame(spark, schemas.SHOP_ORDERS, rows, ORDER_DEFAULTS)


PRODUCTION_DEFAULTS = {"shop_id": 1, "created_at": "2025-08-05 10:00:00+00:00", "landed_at": LANDED, "line_items": []}


def production(spark, rows):
    return frame(spark, schemas.PRODUCTION_ORDERS, rows, PRODUCTION_DEFAULTS)


def shops(spark, rows=None):
    return frame(spark, schemas.SHOPS, rows or [{"shop_id": 1, "domain": "shop.example", "title": "Shop",
                                                 "currency": "USD", "opened_on": dt.date(2025, 8, 1),
                                                 "position": 0}])
