"""Landed shop orders: latest version per order id, validated and typed.

The newest landing of an order decides: when it is invalid the order is set
aside with a reason, and an older valid version never stands in for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import day_at_offset, to_instant, to_money
from tillroll.sources.common import latest

# Business days of shop orders are calendar dates at UTC+02:00.
BUSINESS_DAY_OFFSET_SECONDS = 2 * 3600

REJECT_REASONS = ["bad_created_at", "bad_subtotal", "bad_total", "bad_tax", "bad_discount"]


def assess_orders(rows: DataFrame, offset_seconds: int = BUSINESS_DAY_OFFSET_SECONDS) -> DataFrame:
    """Add typed columns and ``reject_reason`` (null when valid) to landed order rows."""
    typed = rows.select(
        "*",
        to_instant("created_at").alias("created_ts"),
        to_money("subtotal_price").alias("subtotal"),
        to_money("total_price").alias("total"),
        to_money("total_tax").alias("_tax"),
        to_money("total_discounts").alias("_discount"),
    )
    reason = (F.when(F.col("created_ts").isNull(), "bad_created_at")
              .when(F.col("subtotal").isNull(), "bad_subtotal")
              .when(F.col("total").isNull(), "bad_total")
              .when(F.col("total_tax").isNotNull() & F.col("_tax").isNull(), "bad_tax")
              .when(F.col("total_discounts").isNotNull() & F.col("_discount").isNull(), "bad_discount"))
    return typed.withColumns({
        "reject_reason": reason,
        "order_id": F.col("id"),
        "tax": F.coalesce("_tax", F.lit(0).cast("decimal(18,2)")),
        "discount": F.coalesce("_discount", F.lit(0).cast("decimal(18,2)")),
        "customer_id": F.when(F.col("customer.id") != 0, F.col("customer.id")),
        "day": day_at_offset("created_ts", offset_seconds),
    }).drop("_tax", "_discount")


def latest_orders(shop_orders: DataFrame) -> DataFrame:
    """The newest landing of every order id, assessed."""
    newest = latest(shop_orders, ["id"], [F.col("landed_at").desc()])
    return assess_orders(newest)


def valid_orders(shop_orders: DataFrame) -> DataFrame:
    """Valid latest orders with every landed column plus the typed ones."""
    return latest_orders(shop_orders).filter(F.col("reject_reason").isNull())


READ_COLUMNS = ["shop_id", "order_id", "order_number", "created_ts", "day", "subtotal", "total",
                "tax", "discount", "customer_id", "landed_at"]


REJECT_COLUMNS = ["shop_id", "order_id", "landed_at", "created_at", "reject_reason"]


def read_shop_orders(shop_orders: DataFrame) -> DataFrame:
    """Typed valid orders: one row per order id whose newest landing is usable."""
    return valid_orders(shop_orders).select(*READ_COLUMNS)


def quarantine_shop_orders(shop_orders: DataFrame) -> DataFrame:
    """Orders whose newest landing is unusable, with the first failing test."""
    return latest_orders(shop_orders).filter(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS)
