"""Landed production (print) orders: latest version per id, validated and typed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import to_instant, written_date
from tillroll.sources.catalog import first_listed_shop
from tillroll.sources.common import latest


def cents(c) -> "F.Column":
    """Integer cents as decimal(18,2) currency units; null counts 0."""
    return (F.coalesce(F.col(c), F.lit(0)).cast("decimal(20,0)") / 100).cast("decimal(18,2)")


def assess_production(rows: DataFrame) -> DataFrame:
    """Add typed columns and ``reject_reason`` (null when valid) to landed production rows."""
    created_ts = to_instant("created_at", allow_fraction=False)
    too_large = [F.abs(F.coalesce(F.col(c), F.lit(0)).cast("decimal(20,0)")) >= 10 ** 17
                 for c in ("total_price", "total_shipping", "total_tax")]
    return rows.select(
        "*",
        F.col("id").alias("production_id"),
        F.col("metadata.shop_order_id").alias("shop_order_id"),
        created_ts.alias("created_ts"),
        written_date("created_at").alias("written_day"),
        to_instant("sent_to_production_at", allow_fraction=False).alias("sent_ts"),
        F.when(created_ts.isNull(), F.lit("bad_created_at"))
        .when(too_large[0] | too_large[1] | too_large[2], F.lit("bad_amount")).alias("reject_reason"),
    )


def latest_production(production_orders: DataFrame) -> DataFrame:
    newest = latest(production_orders, ["id"], [F.col("landed_at").desc()])
    return assess_production(newest)


def valid_production(production_orders: DataFrame) -> DataFrame:
    """Valid latest production orders with every landed column plus typed ones."""
    return latest_production(production_orders).filter(F.col("reject_reason").isNull())


def read_production_orders(production_orders: DataFrame) -> DataFrame:
    return judged_production(production_orders).filter(F.col("reject_reason").isNull()).drop(*JUDGED_ONLY)


# What judged production orders have besides the columns of the usable ones.
JUDGED_ONLY = ["landed_at", "created_at", "reject_reason"]


def judged_production(production_orders: DataFrame) -> DataFrame:
    """The typed newest landing of every production order, usable or not."""
    return latest_production(production_orders).select(
        "production_id", "shop_id", "shop_order_id", "created_ts", "written_day", "sent_ts",
        F.coalesce("status", F.lit("unknown")).alias("status"),
        *(F.when(F.col("reject_reason").isNull(), cents(name)).alias(name) for name in ("total_price", "total_shipping", "total_tax")),
        F.size("line_items").cast("bigint").alias("line_count"), *JUDGED_ONLY)


def rejected_production(production_orders: DataFrame) -> DataFrame:
    return latest_production(production_orders).filter(F.col("reject_reason").isNotNull())


def quarantine_production(production_orders: DataFrame) -> DataFrame:
    return rejected_production(production_orders).select("shop_id", "production_id", "landed_at", "created_at",
                                                         "reject_reason")


def select_shop(production_orders: DataFrame, shops: DataFrame, shop: int | None = None) -> DataFrame:
    """Production orders of the given shop, or of the first listed shop when none is given."""
    orders = valid_production(production_orders).select("production_id", "shop_id")
    if shop is not None:
        return orders.filter(F.col("shop_id") == F.lit(shop))
    # The chosen shop is a one-row global aggregate, so the semi-join broadcasts one row.
    return orders.join(F.broadcast(first_listed_shop(shops)), "shop_id", "left_semi") \
        .select("production_id", "shop_id")
