"""Landed daily account-level ad insights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import to_count, to_money, trimmed


def _amount_or_zero(c):
    """Null counts 0; otherwise the valid amount, or null when it does not parse."""
    return F.when(c.isNull(), F.lit(0).cast("decimal(18,2)")).otherwise(to_money(c))


def _count_or_zero(c):
    return F.when(c.isNull(), F.lit(0).cast("bigint")).otherwise(to_count(c))


def assess_insights(rows: DataFrame, purchase_action: str = "purchase") -> DataFrame:
    """Typed metrics of the first data element, with ``reject_reason`` when a number is bad."""
    first = F.get(F.col("data"), 0)
    purchase = F.get(F.filter(first["actions"], lambda a: a["action_type"] == purchase_action), 0)
    typed = rows.filter(F.size("data") > 0).select(
        "shop_id", "day", "landed_at", "data",
        _amount_or_zero(first["spend"]).alias("spend"),
        _count_or_zero(first["impressions"]).alias("impressions"),
        _count_or_zero(first["clicks"]).alias("clicks"),
        _amount_or_zero(first["ctr"]).alias("ctr"),
        _amount_or_zero(first["cpc"]).alias("cpc"),
        F.coalesce(to_money(purchase["value"]), F.lit(0).cast("decimal(18,2)")).alias("purchase_value"),
    )
    bad = (F.col("spend").isNull() | F.col("impressions").isNull() | F.col("clicks").isNull()
           | F.col("ctr").isNull() | F.col("cpc").isNull())
    return typed.withColumn("reject_reason", F.when(bad, F.lit("bad_number")))


def latest_insights(ad_insights: DataFrame, purchase_action: str = "purchase") -> DataFrame:
    # (shop_id, day, landed_at) ties are exact copies, so the newest landing is one record.
    newest = ad_insights.groupBy("shop_id", "day").agg(
        F.max_by(F.col("data"), F.col("landed_at")).alias("data"), F.max("landed_at").alias("landed_at"))
    return assess_insights(newest, purchase_action)


def read_ad_insights(ad_insights: DataFrame, purchase_action: str = "purchase") -> DataFrame:
    """One typed insight per shop and day from the newest landing; bad numbers set aside."""
    return (latest_insights(ad_insights, purchase_action)
            .filter(F.col("reject_reason").isNull()).drop("reject_reason", "landed_at", "data"))


def rejected_insights(ad_insights: DataFrame) -> DataFrame:
    return latest_insights(ad_insights).filter(F.col("reject_reason").isNotNull())


def quarantine_ad_insights(ad_insights: DataFrame) -> DataFrame:
    return rejected_insights(ad_insights).select("shop_id", "day", "landed_at", "reject_reason")
