"""Data-quality roll-up of everything set aside by the readers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.orders import judged_orders, order_rejects, rejected_orders
from tillroll.schemas import AD_INSIGHTS, PAYOUT_RESPONSES, PRODUCTION_ORDERS, SHOP_ORDERS
from tillroll.sources.ads import quarantine_ad_insights, rejected_insights
from tillroll.sources.envelopes import JSON_WRITE_OPTIONS
from tillroll.sources.payouts import (node_field, node_texts, payout_nodes, quarantine_payout_responses, quarantine_payouts,
                                      rejected_payouts)
from tillroll.sources.production import quarantine_production, rejected_production


def quarantine_summary(shop_orders: DataFrame, production_orders: DataFrame, ad_insights: DataFrame,
                       payout_responses: DataFrame) -> DataFrame:
    """Per source and reason the number of records set aside and their share of the source."""
    def reasons(name, df):
        return df.groupBy("reject_reason").agg(F.count("*").alias("quarantined")) \
            .select(F.lit(name).alias("source"), F.col("reject_reason").alias("reason"), "quarantined")

    def total(name, df, *keys):
        return df.agg(F.count_distinct(*keys).alias("records")).select(F.lit(name).alias("source"), "records")

    set_aside = (reasons("shop_orders", order_rejects(shop_orders))
                 .unionByName(reasons("production_orders", quarantine_production(production_orders)))
                 .unionByName(reasons("ad_insights", quarantine_ad_insights(ad_insights)))
                 .unionByName(reasons("payout_responses", quarantine_payout_responses(payout_responses)))
                 .unionByName(reasons("payouts", quarantine_payouts(payout_responses))))
    totals = (total("shop_orders", shop_orders, F.col("id"))
              .unionByName(total("production_orders", production_orders, F.col("id")))
              .unionByName(total("ad_insights", ad_insights, F.col("shop_id"), F.col("day")))
              .unionByName(total("payout_responses", payout_responses, F.col("response_id")))
              .unionByName(total("payouts", payout_nodes(payout_responses), node_field(F.col("node"), "legacyResourceId"))))
    # Both sides hold one row per source (reason), a handful of rows.
    return set_aside.join(F.broadcast(totals), "source").select(
        "source", "reason", "quarantined", (F.col("quarantined") / F.col("records")).cast("double").alias("share"))


def quarantine_records(shop_orders: DataFrame, production_orders: DataFrame, ad_insights: DataFrame,
                       payout_responses: DataFrame) -> DataFrame:
    """Every record set aside, with the reason and the whole content that was judged, for repair.

    ``raw`` is the landed row as JSON with nulls kept; for a payout it is its
    node exactly as the response had it.
    """
    def listed(source, df, key, raw):
        return df.select(F.lit(source).alias("source"), key.cast("string").alias("record_key"),
                         F.col("reject_reason").alias("reason"), "shop_id", "landed_at", raw.alias("raw"))

    def row(schema):
        return F.to_json(F.struct(*schema.fieldNames()), {**JSON_WRITE_OPTIONS, "ignoreNullFields": "false"})

    ad_day = F.concat_ws("/", F.col("shop_id").cast("string"), F.date_format("day", "yyyy-MM-dd"))
    payouts = rejected_payouts(payout_responses).join(node_texts(payout_responses), ["response_id", "position"], "left")
    return (listed("shop_orders", rejected_orders(judged_orders(shop_orders)), F.col("order_id"), row(SHOP_ORDERS))
            .unionByName(listed("production_orders", rejected_production(production_orders), F.col("production_id"),
                                row(PRODUCTION_ORDERS)))
            .unionByName(listed("ad_insights", rejected_insights(ad_insights), ad_day, row(AD_INSIGHTS)))
            .unionByName(listed("payout_responses", quarantine_payout_responses(payout_responses),
                                F.col("response_id"), row(PAYOUT_RESPONSES)))
            .unionByName(listed("payouts", payouts, F.col("payout_id"), F.col("raw"))))
