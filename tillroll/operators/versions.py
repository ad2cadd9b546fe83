"""What the landed versions of a record tell: how its status changed, and which stored pages they contradict."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.stores import DATABASES
from tillroll.sources.payouts import node_field, payout_nodes

STATUSES = ["financial_status", "fulfillment_status"]


def order_status_history(shop_orders: DataFrame) -> DataFrame:
    """Per order the periods during which both its statuses stayed the same.

    Every landed version counts, usable or not. A period starts with the first
    version that shows its statuses and ends when the next one starts; the last
    stays open (null ``valid_to``). Copies of a version never start a period.
    """
    by_time = Window.partitionBy("order_id").orderBy("valid_from")
    versions = shop_orders.select("shop_id", F.col("id").alias("order_id"), *STATUSES,
                                  F.col("landed_at").alias("valid_from"))
    starts = F.lag("valid_from").over(by_time).isNull()
    for status in STATUSES:
        starts = starts | ~F.lag(status).over(by_time).eqNullSafe(F.col(status))
    return (versions.withColumn("_starts", starts).filter("_starts").drop("_starts")
            .withColumn("valid_to", F.lead("valid_from").over(by_time)))


def source_versions(shop_orders: DataFrame, production_orders: DataFrame, payout_responses: DataFrame) -> DataFrame:
    """(database, title, landed_at, response_id, position, statuses) of every landed version a page can stem from."""
    none = F.lit(0).cast("bigint")

    def versions(df, database, key, response, position, *statuses):
        return df.select(F.lit(database).alias("database"), key.cast("string").alias("title"), "landed_at",
                         response.alias("response_id"), position.cast("bigint").alias("position"),
                         F.array(*statuses).alias("statuses"))

    return (versions(shop_orders, "orders", F.col("id"), none, none, *STATUSES)
            .unionByName(versions(production_orders, "production_orders", F.col("id"), none, none, "status"))
            .unionByName(versions(payout_nodes(payout_responses), "payouts", node_field(F.col("node"), "legacyResourceId"),
                                  F.col("response_id"), F.col("position"), node_field(F.col("node"), "status"))))


def audit_target_store(sink_pages: DataFrame, shop_orders: DataFrame, production_orders: DataFrame,
                       payout_responses: DataFrame) -> DataFrame:
    """Live pages that need repair, each with its first finding.

    ``duplicate``: an older page holds the same record. ``unknown``: no landed
    version has the page's title as its id. ``outdated``: the newest version's
    status differs from that of the version known when the page was made.
    """
    same_record = Window.partitionBy("database", "title").orderBy("created_time", "page_id")
    pages = (sink_pages.filter(~F.col("archived") & F.col("database").isin(DATABASES))
             .select("database", "title", "page_id", "created_time", F.row_number().over(same_record).alias("copy")))
    # Of several nodes for one payout in one response, the first counts.
    newest_first = F.struct("landed_at", "response_id", -F.col("position"), "statuses")
    oldest_first = F.struct("landed_at", "response_id", "position", "statuses")
    versions = source_versions(shop_orders, production_orders, payout_responses).select(
        "database", "title", "landed_at", newest_first.alias("newest"), oldest_first.alias("oldest"))
    judged = (pages.filter("copy = 1").join(versions, ["database", "title"], "left")
              .groupBy("database", "title", "page_id")
              .agg(F.max("newest")["statuses"].alias("now"),
                   F.coalesce(F.max(F.when(F.col("landed_at") <= F.col("created_time"), F.col("newest")))["statuses"],
                              F.min("oldest")["statuses"]).alias("stored")))
    finding = (F.when(F.col("now").isNull(), "unknown")
               .when(~F.col("now").eqNullSafe(F.col("stored")), "outdated"))
    columns = ["database", "page_id", "title", "finding"]
    return (pages.filter("copy > 1").withColumn("finding", F.lit("duplicate")).select(*columns)
            .unionByName(judged.withColumn("finding", finding).filter("finding IS NOT NULL").select(*columns)))
