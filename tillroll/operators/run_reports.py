"""History of the daily loading runs, worked out for all runs at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.parsing import day_at_offset, ratio
from tillroll.operators.orders import with_financials
from tillroll.operators.stores import stored_keys
from tillroll.sources.common import latest
from tillroll.sources.payouts import assess_node, payout_nodes
from tillroll.sources.production import assess_production
from tillroll.sources.shop_orders import assess_orders


def run_reports(shop_orders: DataFrame, production_orders: DataFrame, payout_responses: DataFrame,
                sink_pages: DataFrame) -> DataFrame:
    """One report per target database and UTC date on which input landed.

    Each run loads that date's rows. A key is written by the first run that
    has a usable landing of it, unless the store held it from the start, so no
    run has to be replayed: the first such date per key tells them all.
    """
    run_date = day_at_offset("landed_at", 0)

    def landed(df, database, key, usable):
        return df.select(F.lit(database).alias("database"), key.cast("string").alias("record_key"),
                         run_date.alias("run_date"), F.coalesce(usable, F.lit(False)).alias("usable"))

    valid = F.col("reject_reason").isNull()
    keys = (landed(with_financials(assess_orders(shop_orders)), "orders", F.col("order_id"),
                   valid & F.col("shipping_ok"))
            .unionByName(landed(assess_production(production_orders), "production_orders", F.col("production_id"), valid))
            .unionByName(landed(assess_node(payout_nodes(payout_responses)), "payouts", F.col("payout_id"), valid)))
    per_run = keys.groupBy("database", "record_key", "run_date").agg(F.bool_or("usable").alias("usable"))
    first = F.min(F.when(F.col("usable"), F.col("run_date"))).over(Window.partitionBy("database", "record_key"))
    stored = stored_keys(sink_pages).withColumn("stored", F.lit(True))
    judged = per_run.withColumn("first_usable", first).join(stored, ["database", "record_key"], "left")
    written = F.col("stored").isNull() & (F.col("run_date") == F.col("first_usable"))
    counts = judged.groupBy("database", "run_date").agg(
        F.count_if(written).alias("successful"), F.count_if(F.col("usable") & ~F.coalesce(written, F.lit(False)))
        .alias("skipped"), F.count_if(~F.col("usable")).alias("failed"), F.count("*").alias("total"))
    # A date on which only rejected responses landed has a run without keys.
    idle = (payout_responses.select(F.lit("payouts").alias("database"), run_date.alias("run_date")).distinct()
            .join(counts, ["database", "run_date"], "left_anti")
            .select("database", "run_date", *[F.lit(0).cast("bigint").alias(c)
                                              for c in ("successful", "skipped", "failed", "total")]))
    return counts.unionByName(idle).withColumn("run_ok", F.col("failed") == 0)


SUMMARY_SUMS = {"total_payouts": "one", "total_gross_sales": "charges_gross", "total_processing_fees": "charges_fee",
                "total_net_amount": "net_amount"}


def payout_run_summaries(payout_responses: DataFrame) -> DataFrame:
    """The payout summaries that each daily run reports, worked out for all runs at once.

    A run reports every shop and settlement day for which its responses brought a
    payout's newest state, with the totals of all payouts known by then. Each state
    of a payout adds its amounts on the date it landed and takes them back on the date
    the next one lands, so a total is the sum of the changes up to its run.
    """
    run_date = day_at_offset("landed_at", 0)
    nodes = assess_node(payout_nodes(payout_responses)).withColumns({
        "run_date": run_date, "settlement_day": F.to_date("issued_ts"), "one": F.lit(1).cast("decimal(18,2)")})
    states = latest(nodes, ["payout_id", "run_date"], [F.desc("landed_at"), F.desc("response_id"), F.asc("position")])
    replaced = F.lead("run_date").over(Window.partitionBy("payout_id").orderBy("run_date"))
    states = states.withColumn("replaced", replaced).filter(F.col("reject_reason").isNull())
    group = ["shop_id", "settlement_day", "currency"]
    changes = states.select(*group, F.inline(F.array(*(
        F.struct(date.alias("run_date"), F.lit(brought).alias("brought"),
                 *((F.col(c) * sign).cast("decimal(18,2)").alias(name) for name, c in SUMMARY_SUMS.items()))
        for date, brought, sign in ((F.col("run_date"), True, 1), (F.col("replaced"), False, -1))))))
    changes = changes.filter(F.col("run_date").isNotNull()).groupBy(*group, "run_date").agg(
        F.bool_or("brought").alias("brought"), *(F.sum(name).alias(name) for name in SUMMARY_SUMS))
    runs = changes.filter("brought").select("shop_id", "settlement_day", F.col("run_date").alias("reported")).distinct()
    totals = (changes.join(runs, ["shop_id", "settlement_day"]).filter(F.col("run_date") <= F.col("reported"))
              .groupBy(F.col("reported").alias("run_date"), *group)
              .agg(*(F.sum(name).cast("decimal(18,2)").alias(name) for name in SUMMARY_SUMS)).filter("total_payouts > 0"))
    return totals.withColumns({
        "total_payouts": F.col("total_payouts").cast("bigint"),
        "average_fee_rate": ratio(F.col("total_processing_fees"), F.col("total_gross_sales"), 2, 100)})
