"""Daily tables kept current while landings stream in, including late and superseded rows.

The order and production streams keep the landings of each record id as state
(Spark's own aggregation) and compare the newest one before and after a
micro-batch. The sink appends what that changes per day as one folder per
micro-batch. The current table is the sum of all changes, so a late or
superseding landing corrects exactly the days it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.parsing import MONEY, ratio
from tillroll.operators.fulfillment import with_margins
from tillroll.operators.orders import with_financials
from tillroll.operators.payouts import summarise_payouts
from tillroll.schemas import PAYOUT_RESPONSES, PRODUCTION_ORDERS, SHOP_ORDERS
from tillroll.sources.common import latest
from tillroll.sources.payouts import assess_node, payout_nodes
from tillroll.sources.production import assess_production
from tillroll.sources.shop_orders import assess_orders
from tillroll.streaming.common import landing_stream, read_batches, run_to_end, write_batch

SALES_DELTAS = "shop_id long, day int, orders long, sales_cents long, shipping_cents long"
COST_DELTAS = "shop_id long, day int, cogs_cents long"
MEMBERSHIP = "shop_id long, customer_id long, day int, valid long, counted long"
LABELS = "shop_id long, day int, new_customers long, returning_customers long"


def _cents(c) -> F.Column:
    return F.coalesce((F.col(c) * 100).cast("bigint"), F.lit(0).cast("bigint"))


def _arrival() -> F.Column:
    """The time of the micro-batch in microseconds: equal for all its rows, and the same when it is replayed."""
    return F.unix_micros(F.current_timestamp())


def newest_landing_changes(rows: DataFrame, key: str) -> DataFrame:
    """The record versions that a micro-batch replaces (``sign`` -1) and puts in their place (``sign`` 1).

    ``rows``: the key, ``landed_us`` (landing time), ``contributes`` and any other columns, which are
    returned. A record counts with its newest landing, if that contributes. Landings that are older than
    the newest known one change nothing, so late rows of any age are safe. Copies within a batch are kept once.
    """
    values = [c for c in rows.columns if c not in (key, "landed_us", "contributes")]
    # Of equal landing times the first arrival stays.
    landing = F.struct("landed_us", (-F.col("arrived")).alias("_order"), "arrived", "contributes", *values)
    known = rows.withColumn("arrived", _arrival()).groupBy(key).agg(F.collect_set(landing).alias("landings")) \
        .withColumn("now", _arrival())
    earlier = F.filter("landings", lambda landing: landing["arrived"] != F.col("now"))
    changed = known.select("now", F.array_max(earlier).alias("old"), F.array_max("landings").alias("new")) \
        .filter("new.arrived = now")
    signed = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("version")),
                     F.struct(F.lit(1).alias("sign"), F.col("new").alias("version")))
    return changed.select(F.inline(signed)).filter("version.contributes").select(
        "sign", *(F.col(f"version.{c}").alias(c) for c in values))


def _summed(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    return changes.groupBy(*keys).agg(*(F.sum(F.col("sign") * F.col(c)).alias(c) for c in values))


# ---------------------------------------------------------------- daily sales

def run_daily_sales_stream(spark: SparkSession, landing_glob: str, out_dir: str, checkpoint: str,
                           files_per_batch: int | None = 1) -> None:
    """Consume landed shop orders and append per-day sales changes under ``out_dir``."""
    assessed = with_financials(assess_orders(landing_stream(spark, landing_glob, SHOP_ORDERS, files_per_batch)))
    compact = assessed.select(
        F.col("id").alias("order_id"), F.unix_micros("landed_at").alias("landed_us"),
        (F.col("reject_reason").isNull() & F.coalesce(F.col("shipping_ok"), F.lit(False))).alias("contributes"),
        "shop_id", F.unix_date("day").alias("day"), F.lit(1).cast("bigint").alias("orders"),
        _cents("subtotal").alias("sales_cents"), _cents("shipping_cost").alias("shipping_cents"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(_summed(batch, ["shop_id", "day"], ["orders", "sales_cents", "shipping_cents"]),
                    f"{out_dir}/changes", batch_id)

    changes = newest_landing_changes(compact, "order_id")
    run_to_end(changes.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def current_daily_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """The daily sales table as of the last processed batch: shop days with at least one order."""
    totals = (read_batches(spark, f"{out_dir}/changes", spark.createDataFrame([], SALES_DELTAS).schema)
              .groupBy("shop_id", "day").agg(F.sum("orders").alias("orders"), F.sum("sales_cents").alias("s"),
                                             F.sum("shipping_cents").alias("sh"))
              .filter(F.col("orders") > 0))
    sales = (F.col("s") / 100).cast(MONEY)
    return totals.select("shop_id", F.date_from_unix_date("day").alias("day"), sales.alias("shopify_sales"),
                         F.col("orders").alias("shopify_orders"),
                         ratio(sales, F.col("orders"), denominator_scale=0).alias("shopify_aov"),
                         (F.col("sh") / 100).cast(MONEY).alias("shopify_shipping"))


# ---------------------------------------------------------------- production costs

def run_production_cost_stream(spark: SparkSession, landing_glob: str, out_dir: str, checkpoint: str,
                               files_per_batch: int | None = 1) -> None:
    """Consume landed production orders and append per-day production charge changes."""
    assessed = with_margins(assess_production(landing_stream(spark, landing_glob, PRODUCTION_ORDERS, files_per_batch)))
    compact = assessed.select(
        F.col("id").alias("production_id"), F.unix_micros("landed_at").alias("landed_us"),
        F.col("reject_reason").isNull().alias("contributes"), "shop_id",
        F.unix_date("written_day").alias("day"), _cents("total_cogs").alias("cogs_cents"),
        F.lit(1).cast("bigint").alias("orders"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(_summed(batch, ["shop_id", "day"], ["cogs_cents", "orders"]), f"{out_dir}/changes", batch_id)

    changes = newest_landing_changes(compact, "production_id")
    run_to_end(changes.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def current_production_costs(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = spark.createDataFrame([], COST_DELTAS + ", orders long").schema
    totals = (read_batches(spark, f"{out_dir}/changes", schema).groupBy("shop_id", "day")
              .agg(F.sum("cogs_cents").alias("c"), F.sum("orders").alias("orders")).filter(F.col("orders") > 0))
    return totals.select("shop_id", F.date_from_unix_date("day").alias("day"),
                         (F.col("c") / 100).cast(MONEY).alias("printify_cogs"))


# ---------------------------------------------------------------- new and returning customers

# The most that one micro-batch of customers reads.
CUSTOMER_BATCH_BYTES = 1 << 30


def customer_label_changes(days: DataFrame) -> DataFrame:
    """Changes of the new and returning customers per shop and day.

    ``days``: shop_id, customer_id, day, valid, counted and ``fresh``; the sums over a customer's rows are
    the day's orders, without the fresh rows those before the change. A customer is new on the first
    day with a valid order and returning on later days with a counted one.
    """
    customer = ["shop_id", "customer_id"]
    known = lambda c: F.sum(F.when(F.col("fresh"), 0).otherwise(F.col(c)))
    sums = days.repartition(*customer).groupBy(*customer, "day").agg(
        known("valid").alias("valid_before"), known("counted").alias("counted_before"),
        F.sum("valid").alias("valid_after"), F.sum("counted").alias("counted_after"))
    first = lambda when: F.min(F.when(F.col(f"valid_{when}") > 0, F.col("day"))).over(Window.partitionBy(*customer))
    firsts = sums.withColumns({f"first_{when}": first(when) for when in ("before", "after")})

    def change(is_label) -> F.Column:
        labelled = lambda when: F.count_if((F.col(f"counted_{when}") > 0) & is_label(F.col("day"), F.col(f"first_{when}")))
        return labelled("after") - labelled("before")

    return firsts.groupBy("shop_id", "day").agg(
        change(lambda day, first_day: day == first_day).alias("new_customers"),
        change(lambda day, first_day: day != first_day).alias("returning_customers")) \
        .filter("new_customers <> 0 OR returning_customers <> 0")


def run_new_returning_streams(spark: SparkSession, landing_glob: str, out_dir: str, checkpoint_dir: str,
                              files_per_batch: int | None = 1) -> None:
    """Two chained streams: newest version per order, then per-customer day labels.

    The first finds each order's newest landing and writes what changes in the
    orders per customer and day (valid, counted); the second keeps those changes per
    customer, and emits changes of new and returning counts, revising later
    days when an earlier order arrives late.
    """
    assessed = with_financials(assess_orders(landing_stream(spark, landing_glob, SHOP_ORDERS, files_per_batch)))
    valid = F.col("reject_reason").isNull()
    compact = assessed.select(
        F.col("id").alias("order_id"), F.unix_micros("landed_at").alias("landed_us"),
        (valid & F.col("customer_id").isNotNull()).alias("contributes"), "shop_id", "customer_id",
        F.unix_date("day").alias("day"), F.lit(1).cast("bigint").alias("valid"),
        F.coalesce(F.col("shipping_ok"), F.lit(False)).cast("bigint").alias("counted"))

    def membership_sink(batch: DataFrame, batch_id: int) -> None:
        changed = _summed(batch, ["shop_id", "customer_id", "day"], ["valid", "counted"])
        write_batch(changed.filter("valid <> 0 OR counted <> 0"), f"{out_dir}/membership", batch_id)

    membership = newest_landing_changes(compact, "order_id")
    run_to_end(membership.writeStream.outputMode("update").foreachBatch(membership_sink), f"{checkpoint_dir}/orders")

    changes = spark.readStream.schema(spark.createDataFrame([], MEMBERSHIP).schema) \
        .option("maxBytesPerTrigger", CUSTOMER_BATCH_BYTES).parquet(f"{out_dir}/membership/*")
    customers = changes.withColumn("arrived", _arrival()).groupBy("shop_id", "customer_id").agg(
        F.collect_list(F.struct("day", "valid", "counted", "arrived")).alias("days"))
    days = customers.select("shop_id", "customer_id", F.inline("days")).withColumn("now", _arrival()) \
        .select("shop_id", "customer_id", "day", "valid", "counted", (F.col("arrived") == F.col("now")).alias("fresh"))

    def label_sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(customer_label_changes(batch), f"{out_dir}/labels", batch_id)

    run_to_end(days.writeStream.outputMode("update").foreachBatch(label_sink), f"{checkpoint_dir}/customers")


def current_new_returning(spark: SparkSession, out_dir: str) -> DataFrame:
    totals = (read_batches(spark, f"{out_dir}/labels", spark.createDataFrame([], LABELS).schema)
              .groupBy("shop_id", "day").agg(F.sum("new_customers").alias("new_customers"),
                                             F.sum("returning_customers").alias("returning_customers")))
    return totals.filter(F.col("new_customers") + F.col("returning_customers") > 0).select(
        "shop_id", F.date_from_unix_date("day").alias("day"), "new_customers", "returning_customers")


# ---------------------------------------------------------------- payout totals

PAYOUT_GROUP = ["shop_id", "settlement_day", "currency"]
PAYOUT_VERSIONS = ("payout_id string, batch_id long, valid boolean, shop_id long, settlement_day date, currency string, "
                   "gross_sales decimal(18,2), processing_fee decimal(18,2), net_amount decimal(18,2), "
                   "refunds_gross decimal(18,2), adjustments_gross decimal(18,2)")
PAYOUT_TOTALS = ("shop_id long, settlement_day date, currency string, batch_id long, total_payouts long, "
                 "total_gross_sales decimal(18,2), total_processing_fees decimal(18,2), total_net_amount decimal(18,2), "
                 "total_refunds decimal(18,2), total_adjustments decimal(18,2), average_fee_rate decimal(18,2)")


def _of_batch(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def run_payout_summary_stream(spark: SparkSession, landing_glob: str, out_dir: str, checkpoint: str,
                              files_per_batch: int | None = 1) -> None:
    """Keep payout totals per shop, settlement day and currency current while responses land.

    The stream's state is the newest node of every payout, kept by Spark's own
    aggregation. Each batch stores the payouts it changed and the new totals
    of every group they were in or moved to; a group left without payouts
    gets a total of 0. Rows of any age are accepted, in any order.
    """
    nodes = assess_node(payout_nodes(landing_stream(spark, landing_glob, PAYOUT_RESPONSES, files_per_batch)))
    node = F.struct(
        "landed_at", "response_id", (-F.col("position")).alias("_position"), F.col("reject_reason").isNull().alias("valid"),
        "shop_id", F.to_date("issued_ts").alias("settlement_day"), "currency", F.col("charges_gross").alias("gross_sales"),
        F.col("charges_fee").alias("processing_fee"), "net_amount", F.col("refunds_fee_gross").alias("refunds_gross"),
        "adjustments_gross")
    newest = nodes.groupBy("payout_id").agg(F.max(node).alias("node"))
    versions, totals = (spark.createDataFrame([], s).schema for s in (PAYOUT_VERSIONS, PAYOUT_TOTALS))

    def sink(batch: DataFrame, batch_id: int) -> None:
        changed = _of_batch(batch.select("payout_id", "node.*"), batch_id).select(*versions.fieldNames())
        write_batch(changed, f"{out_dir}/payouts", batch_id)
        seen = read_batches(spark, f"{out_dir}/payouts/*", versions)
        ids = seen.filter(F.col("batch_id") == batch_id).select("payout_id")
        touched = seen.join(ids, "payout_id", "left_semi").filter("valid").select(*PAYOUT_GROUP).distinct()
        current = latest(seen, ["payout_id"], [F.col("batch_id").desc()]).filter("valid")
        # Currencies can be null, so groups are matched by a null-safe comparison.
        same = [current[c].eqNullSafe(touched[c]) for c in PAYOUT_GROUP]
        sums = summarise_payouts(current.join(touched, same, "left_semi"), PAYOUT_GROUP)
        emptied = touched.join(sums, [touched[c].eqNullSafe(sums[c]) for c in PAYOUT_GROUP], "left_anti")
        updated = sums.unionByName(emptied.withColumn("total_payouts", F.lit(0).cast("bigint")), allowMissingColumns=True)
        write_batch(_of_batch(updated, batch_id).select(*totals.fieldNames()), f"{out_dir}/totals", batch_id)

    run_to_end(newest.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def current_payout_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The totals as of the last processed batch: groups with at least one payout."""
    totals = read_batches(spark, f"{out_dir}/totals/*", spark.createDataFrame([], PAYOUT_TOTALS).schema)
    return latest(totals, PAYOUT_GROUP, [F.col("batch_id").desc()]).filter("total_payouts > 0").select(
        *PAYOUT_GROUP, "total_payouts", "total_gross_sales", "total_processing_fees", "total_net_amount",
        "average_fee_rate", "total_refunds", "total_adjustments")
