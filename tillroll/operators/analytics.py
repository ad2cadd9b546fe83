"""Roll-ups over the fact tables: campaigns, products, providers, margins, customers, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.parsing import MONEY, month_start, money_sum, ratio, to_money
from tillroll.operators.daily import daily_frame, order_days, rate_as_of, shop_days, spend_in_usd
from tillroll.operators.fulfillment import with_destination, with_lead_time, with_margins, with_provider
from tillroll.operators.orders import financial_orders, with_customer_type, with_financials
from tillroll.operators.payouts import payout_facts
from tillroll.operators.traffic import with_attribution
from tillroll.session import materialize
from tillroll.sources.ads import read_ad_insights
from tillroll.sources.catalog import read_products
from tillroll.sources.production import valid_production
from tillroll.sources.shop_orders import valid_orders


def campaign_performance(shop_orders: DataFrame) -> DataFrame:
    # History counts every valid order, the sums only those whose shipping prices parse.
    valid = materialize(with_attribution(with_financials(valid_orders(shop_orders))).select(
        "shop_id", "order_id", "customer_id", "created_ts", "day", "shipping_ok", "traffic_source", "medium", "utm_campaign",
        "total_revenue", "net_revenue"), "attributed-orders")
    orders = with_customer_type(valid.filter("shipping_ok"), valid)
    return (orders.withColumn("month", month_start("day"))
            .groupBy("shop_id", "month", "traffic_source", "medium", "utm_campaign")
            .agg(F.count("*").alias("orders"), money_sum("total_revenue").alias("revenue"),
                 money_sum("net_revenue").alias("net_revenue"),
                 F.count_if(F.col("customer_type") == "New Customer").alias("new_customer_orders"),
                 F.count_if(F.col("customer_type") == "Guest").alias("guest_orders")))


def order_lines(orders: DataFrame) -> DataFrame:
    """One row per line item of the given orders."""
    return orders.select("shop_id", "order_id", "day", F.explode("line_items").alias("line")).select(
        "shop_id", "order_id", "day", F.col("line.product_id").alias("product_id"),
        F.coalesce(F.col("line.quantity"), F.lit(1)).cast("bigint").alias("quantity"),
        F.coalesce(to_money(F.col("line.price")), F.lit(0).cast(MONEY)).alias("price"))


def product_type_sales(shop_orders: DataFrame, shop_products: DataFrame) -> DataFrame:
    lines = order_lines(valid_orders(shop_orders))
    types = read_products(shop_products).select("product_id", "product_type")
    typed = lines.join(types, "product_id", "left").withColumn(
        "product_type", F.coalesce("product_type", F.lit("unknown")))
    return (typed.withColumn("month", month_start("day"))
            .groupBy("shop_id", "month", "product_type")
            .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"),
                 money_sum(F.col("price") * F.col("quantity")).alias("line_revenue"),
                 F.count_distinct("order_id").alias("orders")))


def top_products(shop_orders: DataFrame, shop_products: DataFrame, k: int = 10) -> DataFrame:
    """Each shop's ``k`` best-selling catalogue products by units (ties: smaller product id)."""
    lines = order_lines(valid_orders(shop_orders))
    catalogue = shop_products.select(F.col("id").alias("product_id"), "title")
    per_product = (lines.join(catalogue, "product_id")
                   .groupBy("shop_id", "product_id")
                   .agg(F.sum("quantity").alias("units"), F.count_distinct("order_id").alias("orders"),
                        F.first("title").alias("title")))
    rank = F.row_number().over(Window.partitionBy("shop_id").orderBy(F.col("units").desc(), "product_id"))
    return (per_product.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("shop_id", "rank", "product_id", "title", "units", "orders"))


def provider_performance_summary(production_orders: DataFrame) -> DataFrame:
    orders = with_provider(with_lead_time(with_margins(valid_production(production_orders))))
    agg = (orders.withColumn("month", month_start("written_day"))
           .groupBy("provider_name", "month")
           .agg(F.count("*").alias("orders"),
                *[F.count_if(F.col("provider_performance") == r).alias(r)
                  for r in ["fast", "average", "slow", "unknown"]],
                F.avg(F.col("lead_hours").cast("double")).alias("mean_lead_time_hours"),
                money_sum("total_cogs").alias("total_cogs"), money_sum("net_profit").alias("net_profit"),
                F.sum("total_revenue").alias("_revenue")))
    margin = F.when(F.col("_revenue") > 0, F.col("net_profit").cast("double") / F.col("_revenue").cast("double") * 100)
    return agg.withColumn("net_margin", margin).drop("_revenue")


def shipping_zone_margins(production_orders: DataFrame) -> DataFrame:
    orders = with_destination(with_margins(valid_production(production_orders)))
    agg = orders.groupBy("shop_id", "shipping_zone").agg(
        F.count("*").alias("orders"), money_sum("total_revenue").alias("revenue"),
        money_sum("shipping_cogs").alias("shipping_cogs"), money_sum("total_cogs").alias("total_cogs"),
        money_sum("net_profit").alias("net_profit"))
    return agg.withColumn("net_margin", ratio(F.col("net_profit"), F.col("revenue"), 1, 100))


def monthly_profit_and_loss(shop_orders, ad_insights, production_orders, shops, fx_rates,
                            start=None, end=None) -> DataFrame:
    days = daily_frame(shop_orders, ad_insights, production_orders, shops, fx_rates, start, end)
    ok = F.col("accepted")

    def accepted_sum(c, kind=MONEY):
        return F.coalesce(F.sum(F.when(ok, F.col(c))), F.lit(0)).cast(kind)

    return (days.withColumn("month", month_start("day")).groupBy("shop_id", "month").agg(
        F.count_if(ok).alias("accepted_days"), F.count_if(~ok).alias("rejected_days"),
        accepted_sum("shopify_orders", "bigint").alias("orders"),
        accepted_sum("shopify_sales").alias("sales"), accepted_sum("shopify_shipping").alias("shipping"),
        accepted_sum("shopify_discounts").alias("discounts"), accepted_sum("shopify_refunds").alias("refunds"),
        accepted_sum("shopify_fees").alias("fees"), accepted_sum("meta_ad_spend_usd").alias("ad_spend_usd"),
        accepted_sum("printify_cogs").alias("cogs"), accepted_sum("profit_usd").alias("profit_usd"),
        accepted_sum("profit_eur").alias("profit_eur")))


def payout_reconciliation(shop_orders: DataFrame, payout_responses: DataFrame, shops: DataFrame,
                          as_of="1970-01-01 00:00:00") -> DataFrame:
    """Orders (in the shop's currency) against payouts received, per shop, month and currency."""
    orders = financial_orders(shop_orders).join(shops.select("shop_id", "currency"), "shop_id")
    fee = F.col("total") * F.lit(0.029).cast("decimal(4,3)") + F.lit(0.30).cast("decimal(3,2)")
    order_side = (orders.withColumn("month", month_start("day")).groupBy("shop_id", "month", "currency")
                  .agg(F.sum("total").alias("order_total"), F.sum(fee).alias("_fees")))
    payouts = payout_facts(payout_responses, as_of)
    payout_side = (payouts.withColumn("month", month_start(F.col("settlement_date_formatted").cast("date")))
                   .groupBy("shop_id", "month", "currency")
                   .agg(F.sum("gross_sales").alias("payout_gross"), F.sum("processing_fee").alias("payout_fees"),
                        F.sum("net_amount").alias("payout_net")))
    joined = order_side.join(payout_side, ["shop_id", "month", "currency"], "full_outer")
    zero = F.lit(0)
    out = joined.select(
        "shop_id", "month", "currency",
        F.coalesce("order_total", zero).cast(MONEY).alias("order_total"),
        F.round(F.coalesce("_fees", zero), 2).cast(MONEY).alias("estimated_fees"),
        F.coalesce("payout_gross", zero).cast(MONEY).alias("payout_gross"),
        F.coalesce("payout_fees", zero).cast(MONEY).alias("payout_fees"),
        F.coalesce("payout_net", zero).cast(MONEY).alias("payout_net"))
    return (out.withColumn("gross_gap", (F.col("order_total") - F.col("payout_gross")).cast(MONEY))
            .withColumn("fee_gap", (F.col("estimated_fees") - F.col("payout_fees")).cast(MONEY)))


def production_by_shop_order(production_orders: DataFrame) -> DataFrame:
    """Count and Σ total cost of valid production orders per (shop, linked shop order id)."""
    return (with_margins(valid_production(production_orders))
            .filter(F.col("shop_order_id").isNotNull())
            .groupBy("shop_id", "shop_order_id")
            .agg(F.count("*").alias("production_orders"), F.sum("total_cogs").alias("cogs")))


def _costed_orders(shop_orders: DataFrame, production_orders: DataFrame) -> DataFrame:
    """Orders with the number and the cost of their production orders, and their lines."""
    orders = financial_orders(shop_orders).withColumn("shop_order_id", F.col("order_id").cast("string"))
    joined = orders.join(production_by_shop_order(production_orders), ["shop_id", "shop_order_id"], "left")
    return joined.select("shop_id", "order_id",
                         F.coalesce("production_orders", F.lit(0)).cast("bigint").alias("production_orders"),
                         "total_revenue", F.coalesce("cogs", F.lit(0)).cast(MONEY).alias("cogs"), "line_items")


def order_margin(shop_orders: DataFrame, production_orders: DataFrame) -> DataFrame:
    out = _costed_orders(shop_orders, production_orders).drop("line_items")
    out = out.withColumn("margin", (F.col("total_revenue") - F.col("cogs")).cast(MONEY))
    return out.withColumn("margin_percent", ratio(F.col("margin"), F.col("total_revenue"), 1, 100))


def product_profit(shop_orders: DataFrame, production_orders: DataFrame, shop_products: DataFrame) -> DataFrame:
    """Revenue, production cost and profit of every catalogue product.

    An order's revenue and cost are shared among its lines by their value, or equally
    when they have none. Lines without a catalogue product, and orders without lines, are
    summed under a null product. ``uncosted_revenue`` comes from orders without production orders.
    """
    units = lambda line: F.coalesce(line["quantity"], F.lit(1)).cast("bigint")
    value = lambda line: F.coalesce(to_money(line["price"]), F.lit(0).cast(MONEY)).cast("double") * units(line)
    orders = _costed_orders(shop_orders, production_orders).withColumn(
        "value", F.aggregate("line_items", F.lit(0.0), lambda total, line: total + value(line)))
    lines = orders.select("*", F.size("line_items").alias("lines"), F.explode_outer("line_items").alias("line")).select(
        "shop_id", "order_id", "production_orders", "total_revenue", "cogs", F.col("line.product_id").alias("line_product"),
        F.when(F.col("lines") == 0, 0).otherwise(units(F.col("line"))).alias("units"),
        F.when(F.col("lines") == 0, 1.0).when(F.col("value") > 0, F.try_divide(value(F.col("line")), F.col("value")))
        .otherwise(F.try_divide(F.lit(1.0), F.col("lines"))).alias("share"))
    catalogue = shop_products.select(F.col("id").alias("product_id"), "title")
    per_order = (lines.join(catalogue, F.col("line_product") == F.col("product_id"), "left")
                 .groupBy("shop_id", "product_id", "order_id")
                 .agg(F.first("title").alias("title"), F.sum("units").alias("units"),
                      F.sum(F.col("share") * F.col("total_revenue").cast("double")).alias("revenue"),
                      F.sum(F.col("share") * F.col("cogs").cast("double")).alias("cogs"),
                      F.first("production_orders").alias("production_orders")))
    uncosted = F.when(F.col("production_orders") == 0, F.col("revenue")).otherwise(0.0)
    return per_order.groupBy("shop_id", "product_id").agg(
        F.first("title").alias("title"), F.count("*").alias("orders"), F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"), F.sum("cogs").alias("cogs"), (F.sum("revenue") - F.sum("cogs")).alias("profit"),
        F.sum(uncosted).alias("uncosted_revenue"))


def orphan_production_orders(shop_orders: DataFrame, production_orders: DataFrame) -> DataFrame:
    """Valid production orders not attached to any usable shop order, with the reason."""
    production = with_margins(valid_production(production_orders))
    linked = financial_orders(shop_orders).select("shop_id", F.col("order_id").cast("string").alias("shop_order_id"))
    orphans = production.join(linked, ["shop_id", "shop_order_id"], "left_anti")
    reason = F.when(F.col("shop_order_id").isNull() | (F.col("shop_order_id") == ""), "no_link") \
        .otherwise("unknown_order")
    return orphans.select("production_id", "shop_id", "shop_order_id", "total_cogs", reason.alias("reason"))


def landing_duplicates_report(shop_orders: DataFrame, production_orders: DataFrame, ad_insights: DataFrame,
                              payout_responses: DataFrame) -> DataFrame:
    """Rows, distinct records, exact copies and superseded versions per landed table.

    Rows equal in their key and landing time are copies by contract of the
    landing tables, so whole-row distinctness is counted on those columns
    instead of shuffling entire nested rows.
    """
    from tillroll.sources.payouts import node_field, payout_nodes

    def report(name, df, record_key, row_key):
        return df.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"),
                      F.count_distinct(*record_key).alias("records"),
                      F.count_distinct(*row_key).alias("_distinct_rows"))

    nodes = payout_nodes(payout_responses).select(node_field(F.col("node"), "legacyResourceId").alias("payout_id"),
                                                  F.to_json("node").alias("node_json"))
    parts = [report("shop_orders", shop_orders, [F.col("id")], [F.col("id"), F.col("landed_at")]),
             report("production_orders", production_orders, [F.col("id")], [F.col("id"), F.col("landed_at")]),
             report("ad_insights", ad_insights, [F.col("shop_id"), F.col("day")],
                    [F.col("shop_id"), F.col("day"), F.col("landed_at")]),
             report("payouts", nodes, [F.col("payout_id")], [F.col("node_json")])]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rows", "records",
                      (F.col("rows") - F.col("_distinct_rows")).alias("exact_copies"),
                      (F.col("_distinct_rows") - F.col("records")).alias("superseded"))


def customer_orders(shop_orders: DataFrame) -> DataFrame:
    return financial_orders(shop_orders).filter(F.col("customer_id").isNotNull())


def customer_summary(shop_orders: DataFrame) -> DataFrame:
    agg = customer_orders(shop_orders).groupBy("shop_id", "customer_id").agg(
        F.min_by("order_id", F.struct("created_ts", "order_id")).alias("first_order_id"),
        F.min("created_ts").alias("first_order_ts"), F.max("created_ts").alias("last_order_ts"),
        F.count("*").alias("orders"), money_sum("total_revenue").alias("lifetime_revenue"),
        money_sum("net_revenue").alias("lifetime_net_revenue"))
    return agg.withColumn("repeat", F.col("orders") > 1)


def acquired_customer_value(shop_orders: DataFrame, days: int = 90) -> DataFrame:
    """What the customers that each source and campaign won spend in their first ``days`` days.

    A customer belongs to the source of the first order. Customers whose period isn't
    over by the latest order of any shop are left out.
    """
    source = ["traffic_source", "medium", "utm_campaign"]
    valid = materialize(with_attribution(with_financials(valid_orders(shop_orders))).select(
        "shop_id", "customer_id", "order_id", F.unix_micros("created_ts").alias("at"), "shipping_ok", *source, "total_revenue"),
        "attributed-orders")
    latest = valid.agg(F.max("at")).first()[0]
    orders = valid.filter("shipping_ok AND customer_id IS NOT NULL")
    first = F.min_by(F.struct(*source, F.col("total_revenue").alias("first_revenue"), (F.col("at") + days * 86_400_000_000).alias("end")),
                     F.struct("at", "order_id"))
    won = orders.groupBy("shop_id", "customer_id").agg(first.alias("first")).select("shop_id", "customer_id", "first.*") \
        .filter(F.col("end") <= F.lit(latest))
    spent = (orders.select("shop_id", "customer_id", "at", "total_revenue").join(won, ["shop_id", "customer_id"])
             .filter(F.col("at") < F.col("end")).groupBy("shop_id", "customer_id", *source, "first_revenue")
             .agg(F.count("*").alias("orders"), F.sum("total_revenue").alias("revenue")))
    return spent.groupBy("shop_id", *source).agg(
        F.count("*").alias("customers"), F.count_if(F.col("orders") > 1).alias("repeat_customers"),
        money_sum("first_revenue").alias("first_revenue"), money_sum("revenue").alias("revenue")).withColumn(
        "revenue_per_customer", ratio(F.col("revenue"), F.col("customers"), denominator_scale=0))


def customer_cohorts(shop_orders: DataFrame) -> DataFrame:
    """Active customers and revenue per first-order month and months since.

    Orders are first reduced to one row per customer and month, so the window
    that finds each customer's cohort sees at most one row per active month.
    """
    months = (customer_orders(shop_orders).withColumn("month", month_start("day"))
              .groupBy("shop_id", "customer_id", "month").agg(F.sum("total_revenue").alias("revenue")))
    cohort = F.min("month").over(Window.partitionBy("shop_id", "customer_id"))
    months = months.withColumn("cohort", cohort).withColumn(
        "months_since", F.months_between("month", "cohort").cast("int"))
    active = months.groupBy("shop_id", "cohort", "months_since").agg(
        F.count("*").alias("active_customers"), money_sum("revenue").alias("revenue"))
    sizes = months.filter("months_since = 0").groupBy("shop_id", "cohort").agg(F.count("*").alias("cohort_size"))
    return active.join(sizes, ["shop_id", "cohort"]).select(
        "shop_id", "cohort", "months_since", "active_customers", "cohort_size", "revenue")


def approx_distinct_customers(shop_orders: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per shop and month (mergeable sketches)."""
    orders = valid_orders(shop_orders).filter(F.col("customer_id").isNotNull())
    return (orders.withColumn("month", month_start("day")).groupBy("shop_id", "month")
            .agg(F.approx_count_distinct("customer_id", relative_error).cast("double").alias("approx_customers"),
                 F.count("*").alias("orders")))


def approx_order_value_quantiles(shop_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantiles of order totals per shop; rank error about 1/accuracy."""
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    agg = valid_orders(shop_orders).groupBy("shop_id").agg(F.count("*").alias("orders"), q.alias("_q"))
    return agg.select("shop_id", "orders", *[F.col("_q")[i].cast(MONEY).alias(n)
                                             for i, n in enumerate(["p50", "p90", "p99"])])


# Sources whose orders the ad platform may claim as its own.
AD_PLATFORM_SOURCES = ["facebook", "instagram"]


def ad_payback(shop_orders: DataFrame, ad_insights: DataFrame, shops: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Per shop and month the return the ad platform reports beside that of the orders traced to it.

    Everything is reduced to shop days first, so only days the shop was open
    count and the joins stay small. Ad figures are in EUR unless named USD.
    """
    days = order_days(shop_orders)
    spine = shop_days(shops, days)
    traced = (with_attribution(financial_orders(shop_orders))
              .filter(F.lower("source_details").isin(AD_PLATFORM_SOURCES))
              .groupBy("shop_id", "day").agg(F.count("*").alias("traced_orders"),
                                             F.sum("total_revenue").alias("traced_revenue")))
    daily = (spine.join(days.select("shop_id", "day", "new_customers"), ["shop_id", "day"], "left")
             .join(read_ad_insights(ad_insights).select("shop_id", "day", "spend", "purchase_value"),
                   ["shop_id", "day"], "left")
             .join(traced, ["shop_id", "day"], "left")
             .join(rate_as_of(spine.select("day"), fx_rates).select("day", "exchange_rate"), "day", "left"))
    count = F.lit(0).cast("bigint")
    sums = daily.groupBy("shop_id", month_start("day").alias("month")).agg(
        money_sum("spend").alias("ad_spend"),
        money_sum(spend_in_usd(F.col("spend"), F.col("exchange_rate"))).alias("ad_spend_usd"),
        money_sum("purchase_value").alias("reported_value"),
        F.coalesce(F.sum("traced_orders"), count).alias("traced_orders"),
        money_sum("traced_revenue").alias("traced_revenue"),
        F.coalesce(F.sum("new_customers"), count).alias("new_customers"))

    def per(value, base, base_scale=2):
        quotient = ratio(F.col(value), F.col(base), denominator_scale=base_scale)
        return F.when(F.col(value) > 0, quotient).otherwise(F.lit(0).cast(MONEY))

    return sums.select(
        "shop_id", "month", "ad_spend", "ad_spend_usd", "reported_value",
        per("reported_value", "ad_spend").alias("reported_roas"), "traced_orders", "traced_revenue",
        per("traced_revenue", "ad_spend_usd").alias("traced_roas"), "new_customers",
        per("ad_spend_usd", "new_customers", 0).alias("cost_per_new_customer"))


def products_bought_together(shop_orders: DataFrame, shop_products: DataFrame) -> DataFrame:
    """Per shop the pairs of catalogue products some order holds together, with their lift.

    Lift is how much more often the pair occurs than if the products were
    bought independently. An order's pairs are made from its own list of
    distinct products, one at a time, and counted before they are shuffled.
    """
    orders = valid_orders(shop_orders)
    catalogue = shop_products.select(F.col("id").alias("product_id"))
    baskets = materialize(
        orders.select("shop_id", "order_id", F.explode("line_items.product_id").alias("product_id"))
        .join(catalogue, "product_id", "left_semi")
        .groupBy("shop_id", "order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products")), "baskets")
    holding = (baskets.select("shop_id", F.explode("products").alias("product"))
               .groupBy("shop_id", "product").agg(F.count("*").alias("orders")))
    pairs = (baskets.select("shop_id", "products", F.posexplode("products").alias("at", "product_a"))
             .select("shop_id", "product_a",
                     F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))
             .groupBy("shop_id", "product_a", "product_b").agg(F.count("*").alias("orders_together")))
    shop_orders_count = orders.groupBy("shop_id").agg(F.count("*").alias("n"))
    lift = F.col("orders_together").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.join(holding.toDF("shop_id", "product_a", "orders_a"), ["shop_id", "product_a"])
            .join(holding.toDF("shop_id", "product_b", "orders_b"), ["shop_id", "product_b"])
            .join(shop_orders_count, "shop_id")
            .select("shop_id", "product_a", "product_b", "orders_a", "orders_b", "orders_together", lift.alias("lift")))
