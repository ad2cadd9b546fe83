"""Daily KPIs per shop: sales, deductions, customers, ads, production cost, FX and profit.

Every source is reduced to one row per shop and day before it meets the
others, so the fact-sized work is a handful of partial aggregations; the
joins run on the small shop-day grain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.lookups import METRIC_LABELS
from tillroll.functions.parsing import exact_half_up, MONEY, half_up, ratio, to_money
from tillroll.session import materialize
from tillroll.operators.fulfillment import daily_cost_totals
from tillroll.operators.orders import in_range, with_financials
from tillroll.sources.ads import read_ad_insights
from tillroll.sources.fx import read_fx_rates
from tillroll.sources.shop_orders import valid_orders

ACC = "decimal(38,2)"
RATE = "decimal(18,6)"


# ---------------------------------------------------------------- orders per shop day

def _refunds_total() -> Column:
    """Σ refunds[].refund_line_items[].subtotal of one order (null or bad subtotals count 0)."""
    return F.aggregate(
        "refunds", F.lit(0).cast(ACC),
        lambda acc, r: (acc + F.aggregate(r["refund_line_items"], F.lit(0).cast(ACC),
                                          lambda a, li: (a + F.coalesce(to_money(li["subtotal"]), F.lit(0))).cast(ACC))
                        ).cast(ACC))


ORDER_SUMS = ["valid_orders", "orders", "sales", "shipping", "discounts", "refunds", "fees", "total_revenue"]


def order_amounts() -> list[Column]:
    """What a valid order with money columns adds to its day; only orders whose shipping prices parse count with money."""
    counted = F.coalesce("shipping_ok", F.lit(False))
    fee = F.col("total") * F.lit(0.029).cast("decimal(4,3)") + F.lit(0.30).cast("decimal(3,2)")
    return [F.lit(1).cast("bigint").alias("valid_orders"), counted.cast("bigint").alias("orders"),
            *(F.when(counted, amount).alias(name) for name, amount in (
                ("sales", F.col("subtotal")), ("shipping", F.col("shipping_cost")), ("discounts", F.col("discount_amount")),
                ("refunds", _refunds_total()), ("fees", fee), ("total_revenue", F.col("total"))))]


def total_days(groups: DataFrame) -> DataFrame:
    """Per shop and day the sums of its (shop, customer, day) groups and the new and returning customers.

    ``first_day`` of a group is the customer's first day with a valid order.
    """
    member = F.col("customer_id").isNotNull() & (F.col("orders") > 0)
    return groups.groupBy("shop_id", "day").agg(
        *(F.sum(name).alias(name) for name in ORDER_SUMS),
        F.count_if(member & (F.col("first_day") == F.col("day"))).alias("new_customers"),
        F.count_if(member & (F.col("first_day") < F.col("day"))).alias("returning_customers"))


def order_days(shop_orders: DataFrame, shared: bool = True) -> DataFrame:
    """One row per shop and business day with at least one valid order, built in a single pass.

    Valid orders are reduced to (shop, customer, day) groups, so a frequent
    customer or the guests of a shop add at most one row per day; each
    customer's first day comes from a window over those groups, and a final
    aggregation yields the totals per day. With ``shared`` the small result is
    written once to the shared folder, for plans where both the day spine and the
    joins read it.
    """
    orders = with_financials(valid_orders(shop_orders)).select("shop_id", "customer_id", "day", *order_amounts())
    groups = orders.groupBy("shop_id", "customer_id", "day").agg(*(F.sum(name).alias(name) for name in ORDER_SUMS))
    first = F.min("day").over(Window.partitionBy("shop_id", "customer_id"))
    days = total_days(groups.withColumn("first_day", first))
    return materialize(days, "order-days") if shared else days


# ---------------------------------------------------------------- day spine

def shop_days(shops: DataFrame, days: DataFrame, start=None, end=None) -> DataFrame:
    """Every shop with every date from max(start, opened_on) to end.

    Open bounds default to the earliest and latest business day of any valid
    order, read as two scalars from ``days`` (the small per-day order table)
    and used as literal dates.
    """
    if start is None or end is None:
        lo, hi = days.agg(F.min("day"), F.max("day")).first()
        start = lo if start is None else start
        end = hi if end is None else end
    if start is None or end is None:
        return shops.select("shop_id", F.lit(None).cast("date").alias("day")).limit(0)
    first = F.greatest(F.lit(start).cast("date"), F.col("opened_on"))
    hi = F.lit(end).cast("date")
    span = F.when(first <= hi, F.sequence(first, hi)).otherwise(F.array().cast("array<date>"))
    return shops.select("shop_id", F.explode(span).alias("day"))


def _fill(spine: DataFrame, totals: DataFrame) -> DataFrame:
    return spine.join(totals, ["shop_id", "day"], "left")


def _sales_columns() -> list[Column]:
    sales = F.coalesce(F.col("sales"), F.lit(0)).cast(MONEY)
    orders = F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
    return [sales.alias("shopify_sales"), orders.alias("shopify_orders"),
            ratio(sales, orders, denominator_scale=0).alias("shopify_aov"),
            F.coalesce(F.col("shipping"), F.lit(0)).cast(MONEY).alias("shopify_shipping")]


def _deduction_columns() -> list[Column]:
    d = F.coalesce(F.col("discounts"), F.lit(0))
    r = F.coalesce(F.col("refunds"), F.lit(0))
    return [F.when(d > 0, -d).otherwise(0).cast(MONEY).alias("shopify_discounts"),
            F.when(r > 0, -r).otherwise(0).cast(MONEY).alias("shopify_refunds"),
            half_up(F.coalesce(F.col("fees"), F.lit(0)), 2).alias("shopify_fees")]


def _customer_columns() -> list[Column]:
    return [F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
            F.coalesce("returning_customers", F.lit(0)).cast("bigint").alias("returning_customers")]


def _filled_days(shop_orders: DataFrame, shops: DataFrame, start, end) -> DataFrame:
    days = order_days(shop_orders, shared=start is None or end is None)
    return _fill(shop_days(shops, days, start, end), days)


def daily_sales(shop_orders: DataFrame, shops: DataFrame, start=None, end=None) -> DataFrame:
    return _filled_days(shop_orders, shops, start, end).select("shop_id", "day", *_sales_columns())


def daily_deductions(shop_orders: DataFrame, shops: DataFrame, start=None, end=None) -> DataFrame:
    return _filled_days(shop_orders, shops, start, end).select("shop_id", "day", *_deduction_columns())


def daily_new_returning(shop_orders: DataFrame, shops: DataFrame, start=None, end=None) -> DataFrame:
    return _filled_days(shop_orders, shops, start, end).select("shop_id", "day", *_customer_columns())


# ---------------------------------------------------------------- ads

def _ad_columns() -> list[Column]:
    zero = F.lit(0).cast(MONEY)
    has = F.col("spend").isNotNull()
    roas = F.when((F.col("purchase_value") > 0) & (F.col("spend") > 0),
                  ratio(F.col("purchase_value"), F.col("spend")))
    return [F.coalesce("spend", zero).alias("meta_ad_spend"),
            F.coalesce("impressions", F.lit(0).cast("bigint")).alias("meta_impressions"),
            F.coalesce("clicks", F.lit(0).cast("bigint")).alias("meta_clicks"),
            F.coalesce("ctr", zero).alias("meta_ctr"),
            F.coalesce("cpc", zero).alias("meta_cpc"),
            F.coalesce(roas, zero).alias("meta_roas"),
            has.alias("has_ads")]


def daily_ad_kpis(ad_insights: DataFrame, shop_orders: DataFrame, shops: DataFrame,
                  start=None, end=None) -> DataFrame:
    spine = shop_days(shops, order_days(shop_orders, shared=False), start, end)
    ads = read_ad_insights(in_range(ad_insights, "day", start, end))
    return _fill(spine, ads).select("shop_id", "day", *_ad_columns())


# ---------------------------------------------------------------- production cost

def _cost_columns() -> list[Column]:
    return [F.coalesce("printify_cogs", F.lit(0).cast(MONEY)).alias("printify_cogs"),
            F.col("printify_cogs").isNotNull().alias("has_costs")]


def daily_cogs(production_orders: DataFrame, shop_orders: DataFrame, shops: DataFrame, start=None, end=None,
               include_shipping: bool = True, include_tax: bool = False, date_field: str = "created_at") -> DataFrame:
    spine = shop_days(shops, order_days(shop_orders, shared=False), start, end)
    costs = daily_cost_totals(production_orders, include_shipping, include_tax, date_field)
    return _fill(spine, costs).select("shop_id", "day", *_cost_columns())


# ---------------------------------------------------------------- exchange rate

def rate_as_of(days: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """For each distinct ``day`` the latest fetched rate on or before it.

    An as-of join written as one ordered pass: rate days and requested days
    are merged and each requested day takes the last rate seen. Both sides
    are at most one row per calendar day, so the single ordered window is
    bounded by the calendar span, not by data volume.
    """
    rates = read_fx_rates(fx_rates).select("day", F.lit(0).alias("_kind"),
                                           F.col("day").alias("_rate_day"), F.col("eur_per_usd").alias("_rate"))
    asked = days.select("day").distinct().select("day", F.lit(1).alias("_kind"),
                                                  F.lit(None).cast("date").alias("_rate_day"),
                                                  F.lit(None).cast(RATE).alias("_rate"))
    w = Window.orderBy("day", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.last(F.when(F.col("_kind") == 0, F.struct("_rate_day", "_rate")), ignorenulls=True).over(w)
    merged = rates.unionByName(asked).withColumn("_last", last).filter("_kind = 1")
    rate = (F.when(F.col("_last._rate_day").isNull(), F.lit(1).cast(RATE))
            .otherwise(F.coalesce(F.col("_last._rate"), F.lit(0).cast(RATE))))
    return merged.select("day", F.col("_last._rate_day").alias("rate_day"), rate.alias("exchange_rate"))


def fx_rate_as_of(fx_rates: DataFrame, start=None, end=None) -> DataFrame:
    """One row per date in [start, end] with the latest known EUR-per-USD rate.

    Open bounds default to the span of fetched days.
    """
    spark = fx_rates.sparkSession
    if start is None or end is None:
        span = read_fx_rates(fx_rates).agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    else:
        span = spark.range(1).select(F.lit(start).cast("date").alias("lo"), F.lit(end).cast("date").alias("hi"))
    if start is not None:
        span = span.withColumn("lo", F.lit(start).cast("date"))
    if end is not None:
        span = span.withColumn("hi", F.lit(end).cast("date"))
    days = span.select(F.explode(F.when(F.col("lo") <= F.col("hi"), F.sequence("lo", "hi"))
                                 .otherwise(F.array().cast("array<date>"))).alias("day"))
    return rate_as_of(days, fx_rates)


def fx_rate_history(shop_orders: DataFrame, shops: DataFrame, fx_rates: DataFrame, start=None, end=None,
                    max_age_days: int = 3) -> DataFrame:
    """The rate used on every shop day and how old its snapshot was.

    A day is stale when the snapshot is older than ``max_age_days`` or missing.
    The default lets a Friday snapshot serve until Monday.
    """
    spine = shop_days(shops, order_days(shop_orders), start, end)
    age = F.datediff("day", "rate_day")
    return spine.join(rate_as_of(spine.select("day"), fx_rates), "day", "left").select(
        "shop_id", "day", "rate_day", "exchange_rate", age.alias("rate_age_days"),
        F.coalesce(age > max_age_days, F.lit(True)).alias("stale"))


# ---------------------------------------------------------------- assembly

def daily_frame(shop_orders: DataFrame, ad_insights: DataFrame, production_orders: DataFrame,
                shops: DataFrame, fx_rates: DataFrame, start=None, end=None) -> DataFrame:
    """Every shop day with all KPI columns, the rate, profit and the validation verdict."""
    days = order_days(shop_orders, shared=start is None or end is None)
    spine = shop_days(shops, days, start, end)
    return join_days(spine, days, read_ad_insights(in_range(ad_insights, "day", start, end)),
                     daily_cost_totals(production_orders), fx_rates)


def join_days(spine: DataFrame, days: DataFrame, ads: DataFrame, costs: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """The daily frame of the shop days in ``spine`` from each source's totals per shop and day."""
    rates = rate_as_of(spine.select("day"), fx_rates).select("day", "exchange_rate")
    wide = (spine.join(days, ["shop_id", "day"], "left")
            .join(ads, ["shop_id", "day"], "left")
            .join(costs, ["shop_id", "day"], "left")
            .join(rates, "day", "left"))
    wide = wide.select("shop_id", "day", *_sales_columns(), *_deduction_columns(), *_customer_columns(),
                       *_ad_columns(), *_cost_columns(), "exchange_rate")
    return with_profit(with_verdict(wide))


def verdict(sales: Column, orders: Column, aov: Column, day: Column) -> Column:
    """Reject reason of a shop day's sales figures; null when accepted."""
    weekend = F.dayofweek(day).isin(1, 7)
    return (F.when((sales <= 0) & (orders <= 0), F.when(weekend, F.lit(None)).otherwise(F.lit("weekday_zero")))
            .when(sales < 0, "negative_sales")
            .when(orders < 0, "negative_orders")
            .when((orders > 0) & ((aov <= 0) | (aov > 1000)), "suspicious_aov"))


def with_verdict(df: DataFrame) -> DataFrame:
    reason = verdict(F.col("shopify_sales"), F.col("shopify_orders"), F.col("shopify_aov"), F.col("day"))
    return df.withColumn("reject_reason", reason).withColumn("accepted", F.col("reject_reason").isNull())


def validate_daily_sales(shop_orders: DataFrame, shops: DataFrame, start=None, end=None) -> DataFrame:
    return with_verdict(daily_sales(shop_orders, shops, start, end)).select(
        "shop_id", "day", "accepted", "reject_reason")


def spend_in_usd(spend: Column, rate: Column) -> Column:
    """EUR ad spend in USD; unconverted when there is no rate."""
    return F.when(rate > 0, ratio(spend, rate, 2, 1, 2, 6)).otherwise(spend)


def with_profit(df: DataFrame) -> DataFrame:
    """Ad spend in USD and profit in USD and EUR, each rounded half-up once at the end.

    With rate r > 0: spend_usd = spend / r and profit_eur = (sales - cogs) * r - spend,
    which is exact, and profit_usd = profit_eur / r; with no rate nothing is converted.
    """
    r = F.col("exchange_rate")
    spend, sales, cogs = F.col("meta_ad_spend"), F.col("shopify_sales"), F.col("printify_cogs")
    # Whole numbers throughout: cents times millionths of the rate, so nothing is rounded on the way.
    millionths = (r * 1_000_000).cast("decimal(14,0)")
    exact = (((sales - cogs) * 100).cast("decimal(20,0)") * millionths
             - (spend * 100_000_000).cast("decimal(30,0)")).cast("decimal(38,0)")

    def money(divisor):
        return (exact_half_up(exact, divisor.cast("decimal(38,0)")) / 100).cast(MONEY)

    unconverted = (sales - spend - cogs).cast(MONEY)
    return (df.withColumn("meta_ad_spend_usd", spend_in_usd(spend, r))
            .withColumn("profit_usd", F.when(r > 0, money(millionths)).otherwise(unconverted))
            .withColumn("profit_eur", F.when(r > 0, money(F.lit(1_000_000)))
                        .otherwise(unconverted)))


def join_daily_sources(shop_orders, ad_insights, production_orders, shops, fx_rates, start=None, end=None):
    return daily_frame(shop_orders, ad_insights, production_orders, shops, fx_rates, start, end).select(
        "shop_id", "day", "shopify_sales", "shopify_orders", "meta_ad_spend", "has_ads", "printify_cogs",
        "has_costs")


def daily_profit(shop_orders, ad_insights, production_orders, shops, fx_rates, start=None, end=None):
    return daily_frame(shop_orders, ad_insights, production_orders, shops, fx_rates, start, end).select(
        "shop_id", "day", "exchange_rate", "meta_ad_spend_usd", "profit_usd", "profit_eur")


KPI_COLUMNS = [
    "shop_id", "day", "title", "shopify_sales", "shopify_shipping", "shopify_discounts", "shopify_refunds",
    "shopify_fees", "shopify_orders", "shopify_aov", "new_customers", "returning_customers", "meta_ad_spend",
    "meta_impressions", "meta_clicks", "meta_ctr", "meta_cpc", "meta_roas", "has_ads", "printify_cogs",
    "has_costs", "exchange_rate", "meta_ad_spend_usd", "profit_usd", "profit_eur",
]


def kpi_title(day: Column) -> Column:
    return F.concat(F.lit("KPIs for "), F.date_format(day, "MMMM dd, yyyy"))


def accepted_kpis(frame: DataFrame) -> DataFrame:
    return frame.filter("accepted").withColumn("title", kpi_title(F.col("day"))).select(*KPI_COLUMNS)


def rejected_days(frame: DataFrame) -> DataFrame:
    """The alert table: shop days whose sales figures were rejected, with the reason."""
    return frame.filter(~F.col("accepted")).select("shop_id", "day", "reject_reason", "shopify_sales",
                                                  "shopify_orders", "shopify_aov")


def daily_kpis(shop_orders, ad_insights, production_orders, shops, fx_rates, start=None, end=None) -> DataFrame:
    """One validated KPI row per accepted shop day."""
    return accepted_kpis(daily_frame(shop_orders, ad_insights, production_orders, shops, fx_rates, start, end))


# ---------------------------------------------------------------- long format

def to_platform_metrics(kpis: DataFrame) -> DataFrame:
    """Wide KPI rows to one labelled row per positive metric; no shuffle, no join."""
    rows = [F.struct(F.lit(platform).alias("platform"), F.lit(metric).alias("metric_type"),
                     F.col(column).cast("decimal(24,2)").alias("amount"), F.lit(category).alias("category"),
                     F.lit(sub).alias("subcategory"), F.lit(text).alias("description"))
            for column, platform, metric, category, sub, text in METRIC_LABELS]
    long = kpis.select("shop_id", F.col("day").alias("date"), F.inline(F.array(*rows)))
    return long.filter(F.col("amount") > 0)


def platform_metrics(shop_orders, ad_insights, production_orders, shops, fx_rates, start=None, end=None):
    return to_platform_metrics(daily_kpis(shop_orders, ad_insights, production_orders, shops, fx_rates, start, end))
