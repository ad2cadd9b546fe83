"""Encoding records as typed page properties of the target stores, and decoding them back.

A page is a JSON object of named properties, each in one typed shape:
title, rich_text, number, date, select, multi_select, email or checkbox.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DecimalType, MapType, StringType, StructField, StructType)


def _text_list(value: Column) -> Column:
    return F.array(F.struct(F.struct(value.alias("content")).alias("text")))


def title(value: Column) -> Column:
    return F.struct(_text_list(value).alias("title"))


def rich_text(value: Column) -> Column:
    return F.struct(_text_list(value).alias("rich_text"))


def number(value: Column) -> Column:
    return F.struct(value.alias("number"))


def date(value: Column) -> Column:
    return F.struct(F.when(value.isNotNull(), F.struct(value.alias("start"))).alias("date"))


def select(value: Column) -> Column:
    return F.struct(F.struct(value.alias("name")).alias("select"))


def multi_select(values: Column) -> Column:
    return F.struct(F.transform(values, lambda v: F.struct(v.alias("name"))).alias("multi_select"))


def email(value: Column) -> Column:
    return F.struct(value.alias("email"))


def checkbox(value: Column) -> Column:
    return F.struct(value.alias("checkbox"))


def encode(properties: list[tuple[str, Column | None]], keep_nulls: bool = False) -> Column:
    """JSON object of the given (name, property) pairs; ``None`` properties are omitted."""
    fields = [prop.alias(name) for name, prop in properties if prop is not None]
    options = {"ignoreNullFields": "false"} if keep_nulls else {}
    return F.to_json(F.struct(*fields), options)


def _ymd(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM-dd")


# ---------------------------------------------------------------- KPI pages

KPI_NUMBERS = [("Shopify Sales", "shopify_sales"), ("Shopify Shipping", "shopify_shipping"),
               ("Shopify Orders", "shopify_orders"), ("Shopify AOV", "shopify_aov"),
               ("New Customers", "new_customers"), ("Returning Customers", "returning_customers"),
               ("Meta Ad Spend", "meta_ad_spend"), ("Meta Impressions", "meta_impressions"),
               ("Meta Clicks", "meta_clicks"), ("Meta CTR", "meta_ctr"), ("Meta CPC", "meta_cpc"),
               ("Meta ROAS", "meta_roas"), ("Printify COGS", "printify_cogs"), ("Exchange Rate", "exchange_rate")]


def export_kpi_pages(kpis: DataFrame) -> DataFrame:
    props = [("ID", title(F.col("title"))), ("Date", date(_ymd(F.col("day"))))]
    props += [(name, number(F.col(column))) for name, column in KPI_NUMBERS]
    return kpis.select("shop_id", "day", encode(props).alias("properties"))


PROPERTY = StructType([
    StructField("number", DecimalType(24, 6)),
    StructField("date", StructType([StructField("start", StringType())])),
    StructField("select", StructType([StructField("name", StringType())])),
    StructField("title", ArrayType(StructType([StructField("text", StructType([StructField("content", StringType())]))]))),
    StructField("rich_text", ArrayType(StructType([StructField("text", StructType([StructField("content", StringType())]))]))),
])
PAGE = MapType(StringType(), PROPERTY)

KPI_READ_TYPES = {"shopify_orders": "bigint", "new_customers": "bigint", "returning_customers": "bigint",
                  "meta_impressions": "bigint", "meta_clicks": "bigint"}


def read_kpi_pages(pages: DataFrame, start=None, end=None) -> DataFrame:
    """Stored KPI pages back to one wide row per page whose date is in [start, end]."""
    if start is not None and end is None:
        end = start
    parsed = pages.select("shop_id", F.from_json("properties", PAGE).alias("p"))
    day = F.substring(F.col("p")["Date"]["date"]["start"], 1, 10).try_cast("date")
    out = parsed.select("shop_id", day.alias("date"), *[
        F.coalesce(F.col("p")[name]["number"], F.lit(0)).cast(KPI_READ_TYPES.get(column, "decimal(18,2)"))
        .alias(column) for name, column in KPI_NUMBERS if column != "exchange_rate"])
    if start is not None:
        out = out.filter(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.filter(F.col("date") <= F.lit(end).cast("date"))
    return out


# ---------------------------------------------------------------- metric pages

def export_metric_pages(metrics: DataFrame) -> DataFrame:
    props = [("Date", date(_ymd(F.col("date")))), ("Platform", select(F.col("platform"))),
             ("Metric Type", select(F.col("metric_type"))), ("Category", select(F.col("category"))),
             ("Subcategory", select(F.col("subcategory"))), ("Amount", number(F.col("amount"))),
             ("Description", rich_text(F.col("description")))]
    return metrics.select("shop_id", "date", "metric_type", encode(props).alias("properties"))


# ---------------------------------------------------------------- payout pages

def export_payout_pages(payouts: DataFrame, as_of) -> DataFrame:

    def r2(c):
        return number(F.round(F.col(c), 2))

    total_fees = F.round(F.col("processing_fee") + F.col("refunds_fee"), 2)
    props = [("Payout ID", title(F.col("payout_id"))),
             ("Settlement Date", date(F.col("settlement_date_formatted"))),
             ("Extraction Timestamp", date(F.date_format(F.lit(as_of).cast("timestamp"), "yyyy-MM-dd"))),
             ("Gross Sales", r2("gross_sales")), ("Processing Fee", r2("processing_fee")),
             ("Net Amount", r2("net_amount")), ("Fee Rate %", r2("fee_rate_percent")),
             ("Refunds Gross", r2("refunds_gross")), ("Refunds Fee", r2("refunds_fee")),
             ("Total Fees", number(total_fees)),
             ("Currency", select(F.coalesce("currency", F.lit("EUR")))),
             ("Payout Status", select(F.coalesce("payout_status", F.lit("paid")))),
             ("Transaction Type", select(F.coalesce("transaction_type", F.lit("DEPOSIT")))),
             ("GraphQL ID", rich_text(F.col("payout_graphql_id")))]
    return payouts.select("payout_id", encode(props).alias("properties"))


def read_payout_pages(pages: DataFrame, as_of, days_back: int = 7) -> DataFrame:
    """Stored payout pages settled on or after ``as_of`` − ``days_back`` days, with store defaults."""
    p = F.from_json("properties", PAGE)
    parsed = pages.select(F.col("payout_id").alias("notion_id"), p.alias("p"))
    settled = F.col("p")["Settlement Date"]["date"]["start"]
    since = F.date_sub(F.lit(as_of).cast("date"), days_back)
    return parsed.filter(F.substring(settled, 1, 10).try_cast("date") >= since).select(
        "notion_id",
        F.coalesce(F.get(F.col("p")["Payout ID"]["title"], 0)["text"]["content"], F.lit("")).alias("payout_id"),
        F.coalesce(settled, F.lit("")).alias("settlement_date"),
        F.coalesce(F.col("p")["Gross Sales"]["number"], F.lit(0)).cast("decimal(18,2)").alias("gross_sales"),
        F.coalesce(F.col("p")["Net Amount"]["number"], F.lit(0)).cast("decimal(18,2)").alias("net_amount"),
        F.coalesce(F.col("p")["Currency"]["select"]["name"], F.lit("EUR")).alias("currency"),
        F.coalesce(F.col("p")["Payout Status"]["select"]["name"], F.lit("Unknown")).alias("payout_status"),
        F.coalesce(F.col("p")["Transaction Type"]["select"]["name"], F.lit("Unknown")).alias("transaction_type"))


# ---------------------------------------------------------------- order, session and production pages

def known(make, value: Column) -> Column:
    """The property, or null when its value is unknown, so that it is omitted."""
    return F.when(value.isNotNull(), make(value))


def _nonempty_list(values: Column) -> Column:
    """All values without blanks; null when nothing is left (property omitted)."""
    kept = F.filter(values, lambda v: v != "")
    return F.when(F.size(kept) > 0, multi_select(kept))


def export_order_pages(records: DataFrame) -> DataFrame:
    """Order-store pages: up to 24 properties; empty e-mail and empty lists are omitted."""
    c = F.col
    props = [("Order ID", title(c("order_id"))), ("Order Number", number(c("order_number"))),
             ("Date Created", date(F.substring(c("date_created"), 1, 10))),
             ("Order Status", select(c("order_status"))), ("Total Revenue", number(c("total_revenue"))),
             ("Subtotal", number(c("subtotal"))), ("Tax Amount", number(c("tax_amount"))),
             ("Shipping Cost", number(c("shipping_cost"))), ("Discount Amount", number(c("discount_amount"))),
             ("Net Revenue", number(c("net_revenue"))),
             ("Customer Email", F.when(c("customer_email") != "", email(c("customer_email")))),
             ("Customer Type", select(c("customer_type"))), ("Customer Name", rich_text(c("customer_name"))),
             ("Country", select(c("country"))), ("State/Province", rich_text(c("state_province"))),
             ("City", rich_text(c("city"))), ("Product Categories", _nonempty_list(c("product_categories"))),
             ("Items Count", number(c("items_count"))), ("Payment Method", select(c("payment_method"))),
             ("Tags", _nonempty_list(c("tags"))), ("Processing Days", number(c("processing_days"))),
             ("AOV Category", select(c("aov_category"))), ("Has Refund", checkbox(c("has_refund"))),
             ("Traffic Source", select(c("traffic_source")))]
    return records.select("order_id", encode(props).alias("properties"))


def export_session_pages(records: DataFrame) -> DataFrame:
    """Traffic-store pages: up to 30 properties; unknown values are omitted."""
    c = F.col
    props = [("Session ID", title(c("session_id"))),
             ("Date", date(F.substring(c("date"), 1, 10))), ("Visitor Type", known(select, c("visitor_type"))),
             ("Traffic Source", known(select, c("traffic_source"))), ("Medium", known(select, c("medium"))),
             ("Campaign Name", known(rich_text, c("utm_campaign"))),
             ("Order Number", rich_text(c("order_number").cast("string"))),
             ("Source Details", rich_text(F.when(c("traffic_source") == "referral", c("referral_website"))
                                          .otherwise(c("source_details")))),
             ("UTM Parameters", known(rich_text, c("utm_parameters"))), ("Device Type", known(select, c("device_type"))),
             ("Operating System", known(select, c("operating_system"))), ("Browser", known(select, c("browser"))),
             ("Screen Resolution", known(rich_text, c("screen_resolution"))), ("Country", known(select, c("country"))),
             ("State/Province", known(rich_text, c("state_province"))), ("City", known(rich_text, c("city"))),
             ("Timezone", known(select, c("timezone"))), ("Page Views", known(number, c("pages_viewed"))),
             ("Session Duration", known(number, c("session_duration"))), ("Bounce Rate", known(checkbox, c("bounce_rate"))),
             ("Entry Page", known(rich_text, c("entry_page"))), ("Exit Page URL", known(rich_text, c("exit_page"))),
             ("Converted", known(checkbox, c("converted"))), ("Order Value", known(number, c("order_value"))),
             ("Product Categories", _nonempty_list(c("products_viewed"))),
             ("Cart Added", known(checkbox, c("cart_added"))), ("Checkout Started", known(checkbox, c("checkout_started"))),
             ("Page Load Time", known(number, c("page_load_time"))), ("Purchase Time", known(number, c("time_to_purchase"))),
             ("Touch Points", known(number, c("touch_points")))]
    return records.select("session_id", encode(props).alias("properties"))


def export_fulfillment_pages(records: DataFrame) -> DataFrame:
    """Production-store pages: 34 properties, explicit nulls kept, empty lists written as []."""
    c = F.col

    def listed(col):
        return multi_select(F.filter(c(col), lambda v: v != ""))

    props = [("Order ID", title(c("order_id"))), ("Date", date(c("date"))),
             ("Created At", date(c("created_at"))),
             ("Sent to Production", date(F.when(c("sent_to_production") != "", c("sent_to_production")))),
             ("Shopify Order ID", rich_text(c("shopify_order_id"))), ("Print Provider", rich_text(c("print_provider"))),
             ("Shop Name", rich_text(c("shop_name"))), ("Blueprint IDs", rich_text(F.array_join(c("blueprint_ids"), ", "))),
             ("Provider Name", rich_text(c("provider_name"))), ("Status", select(c("status"))),
             ("Fulfillment Type", select(c("fulfillment_type"))), ("Order Type", select(c("order_type"))),
             ("Processing Status", select(c("processing_status"))), ("Shipping Method", select(c("shipping_method"))),
             ("Primary Category", select(c("primary_category"))),
             ("Provider Performance", select(c("provider_performance"))),
             ("Customer Country", select(c("customer_country"))), ("Customer State", select(c("customer_state"))),
             ("Shipping Zone", select(c("shipping_zone"))), ("Total Revenue", number(c("total_revenue"))),
             ("Product COGS", number(c("product_cogs"))), ("Shipping COGS", number(c("shipping_cogs"))),
             ("Total COGS", number(c("total_cogs"))), ("Tax Amount", number(c("tax_amount"))),
             ("Gross Profit", number(c("gross_profit"))), ("Net Profit", number(c("net_profit"))),
             ("Gross Margin", number(c("gross_margin"))), ("Net Margin", number(c("net_margin"))),
             ("Shipping Revenue", number(c("shipping_revenue"))), ("Items Count", number(c("items_count"))),
             ("Average Item Cost", number(c("average_item_cost"))), ("Lead Time Hours", number(c("lead_time_hours"))),
             ("Variant Count", number(c("variant_count"))), ("Product Titles", listed("product_titles"))]
    return records.select("order_id", encode(props, keep_nulls=True).alias("properties"))
