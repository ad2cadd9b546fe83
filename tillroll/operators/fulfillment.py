"""Production-order costs, margins, lead times and destinations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lookups import (CATEGORY_KEYWORDS, DOMESTIC_COUNTRIES,
                                        OTHER_CATEGORY, PROVIDER_NAMES, lookup)
from tillroll.functions.parsing import MONEY, nonempty, ratio, strip_ws, written_date
from tillroll.operators.orders import in_range
from tillroll.sources.production import cents, valid_production


def _line_cents(field: str) -> Column:
    """Σ over line items of field × quantity in cents (quantity null → 1, amount null → 0)."""
    return F.aggregate("line_items", F.lit(0).cast("bigint"),
                       lambda acc, l: acc + F.coalesce(l[field], F.lit(0)) * F.coalesce(l["quantity"], F.lit(1)))


def _units(c: Column) -> Column:
    return (c.cast("decimal(20,0)") / 100).cast(MONEY)


def with_margins(orders: DataFrame) -> DataFrame:
    lines = F.size("line_items")
    base = orders.withColumns({
        "total_revenue": cents("total_price"),
        "tax_amount": cents("total_tax"),
        "shipping_revenue": cents("total_shipping"),
        "product_cogs": _units(_line_cents("cost")),
        "shipping_cogs": _units(_line_cents("shipping_cost")),
    })
    base = base.withColumn("total_cogs", (F.col("product_cogs") + F.col("shipping_cogs") + F.col("tax_amount"))
                           .cast(MONEY))
    profit = base.withColumns({
        "gross_profit": (F.col("total_revenue") - F.col("product_cogs")).cast(MONEY),
        "net_profit": (F.col("total_revenue") - F.col("total_cogs")).cast(MONEY),
        "average_item_cost": ratio(F.col("product_cogs"), lines, denominator_scale=0),
    })
    return profit.withColumns({
        "gross_margin": ratio(F.col("gross_profit"), F.col("total_revenue"), 1, 100),
        "net_margin": ratio(F.col("net_profit"), F.col("total_revenue"), 1, 100),
    })


MARGIN_COLUMNS = ["total_revenue", "product_cogs", "shipping_cogs", "tax_amount", "total_cogs", "gross_profit",
                  "net_profit", "gross_margin", "net_margin", "shipping_revenue", "average_item_cost"]


def fulfillment_margins(production_orders: DataFrame) -> DataFrame:
    return with_margins(valid_production(production_orders)).select("production_id", *MARGIN_COLUMNS)


MICROS_PER_HOUR = 3_600_000_000


def lead_micros(created: Column, sent: Column) -> Column:
    """Microseconds from creation to production; null when either instant is missing."""
    return F.unix_micros(sent) - F.unix_micros(created)


def speed_rating(micros: Column, fast_up_to_hours: int = 24, average_up_to_hours: int = 72) -> Column:
    """Rating on the exact (unrounded) lead time."""
    return (F.when(micros.isNull(), "unknown").when(micros <= fast_up_to_hours * MICROS_PER_HOUR, "fast")
            .when(micros <= average_up_to_hours * MICROS_PER_HOUR, "average").otherwise("slow"))


def with_lead_time(orders: DataFrame) -> DataFrame:
    micros = lead_micros(F.col("created_ts"), F.col("sent_ts"))
    sent = F.col("sent_to_production_at")
    return orders.withColumn("_lead_micros", micros).withColumns({
        "lead_hours": F.col("_lead_micros").cast("double") / MICROS_PER_HOUR,
        "lead_time_hours": ratio(F.col("_lead_micros"), F.lit(MICROS_PER_HOUR), 1, 1, 0, 0),
        "provider_performance": speed_rating(F.col("_lead_micros")),
        "processing_status": F.when(sent.isNotNull() & (sent != ""), "complete").otherwise("pending"),
    }).drop("_lead_micros")


def production_lead_time(production_orders: DataFrame) -> DataFrame:
    return with_lead_time(valid_production(production_orders)).select(
        "production_id", "lead_time_hours", "provider_performance", "processing_status")


def _has_product(line: Column) -> Column:
    return line["product_id"].isNotNull() & (line["product_id"] != "")


def category_of(text: Column) -> Column:
    """First category, in priority order, with a keyword contained in ``text``."""
    result = None
    for category, words in CATEGORY_KEYWORDS:
        hit = None
        for word in words:
            hit = text.contains(word) if hit is None else (hit | text.contains(word))
        result = F.when(hit, category) if result is None else result.when(hit, category)
    return result.otherwise(OTHER_CATEGORY)


def with_primary_category(orders: DataFrame) -> DataFrame:
    titled = F.filter("line_items", _has_product)
    titles = F.transform(titled, lambda l: F.coalesce(
        nonempty(l["title"]), F.concat(F.lit("Product "), F.substring(l["product_id"], 1, 8))))
    return orders.withColumn("product_titles", titles).withColumn(
        "primary_category", category_of(F.lower(F.array_join("product_titles", " "))))


def primary_category(production_orders: DataFrame) -> DataFrame:
    return with_primary_category(valid_production(production_orders)).select(
        "production_id", "product_titles", "primary_category")


def shipping_zone(country: Column) -> Column:
    return (F.when(country.isNull() | (country == ""), "unknown")
            .when(country.isin(*DOMESTIC_COUNTRIES), "domestic").otherwise("international"))


def with_destination(orders: DataFrame) -> DataFrame:
    a = F.col("address_to")
    name = strip_ws(F.concat(F.coalesce(a["first_name"], F.lit("")), F.lit(" "),
                             F.coalesce(a["last_name"], F.lit(""))))
    return orders.withColumns({
        "customer_name": F.when(name == "", "Unknown").otherwise(name),
        "customer_country": F.coalesce(a["country"], F.lit("Unknown")),
        "customer_state": F.coalesce(a["region"], F.lit("")),
        "shipping_zone": shipping_zone(a["country"]),
    })


def shipping_destination(production_orders: DataFrame) -> DataFrame:
    return with_destination(valid_production(production_orders)).select(
        "production_id", "customer_name", "customer_country", "customer_state", "shipping_zone")


PROVIDERS_BY_TEXT = {str(k): v for k, v in PROVIDER_NAMES.items()}


def with_provider(orders: DataFrame) -> DataFrame:
    first = F.get(F.filter("line_items", _has_product), 0)
    provider = F.coalesce(first["print_provider_id"].cast("string"), F.lit(""))
    name = lookup(PROVIDERS_BY_TEXT, F.col("print_provider"), F.concat(F.lit("Provider "), F.col("print_provider")))
    return orders.withColumn("print_provider", provider).withColumn("provider_name", name)


def provider_lookup(production_orders: DataFrame) -> DataFrame:
    return with_provider(valid_production(production_orders)).select("production_id", "print_provider", "provider_name")


FULFILLMENT_FACT_COLUMNS = [
    "order_id", "shop_id", "date", "shopify_order_id", "status", "fulfillment_type", "print_provider",
    "shop_name", "order_type", "total_revenue", "product_cogs", "shipping_cogs", "total_cogs", "tax_amount",
    "gross_profit", "net_profit", "gross_margin", "net_margin", "shipping_revenue", "items_count",
    "average_item_cost", "created_at", "sent_to_production", "lead_time_hours", "processing_status",
    "shipping_method", "product_titles", "blueprint_ids", "variant_count", "primary_category", "provider_name",
    "provider_performance", "customer_name", "customer_country", "customer_state", "shipping_zone",
]


def production_records(orders: DataFrame, shops: DataFrame) -> DataFrame:
    """The production-store record for each of ``orders`` (assessed valid production rows)."""
    enriched = with_provider(with_destination(with_primary_category(with_lead_time(with_margins(orders)))))
    names = shops.select("shop_id", F.col("title").alias("shop_name"))
    lines = F.size("line_items").cast("bigint")
    return enriched.join(names, "shop_id", "left").withColumns({
        "order_id": F.col("production_id"),
        "date": F.col("created_at"),
        "shopify_order_id": F.coalesce("shop_order_id", F.lit("")),
        "status": F.coalesce("status", F.lit("unknown")),
        "fulfillment_type": F.coalesce("fulfilment_type", F.lit("ordinary")),
        "order_type": F.coalesce(F.col("metadata.order_type"), F.lit("regular")),
        "shipping_method": F.coalesce("shipping_method", F.lit("standard")),
        "sent_to_production": F.coalesce("sent_to_production_at", F.lit("")),
        "items_count": lines,
        "variant_count": lines,
        "blueprint_ids": F.array_repeat(F.lit(""), F.size("product_titles")),
    }).select(*FULFILLMENT_FACT_COLUMNS)


def fulfillment_facts(production_orders: DataFrame, shops: DataFrame, start=None, end=None) -> DataFrame:
    """The 35-column production cost record for valid production orders written in range."""
    orders = in_range(valid_production(production_orders), "written_day", start, end)
    return production_records(orders, shops)


DATE_FIELDS = {"created_at": "created_at", "fulfilled_at": "sent_to_production_at",
               "sent_to_production": "sent_to_production_at"}


def production_day(date_field: str = "created_at") -> Column:
    if date_field not in DATE_FIELDS:
        raise ValueError(f"unknown date field {date_field!r}; use one of {sorted(DATE_FIELDS)}")
    return written_date(DATE_FIELDS[date_field])


def daily_cost_totals(production_orders: DataFrame, include_shipping: bool = True, include_tax: bool = False,
                      date_field: str = "created_at") -> DataFrame:
    """Σ production charge per shop and written day (only days with at least one order)."""
    orders = with_margins(valid_production(production_orders)).withColumn("day", production_day(date_field))
    if include_shipping:
        charge = F.col("total_cogs")
    elif include_tax:
        charge = F.col("product_cogs") + F.col("tax_amount")
    else:
        charge = F.col("product_cogs")
    return (orders.filter(F.col("day").isNotNull())
            .groupBy("shop_id", "day").agg(F.sum(charge).cast(MONEY).alias("printify_cogs")))
