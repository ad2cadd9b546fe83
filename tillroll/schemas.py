"""Declared schemas of the landed raw tables. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, IntegerType, LongType,
                               MapType, StringType, StructField, StructType, TimestampType)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


SHOPS = _struct(
    ("shop_id", LongType()), ("domain", StringType()), ("title", StringType()),
    ("currency", StringType()), ("opened_on", DateType()), ("position", IntegerType()),
)

SHOP_PRODUCTS = _struct(
    ("id", LongType()), ("shop_id", LongType()), ("title", StringType()),
    ("product_type", StringType()), ("tags", StringType()), ("created_at", TimestampType()),
)

SHOP_ORDERS = _struct(
    ("shop_id", LongType()), ("id", LongType()), ("order_number", LongType()),
    ("created_at", StringType()), ("landed_at", TimestampType()),
    ("financial_status", StringType()), ("fulfillment_status", StringType()),
    ("total_price", StringType()), ("subtotal_price", StringType()),
    ("total_tax", StringType()), ("total_discounts", StringType()),
    ("email", StringType()), ("contact_email", StringType()), ("tags", StringType()),
    ("landing_site", StringType()), ("referring_site", StringType()), ("source_name", StringType()),
    ("customer", _struct(("id", LongType()), ("email", StringType()),
                         ("first_name", StringType()), ("last_name", StringType()))),
    ("shipping_address", _struct(("name", StringType()), ("first_name", StringType()),
                                 ("last_name", StringType()), ("country", StringType()),
                                 ("province", StringType()), ("city", StringType()))),
    ("line_items", ArrayType(_struct(("product_id", LongType()), ("title", StringType()),
                                     ("quantity", IntegerType()), ("price", StringType())))),
    ("shipping_lines", ArrayType(_struct(("price", StringType())))),
    ("fulfillments", ArrayType(_struct(("status", StringType()), ("created_at", StringType())))),
    ("refunds", ArrayType(_struct(("created_at", StringType()),
                                  ("refund_line_items", ArrayType(_struct(("subtotal", StringType()))))))),
)

PRODUCTION_ORDERS = _struct(
    ("id", StringType()), ("shop_id", LongType()), ("created_at", StringType()),
    ("sent_to_production_at", StringType()), ("status", StringType()),
    ("fulfilment_type", StringType()), ("shipping_method", StringType()),
    ("total_price", LongType()), ("total_shipping", LongType()), ("total_tax", LongType()),
    ("line_items", ArrayType(_struct(("product_id", StringType()), ("print_provider_id", LongType()),
                                     ("quantity", IntegerType()), ("cost", LongType()),
                                     ("shipping_cost", LongType()), ("title", StringType())))),
    ("address_to", _struct(("first_name", StringType()), ("last_name", StringType()),
                           ("country", StringType()), ("region", StringType()))),
    ("metadata", _struct(("shop_order_id", StringType()), ("order_type", StringType()))),
    ("landed_at", TimestampType()),
)

AD_INSIGHTS = _struct(
    ("shop_id", LongType()), ("day", DateType()), ("landed_at", TimestampType()),
    ("data", ArrayType(_struct(("spend", StringType()), ("impressions", StringType()),
                               ("clicks", StringType()), ("ctr", StringType()), ("cpc", StringType()),
                               ("actions", ArrayType(_struct(("action_type", StringType()),
                                                             ("value", StringType()))))))),
)

PAYOUT_RESPONSES = _struct(
    ("response_id", LongType()), ("shop_id", LongType()), ("landed_at", TimestampType()),
    ("body", StringType()),
)

FX_RATES = _struct(
    ("day", DateType()), ("base", StringType()),
    ("rates", MapType(StringType(), DecimalType(18, 6))), ("fetched_at", TimestampType()),
)

SINK_PAGES = _struct(
    ("page_id", StringType()), ("database", StringType()), ("title", StringType()),
    ("created_time", TimestampType()), ("archived", BooleanType()),
)

RAW_TABLES = {
    "shops": SHOPS,
    "shop_products": SHOP_PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "production_orders": PRODUCTION_ORDERS,
    "ad_insights": AD_INSIGHTS,
    "payout_responses": PAYOUT_RESPONSES,
    "fx_rates": FX_RATES,
    "sink_pages": SINK_PAGES,
}
