"""Landed API responses as JSON Lines: unwrap each envelope into rows of the landed tables.

One response per line, with the landing metadata beside the payload:

- orders: ``{"shop_id": .., "landed_at": .., "orders": [order, ...]}``
- products: ``{"product": {..}}``
- production orders: ``{"shop_id": .., "landed_at": .., "data": [order, ...]}``, or a bare JSON array of orders.
- ad insights: ``{"shop_id": .., "day": .., "landed_at": .., "response": {"data": [..]}}``
- exchange rates: ``{"day": .., "fetched_at": .., "response": {"base": .., "rates": {..}}}``

Lines are read as text and parsed with a declared schema, so a corrupt line is
kept (with its text) in a reject frame instead of failing the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, TimestampType

from tillroll.functions.parsing import is_json
from tillroll.schemas import AD_INSIGHTS, FX_RATES, PRODUCTION_ORDERS, SHOP_ORDERS, SHOP_PRODUCTS


def _without(schema: StructType, *names: str) -> StructType:
    return StructType([f for f in schema.fields if f.name not in names])


ORDER_ENVELOPE = StructType([
    StructField("shop_id", SHOP_ORDERS["shop_id"].dataType),
    StructField("landed_at", TimestampType()),
    StructField("orders", ArrayType(_without(SHOP_ORDERS, "shop_id", "landed_at"))),
])
PRODUCT_ENVELOPE = StructType([StructField("product", SHOP_PRODUCTS)])
PRODUCTION_ITEM = _without(PRODUCTION_ORDERS, "shop_id", "landed_at")
PRODUCTION_ENVELOPE = StructType([
    StructField("shop_id", PRODUCTION_ORDERS["shop_id"].dataType),
    StructField("landed_at", TimestampType()),
    StructField("data", ArrayType(PRODUCTION_ITEM)),
])
INSIGHT_ENVELOPE = StructType([
    *_without(AD_INSIGHTS, "data").fields, StructField("response", StructType([AD_INSIGHTS["data"]]))])
RATE_ENVELOPE = StructType([
    *_without(FX_RATES, "base", "rates").fields, StructField("response", StructType([FX_RATES["base"], FX_RATES["rates"]]))])


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")


def _parsed(lines: DataFrame, schema: StructType) -> DataFrame:
    valid = is_json("line")
    return lines.select("line", F.when(valid, F.from_json("line", schema)).alias("r"))


def read_order_envelopes(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(shop order rows in the ``shop_orders`` layout, rejected lines)."""
    parsed = _parsed(_lines(spark, path), ORDER_ENVELOPE)
    good = parsed.filter(F.col("r.orders").isNotNull())
    rows = good.select(F.col("r.shop_id").alias("shop_id"), F.col("r.landed_at").alias("landed_at"),
                       F.explode("r.orders").alias("o")).select("shop_id", "landed_at", "o.*")
    return rows.select(*SHOP_ORDERS.fieldNames()), parsed.filter(F.col("r.orders").isNull()).select("line")


def read_product_envelopes(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(catalogue rows in the ``shop_products`` layout, rejected lines)."""
    parsed = _parsed(_lines(spark, path), PRODUCT_ENVELOPE)
    good = parsed.filter(F.col("r.product").isNotNull())
    return good.select("r.product.*"), parsed.filter(F.col("r.product").isNull()).select("line")


def read_production_envelopes(spark: SparkSession, path: str, shop_id=None, landed_at=None
                              ) -> tuple[DataFrame, DataFrame]:
    """(production rows in the ``production_orders`` layout, rejected lines).

    A line is either the envelope with ``data`` or a bare array of orders; a
    bare array carries no landing metadata, so ``shop_id`` and ``landed_at``
    must then be given.
    """
    lines = _lines(spark, path)
    valid = is_json("line")
    is_array = F.ltrim(F.col("line")).startswith("[")
    enveloped = F.when(valid & ~is_array, F.from_json("line", PRODUCTION_ENVELOPE))
    bare = F.when(valid & is_array, F.from_json("line", ArrayType(PRODUCTION_ITEM)))
    parsed = lines.select("line", enveloped.alias("e"), bare.alias("b"))
    items = F.coalesce(F.col("e.data"), F.col("b"))
    good = parsed.filter(items.isNotNull()).select(
        F.coalesce(F.col("e.shop_id"), F.lit(shop_id).cast("bigint")).alias("shop_id"),
        F.coalesce(F.col("e.landed_at"), F.lit(landed_at).cast("timestamp")).alias("landed_at"),
        F.explode(items).alias("o"))
    rows = good.select("shop_id", "landed_at", "o.*").select(*PRODUCTION_ORDERS.fieldNames())
    return rows, parsed.filter(items.isNull()).select("line")


def _read_responses(spark: SparkSession, path: str, envelope: StructType, table: StructType
                    ) -> tuple[DataFrame, DataFrame]:
    parsed = _parsed(_lines(spark, path).filter(~F.col("line").rlike(r"^\s*\z")), envelope)
    rows = parsed.filter(F.col("r").isNotNull()).select("r.*").select("*", "response.*").select(*table.fieldNames())
    return rows, parsed.filter(F.col("r").isNull()).select("line")


def read_insight_envelopes(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(rows in the ``ad_insights`` layout, lines that are not valid JSON); blank lines are skipped."""
    return _read_responses(spark, path, INSIGHT_ENVELOPE, AD_INSIGHTS)


def read_rate_envelopes(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(rows in the ``fx_rates`` layout, lines that are not valid JSON); blank lines are skipped."""
    return _read_responses(spark, path, RATE_ENVELOPE, FX_RATES)


# Landing times keep microseconds when written as JSON.
JSON_WRITE_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_order_envelopes(shop_orders: DataFrame, path: str) -> None:
    """Write shop order rows as one envelope line per (shop, landing time)."""
    body = F.struct(*[c for c in SHOP_ORDERS.fieldNames() if c not in ("shop_id", "landed_at")])
    (shop_orders.groupBy("shop_id", "landed_at").agg(F.collect_list(body).alias("orders"))
     .select(F.to_json(F.struct("shop_id", "landed_at", "orders"), JSON_WRITE_OPTIONS).alias("value"))
     .write.text(path))

