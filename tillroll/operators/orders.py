"""Per-order derivations over valid shop orders.

The ``with_*`` functions add columns to the wide frame of valid orders, so an
assembled record evaluates every rule inside one projection after a single
de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import MONEY, nonempty, ratio, strip_ws, to_instant, to_money
from tillroll.session import materialize
from tillroll.sources.catalog import read_products
from tillroll.sources.shop_orders import latest_orders, valid_orders

ACC = "decimal(38,2)"


def _sum_money(items: Column, amount) -> Column:
    """Σ over an array of a money field; null or absent amounts count 0."""
    return F.aggregate(items, F.lit(0).cast(ACC),
                       lambda acc, x: (acc + F.coalesce(to_money(amount(x)), F.lit(0))).cast(ACC))


def with_financials(orders: DataFrame) -> DataFrame:
    """Money columns; ``shipping_ok`` is false when a non-null shipping price is not an amount."""
    bad_shipping = F.exists("shipping_lines", lambda s: s["price"].isNotNull() & to_money(s["price"]).isNull())
    return orders.withColumns({
        "total_revenue": F.col("total"),
        "tax_amount": F.col("tax"),
        "discount_amount": F.col("discount"),
        "shipping_cost": _sum_money(F.col("shipping_lines"), lambda s: s["price"]).cast(MONEY),
        "net_revenue": (F.col("total") - F.col("discount")).cast(MONEY),
        "shipping_ok": ~bad_shipping,
    })


def financial_orders(shop_orders: DataFrame) -> DataFrame:
    """Valid orders whose shipping prices all parse, with their money columns."""
    return with_financials(valid_orders(shop_orders)).filter("shipping_ok")


def order_financials(shop_orders: DataFrame) -> DataFrame:
    return financial_orders(shop_orders).select(
        "order_id", "total_revenue", F.col("subtotal").alias("subtotal"), "tax_amount",
        "discount_amount", "shipping_cost", "net_revenue")


def _joined_name(first: Column, last: Column) -> Column:
    return strip_ws(F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit(""))))


def with_customer_identity(orders: DataFrame) -> DataFrame:
    email = F.coalesce(nonempty(F.col("customer.email")), nonempty(F.col("contact_email")),
                       nonempty(F.col("email")), F.lit(""))
    has_customer_name = F.col("customer").isNotNull() & (
        (F.coalesce(F.col("customer.first_name"), F.lit("")) != "")
        | (F.coalesce(F.col("customer.last_name"), F.lit("")) != ""))
    address = F.col("shipping_address")
    name = (F.when(has_customer_name, _joined_name(F.col("customer.first_name"), F.col("customer.last_name")))
            .when(F.coalesce(address["name"], F.lit("")) != "", address["name"])
            .otherwise(_joined_name(address["first_name"], address["last_name"])))
    name = F.when(name == "", F.concat(F.lit("Guest Customer #"), F.col("order_number").cast("string"))) \
        .otherwise(name)
    return orders.withColumns({"customer_email": email, "customer_name": name})


def customer_identity(shop_orders: DataFrame) -> DataFrame:
    return with_customer_identity(valid_orders(shop_orders)).select("order_id", "customer_email", "customer_name")


def _unknown_if_empty(c: Column) -> Column:
    return F.coalesce(nonempty(c), F.lit("Unknown"))


def with_geography(orders: DataFrame) -> DataFrame:
    a = F.col("shipping_address")
    return orders.withColumns({"country": _unknown_if_empty(a["country"]),
                               "state_province": _unknown_if_empty(a["province"]),
                               "city": _unknown_if_empty(a["city"])})


def order_geography(shop_orders: DataFrame) -> DataFrame:
    return with_geography(valid_orders(shop_orders)).select("order_id", "country", "state_province", "city")


def with_processing_days(orders: DataFrame) -> DataFrame:
    """Whole days (floored) from creation to the first successful fulfillment that has a time."""
    first = F.get(F.filter("fulfillments", lambda f: (f["status"] == "success") & f["created_at"].isNotNull()), 0)
    done = to_instant(first["created_at"])
    micros = F.unix_micros(done) - F.unix_micros(F.col("created_ts"))
    days = F.floor(micros / F.lit(86_400_000_000)).cast("bigint")
    return orders.withColumn("processing_days", F.coalesce(days, F.lit(0).cast("bigint")))


def processing_days(shop_orders: DataFrame) -> DataFrame:
    return with_processing_days(valid_orders(shop_orders)).select("order_id", "processing_days")


def tags_exact(c) -> Column:
    """Tags split on ', ' exactly, pieces kept as they are; [] for null or ''."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull() | (c == ""), F.array().cast("array<string>")).otherwise(F.split(c, ", "))


def with_attributes(orders: DataFrame) -> DataFrame:
    return orders.withColumns({
        "date_created": F.col("created_at"),
        "order_status": F.coalesce("financial_status", F.lit("unknown")),
        "fulfillment_status": F.coalesce("fulfillment_status", F.lit("unfulfilled")),
        "items_count": F.size("line_items").cast("bigint"),
        "tags": tags_exact("tags"),
        "has_refund": F.size("refunds") > 0,
        "payment_method": F.lit("credit_card"),
        "traffic_source": F.lit("web"),
    })


ATTRIBUTE_COLUMNS = ["order_id", "order_number", "date_created", "order_status", "fulfillment_status",
                     "items_count", "tags", "has_refund", "payment_method", "traffic_source"]


def order_attributes(shop_orders: DataFrame) -> DataFrame:
    return with_attributes(valid_orders(shop_orders)).select(*ATTRIBUTE_COLUMNS)


def value_tier(total: Column, low_below: float = 30, medium_up_to: float = 80) -> Column:
    return (F.when(total < low_below, "Low").when(total <= medium_up_to, "Medium").otherwise("High"))


def order_value_tier(shop_orders: DataFrame) -> DataFrame:
    return valid_orders(shop_orders).select("order_id", value_tier(F.col("total")).alias("aov_category"))


def order_keys(valid: DataFrame) -> DataFrame:
    """The narrow columns that customer history and product categories need, written once for all who read them."""
    products = F.transform("line_items", lambda line: F.struct(line["product_id"].alias("product_id")))
    return materialize(valid.select("shop_id", "order_id", "customer_id", "created_ts", "day",
                                    products.alias("line_items")), "order-keys")


def first_order_times(orders: DataFrame) -> DataFrame:
    """Each customer's earliest creation instant within a shop (guests excluded)."""
    return (orders.filter(F.col("customer_id").isNotNull())
            .groupBy("shop_id", "customer_id").agg(F.min("created_ts").alias("first_ts")))


def _spread_key(orders: DataFrame) -> Column:
    """Join key that sends guest rows (null customer) to many partitions instead of one."""
    return F.coalesce(F.col("customer_id"), -1 - F.pmod(F.xxhash64("order_id"), F.lit(4096)))


def customer_types(orders: DataFrame, history: DataFrame) -> DataFrame:
    """(order_id, customer_type) for ``orders``: Guest, New Customer or Returning Customer.

    ``history`` is reduced to one row per customer before the join; guests
    never match and are spread over partitions so they cannot form a hot key.
    Only narrow columns are shuffled here.
    """
    firsts = first_order_times(history).withColumnRenamed("customer_id", "_ckey")
    keyed = orders.select("order_id", "shop_id", "customer_id", "created_ts").withColumn("_ckey", _spread_key(orders))
    joined = keyed.join(firsts, ["shop_id", "_ckey"], "left")
    label = (F.when(F.col("customer_id").isNull(), "Guest")
             .when(F.col("first_ts") < F.col("created_ts"), "Returning Customer")
             .otherwise("New Customer"))
    return joined.select("order_id", label.alias("customer_type"))


def with_customer_type(orders: DataFrame, history: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Attach the customer type of each of ``orders`` (one row per order id), evaluated against ``history``.

    Labels are computed on narrow columns and joined to the wide rows on
    their id, which is how the wide rows are already partitioned. ``history``
    may hold several landings of an order; only its first instants matter.
    ``keys`` is a narrow copy of ``orders`` (see ``order_keys``) that saves
    reading the wide rows again.
    """
    return orders.join(customer_types(orders if keys is None else keys, history), "order_id", "left")


def customer_type(shop_orders: DataFrame) -> DataFrame:
    keys = order_keys(valid_orders(shop_orders))
    return customer_types(keys, keys)


def product_category_lists(shop_products: DataFrame) -> DataFrame:
    """Per catalogue product the values it contributes: non-empty type and its tags."""
    products = read_products(shop_products)
    values = F.concat(F.when(F.col("product_type") != "", F.array("product_type"))
                      .otherwise(F.array().cast("array<string>")), F.col("tags"))
    return products.select("product_id", values.alias("values"))


def product_categories(orders: DataFrame, shop_products: DataFrame) -> DataFrame:
    """(order_id, categories) for orders with at least one catalogued product, sorted and distinct."""
    lines = (orders.select("order_id", F.explode("line_items.product_id").alias("product_id"))
             .filter(F.col("product_id").isNotNull()).distinct())
    return (lines.join(product_category_lists(shop_products), "product_id")
            .groupBy("order_id")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("values")))).alias("_cats")))


def with_product_categories(orders: DataFrame, shop_products: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Sorted distinct product types and tags of the catalogue products an order contains ([] if none)."""
    return (orders.join(product_categories(orders if keys is None else keys, shop_products), "order_id", "left")
            .withColumn("product_categories", F.coalesce("_cats", F.array().cast("array<string>")))
            .drop("_cats"))


def order_product_categories(shop_orders: DataFrame, shop_products: DataFrame) -> DataFrame:
    return with_product_categories(order_keys(valid_orders(shop_orders)), shop_products) \
        .select("order_id", "product_categories")


def business_day(shop_orders: DataFrame, start=None, end=None) -> DataFrame:
    """Valid orders with their business day, kept when the day lies in [start, end]."""
    return in_range(valid_orders(shop_orders), "day", start, end).select("shop_id", "order_id", "day")


def in_range(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    """Keep rows whose date ``column`` lies in [start, end]; either bound may be open."""
    if start is not None:
        df = df.filter(F.col(column) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.filter(F.col(column) <= F.lit(end).cast("date"))
    return df


ORDER_FACT_COLUMNS = [
    "shop_id", "order_id", "order_number", "date_created", "order_status", "total_revenue", "subtotal",
    "tax_amount", "shipping_cost", "discount_amount", "net_revenue", "customer_email", "customer_type",
    "customer_name", "country", "state_province", "city", "product_categories", "items_count",
    "payment_method", "fulfillment_status", "tags", "processing_days", "aov_category", "has_refund",
    "traffic_source",
]


def order_records(orders: DataFrame, history: DataFrame, shop_products: DataFrame,
                  keys: DataFrame | None = None) -> DataFrame:
    """The order-store record for each of ``orders`` (valid, with money columns; ``keys``: their narrow copy)."""
    enriched = with_attributes(with_processing_days(with_geography(with_customer_identity(orders))))
    enriched = enriched.withColumn("aov_category", value_tier(F.col("total")))
    enriched = with_product_categories(with_customer_type(enriched, history, keys), shop_products, keys)
    return enriched.withColumn("order_id", F.col("order_id").cast("string")).select(*ORDER_FACT_COLUMNS)


def judged_orders(shop_orders: DataFrame) -> DataFrame:
    """The newest landing of every order with its money columns, usable or not.

    Jobs that need both the records and the rejects write this once and take both from it.
    """
    return with_financials(latest_orders(shop_orders))


def order_facts(shop_orders: DataFrame, shop_products: DataFrame, start=None, end=None) -> DataFrame:
    """The 25-column order record for valid orders whose business day is in range.

    Customer type is assessed over all history, not only the range.
    """
    return judged_order_facts(materialize(judged_orders(shop_orders), "judged-orders"), shop_products, start, end)


def judged_order_facts(judged: DataFrame, shop_products: DataFrame, start=None, end=None) -> DataFrame:
    """:func:`order_facts` from the written result of :func:`judged_orders`."""
    valid = judged.filter(F.col("reject_reason").isNull())
    orders = in_range(valid.filter("shipping_ok"), "day", start, end)
    return order_records(orders, valid, shop_products, in_range(valid, "day", start, end))


def order_rejects(shop_orders: DataFrame) -> DataFrame:
    """Every set-aside shop order with its reason, including unparseable shipping prices."""
    return rejected_orders(judged_orders(shop_orders)).select(*REJECT_COLUMNS)


REJECT_COLUMNS = ["shop_id", "order_id", "landed_at", "created_at", "reject_reason"]


def rejected_orders(judged: DataFrame) -> DataFrame:
    """The orders among :func:`judged_orders` that can't be used, with every landed column and the reason."""
    reason = F.coalesce(F.col("reject_reason"), F.when(~F.col("shipping_ok"), "bad_shipping_price"))
    return judged.withColumn("reject_reason", reason).filter(F.col("reject_reason").isNotNull())


def daily_order_summary(shop_orders: DataFrame, start=None, end=None) -> DataFrame:
    orders = in_range(financial_orders(shop_orders), "day", start, end)
    agg = orders.groupBy("shop_id", "day").agg(F.count("*").alias("orders"),
                                               F.sum("total_revenue").cast(MONEY).alias("total_revenue"))
    return agg.withColumn("average_order_value", ratio(F.col("total_revenue"), F.col("orders"), denominator_scale=0))
