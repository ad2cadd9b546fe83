"""Linking a shop's orders that belong to one person (connected components).

Orders are linked through shared keys: the customer id and the normalised
e-mail. Each key is represented by its first order, so the graph has an edge
only where a customer and an e-mail first appear in different orders, and the
smallest node of a component is the identity itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components
from tillroll.operators.orders import with_customer_identity
from tillroll.session import materialize
from tillroll.sources.common import latest
from tillroll.sources.shop_orders import assess_orders

PERSON = ["shop_id", "customer_id", "email"]
HAS_KEY = "customer_id <> 0 OR email <> ''"


def _order_keys(shop_orders: DataFrame) -> DataFrame:
    """Shop, id, customer (0: none) and e-mail ('': none) of every valid order.

    Landings are cut down to these columns before the newest is chosen.
    """
    email = F.lower(F.regexp_replace(F.col("customer_email"), r"(?U)^\s+|\s+$", ""))
    landings = with_customer_identity(assess_orders(shop_orders)).select(
        "shop_id", "order_id", "landed_at", F.col("reject_reason").isNull().alias("valid"),
        F.coalesce("customer_id", F.lit(0)).alias("customer_id"), email.alias("email"))
    return latest(landings, ["order_id"], [F.col("landed_at").desc()]).filter("valid").select("order_id", *PERSON)


def _first_orders(people: DataFrame, key: str, name: str) -> DataFrame:
    """The first order of every customer or e-mail of a shop."""
    return people.groupBy("shop_id", key).agg(F.min("first_order").alias(name))


def customer_identity_graph(shop_orders: DataFrame) -> DataFrame:
    orders = materialize(_order_keys(shop_orders), "identity-orders")
    people = orders.filter(HAS_KEY).groupBy(*PERSON).agg(F.min("order_id").alias("first_order"), F.count("*").alias("orders"))
    people = materialize(people, "identity-people")
    by_customer = _first_orders(people.filter("customer_id <> 0"), "customer_id", "of_customer")
    by_email = _first_orders(people.filter("email <> ''"), "email", "of_email")
    people = materialize(people.join(by_customer, ["shop_id", "customer_id"], "left")
                         .join(by_email, ["shop_id", "email"], "left")
                         .select(*PERSON, "orders", "of_customer", "of_email"), "identity-people")
    linked = connected_components(people.select(F.col("of_customer").alias("a"), F.col("of_email").alias("b")))
    identified = (people.withColumn("node", F.coalesce("of_customer", "of_email")).join(linked, "node", "left")
                  .select(*PERSON, "orders", F.coalesce("component", "node").alias("identity_id")))
    sizes = identified.groupBy("identity_id").agg(
        F.sum("orders").alias("identity_orders"),
        F.count_distinct(F.when(F.col("customer_id") != 0, F.col("customer_id"))).alias("identity_customers"))
    members = orders.filter(HAS_KEY).join(identified.drop("orders").join(sizes, "identity_id"), PERSON)
    alone = orders.filter(f"NOT ({HAS_KEY})").withColumns({
        "identity_id": F.col("order_id"), "identity_orders": F.lit(1).cast("bigint"),
        "identity_customers": F.lit(0).cast("bigint")})
    columns = ["shop_id", "order_id", "identity_id", "identity_orders", "identity_customers"]
    return members.select(*columns).union(alone.select(*columns))
