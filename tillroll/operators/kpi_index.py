"""What the daily KPIs need to know of all history, kept up to date as rows land.

The index holds the newest landing of every order and production order, in buckets
by id; the changes that landings made to the totals of a day, sorted by day; and the
days on which each customer ordered, in buckets by customer. An update reads only
the records that landed again. It names the days whose KPIs it can have changed, and those
days are computed from their own totals and their customers' first days.

Updates are numbered by the caller. One that was stopped is run again with its number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.daily import ORDER_SUMS, join_days, order_amounts, total_days
from tillroll.operators.fulfillment import with_margins
from tillroll.operators.key_buckets import near_keys
from tillroll.operators.orders import with_financials
from tillroll.session import Intermediate
from tillroll.sources.ads import read_ad_insights
from tillroll.sources.common import latest
from tillroll.sources.production import latest_production
from tillroll.sources.shop_orders import latest_orders
from tillroll.streaming.common import read_batches, write_batch

AMOUNT = "decimal(38,5)"
ORDER_GROUP = "shop_id long, customer_id long, day date"
ORDER_AMOUNTS = ", ".join(f"{name} {'long' if name.endswith('orders') else AMOUNT}" for name in ORDER_SUMS)
COST_GROUP, COST_AMOUNTS = "shop_id long, day date", f"valid_orders long, printify_cogs {AMOUNT}"
VERSION = "record_key string, landed_at timestamp, valid boolean"


def _names(fields: str) -> list[str]:
    return [field.split()[0] for field in fields.split(", ")]


class KpiIndex:
    """The index in ``folder``, which is made by the first update."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _read(self, table: str, fields: str) -> DataFrame:
        return read_batches(self.spark, f"{self.folder}/{table}", self.spark.createDataFrame([], f"{fields}, batch_id long").schema)

    def _changes(self, name: str, update: int, landed: DataFrame, group: str, amounts: str) -> DataFrame:
        """Note the landings that are newer than what is known, and by how much they change the sums of their groups."""
        kinds = dict(field.split() for field in f"{VERSION}, {group}, {amounts}".split(", "))
        landed = Intermediate(landed.select(*(F.col(c).cast(kind).alias(c) for c, kind in kinds.items())), f"landed-{name}")
        known = self._read(f"{name}-versions", f"{VERSION}, {group}, {amounts}, bucket int").filter(F.col("batch_id") < update)
        before = latest(near_keys(known, landed.frame, "record_key"), ["record_key"], [F.desc("landed_at")])
        before = Intermediate(before.select(*kinds), f"known-{name}")
        seen = before.frame.select("record_key", F.col("landed_at").alias("known_at"))
        newer = Intermediate(landed.frame.join(seen, "record_key", "left")
                             .filter(F.col("known_at").isNull() | (F.col("landed_at") > F.col("known_at"))), f"newer-{name}")
        write_batch(newer.frame.drop("known_at"), f"{self.folder}/{name}-versions", update, "record_key")
        replaced = before.frame.join(newer.frame.select("record_key"), "record_key", "left_semi")
        signed = lambda df, sign: df.filter("valid").select(
            *_names(group), *((F.coalesce(c, F.lit(0)) * sign).cast(kinds[c]).alias(c) for c in _names(amounts)))
        changes = signed(newer.frame, 1).union(signed(replaced, -1)).groupBy(*_names(group)).agg(
            *(F.sum(c).alias(c) for c in _names(amounts)))
        some = [F.col(c) != 0 for c in _names(amounts)]
        write_batch(changes.filter(_any(some)).repartitionByRange("day").sortWithinPartitions("day"), f"{self.folder}/{name}-days", update)
        for table in (landed, before, newer):
            table.drop()
        return self._read(f"{name}-days", f"{group}, {amounts}").filter(F.col("batch_id") == update)

    def _first_days(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """(customer_key, first_day) by all updates, or by those before one."""
        days = self._read("customers", "customer_key string, day date, valid_orders long, bucket int")
        if before is not None:
            days = days.filter(F.col("batch_id") < before)
        return (near_keys(days, keys, "customer_key").groupBy("customer_key", "day").agg(F.sum("valid_orders").alias("n"))
                .filter("n > 0").groupBy("customer_key").agg(F.min("day").alias("first_day")))

    def update(self, number: int, shop_orders: DataFrame, production_orders: DataFrame) -> list[dt.date]:
        """Take in newly landed rows and return the days whose orders, customers or costs they change.

        Rows may land late, repeatedly or in any order. An earlier first order also changes
        the day on which its customer counted as new until now.
        """
        valid = F.col("reject_reason").isNull()
        orders = with_financials(latest_orders(shop_orders)).select(
            F.col("order_id").cast("string").alias("record_key"), "landed_at", valid.alias("valid"), *_names(ORDER_GROUP), *order_amounts())
        changes = self._changes("order", number, orders, ORDER_GROUP, ORDER_AMOUNTS)
        customers = changes.filter("customer_id IS NOT NULL AND valid_orders <> 0").select(_customer_key().alias("customer_key"), "day", "valid_orders")
        write_batch(customers, f"{self.folder}/customers", number, "customer_key")
        keys = customers.select("customer_key").distinct()
        moved = (self._first_days(keys, number).withColumnRenamed("first_day", "was")
                 .join(self._first_days(keys), "customer_key", "full_outer").filter("NOT was <=> first_day")
                 .select(F.explode(F.array("was", "first_day")).alias("day")))
        production = with_margins(latest_production(production_orders)).select(
            F.col("production_id").alias("record_key"), "landed_at", (valid & F.col("written_day").isNotNull()).alias("valid"), "shop_id",
            F.col("written_day").alias("day"), F.lit(1).alias("valid_orders"), F.col("total_cogs").alias("printify_cogs"))
        costs = self._changes("cost", number, production, COST_GROUP, COST_AMOUNTS)
        # At most one row per calendar day.
        days = changes.select("day").union(moved).union(costs.select("day")).filter("day IS NOT NULL").distinct()
        return sorted(row.day for row in days.collect())

    def span(self) -> tuple[dt.date | None, dt.date | None]:
        """The first and last day with a valid order."""
        days = self._read("order-days", f"{ORDER_GROUP}, {ORDER_AMOUNTS}").groupBy("day").agg(F.sum("valid_orders").alias("n"))
        return tuple(days.filter("n > 0").agg(F.min("day"), F.max("day")).first())

    def last_run(self) -> tuple[int, dt.datetime | None, dt.datetime | None]:
        """The number of the run to do next, up to when rows were taken in, and the bound of a run that was stopped."""
        runs = {table: dict(self._read(table, "until timestamp").select("batch_id", "until").collect()) for table in ("begun", "ended")}
        since = max(runs["ended"].values(), default=None)
        return len(runs["ended"]), since, runs["begun"].get(len(runs["ended"]))

    def begin_run(self, number: int, until: dt.datetime) -> None:
        self._note("begun", number, until)

    def end_run(self, number: int, until: dt.datetime) -> None:
        self._note("ended", number, until)

    def _note(self, table: str, number: int, until: dt.datetime) -> None:
        write_batch(self.spark.createDataFrame([(until,)], "until timestamp"), f"{self.folder}/{table}", number)

    def frame(self, days: list[dt.date], shops: DataFrame, ad_insights: DataFrame, fx_rates: DataFrame) -> DataFrame:
        """The daily KPI frame of some days, for every shop that was open."""
        chosen = F.col("day").isin(days)
        groups = (self._read("order-days", f"{ORDER_GROUP}, {ORDER_AMOUNTS}").filter(chosen).groupBy(*_names(ORDER_GROUP))
                  .agg(*(F.sum(name).alias(name) for name in ORDER_SUMS)).filter("valid_orders > 0")
                  .withColumn("customer_key", _customer_key()))
        groups = Intermediate(groups, "chosen-days").frame
        firsts = self._first_days(groups.select("customer_key").filter("customer_key IS NOT NULL").distinct())
        costs = (self._read("cost-days", f"{COST_GROUP}, {COST_AMOUNTS}").filter(chosen).groupBy("shop_id", "day")
                 .agg(F.sum("valid_orders").alias("n"), F.sum("printify_cogs").cast("decimal(18,2)").alias("printify_cogs"))
                 .filter("n > 0").drop("n"))
        dates = self.spark.createDataFrame([(day,) for day in days], "day date")
        spine = shops.join(F.broadcast(dates), F.col("day") >= F.col("opened_on")).select("shop_id", "day")
        return join_days(spine, total_days(groups.join(firsts, "customer_key", "left")), read_ad_insights(ad_insights.filter(chosen)),
                         costs, fx_rates)


def _customer_key() -> Column:
    """Shop and customer as one text; null for guests."""
    return F.concat(F.col("shop_id").cast("string"), F.lit("/"), F.col("customer_id").cast("string"))


def _any(conditions: list[Column]) -> Column:
    found = conditions[0]
    for condition in conditions[1:]:
        found = found | condition
    return found
