"""Daily sales forecasts per shop from the KPI history.

Method: a seasonal (day-of-week) mean over the whole history in which older weeks
count less, scaled by the ratio of the most recent weeks' level to the mean level. It is computed
with window-free aggregations per shop and weekday, so it scales with the
number of shop days and never gathers a shop's history into one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import MONEY


def _with_position(history: DataFrame, last_day: DataFrame) -> DataFrame:
    """Days before each shop's last history day (0 = the last day)."""
    return history.join(last_day, "shop_id").withColumn("age", F.datediff("last_day", "day"))


def seasonal_forecast(history: DataFrame, horizon: int = 28, weeks: int = 4, recent_weeks: int = 2) -> DataFrame:
    """Forecast ``shopify_sales`` and ``shopify_orders`` for ``horizon`` days after each shop's history.

    ``history`` has one row per shop day (shop_id, day, shopify_sales,
    shopify_orders), zeros included. The forecast for a future day is the
    mean of the same weekday, times the level of the last ``recent_weeks`` weeks
    relative to the mean level. A day's weight falls to half every ``weeks`` weeks.
    """
    last_day = history.groupBy("shop_id").agg(F.max("day").alias("last_day"))
    aged = _with_position(history, last_day)
    weight = F.pow(F.lit(0.5), F.col("age") / (7 * weeks))

    def mean(value):
        return F.sum(value * weight) / F.sum(weight)

    sales, orders = F.col("shopify_sales").cast("double"), F.col("shopify_orders").cast("double")
    recent = F.col("age") < recent_weeks * 7
    level = aged.groupBy("shop_id").agg(
        mean(sales).alias("all_sales"), mean(orders).alias("all_orders"),
        F.avg(F.when(recent, sales)).alias("recent_sales"), F.avg(F.when(recent, orders)).alias("recent_orders"))
    profile = aged.groupBy("shop_id", F.dayofweek("day").alias("weekday")).agg(
        mean(sales).alias("weekday_sales"), mean(orders).alias("weekday_orders"))

    def scale(recent_col, all_col):
        return F.when(F.col(all_col) > 0, F.col(recent_col) / F.col(all_col)).otherwise(F.lit(1.0))

    future = last_day.select("shop_id", F.posexplode(F.sequence(F.date_add("last_day", 1),
                                                                F.date_add("last_day", horizon))).alias("h", "day"))
    joined = (future.withColumn("weekday", F.dayofweek("day"))
              .join(profile, ["shop_id", "weekday"], "left").join(level, "shop_id"))
    return joined.select(
        "shop_id", "day", (F.col("h") + 1).alias("horizon"),
        F.round(F.coalesce(F.col("weekday_sales"), F.lit(0.0)) * scale("recent_sales", "all_sales"), 2)
        .cast(MONEY).alias("forecast_sales"),
        F.round(F.coalesce(F.col("weekday_orders"), F.lit(0.0)) * scale("recent_orders", "all_orders"), 2)
        .alias("forecast_orders"))


def backtest(history: DataFrame, horizon: int = 28, **options) -> DataFrame:
    """Hold out each shop's last ``horizon`` days, forecast them from the rest, and score.

    Returns per shop the mean absolute error of sales for the method and for
    the naive "same as the last week" forecast, as a held-out accuracy check.
    """
    last_day = history.groupBy("shop_id").agg(F.max("day").alias("last_day"))
    aged = _with_position(history, last_day)
    train = aged.filter(F.col("age") >= horizon).drop("age", "last_day")
    held = aged.filter(F.col("age") < horizon).select("shop_id", "day", "shopify_sales")
    predicted = seasonal_forecast(train, horizon, **options)
    naive_source = aged.filter((F.col("age") >= horizon) & (F.col("age") < horizon + 7)) \
        .select("shop_id", F.dayofweek("day").alias("weekday"), F.col("shopify_sales").alias("naive"))
    scored = (held.join(predicted, ["shop_id", "day"]).withColumn("weekday", F.dayofweek("day"))
              .join(naive_source, ["shop_id", "weekday"], "left"))
    return scored.groupBy("shop_id").agg(
        F.avg(F.abs(F.col("forecast_sales") - F.col("shopify_sales"))).cast("double").alias("mae"),
        F.avg(F.abs(F.coalesce("naive", F.lit(0)) - F.col("shopify_sales"))).cast("double").alias("naive_mae"),
        F.count("*").alias("days"))
