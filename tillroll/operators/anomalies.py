"""Shop days whose figures stray from the shop's own weekly pattern and trend.

A day's expected value is the median of the same weekday in the weeks before,
moved by the trend of the last month. The distance from it is measured in
mean distances of the shop's recent days, so a large shop and one with a sale
a week are judged alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WATCHED = ["shopify_sales", "shopify_orders", "meta_ad_spend", "printify_cogs"]


def unusual_days(days: DataFrame, metrics: list[str] | None = None, weeks: int = 8, threshold: float = 6.0) -> DataFrame:
    """One row per shop, day and metric that is unusual, with the expected value and a signed score.

    ``days`` has a row for every shop day (shop_id, day and the metrics). Only
    earlier days are looked at, so a day's verdict does not change later. Days
    with less than ``weeks`` weeks of history before them are not judged. The
    score is the distance from the expected value in mean distances, which count
    as a tenth of the usual level, and as 1, at least.
    """
    metrics = metrics or WATCHED
    span = 7 * weeks
    long = days.select("shop_id", "day", F.unix_date("day").alias("_n"), F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])))
    series = Window.partitionBy("shop_id", "metric").orderBy("_n")
    before = series.rangeBetween(-span, -1)
    weekday = Window.partitionBy("shop_id", "metric", F.pmod("_n", F.lit(7))).orderBy("_n").rangeBetween(-span, -1)
    level = F.avg("value").over(before)
    trend = F.when(level > 0, F.avg("value").over(series.rangeBetween(-28, -1)) / level).otherwise(F.lit(1.0))
    expected = (long.withColumn("history", F.count("*").over(before))
                .withColumn("level", level).withColumn("_trend", trend)
                .withColumn("expected", F.percentile_approx("value", 0.5).over(weekday) * F.col("_trend"))
                .withColumn("distance", F.col("value") - F.col("expected")))
    typical = F.avg(F.abs("distance")).over(before)
    floor = F.greatest(F.col("level") / 10, F.lit(1.0))
    scored = (expected.withColumn("_typical", typical)
              .withColumn("score", F.col("distance") / F.greatest(F.coalesce("_typical", F.lit(0.0)), floor)))
    return (scored.filter((F.col("history") >= span) & (F.abs("score") > threshold))
            .select("shop_id", "day", "metric", "value", F.round("expected", 2).alias("expected"),
                    F.round("score", 2).alias("score")))
