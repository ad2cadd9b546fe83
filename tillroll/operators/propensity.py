"""Repeat-purchase propensity: the chance that a customer orders again within 90 days.

Features describe each shop customer as of a snapshot date (recency,
frequency, spend, tenure, average order value, refunds). Labels come from
later orders: whether the customer ordered in the ``window`` days after the
snapshot. A logistic regression (Spark ML, trained on the executors) is fit
on a snapshot ``window`` days before the end of history, where labels are
known, and then scores every customer as of the end of history.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import written_date

FEATURES = ["recency_days", "orders", "log_revenue", "tenure_days", "avg_order_value", "refund_share"]


def customer_features(orders: DataFrame, snapshot) -> DataFrame:
    """Per (shop, customer) features from orders created on or before ``snapshot`` (a date column/literal)."""
    snap = snapshot if isinstance(snapshot, F.Column) else F.lit(snapshot).cast("date")
    past = orders.filter(F.col("day") <= snap)
    # A later refund is not known yet on the snapshot date.
    refunded = F.coalesce(F.exists("refunds", lambda r: written_date(r["created_at"]) <= snap), F.lit(False))
    agg = past.groupBy("shop_id", "customer_id").agg(
        F.max("day").alias("last_day"), F.min("day").alias("first_day"), F.count("*").alias("orders"),
        F.sum("total_revenue").cast("double").alias("revenue"),
        F.avg(refunded.cast("double")).alias("refund_share"))
    return agg.select(
        "shop_id", "customer_id",
        F.datediff(snap, "last_day").cast("double").alias("recency_days"),
        F.col("orders").cast("double").alias("orders"),
        F.log1p(F.greatest(F.col("revenue"), F.lit(0.0))).alias("log_revenue"),
        F.datediff(snap, "first_day").cast("double").alias("tenure_days"),
        (F.col("revenue") / F.col("orders")).alias("avg_order_value"),
        "refund_share")


def labelled(orders: DataFrame, snapshot, window: int) -> DataFrame:
    """Features at ``snapshot`` with label 1 when the customer orders in (snapshot, snapshot + window]."""
    snap = F.lit(snapshot).cast("date")
    later = (orders.filter((F.col("day") > snap) & (F.col("day") <= F.date_add(snap, window)))
             .select("shop_id", "customer_id").distinct().withColumn("label", F.lit(1.0)))
    return customer_features(orders, snapshot).join(later, ["shop_id", "customer_id"], "left") \
        .withColumn("label", F.coalesce("label", F.lit(0.0)))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def fit_and_score(orders: DataFrame, end_day, window: int = 90, seed: int = 7) -> tuple[DataFrame, float]:
    """Train on the snapshot ``window`` days before ``end_day``; score every customer at ``end_day``.

    Returns the scores and the area under the ROC curve on a held-out 20 % of
    the training customers.
    """
    train_snapshot = F.date_sub(F.lit(end_day).cast("date"), window)
    spark = orders.sparkSession
    snapshot_value = spark.range(1).select(train_snapshot.alias("d")).first()["d"]
    data = labelled(orders, snapshot_value, window)
    train, test = data.randomSplit([0.8, 0.2], seed=seed)
    model = _pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    current = customer_features(orders, end_day)
    scored = model.transform(current).select(
        "shop_id", "customer_id", *FEATURES,
        vector_to_array("probability")[1].alias("propensity"))
    return scored, auc
