"""Numbering the rows of a large table in order, without a task that holds them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize


def numbered(df: DataFrame, order: list[Column], column: str) -> DataFrame:
    """``df`` with its place in ``order``, from 1, as ``column``.

    Ranges of rows are sorted side by side. A row's number is its place in its range
    plus the rows of all earlier ranges.
    """
    # The generated id holds the range above bit 33 and the row within it below.
    placed = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_id", F.monotonically_increasing_id()), "numbered") \
        .withColumn("_range", F.shiftright("_id", 33))
    ranges = placed.groupBy("_range").agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"))
    earlier = F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")
    # One row per range.
    shifts = F.broadcast(ranges.select("_range", (earlier - F.col("_first") + 1).alias("_shift")))
    return placed.join(shifts, "_range").withColumn(column, F.col("_id") + F.col("_shift")).drop("_id", "_range", "_shift")
