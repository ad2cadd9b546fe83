"""The stored KPI table over repeated runs, on hand-made shop days."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import daily
from tillroll.operators.daily import KPI_COLUMNS, with_profit

DAY = dt.date(2025, 8, 4)


def _frame(spark, rows):
    """Shop days given as (shop, day, sales, accepted); all other figures are one."""
    frame = spark.createDataFrame(rows, "shop_id long, day date, shopify_sales decimal(18,2), accepted boolean")
    ones = {c: F.lit(1).cast("decimal(18,2)") for c in KPI_COLUMNS if c not in ("shop_id", "day", "title", "shopify_sales")}
    return frame.withColumns(ones | {"reject_reason": F.when(~F.col("accepted"), "weekday_zero")})


@pytest.fixture
def paths(tmp_path):
    return str(tmp_path / "kpis"), str(tmp_path / "alerts")


def test_profit_is_rounded_once(spark):
    row = spark.sql("SELECT cast(5000.01 AS decimal(18,2)) shopify_sales, cast(0 AS decimal(18,2)) printify_cogs, "
                    "cast(0 AS decimal(18,2)) meta_ad_spend, cast(0.999999 AS decimal(18,6)) exchange_rate")
    found = with_profit(row).first()
    assert (found.profit_eur, found.profit_usd) == (Decimal("5000.00"), Decimal("5000.01"))
    assert daily.MONEY == "decimal(18,2)"
