"""Exchange-rate snapshots (units per USD)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_fx_rates(fx_rates: DataFrame, currency: str = "EUR") -> DataFrame:
    """One rate per fetched day from its newest snapshot; null when the currency is missing."""
    newest = fx_rates.groupBy("day").agg(F.max_by("rates", "fetched_at").alias("rates"))
    return newest.select("day", F.try_element_at("rates", F.lit(currency)).cast("decimal(18,6)")
                         .alias("eur_per_usd"))
