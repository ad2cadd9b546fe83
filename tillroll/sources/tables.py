"""Loading landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import RAW_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table from ``folder`` with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the landed tables of one folder: ``Tables(spark, folder).shop_orders``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return load(self.spark, self.folder, name)
        raise AttributeError(name)
