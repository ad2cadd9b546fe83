"""Tables in which a few keys are found without reading all of them.

Rows lie in folders by a hash of their key, sorted by key, and the Parquet files
carry Bloom filters. A batch reads only the folders that its keys fall into, and a
small one only the row groups that may hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

# Part of the layout of every table written here: another number needs new tables.
BUCKETS = 32
# As many keys as spark.sql.parquet.pushdown.inFilterThreshold lets through to the files.
FEW_KEYS = 500


def bucket_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def bucketed(df: DataFrame, key: str) -> DataFrameWriter:
    """A Parquet writer for ``df`` with one folder ``bucket=N`` per bucket of the text column ``key``."""
    return (df.withColumn("bucket", bucket_of(F.col(key))).repartition("bucket").sortWithinPartitions("bucket", key)
            .write.option(f"parquet.bloom.filter.enabled#{key}", "true").partitionBy("bucket"))


def near_keys(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of a bucketed table that can match ``keys``, and few others.

    At most ``FEW_KEYS`` keys or ``BUCKETS`` numbers go to the driver, whatever the size of either side.
    """
    few = [row[0] for row in keys.select(key).distinct().limit(FEW_KEYS + 1).collect()]
    if len(few) <= FEW_KEYS:
        buckets = keys.sparkSession.createDataFrame([(k,) for k in few], "k string").select(bucket_of(F.col("k")))
        table = table.filter(F.col(key).isin(few))
    else:
        buckets = keys.select(bucket_of(F.col(key)))
    return table.filter(F.col("bucket").isin([row[0] for row in buckets.distinct().collect()]))
