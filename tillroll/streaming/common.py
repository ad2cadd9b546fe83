"""Landing-folder streams and idempotent per-batch writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.operators.key_buckets import bucketed


def landing_stream(spark: SparkSession, landing_glob: str, schema: StructType,
                   files_per_batch: int | None = 1) -> DataFrame:
    """A file stream over landed Parquet files, oldest first, ``files_per_batch`` files per batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_glob)


def _committed(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def write_batch(df: DataFrame, folder: str, batch_id: int, key: str | None = None) -> bool:
    """Write one micro-batch's output to its own folder, exactly once.

    A replayed batch whose folder was already committed is skipped, so
    readers never see the same rows twice; an uncommitted partial folder is
    overwritten. With ``key`` the rows are laid out for lookups by that column.
    Returns whether anything was written.
    """
    target = f"{folder}/batch_id={batch_id}"
    if _committed(df.sparkSession, target):
        return False
    (df.write if key is None else bucketed(df, key)).mode("overwrite").option(
        "partitionOverwriteMode", "static").parquet(target)
    return True


def read_batches(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Every batch folder written so far (empty with ``schema`` when none)."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except Exception as error:  # a store with no batch yet has no folder
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return spark.createDataFrame([], schema)
        raise


def run_to_end(query_builder, checkpoint: str, wait: bool = True):
    """Start a streaming write with the ``availableNow`` trigger; by default wait until it has drained.

    With ``wait=False`` the running query is returned, for callers that
    monitor or stop it themselves.
    """
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    if wait:
        query.awaitTermination()
    return query
