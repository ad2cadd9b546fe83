"""What a sync run did, over all its batches.

A run takes everything that has landed since the last one, in as many batches as
that needs, and may be stopped and resumed. Every batch notes its keys with their
outcome. When the input is drained, one report covers all batches without a report yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.streaming.common import read_batches, write_batch

JOURNAL = "record_key string, outcome int, batch_id long"
REPORT = ("first_batch long, last_batch long, successful long, skipped long, failed long, total long, run_ok boolean")

# A key counts once per run, with the best of its outcomes.
FAILED, SKIPPED, WRITTEN = range(3)


def note_outcomes(store_dir: str, batch_id: int, landed: DataFrame, written: DataFrame) -> None:
    """Note the outcome of every key of a batch.

    ``landed``: record_key and usable, any number of rows per key. A row without a key marks
    the batch itself, which may have had none.
    """
    spark = landed.sparkSession
    outcomes = (landed.filter("record_key IS NOT NULL").groupBy("record_key").agg(F.bool_or("usable").alias("usable"))
                .join(written.select("record_key", F.lit(True).alias("written")), "record_key", "left")
                .select("record_key", F.when(F.col("written"), WRITTEN).when(F.col("usable"), SKIPPED)
                        .otherwise(FAILED).alias("outcome")))
    mark = spark.createDataFrame([(None, None)], "record_key string, outcome int")
    write_batch(outcomes.union(mark), f"{store_dir}/journal", batch_id)


def run_batches(spark: SparkSession, store_dir: str) -> tuple[int, int] | None:
    """The first and last batch that no report covers yet."""
    done = read_reports(spark, store_dir).agg(F.max("last_batch")).first()[0]
    open_ = read_batches(spark, f"{store_dir}/journal", spark.createDataFrame([], JOURNAL).schema)
    first, last = open_.filter(F.col("batch_id") > (-1 if done is None else done)).agg(F.min("batch_id"), F.max("batch_id")).first()
    return None if last is None else (first, last)


def report_run(spark: SparkSession, store_dir: str, batches: tuple[int, int]) -> None:
    """Write the report of a run: each key once, counted by the best outcome of its batches."""
    journal = read_batches(spark, f"{store_dir}/journal", spark.createDataFrame([], JOURNAL).schema)
    keys = (journal.filter(F.col("batch_id").between(*batches) & F.col("record_key").isNotNull())
            .groupBy("record_key").agg(F.max("outcome").alias("outcome")))
    counted = lambda outcome: F.count_if(F.col("outcome") == outcome)
    report = keys.agg(counted(WRITTEN).alias("successful"), counted(SKIPPED).alias("skipped"),
                      counted(FAILED).alias("failed"), F.count("*").alias("total")).select(
        F.lit(batches[0]).cast("long").alias("first_batch"), F.lit(batches[1]).cast("long").alias("last_batch"), "*",
        (F.col("failed") == 0).alias("run_ok"))
    write_batch(report, f"{store_dir}/reports", batches[1])


def read_reports(spark: SparkSession, store_dir: str) -> DataFrame:
    """One row per finished run."""
    schema = spark.createDataFrame([], REPORT).schema
    return read_batches(spark, f"{store_dir}/reports", schema).select(*schema.fieldNames())
