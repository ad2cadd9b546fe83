"""Store syncs: turn newly landed rows into records and insert the keys the store lacks.

Each landed row is checked on its own. Within a micro-batch the earliest
valid landing of a key is the candidate; keys already in the store (its
initial pages plus every committed batch) are skipped, so the first write
wins and nothing is ever updated. Records lie in buckets by key, so a batch reads
only the stored keys that its own can meet. Progress lives in the stream
checkpoint, and each batch writes into its own folder exactly once, so a job
stopped at any point resumes without loss or duplicates. A run ends with one
report over all its batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.fulfillment import production_records
from tillroll.operators.orders import order_records, with_financials
from tillroll.operators.payouts import payout_records, summarise_payouts
from tillroll.operators.key_buckets import near_keys
from tillroll.operators.stores import stored_keys
from tillroll.operators.traffic import session_records
from tillroll.schemas import PAYOUT_RESPONSES, PRODUCTION_ORDERS, SHOP_ORDERS
from tillroll.session import Intermediate, materialize
from tillroll.sources.common import latest
from tillroll.sources.payouts import assess_node, assess_responses
from tillroll.sources.production import assess_production
from tillroll.sources.shop_orders import assess_orders
from tillroll.streaming.common import landing_stream, read_batches, run_to_end, write_batch
from tillroll.streaming.journal import note_outcomes, report_run, run_batches

def _landed(assessed: DataFrame, key: str, ok: Column) -> DataFrame:
    return assessed.select(F.col(key).cast("string").alias("record_key"), F.coalesce(ok, F.lit(False)).alias("usable"))


def earliest(df: DataFrame, key: str, order: list) -> DataFrame:
    """The first row per ``key`` by ``order`` (earliest landing first)."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n")


def take_over(spark: SparkSession, store_dir: str, initial: DataFrame) -> None:
    """Note the keys that the target store held before the first run, once."""
    write_batch(initial.select("record_key").distinct(), f"{store_dir}/known", 0, "record_key")


def unseen(store_dir: str, batch_id: int, candidates: DataFrame) -> DataFrame:
    """Candidates whose ``record_key`` neither the initial store nor another batch holds."""
    spark = candidates.sparkSession
    keys = spark.createDataFrame([], "record_key string, batch_id long, bucket int").schema
    for folder in ("known", "records"):
        held = read_batches(spark, f"{store_dir}/{folder}", keys)
        if folder == "records":
            held = held.filter(F.col("batch_id") != batch_id)
        candidates = candidates.join(near_keys(held, candidates, "record_key").select("record_key"), "record_key", "left_anti")
    return candidates


def insert_unseen(store_dir: str, batch_id: int, landed: DataFrame, candidates: DataFrame,
                  build: Callable[[DataFrame], DataFrame]) -> None:
    """Write records for candidates whose ``record_key`` the store lacks, and note what became of every landed key.

    Only keys are compared and kept in between; the candidates' other columns are read when their records are built.
    """
    keys = Intermediate(candidates.select("record_key"), "sync-candidates")
    fresh = Intermediate(unseen(store_dir, batch_id, keys.frame), "sync-unseen")
    write_batch(build(candidates.join(fresh.frame, "record_key", "left_semi")), f"{store_dir}/records", batch_id, "record_key")
    note_outcomes(store_dir, batch_id, landed, fresh.frame)
    keys.drop()
    fresh.drop()


def run_sync(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], store_dir: str, checkpoint: str, wait: bool,
             finish: Callable[[tuple[int, int]], None] = lambda batches: None):
    """Drain the input and report the run; with ``wait=False`` return the running query, and the next run reports it too."""
    query = run_to_end(stream.writeStream.foreachBatch(batch_fn), checkpoint, wait)
    if wait and (batches := run_batches(stream.sparkSession, store_dir)):
        finish(batches)
        report_run(stream.sparkSession, store_dir, batches)
    return query


def read_store(spark: SparkSession, store_dir: str, schema: str) -> DataFrame:
    """Records written by all committed batches."""
    schema = spark.createDataFrame([], schema).schema
    return read_batches(spark, f"{store_dir}/records", schema).select(*schema.fieldNames()).drop("record_key")


# ---------------------------------------------------------------- orders

ORDER_STORE = ("record_key string, shop_id long, order_id string, order_status string, fulfillment_status string, "
               "total_revenue decimal(18,2), written_from timestamp, customer_type string")


def run_order_sync(spark: SparkSession, landing_glob: str, store_dir: str, checkpoint: str,
                   initial_pages: DataFrame, shop_products: DataFrame, files_per_batch: int | None = 1, wait: bool = True,
                   business_day=None):
    """Insert order-store records for newly landed orders whose id the store does not hold.

    With ``business_day`` only orders of that business day are written (a
    daily run, which needs its own checkpoint, since the stream's progress
    moves past the other days' rows); otherwise every newly landed order is.
    Customer type and categories are derived from the orders of the batch.
    """
    take_over(spark, store_dir, stored_keys(initial_pages, "orders"))

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        assessed = materialize(with_financials(assess_orders(batch)), "sync")
        ok = F.col("reject_reason").isNull() & F.col("shipping_ok")
        bad = assessed.filter(~ok).withColumn("reject_reason", F.coalesce("reject_reason", F.lit("bad_shipping_price")))
        write_batch(bad.select("shop_id", "order_id", "landed_at", "created_at", "reject_reason"),
                    f"{store_dir}/quarantine", batch_id)
        valid = assessed.filter(ok)
        if business_day is not None:
            valid = valid.filter(F.col("day") == F.lit(business_day).cast("date"))
        candidates = earliest(valid, "order_id", [F.col("landed_at")]) \
            .withColumn("record_key", F.col("order_id").cast("string"))

        def build(fresh: DataFrame) -> DataFrame:
            written = fresh.select("record_key", F.col("landed_at").alias("written_from"))
            records = order_records(fresh.drop("record_key"), valid, shop_products)
            return records.join(written, F.col("order_id") == F.col("record_key")).select(
                "record_key", "shop_id", "order_id", "order_status", "fulfillment_status", "total_revenue",
                "written_from", "customer_type")

        insert_unseen(store_dir, batch_id, _landed(assessed, "order_id", ok), candidates, build)

    stream = landing_stream(spark, landing_glob, SHOP_ORDERS, files_per_batch)
    return run_sync(stream, batch_fn, store_dir, checkpoint, wait)


# ---------------------------------------------------------------- traffic sessions

SESSION_STORE = ("record_key string, session_id string, order_id long, traffic_source string, medium string, "
                 "source_details string, order_value decimal(18,2), written_from timestamp")


def run_session_sync(spark: SparkSession, landing_glob: str, store_dir: str, checkpoint: str, shops: DataFrame,
                     files_per_batch: int | None = 1, wait: bool = True):
    """Insert one converted-session record per newly landed valid order; the store starts empty.

    An order whose session is already stored is not written again, even if a
    later landing would give it another session id.
    """
    take_over(spark, store_dir, spark.createDataFrame([], "record_key string"))

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        assessed = materialize(assess_orders(batch), "sync")
        ok = F.col("reject_reason").isNull()
        bad = assessed.filter(~ok)
        write_batch(bad.select("shop_id", "order_id", "landed_at", "created_at", "reject_reason"),
                    f"{store_dir}/quarantine", batch_id)
        first = earliest(assessed.filter(ok), "order_id", [F.col("landed_at")])
        candidates = session_records(first, shops).join(
            first.select("order_id", F.col("landed_at").alias("written_from")), "order_id") \
            .withColumn("record_key", F.col("order_id").cast("string"))

        def build(fresh: DataFrame) -> DataFrame:
            return fresh.select("record_key", "session_id", "order_id", "traffic_source", "medium",
                                "source_details", "order_value", "written_from")

        insert_unseen(store_dir, batch_id, _landed(assessed, "order_id", ok), candidates, build)

    stream = landing_stream(spark, landing_glob, SHOP_ORDERS, files_per_batch)
    return run_sync(stream, batch_fn, store_dir, checkpoint, wait)


# ---------------------------------------------------------------- production orders

PRODUCTION_STORE = ("record_key string, order_id string, shop_id long, status string, total_cogs decimal(18,2), "
                    "written_from timestamp")


def run_production_sync(spark: SparkSession, landing_glob: str, store_dir: str, checkpoint: str,
                        initial_pages: DataFrame, shops: DataFrame, files_per_batch: int | None = 1, wait: bool = True):
    """Insert production-store records for newly landed production orders the store does not hold."""
    take_over(spark, store_dir, stored_keys(initial_pages, "production_orders"))

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        assessed = materialize(assess_production(batch), "sync")
        ok = F.col("reject_reason").isNull()
        bad = assessed.filter(~ok)
        write_batch(bad.select("shop_id", "production_id", "landed_at", "created_at", "reject_reason"),
                    f"{store_dir}/quarantine", batch_id)
        candidates = earliest(assessed.filter(ok), "production_id", [F.col("landed_at")]) \
            .withColumn("record_key", F.col("production_id"))

        def build(fresh: DataFrame) -> DataFrame:
            written = fresh.select("record_key", F.col("landed_at").alias("written_from"))
            records = production_records(fresh.drop("record_key"), shops)
            return records.join(written, F.col("order_id") == F.col("record_key")).select(
                "record_key", "order_id", "shop_id", "status", "total_cogs", "written_from")

        insert_unseen(store_dir, batch_id, _landed(assessed, "production_id", ok), candidates, build)

    stream = landing_stream(spark, landing_glob, PRODUCTION_ORDERS, files_per_batch)
    return run_sync(stream, batch_fn, store_dir, checkpoint, wait)


# ---------------------------------------------------------------- payouts

PAYOUT_STORE = ("record_key string, payout_id string, shop_id long, payout_status string, "
                "net_amount decimal(18,2), currency string, written_from timestamp")
PAYOUT_VERSIONS = ("payout_id string, landed_at timestamp, response_id long, position int, valid boolean, shop_id long, "
                   "settlement_day date, currency string, gross_sales decimal(18,2), processing_fee decimal(18,2), "
                   "net_amount decimal(18,2), refunds_gross decimal(18,2), adjustments_gross decimal(18,2), batch_id long")
SUMMARY_KEYS = ["shop_id", "settlement_day", "currency"]


def run_payout_sync(spark: SparkSession, landing_glob: str, store_dir: str, checkpoint: str,
                    initial_pages: DataFrame, as_of, files_per_batch: int | None = 1, wait: bool = True):
    """Insert payout-store records for newly landed payout nodes the store does not hold.

    Error and corrupt responses and unusable nodes are quarantined. A run ends with one
    summary of every shop and settlement day for which it received a payout, over
    all payouts known for that day.
    """
    take_over(spark, store_dir, stored_keys(initial_pages, "payouts"))

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        responses = materialize(assess_responses(batch), "sync")
        rejected = responses.filter(F.col("reject_reason").isNotNull())
        write_batch(rejected.select("response_id", "shop_id", "landed_at", "reject_reason", "body"),
                    f"{store_dir}/quarantine_responses", batch_id)
        nodes = assess_node(responses.filter(F.col("reject_reason").isNull())
                            .select("response_id", "shop_id", "landed_at", F.posexplode("nodes").alias("position", "node")))
        ok = F.col("reject_reason").isNull()
        write_batch(nodes.filter(~ok).select("payout_id", "shop_id", "landed_at", "reject_reason"),
                    f"{store_dir}/quarantine_payouts", batch_id)
        versions = nodes.select(
            "payout_id", "landed_at", "response_id", "position", ok.alias("valid"), "shop_id",
            F.to_date("issued_ts").alias("settlement_day"), "currency", F.col("charges_gross").alias("gross_sales"),
            F.col("charges_fee").alias("processing_fee"), "net_amount", F.col("refunds_fee_gross").alias("refunds_gross"),
            "adjustments_gross")
        write_batch(newest_payouts(versions), f"{store_dir}/versions", batch_id)
        candidates = earliest(nodes.filter(ok), "payout_id", [F.col("landed_at"), F.col("response_id"), F.col("position")]) \
            .withColumn("record_key", F.col("payout_id"))

        def build(fresh: DataFrame) -> DataFrame:
            return payout_records(fresh, as_of).join(
                fresh.select("payout_id", "record_key", F.col("landed_at").alias("written_from")), "payout_id"
            ).select("record_key", "payout_id", "shop_id", "payout_status", "net_amount", "currency", "written_from")

        insert_unseen(store_dir, batch_id, _landed(nodes, "payout_id", ok), candidates, build)

    stream = landing_stream(spark, landing_glob, PAYOUT_RESPONSES, files_per_batch)
    return run_sync(stream, batch_fn, store_dir, checkpoint, wait,
                    lambda batches: _summarise_run(spark, store_dir, batches))


def newest_payouts(versions: DataFrame) -> DataFrame:
    return latest(versions, ["payout_id"], [F.desc("landed_at"), F.desc("response_id"), F.asc("position")])


def _summarise_run(spark: SparkSession, store_dir: str, batches: tuple[int, int]) -> None:
    """Write the totals of all shop days whose payouts a run received, each day complete."""
    known = read_batches(spark, f"{store_dir}/versions", spark.createDataFrame([], PAYOUT_VERSIONS).schema)
    payouts = newest_payouts(known).filter("valid")
    days = payouts.filter(F.col("batch_id") >= batches[0]).select("shop_id", "settlement_day").distinct()
    write_batch(summarise_payouts(payouts.join(days, ["shop_id", "settlement_day"], "left_semi"), SUMMARY_KEYS),
                f"{store_dir}/summaries", batches[1])
