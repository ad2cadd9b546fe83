"""Store syncs, run by run: every run ends with one report and one payout summary that equal the batch history."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators.key_buckets import bucketed, near_keys
from tillroll.operators.run_reports import payout_run_summaries, run_reports
from tillroll.operators.payouts import summarise_payouts, payout_facts
from tillroll.sources.tables import Tables
from tillroll.streaming import sync
from tillroll.streaming.common import read_batches
from tillroll.streaming.journal import read_reports

COUNTS = ["successful", "skipped", "failed", "total", "run_ok"]


def _dates(df, most):
    """The last dates on which rows landed, each with its rows; all earlier rows come with the first."""
    date = F.to_date("landed_at")
    dates = [r[0] for r in df.select(date.alias("d")).distinct().orderBy(F.desc("d")).limit(most).collect()][::-1]
    return [(day, df.filter(date == day if i else date <= day)) for i, day in enumerate(dates)]


@pytest.fixture(scope="module")
def payout_runs(spark, sf0001, tmp_path_factory):
    """A payout store after three runs of several batches, the second stopped after its first batch."""
    t, folder = Tables(spark, sf0001), str(tmp_path_factory.mktemp("payouts"))

    def run(wait=True):
        return sync.run_payout_sync(spark, f"{folder}/landing/*", f"{folder}/store", f"{folder}/checkpoint", t.sink_pages,
                                    "2026-01-01", files_per_batch=1, wait=wait)

    runs = _dates(t.payout_responses, 3)
    for i, (day, rows) in enumerate(runs):
        rows.repartition(3).write.parquet(f"{folder}/landing/{day}")
        if i == 1:
            query = run(wait=False)
            while query.isActive and not query.recentProgress:
                query.awaitTermination(1)
            query.stop()
        run()
    return t, [day for day, _ in runs], f"{folder}/store"


def test_one_report_per_run(spark, payout_runs):
    t, days, store = payout_runs
    reports = read_reports(spark, store).orderBy("last_batch").collect()
    assert len(reports) == len(days) and any(r.first_batch < r.last_batch for r in reports)
    history = {r.run_date: r for r in run_reports(t.shop_orders.limit(0), t.production_orders.limit(0), t.payout_responses,
                                                  t.sink_pages).collect()}
    for day, report in zip(days[1:], reports[1:]):
        assert [report[c] for c in COUNTS] == [history[day][c] for c in COUNTS]


def test_one_whole_summary_per_run(spark, payout_runs):
    t, days, store = payout_runs
    expected = payout_run_summaries(t.payout_responses)
    schema = expected.withColumn("batch_id", F.lit(0)).schema
    found = read_batches(spark, f"{store}/summaries", schema).drop("run_date")
    runs = {r.last_batch: day for r, day in zip(read_reports(spark, store).orderBy("last_batch").collect(), days)}
    columns = [c for c in expected.columns if c != "run_date"]
    rows = {(runs[r.batch_id], *(r[c] for c in columns)) for r in found.collect()}
    assert {r for r in rows if r[0] in days[1:]} == {
        (r.run_date, *(r[c] for c in columns)) for r in expected.filter(F.col("run_date").isin(days[1:])).collect()}


def test_summaries_of_the_last_run_of_a_day_are_its_final_totals(spark, sf0001):
    responses = Tables(spark, sf0001).payout_responses
    last = {}
    for r in payout_run_summaries(responses).orderBy("run_date").collect():
        last[r.shop_id, str(r.settlement_day), r.currency] = (r.total_payouts, r.total_gross_sales, r.total_net_amount)
    facts = payout_facts(responses, "2026-01-01")
    for r in summarise_payouts(facts, ["shop_id", "settlement_date_formatted", "currency"]).collect():
        assert last[r.shop_id, r.settlement_date_formatted, r.currency] == (
            r.total_payouts, r.total_gross_sales, r.total_net_amount)


def test_payout_runs_by_hand(spark):
    # Made-up bodies: payout 1 is paid on the first day and restated on the third, payout 2 joins on the second.
    from tests.test_payouts import node, page
    rows = [(1, 7, dt.datetime(2025, 8, 1, 9), page(node(1, gross="100.00", fee="3.00"))),
            (2, 7, dt.datetime(2025, 8, 2, 9), page(node(2, gross="50.00", fee="2.00"))),
            (3, 7, dt.datetime(2025, 8, 2, 10), page(node(2, gross="60.00", fee="2.00"))),
            (4, 7, dt.datetime(2025, 8, 3, 9), page(node(1, gross="10.00", fee="1.00", issued="2025-08-06T00:00:00Z")))]
    frame = spark.createDataFrame(rows, "response_id long, shop_id long, landed_at timestamp, body string")
    found = {(str(r.run_date), str(r.settlement_day)): (r.total_payouts, str(r.total_gross_sales), str(r.average_fee_rate))
             for r in payout_run_summaries(frame).collect()}
    assert found == {("2025-08-01", "2025-08-05"): (1, "100.00", "3.00"), ("2025-08-02", "2025-08-05"): (2, "160.00", "3.13"),
                     ("2025-08-03", "2025-08-06"): (1, "10.00", "10.00")}


def _rows_scanned(df) -> int:
    """Rows that the files of a plan without shuffles gave."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_few_keys_read_few_rows(spark, tmp_path):
    path = str(tmp_path / "keys")
    bucketed(spark.range(200_000).selectExpr("cast(2 * id as string) AS record_key"), "record_key").parquet(path)
    table = spark.read.parquet(path)
    batch = spark.createDataFrame([("10",), ("11",), ("x",)], "record_key string")
    assert [r.record_key for r in near_keys(table, batch, "record_key").collect()] == ["10"]
    # Absent keys cost nothing but the Bloom filters of their buckets.
    assert _rows_scanned(near_keys(table, batch.filter("record_key <> '10'"), "record_key")) == 0
    many = spark.range(3000).selectExpr("cast(id as string) AS record_key")
    assert near_keys(table, many, "record_key").join(many, "record_key").count() == 1500


def test_only_keys_are_kept_between_the_steps_of_a_batch(spark, tmp_path, monkeypatch):
    kept = []

    class Noted(sync.Intermediate):
        def __init__(self, df, name):
            kept.append(df.columns)
            super().__init__(df, name)

    monkeypatch.setattr(sync, "Intermediate", Noted)
    store = str(tmp_path / "store")
    sync.take_over(spark, store, spark.createDataFrame([("1",)], "record_key string"))
    rows = spark.createDataFrame([("1", "a wide row"), ("2", "another")], "record_key string, content string")
    sync.insert_unseen(store, 0, rows.selectExpr("record_key", "true AS usable"), rows, lambda fresh: fresh)
    found = sync.read_batches(spark, f"{store}/records", rows.schema)
    assert [tuple(r) for r in found.select("record_key", "content").collect()] == [("2", "another")]
    assert kept == [["record_key"], ["record_key"]]
