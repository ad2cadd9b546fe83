"""Physical plans: no Python in batch jobs, no Cartesian products, filters and column pruning reach the scan."""

from __future__ import annotations

import re

import pytest

from tillroll.operators import daily
from tillroll.plans import queries
from tillroll.sources.tables import Tables

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]
PAIR_NODES = ["CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["order_facts", "fulfillment_facts",
                                  "payout_facts", "campaign_performance", "customer_cohorts",
                                  "product_type_sales", "monthly_profit_and_loss", "daily_sales", "payout_summary",
                                  "customer_identity_graph"])
def test_batch_jobs_stay_in_the_jvm_without_pair_joins(spark, sf0001, name):
    plan = plan_text(getattr(queries, name)(spark, sf0001))
    assert not [n for n in PYTHON_NODES + PAIR_NODES if n in plan], name


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_text(queries.order_financials(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("landing_site" not in line and "line_items" not in line for line in scan)
    fx = plan_text(queries.read_fx_rates(spark, sf0001))
    assert "base" not in [c.strip() for line in fx.splitlines() if "ReadSchema" in line
                          for c in line.split("ReadSchema: struct<")[1].split(">")[0].split(",")]


def _executions(spark):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    found = spark._jsparkSession.sharedState().statusStore().executionsList()
    return {found.apply(i).executionId(): found.apply(i).physicalPlanDescription() for i in range(found.size())}


def scans_of(spark, run, table: str) -> int:
    """How often all the Spark jobs that ``run`` starts read a landed table."""
    before = _executions(spark)
    run().write.format("noop").mode("overwrite").save()
    count = 0
    for key, plan in _executions(spark).items():
        if key not in before:
            # An adaptive plan is followed by the one it started from.
            final = set(re.findall(r"Scan parquet\s+\((\d+)\)", plan.split("== Initial Plan ==")[0]))
            places = dict(re.findall(r"\((\d+)\) Scan parquet.*?\nLocation: ([^\n]*)", plan, re.S))
            count += sum(f"{table}.parquet" in places.get(scan, "") for scan in final)
    return count


@pytest.mark.parametrize("name, table", [
    ("read_shop_orders", "shop_orders"), ("order_facts", "shop_orders"), ("customer_type", "shop_orders"),
    ("campaign_performance", "shop_orders"), ("read_production_orders", "production_orders"), ("read_payouts", "payout_responses")])
def test_a_job_reads_its_source_once(spark, sf0001, name, table):
    assert scans_of(spark, lambda: getattr(queries, name)(spark, sf0001), table) == 1


def test_a_one_day_run_reads_one_day_of_ads(spark, sf0001):
    t = Tables(spark, sf0001)
    plan = plan_text(daily.daily_frame(t.shop_orders, t.ad_insights, t.production_orders, t.shops, t.fx_rates,
                                       "2025-03-01", "2025-03-01"))
    assert "GreaterThanOrEqual(day,2025-03-01)" in plan and "LessThanOrEqual(day,2025-03-01)" in plan
