"""Every job as ``job(spark, folder, **parameters) -> DataFrame`` over the landed tables in ``folder``.

Parameters default to the whole history. Jobs that write keep their tables (KPIs,
alerts, metrics, quarantine) under the session's shared checkpoint folder, in one place
for each folder of landed tables, unless they are given a path.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import analytics, daily, forecast, fulfillment, identity, orders, pages, payouts
from tillroll.operators.kpi_index import KpiIndex
from tillroll.operators import anomalies, propensity, quality, run_reports, versions
from tillroll.session import apply_settings, materialize, new_run_dir, shared_dir
from tillroll.sources import ads, envelopes, fx, production, shop_orders as shop_order_source
from tillroll.sources import payouts as payout_source
from tillroll.sources.tables import Tables

# Extraction time stamped on payout records by the default runs.
DEFAULT_AS_OF = "2026-01-01 00:00:00"
# Reporting date for the "recent" payout views of the default runs.
DEFAULT_REPORT_DATE = "2025-12-31"
# Landing cutoff the default restatement runs compare against.
DEFAULT_CUTOFF = "2025-11-01 00:00:00"


def _tables(spark: SparkSession, folder: str) -> Tables:
    apply_settings(spark)
    shared_dir(spark)
    return Tables(spark, folder)


def _kpi_inputs(t: Tables):
    return t.shop_orders, t.ad_insights, t.production_orders, t.shops, t.fx_rates


def _own_table(spark: SparkSession, folder: str, name: str) -> str:
    """The place of a table that jobs over ``folder`` keep from run to run, under the shared folder."""
    landed = folder.rstrip("/")
    label = f"{landed.rsplit('/', 1)[-1]}-{hashlib.md5(landed.encode()).hexdigest()[:8]}"
    return f"{shared_dir(spark)}/tables/{label}/{name}"


def _set_aside(folder: str, rejected: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write rejected records to their quarantine table and return what this run wrote.

    By default the table keeps the rejects of every run, each in a folder of its own.
    """
    spark = rejected.sparkSession
    path = path or f"{_own_table(spark, folder, 'quarantine')}/{name}/run={uuid.uuid4().hex[:12]}"
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


# ---------------------------------------------------------------- sources

def _usable(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("reject_reason").isNull())


def _rejected(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("reject_reason").isNotNull())


def read_shop_orders(spark, folder, quarantine_path: str | None = None):
    """Valid orders; those that cannot be used go to the quarantine table."""
    source = shop_order_source
    judged = materialize(source.latest_orders(_tables(spark, folder).shop_orders).select(
        *dict.fromkeys(source.READ_COLUMNS + source.REJECT_COLUMNS)), "judged-orders")
    _set_aside(folder, _rejected(judged).select(*source.REJECT_COLUMNS), "shop_orders", quarantine_path)
    return _usable(judged).select(*source.READ_COLUMNS)


def quarantine_shop_orders(spark, folder, quarantine_path: str | None = None):
    rejected = shop_order_source.quarantine_shop_orders(_tables(spark, folder).shop_orders)
    return _set_aside(folder, rejected, "shop_orders", quarantine_path)


def read_ad_insights(spark, folder, quarantine_path: str | None = None):
    """One insight per shop and day; days whose numbers do not parse go to the quarantine table."""
    landed = _tables(spark, folder).ad_insights
    _set_aside(folder, ads.quarantine_ad_insights(landed), "ad_insights", quarantine_path)
    return ads.read_ad_insights(landed)


def read_production_orders(spark, folder, quarantine_path: str | None = None):
    """Valid production orders; those that cannot be used go to the quarantine table."""
    judged = materialize(production.judged_production(_tables(spark, folder).production_orders), "judged-production")
    rejected = _rejected(judged).select("shop_id", "production_id", *production.JUDGED_ONLY)
    _set_aside(folder, rejected, "production_orders", quarantine_path)
    return _usable(judged).drop(*production.JUDGED_ONLY)


def select_shop(spark, folder, shop: int | None = None):
    t = _tables(spark, folder)
    return production.select_shop(t.production_orders, t.shops, shop)


def read_payouts(spark, folder, quarantine_path: str | None = None, payout_quarantine_path: str | None = None):
    """Latest payouts; unusable responses and payouts go to a quarantine table each."""
    source = payout_source
    responses = materialize(source.assess_responses(_tables(spark, folder).payout_responses), "judged-responses")
    _set_aside(folder, _rejected(responses).select("response_id", "shop_id", "landed_at", "reject_reason", "body"),
               "payout_responses", quarantine_path)
    newest = materialize(source.newest_payouts(source.nodes_of(responses)), "judged-payouts")
    _set_aside(folder, _rejected(newest).select("payout_id", "shop_id", "landed_at", "reject_reason"), "payouts",
               payout_quarantine_path)
    return _usable(newest).select(*source.PAYOUT_COLUMNS)


def quarantine_payout_responses(spark, folder, quarantine_path: str | None = None):
    rejected = payout_source.quarantine_payout_responses(_tables(spark, folder).payout_responses)
    return _set_aside(folder, rejected, "payout_responses", quarantine_path)


def read_fx_rates(spark, folder):
    return fx.read_fx_rates(_tables(spark, folder).fx_rates)


# ---------------------------------------------------------------- orders

def business_day(spark, folder, start=None, end=None):
    return orders.business_day(_tables(spark, folder).shop_orders, start, end)


def order_financials(spark, folder):
    return orders.order_financials(_tables(spark, folder).shop_orders)


def customer_identity(spark, folder):
    return orders.customer_identity(_tables(spark, folder).shop_orders)


def order_geography(spark, folder):
    return orders.order_geography(_tables(spark, folder).shop_orders)


def processing_days(spark, folder):
    return orders.processing_days(_tables(spark, folder).shop_orders)


def order_attributes(spark, folder):
    return orders.order_attributes(_tables(spark, folder).shop_orders)


def order_value_tier(spark, folder):
    return orders.order_value_tier(_tables(spark, folder).shop_orders)


def customer_type(spark, folder):
    return orders.customer_type(_tables(spark, folder).shop_orders)


def order_product_categories(spark, folder):
    t = _tables(spark, folder)
    return orders.order_product_categories(t.shop_orders, t.shop_products)


def order_facts(spark, folder, start=None, end=None, quarantine_path: str | None = None):
    """Order records; orders that fail validation go to the quarantine table."""
    t = _tables(spark, folder)
    judged = materialize(orders.judged_orders(t.shop_orders), "judged-orders")
    _set_aside(folder, orders.rejected_orders(judged).select(*orders.REJECT_COLUMNS), "order_facts", quarantine_path)
    return orders.judged_order_facts(judged, t.shop_products, start, end)


def daily_order_summary(spark, folder, start=None, end=None):
    return orders.daily_order_summary(_tables(spark, folder).shop_orders, start, end)


def order_status_history(spark, folder):
    return versions.order_status_history(_tables(spark, folder).shop_orders)


# ---------------------------------------------------------------- traffic


# ---------------------------------------------------------------- production

def fulfillment_margins(spark, folder):
    return fulfillment.fulfillment_margins(_tables(spark, folder).production_orders)


def production_lead_time(spark, folder):
    return fulfillment.production_lead_time(_tables(spark, folder).production_orders)


def primary_category(spark, folder):
    return fulfillment.primary_category(_tables(spark, folder).production_orders)


def shipping_destination(spark, folder):
    return fulfillment.shipping_destination(_tables(spark, folder).production_orders)


def provider_lookup(spark, folder):
    return fulfillment.provider_lookup(_tables(spark, folder).production_orders)


def fulfillment_facts(spark, folder, start=None, end=None):
    t = _tables(spark, folder)
    return fulfillment.fulfillment_facts(t.production_orders, t.shops, start, end)


# ---------------------------------------------------------------- payouts

def payout_facts(spark, folder, start=None, end=None, as_of=DEFAULT_AS_OF):
    return payouts.payout_facts(_tables(spark, folder).payout_responses, as_of, start, end)


def payout_lookup(spark, folder, ids: list[str] | None = None):
    """Look up payout ids; by default every payout key held by the payout store."""
    t = _tables(spark, folder)
    if ids is None:
        wanted = t.sink_pages.filter(F.col("database") == "payouts").select(F.col("title").alias("requested_id"))
    else:
        wanted = spark.createDataFrame([(i,) for i in ids], "requested_id string")
    return payouts.payout_lookup(t.payout_responses, wanted)


def payout_summary(spark, folder, start=None, end=None, as_of=DEFAULT_AS_OF):
    t = _tables(spark, folder)
    return payouts.payout_summary(t.payout_responses, t.shops, as_of, start, end)


def recent_payouts(spark, folder, as_of=DEFAULT_REPORT_DATE, days_back: int = 7):
    return payouts.recent_payouts(_tables(spark, folder).payout_responses, as_of, days_back)


# ---------------------------------------------------------------- daily KPIs

def daily_sales(spark, folder, start=None, end=None):
    t = _tables(spark, folder)
    return daily.daily_sales(t.shop_orders, t.shops, start, end)


def daily_deductions(spark, folder, start=None, end=None):
    t = _tables(spark, folder)
    return daily.daily_deductions(t.shop_orders, t.shops, start, end)


def daily_new_returning(spark, folder, start=None, end=None):
    t = _tables(spark, folder)
    return daily.daily_new_returning(t.shop_orders, t.shops, start, end)


def daily_ad_kpis(spark, folder, start=None, end=None):
    t = _tables(spark, folder)
    return daily.daily_ad_kpis(t.ad_insights, t.shop_orders, t.shops, start, end)


def daily_cogs(spark, folder, start=None, end=None, include_shipping=True, include_tax=False,
               date_field="created_at"):
    t = _tables(spark, folder)
    return daily.daily_cogs(t.production_orders, t.shop_orders, t.shops, start, end,
                            include_shipping, include_tax, date_field)


def fx_rate_as_of(spark, folder, start=None, end=None):
    return daily.fx_rate_as_of(_tables(spark, folder).fx_rates, start, end)


def fx_rate_history(spark, folder, start=None, end=None, max_age_days: int = 3):
    t = _tables(spark, folder)
    return daily.fx_rate_history(t.shop_orders, t.shops, t.fx_rates, start, end, max_age_days)


def join_daily_sources(spark, folder, start=None, end=None):
    return daily.join_daily_sources(*_kpi_inputs(_tables(spark, folder)), start, end)


def validate_daily_sales(spark, folder, start=None, end=None, alert_path: str | None = None):
    """The verdict on every shop day; rejected days go to the alert table."""
    t = _tables(spark, folder)
    judged = materialize(daily.validate_daily_sales(t.shop_orders, t.shops, start, end), "verdicts")
    _set_aside(folder, judged.filter(~F.col("accepted")), "rejected_days", alert_path)
    return judged


def daily_profit(spark, folder, start=None, end=None):
    return daily.daily_profit(*_kpi_inputs(_tables(spark, folder)), start, end)


def _kpi_tables(spark, folder, table_path: str | None, alert_path: str | None) -> tuple[str, str]:
    return (table_path or _own_table(spark, folder, "daily_kpis"),
            alert_path or _own_table(spark, folder, "rejected_days"))


# ---------------------------------------------------------------- pages


def export_payout_pages(spark, folder, as_of=DEFAULT_AS_OF):
    return pages.export_payout_pages(payout_facts(spark, folder, as_of=as_of), as_of)


def export_order_pages(spark, folder):
    return pages.export_order_pages(order_facts(spark, folder))


def export_fulfillment_pages(spark, folder):
    return pages.export_fulfillment_pages(fulfillment_facts(spark, folder))


def read_payout_pages(spark, folder, as_of=DEFAULT_REPORT_DATE, days_back: int = 7):
    return pages.read_payout_pages(export_payout_pages(spark, folder), as_of, days_back)


# ---------------------------------------------------------------- stores

def _store_inputs(t: Tables):
    return t.shop_orders, t.production_orders, t.payout_responses, t.sink_pages


def sync_run_reports(spark, folder, report_path: str | None = None):
    """One report per target store and loading day, written to the report table."""
    t = _tables(spark, folder)
    reports = run_reports.run_reports(t.shop_orders, t.production_orders, t.payout_responses, t.sink_pages)
    path = report_path or f"{new_run_dir(spark, 'run-reports')}/reports"
    reports.write.mode("overwrite").parquet(path)
    return spark.read.schema(reports.schema).parquet(path)


def payout_run_summaries(spark, folder, table_path: str | None = None):
    """One complete summary per daily payout run, shop, settlement day and currency, written to the summary table."""
    summaries = run_reports.payout_run_summaries(_tables(spark, folder).payout_responses)
    path = table_path or f"{new_run_dir(spark, 'run-summaries')}/payouts"
    summaries.write.mode("overwrite").parquet(path)
    return spark.read.schema(summaries.schema).parquet(path)


def audit_target_store(spark, folder):
    t = _tables(spark, folder)
    return versions.audit_target_store(t.sink_pages, t.shop_orders, t.production_orders, t.payout_responses)


# ---------------------------------------------------------------- roll-ups

def campaign_performance(spark, folder):
    return analytics.campaign_performance(_tables(spark, folder).shop_orders)


def ad_payback(spark, folder):
    t = _tables(spark, folder)
    return analytics.ad_payback(t.shop_orders, t.ad_insights, t.shops, t.fx_rates)


def products_bought_together(spark, folder):
    t = _tables(spark, folder)
    return analytics.products_bought_together(t.shop_orders, t.shop_products)


def product_type_sales(spark, folder):
    t = _tables(spark, folder)
    return analytics.product_type_sales(t.shop_orders, t.shop_products)


def top_products(spark, folder, k: int = 10):
    t = _tables(spark, folder)
    return analytics.top_products(t.shop_orders, t.shop_products, k)


def provider_performance_summary(spark, folder):
    return analytics.provider_performance_summary(_tables(spark, folder).production_orders)


def shipping_zone_margins(spark, folder):
    return analytics.shipping_zone_margins(_tables(spark, folder).production_orders)


def monthly_profit_and_loss(spark, folder, start=None, end=None):
    return analytics.monthly_profit_and_loss(*_kpi_inputs(_tables(spark, folder)), start, end)


def payout_reconciliation(spark, folder):
    t = _tables(spark, folder)
    return analytics.payout_reconciliation(t.shop_orders, t.payout_responses, t.shops)


def order_margin(spark, folder):
    t = _tables(spark, folder)
    return analytics.order_margin(t.shop_orders, t.production_orders)


def product_profit(spark, folder):
    t = _tables(spark, folder)
    return analytics.product_profit(t.shop_orders, t.production_orders, t.shop_products)


def acquired_customer_value(spark, folder, days: int = 90):
    return analytics.acquired_customer_value(_tables(spark, folder).shop_orders, days)


def orphan_production_orders(spark, folder):
    t = _tables(spark, folder)
    return analytics.orphan_production_orders(t.shop_orders, t.production_orders)


def landing_duplicates_report(spark, folder):
    t = _tables(spark, folder)
    return analytics.landing_duplicates_report(t.shop_orders, t.production_orders, t.ad_insights,
                                               t.payout_responses)


def customer_summary(spark, folder):
    return analytics.customer_summary(_tables(spark, folder).shop_orders)


def customer_cohorts(spark, folder):
    return analytics.customer_cohorts(_tables(spark, folder).shop_orders)


def approx_distinct_customers(spark, folder):
    return analytics.approx_distinct_customers(_tables(spark, folder).shop_orders)


def approx_order_value_quantiles(spark, folder):
    return analytics.approx_order_value_quantiles(_tables(spark, folder).shop_orders)


def customer_identity_graph(spark, folder):
    return identity.customer_identity_graph(_tables(spark, folder).shop_orders)


def quarantine_summary(spark, folder):
    t = _tables(spark, folder)
    return quality.quarantine_summary(t.shop_orders, t.production_orders, t.ad_insights, t.payout_responses)


def quarantine_records(spark, folder, quarantine_path: str | None = None):
    """The repair list of every record set aside, as written to the quarantine table."""
    t = _tables(spark, folder)
    rejected = quality.quarantine_records(t.shop_orders, t.production_orders, t.ad_insights, t.payout_responses)
    return _set_aside(folder, rejected, "records", quarantine_path)


def unusual_shop_days(spark, folder, start=None, end=None):
    """Shop days whose sales, orders, ad spend or production costs stray from the shop's own pattern."""
    return anomalies.unusual_days(daily.daily_frame(*_kpi_inputs(_tables(spark, folder)), start, end))


# ---------------------------------------------------------------- response files

def load_ad_and_rate_files(spark, insight_files: str, rate_files: str, quarantine_path: str | None = None):
    """Daily ad insights with the day's rate, from landed response files (JSON Lines).

    Lines that are not valid JSON and ad days whose numbers do not parse go to
    quarantine tables under ``quarantine_path``.
    """
    apply_settings(spark)
    aside = quarantine_path or new_run_dir(spark, "quarantine")
    landed, bad_insights = envelopes.read_insight_envelopes(spark, insight_files)
    rates, bad_rates = envelopes.read_rate_envelopes(spark, rate_files)
    lines = (bad_insights.withColumn("source", F.lit("ad_insights"))
             .unionByName(bad_rates.withColumn("source", F.lit("fx_rates"))))
    _set_aside(aside, lines, "lines", f"{aside}/lines")
    _set_aside(aside, ads.quarantine_ad_insights(landed), "ad_insights", f"{aside}/ad_insights")
    insights = materialize(ads.read_ad_insights(landed), "insights")
    rate = daily.rate_as_of(insights.select("day"), rates).select("day", "exchange_rate")
    return insights.join(rate, "day").select(*insights.columns, "exchange_rate")


# ---------------------------------------------------------------- models

def daily_sales_forecast(spark, folder, horizon: int = 28):
    """Next ``horizon`` days of sales and orders per shop, from the daily sales history."""
    return forecast.seasonal_forecast(daily_sales(spark, folder), horizon)


def repeat_purchase_propensity(spark, folder, window: int = 90):
    """Each shop customer's probability of ordering again within ``window`` days of the last order day."""
    t = _tables(spark, folder)
    history = orders.with_attributes(orders.financial_orders(t.shop_orders)).filter(F.col("customer_id").isNotNull())
    end_day = history.agg(F.max("day")).first()[0]
    scored, _ = propensity.fit_and_score(history, end_day, window)
    return scored
