"""Payout records, lookups, period summaries and recent payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import MONEY, money_sum, ratio
from tillroll.operators.numbering import numbered
from tillroll.sources.payouts import GLOBAL_ID_PREFIX, read_payouts

PAYOUT_FACT_COLUMNS = [
    "payout_id", "shop_id", "settlement_date", "settlement_date_formatted", "payout_status", "transaction_type",
    "gross_sales", "processing_fee", "net_amount", "fee_rate_percent", "currency", "refunds_gross",
    "refunds_fee", "adjustments_gross", "adjustments_fee", "reserved_funds_fee", "reserved_funds_gross",
    "retried_payouts_fee", "retried_payouts_gross", "data_source", "extraction_timestamp", "payout_graphql_id",
]


def utc_midnight(day) -> "F.Column":
    """00:00Z of a date as an instant, independent of the session zone."""
    return F.timestamp_seconds(F.unix_date(F.lit(day).cast("date")).cast("bigint") * 86400)


def utc_day_bounds(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    """Keep instants in [start 00:00Z, end + 1 day 00:00Z)."""
    if start is not None:
        df = df.filter(F.col(column) >= utc_midnight(start))
    if end is not None:
        df = df.filter(F.col(column) < utc_midnight(F.date_add(F.lit(end).cast("date"), 1)))
    return df


def payout_records(payouts: DataFrame, as_of) -> DataFrame:
    """The 21-column payout-store record for typed payouts."""
    issued = F.col("issued_ts")
    return payouts.select(
        "payout_id", "shop_id",
        F.date_format(issued, "yyyy-MM-dd'T'HH:mm:ss'+00:00'").alias("settlement_date"),
        F.date_format(issued, "yyyy-MM-dd").alias("settlement_date_formatted"),
        F.col("status").alias("payout_status"), "transaction_type",
        F.col("charges_gross").alias("gross_sales"), F.col("charges_fee").alias("processing_fee"),
        "net_amount",
        ratio(F.col("charges_fee"), F.col("charges_gross"), 2, 100).alias("fee_rate_percent"),
        "currency",
        F.col("refunds_fee_gross").alias("refunds_gross"), "refunds_fee", "adjustments_gross", "adjustments_fee",
        "reserved_funds_fee", "reserved_funds_gross", "retried_payouts_fee", "retried_payouts_gross",
        F.lit("graphql_payout").alias("data_source"),
        F.lit(as_of).cast("timestamp").alias("extraction_timestamp"),
        F.col("graphql_id").alias("payout_graphql_id"),
        "issued_ts",
    )


def payout_facts(payout_responses: DataFrame, as_of, start=None, end=None) -> DataFrame:
    """Payout records of payouts issued in [start, end] (UTC days); a midnight payout is in one day."""
    payouts = utc_day_bounds(read_payouts(payout_responses), "issued_ts", start, end)
    return payout_records(payouts, as_of).select(*PAYOUT_FACT_COLUMNS)


def payout_lookup(payout_responses: DataFrame, ids: DataFrame) -> DataFrame:
    """Look up requested payout ids (a frame with column ``requested_id``) by their global id form."""
    wanted = ids.select(F.col("requested_id").cast("string")).distinct() \
        .withColumn("_gid", F.concat(F.lit(GLOBAL_ID_PREFIX), F.col("requested_id")))
    found = read_payouts(payout_responses).select(F.col("graphql_id").alias("_gid"),
                                                  F.col("status").alias("payout_status"), "net_amount", "currency",
                                                  F.lit(True).alias("found"))
    return (wanted.join(found, "_gid", "left")
            .select("requested_id", F.coalesce("found", F.lit(False)).alias("found"),
                    "payout_status", "net_amount", "currency"))


def summarise_payouts(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Count, sums and the weighted fee rate per ``keys``; currencies are never added together."""
    agg = facts.groupBy(*keys).agg(
        F.count("*").alias("total_payouts"),
        money_sum("gross_sales").alias("total_gross_sales"),
        money_sum("processing_fee").alias("total_processing_fees"),
        money_sum("net_amount").alias("total_net_amount"),
        money_sum("refunds_gross").alias("total_refunds"),
        money_sum("adjustments_gross").alias("total_adjustments"),
    )
    return agg.withColumn("average_fee_rate",
                          ratio(F.col("total_processing_fees"), F.col("total_gross_sales"), 2, 100))


def payout_summary(payout_responses: DataFrame, shops: DataFrame, as_of, start=None, end=None) -> DataFrame:
    """Per shop and currency, payouts settled in [start, end]; shops without any get a zero row."""
    if start is not None and end is None:
        end = start
    facts = payout_facts(payout_responses, as_of, start, end)
    per_currency = summarise_payouts(facts, ["shop_id", "currency"])
    zero = F.lit(0).cast(MONEY)
    idle = (shops.select("shop_id").join(facts.select("shop_id").distinct(), "shop_id", "left_anti")
            .select("shop_id", F.lit(None).cast("string").alias("currency"),
                    F.lit(0).cast("bigint").alias("total_payouts"), zero.alias("total_gross_sales"),
                    zero.alias("total_processing_fees"), zero.alias("total_net_amount"),
                    zero.alias("total_refunds"), zero.alias("total_adjustments"),
                    F.lit(0).cast("decimal(18,2)").alias("average_fee_rate")))
    out = per_currency.unionByName(idle)
    if start is None:
        lo, hi = facts.agg(F.min("settlement_date_formatted"), F.max("settlement_date_formatted")).first()
        label = f"{lo} to {hi}" if lo is not None else None
    else:
        label = f"{start} to {end}"
    out = out.withColumn("date_range", F.lit(label).cast("string"))
    return out.select("shop_id", "currency", "total_payouts", "total_gross_sales", "total_processing_fees",
                      "total_net_amount", "average_fee_rate", "total_refunds", "total_adjustments", "date_range")


def recent_payouts(payout_responses: DataFrame, as_of, days_back: int = 7) -> DataFrame:
    """Payouts settled on or after ``as_of`` − ``days_back`` days, newest first, numbered.

    Any number of payouts can be recent, as when ``as_of`` lies far back.
    """
    since = F.date_sub(F.lit(as_of).cast("date"), days_back)
    facts = payout_records(read_payouts(payout_responses), as_of) \
        .filter(F.col("settlement_date_formatted").cast("date") >= since)
    order = [F.desc("issued_ts"), F.col("payout_id").try_cast("decimal(38,0)").asc(), F.asc("payout_id")]
    return numbered(facts, order, "position").select(
        "position", "payout_id", "settlement_date_formatted", "gross_sales", "net_amount", "currency", "payout_status",
        "transaction_type")
