"""Raw payout API responses: unwrap, reject bad responses, keep each payout's newest node."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import checked_json, to_instant, to_money
from tillroll.sources.common import latest

GLOBAL_ID_PREFIX = "gid://shopify/ShopifyPaymentsPayout/"

# Output amount columns and the node field each comes from.
AMOUNT_COLUMNS = [
    ("net_amount", "net"),
    ("charges_gross", "summary.chargesGross"),
    ("charges_fee", "summary.chargesFee"),
    ("refunds_fee_gross", "summary.refundsFeeGross"),
    ("refunds_fee", "summary.refundsFee"),
    ("adjustments_gross", "summary.adjustmentsGross"),
    ("adjustments_fee", "summary.adjustmentsFee"),
    ("reserved_funds_gross", "summary.reservedFundsGross"),
    ("reserved_funds_fee", "summary.reservedFundsFee"),
    ("retried_payouts_gross", "summary.retriedPayoutsGross"),
    ("retried_payouts_fee", "summary.retriedPayoutsFee"),
]


def node_field(node, path: str) -> Column:
    """The text at ``path`` of a payout node; null when it is missing."""
    return F.try_variant_get(node, f"$.{path}", "string")


def assess_responses(payout_responses: DataFrame) -> DataFrame:
    """Each response with ``reject_reason`` ('bad_json', 'api_error' or null) and its nodes.

    A body is parsed once, as a variant from which all fields are taken.
    """
    parsed = payout_responses.select("response_id", "shop_id", "landed_at", "body", checked_json("body").alias("json"))
    found = lambda value, path, kind="variant": F.try_variant_get(value, path, kind)
    reason = (F.when(F.col("json").isNull(), "bad_json")
              .when(found(F.col("json"), "$.errors").isNotNull(), "api_error"))
    edges = F.coalesce(found(F.col("json"), "$.data.shopifyPaymentsAccount.payouts.edges", "array<variant>"),
                       F.array().cast("array<variant>"))
    nodes = F.concat(F.transform(edges, lambda edge: found(edge, "$.node")), F.array(found(F.col("json"), "$.data.node")))
    nodes = F.filter(nodes, lambda node: node.isNotNull() & ~F.is_variant_null(node))
    return parsed.select("response_id", "shop_id", "landed_at", "body", reason.alias("reject_reason"),
                         F.when(reason.isNull(), nodes).alias("nodes"))


def quarantine_payout_responses(payout_responses: DataFrame) -> DataFrame:
    """Responses that cannot be used at all, with the raw text kept."""
    return (assess_responses(payout_responses).filter(F.col("reject_reason").isNotNull())
            .select("response_id", "shop_id", "landed_at", "reject_reason", "body"))


def payout_nodes(payout_responses: DataFrame) -> DataFrame:
    """One row per payout node occurrence in a usable response."""
    return nodes_of(assess_responses(payout_responses))


def nodes_of(assessed: DataFrame) -> DataFrame:
    """The payout nodes of responses that :func:`assess_responses` has judged."""
    return assessed.filter(F.col("reject_reason").isNull()).select(
        "response_id", "shop_id", "landed_at", F.posexplode("nodes").alias("position", "node"))


def node_texts(payout_responses: DataFrame) -> DataFrame:
    """(response_id, position, raw): the text of every payout node as it was sent, placed as in ``payout_nodes``."""
    parsed = F.from_json("body", "data struct<shopifyPaymentsAccount: struct<payouts: struct<edges: "
                                 "array<struct<node: string>>>>, node: string>")["data"]
    edges = F.coalesce(parsed["shopifyPaymentsAccount"]["payouts"]["edges"], F.array().cast("array<struct<node:string>>"))
    nodes = F.filter(F.concat(F.transform(edges, lambda e: e["node"]), F.array(parsed["node"])),
                     lambda n: n.isNotNull())
    return payout_responses.select("response_id", F.posexplode(nodes).alias("position", "raw"))


def assess_node(nodes: DataFrame) -> DataFrame:
    """Typed payout columns with ``reject_reason`` 'bad_amount' for an unusable node."""
    node = F.col("node")
    amounts = [to_money(node_field(node, f"{path}.amount")).alias(name) for name, path in AMOUNT_COLUMNS]
    typed = nodes.select(
        node_field(node, "legacyResourceId").alias("payout_id"), node_field(node, "id").alias("graphql_id"),
        "shop_id", "landed_at", "response_id", "position",
        to_instant(node_field(node, "issuedAt")).alias("issued_ts"),
        node_field(node, "status").alias("status"), node_field(node, "transactionType").alias("transaction_type"),
        *amounts,
        node_field(node, "summary.chargesGross.currencyCode").alias("currency"),
    )
    bad = F.col("issued_ts").isNull()
    for name, _ in AMOUNT_COLUMNS:
        bad = bad | F.col(name).isNull()
    return typed.withColumn("reject_reason", F.when(bad, F.lit("bad_amount")))


def latest_payouts(payout_responses: DataFrame) -> DataFrame:
    """Newest node of every payout id (by landing time, then response id), assessed.

    Nodes are typed into flat columns first, so the de-duplication shuffles
    only the fields the record needs.
    """
    return newest_payouts(payout_nodes(payout_responses))


def newest_payouts(nodes: DataFrame) -> DataFrame:
    return latest(assess_node(nodes), ["payout_id"], [F.desc("landed_at"), F.desc("response_id"), F.asc("position")])


PAYOUT_COLUMNS = ["payout_id", "graphql_id", "shop_id", "issued_ts", "status", "transaction_type",
                  *[name for name, _ in AMOUNT_COLUMNS], "currency"]


def read_payouts(payout_responses: DataFrame) -> DataFrame:
    """Latest typed state of every payout; error and corrupt responses are rejected."""
    return latest_payouts(payout_responses).filter(F.col("reject_reason").isNull()).select(*PAYOUT_COLUMNS)


def rejected_payouts(payout_responses: DataFrame) -> DataFrame:
    return latest_payouts(payout_responses).filter(F.col("reject_reason").isNotNull())


def quarantine_payouts(payout_responses: DataFrame) -> DataFrame:
    return rejected_payouts(payout_responses).select("payout_id", "shop_id", "landed_at", "reject_reason")
