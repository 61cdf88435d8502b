"""Fraud review jobs: risky payments, spend velocity, refunds, and shared or compromised cards."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cupel.functions.times import truncate_to_month
from cupel.operators.events import asof_join, add_rolling_totals
from cupel.operators.facts import join_dimensions
from cupel.operators.graph import compute_hops_from_items, group_connected_members
from cupel.operators.joins import lookup_join
from cupel.plans.model import CARD_LINK, FACT
from cupel.plans.workspace import Workspace
from cupel.sources.scratch import materialize

VELOCITY_WINDOWS = {"24h": timedelta(hours=24), "30d": timedelta(days=30)}


def risky_card_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments made with a compromised or expired card, or by someone other than its owner.

    Each payment is checked against the card version it references, so unmatched payments are
    excluded. A card is valid through the end of its expiry month.
    """
    workspace = Workspace(spark, data_dir)
    facts_df = workspace.read(FACT.target)
    cards_df = workspace.read("dim_cards")
    card_columns = ("client_id AS owner_id", "expires", "card_on_dark_web")
    risk_flags = {
        "leaked": col("card_on_dark_web"),
        "expired": truncate_to_month("transaction_date") > truncate_to_month("expires"),
        "not_owner": col("owner_id") != col("customer_id"),
    }
    columns = (
        "transaction_id",
        "transaction_date",
        "amount",
        "card_id",
        "customer_id",
        "owner_id",
    )
    return (
        join_dimensions(
            facts_df, {CARD_LINK: cards_df}, {CARD_LINK: card_columns}, "inner"
        )
        .select(
            *columns,
            *[flag.eqNullSafe(True).alias(name) for name, flag in risk_flags.items()],
        )
        .where(" OR ".join(risk_flags))
    )


def card_rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the card's rolling 24-hour and 30-day payment count and total to each payment.

    These feed velocity checks. Both windows include the payment itself and any others with the same
    timestamp. Payments without a date are excluded.
    """
    facts_df = (
        Workspace(spark, data_dir)
        .read(FACT.target)
        .where("transaction_date IS NOT NULL")
    )
    payments_df = facts_df.select(
        "transaction_id", "card_id", "transaction_date", "amount"
    )
    return add_rolling_totals(
        payments_df, ["card_id"], "transaction_date", "amount", VELOCITY_WINDOWS
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the latest prior purchase with the same amount, card and merchant.

    Facts do not record which purchase a refund reverses. Refunds are matched independently, so one
    purchase may match several of them. Unmatched refunds are kept.
    """
    columns = ("transaction_id", "transaction_date", "card_id", "merchant_id", "amount")
    facts_df = (
        Workspace(spark, data_dir)
        .read(FACT.target)
        .selectExpr(*columns, "abs(amount) AS size")
    )
    refunds_df = facts_df.where("amount < 0")
    purchases_df = facts_df.where("amount > 0")
    join_keys = ["card_id", "merchant_id", "size"]
    return asof_join(
        refunds_df, purchases_df, join_keys, "transaction_date", "transaction_id"
    ).selectExpr(
        *columns,
        "match.transaction_id AS purchase_id",
        "match.transaction_date AS purchase_date",
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of customers who share cards, such as households or fraud rings.

    Returns one row per customer. The group id is the smallest customer id in the component. A
    customer who shares no cards forms a group of one.
    """
    edges_df = _build_customer_card_edges(
        Workspace(spark, data_dir).read("bronze_transactions"), "client_id"
    )
    members_df = group_connected_members(edges_df)
    # All users of a card are in the same group, so the card can be counted under any one of them.
    card_counts_df = (
        edges_df.groupBy("item")
        .agg(F.min("member").alias("member"))
        .groupBy("member")
        .count()
    )
    group_sizes_df = (
        members_df.join(card_counts_df, "member", "left")
        .groupBy("group")
        .agg(count("*").alias("group_customers"), F.sum("count").alias("group_cards"))
    )
    return lookup_join(members_df, group_sizes_df, ["group"]).withColumnsRenamed(
        {"member": "customer_id", "group": "group_id"}
    )


def leak_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-card hops from each customer to the nearest compromised card.

    Used to prioritize reviews: 0 for customers who used a compromised card, 1 for those who share a
    card with them, and so on with no depth limit. ``hops`` and ``leaked_card_id`` are null if no
    compromised card is reachable.
    """
    workspace = Workspace(spark, data_dir)
    edges_df = _build_customer_card_edges(workspace.read(FACT.target), "customer_id")
    compromised_df = workspace.read("dim_cards").where("is_active AND card_on_dark_web")
    hops_df = compute_hops_from_items(
        edges_df, compromised_df.selectExpr("card_id AS item")
    )
    customers_df = edges_df.select("member").distinct().join(hops_df, "member", "left")
    return customers_df.selectExpr(
        "member AS customer_id", "hops", "origin AS leaked_card_id"
    )


def _build_customer_card_edges(payments_df: DataFrame, customer: str) -> DataFrame:
    """Build distinct customer-card edges, materialized because graph operators reread them."""
    edges_df = payments_df.selectExpr(f"{customer} AS member", "card_id AS item")
    return materialize(
        edges_df.where("member IS NOT NULL AND item IS NOT NULL").distinct()
    )
