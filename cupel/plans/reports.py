"""Reports on the star schema.

Where the grain allows, facts are pre-aggregated before joining a dimension. This reduces a hot
merchant or card key to a few rows and avoids skew in the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping_id,
)

from cupel.functions.columns import ColumnOrName
from cupel.functions.money import to_dollars, sum_cents, sum_dollars
from cupel.functions.times import truncate_to_month, calendar_months_between
from cupel.operators.facts import join_dimension, join_dimensions
from cupel.operators.history import get_current_versions
from cupel.operators.joins import lookup_join
from cupel.operators.ranking import top_n_per_key
from cupel.plans.model import CARD_LINK, CUSTOMER_LINK, FACT, MERCHANT_LINK
from cupel.plans.workspace import Workspace

CREDIT_BAND_WIDTH = 50


def star_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly spend by gender, card brand and merchant state.

    Attributes come from the dimension versions each fact references. Unmatched facts are grouped
    under null attributes, so the totals reconcile with the fact table.
    """
    workspace = Workspace(spark, data_dir)
    attributes = {
        CUSTOMER_LINK: "gender",
        CARD_LINK: "card_brand",
        MERCHANT_LINK: "merchant_state",
    }
    columns = {link: [column] for link, column in attributes.items()}
    joined_df = join_dimensions(
        workspace.read(FACT.target), workspace.versions(), columns
    )
    return joined_df.groupBy(_transaction_month(), *attributes.values()).agg(
        count("*").alias("row_count"),
        count_distinct("customer_id").alias("customers"),
        sum_dollars("amount").alias("total_amount"),
    )


def star_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend by merchant state, city and category, with subtotals and a grand total.

    ``depth`` is the number of grouping columns in a row (0 for the grand total). It distinguishes
    subtotals from groups with a null attribute, such as merchants without a state.
    """
    workspace = Workspace(spark, data_dir)
    levels = ("merchant_state", "merchant_city", "mcc")
    subtotals_df = _compute_subtotals(
        workspace.read(FACT.target), ["merchant_sk", "card_id"]
    )
    joined_df = join_dimension(
        subtotals_df, workspace.read("dim_merchants"), MERCHANT_LINK, *levels
    )
    depth = (len(levels) - bit_count(grouping_id())).alias("depth")
    totals_df = joined_df.rollup(*levels).agg(
        depth, *_total_aggregates(cards="card_id")
    )
    return totals_df.select("depth", *levels, "row_count", "cards", "total_amount")


def star_as_was_as_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by the customer's historical (as-was) and current (as-is) credit band.

    Rows where the bands differ show the spend that shifts between bands when a report joins on
    customer id instead of the surrogate key.
    """
    workspace = Workspace(spark, data_dir)
    customers_df = workspace.read("dim_customers")
    band_expr = f"try_subtract(credit_score, pmod(credit_score, {CREDIT_BAND_WIDTH}))"
    subtotals_df = _compute_subtotals(
        workspace.read(FACT.target), ["customer_id", "customer_sk"]
    )
    as_was_df = join_dimension(
        subtotals_df, customers_df, CUSTOMER_LINK, f"{band_expr} AS band_then"
    )
    as_is_df = get_current_versions(customers_df, ["customer_id"]).selectExpr(
        "customer_id", f"{band_expr} AS band_now"
    )
    joined_df = lookup_join(as_was_df, as_is_df, ["customer_id"])
    return joined_df.groupBy("band_then", "band_now").agg(
        *_total_aggregates(customers="customer_id")
    )


def customer_summary_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one summary row per current customer with card, credit and spend metrics.

    Card metrics cover only active cards. Spend covers all of the customer's facts, including those
    without a dimension match.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    customers_df = get_current_versions(
        workspace.read("dim_customers"), ["customer_id"]
    )
    card_totals_df = (
        get_current_versions(workspace.read("dim_cards"), ["card_id"])
        .groupBy(col("client_id").alias("customer_id"))
        .agg(
            count("*").alias("cards"),
            (sum_cents("credit_limit") / 100).alias("total_limit"),
        )
    )
    spend_df = (
        workspace.read(FACT.target)
        .groupBy("customer_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("merchant_id").alias("merchants"),
            sum_dollars("amount").alias("total_amount"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )
    summary_df = (
        customers_df.select("customer_id", "credit_score", "yearly_income")
        .join(card_totals_df, "customer_id", "left")
        .join(spend_df, "customer_id", "left")
        .fillna(0, ["cards", "row_count", "merchants"])
    )
    return workspace.table("customer_summary").replace(summary_df).read()


def top_merchants_by_state(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top ``places`` merchants by net revenue in each state.

    Refunds are deducted. A merchant that has moved is ranked in each state by its revenue there.
    """
    workspace = Workspace(spark, data_dir)
    facts_df = workspace.read(FACT.target).where("amount IS NOT NULL")
    subtotals_df = _compute_subtotals(facts_df, ["merchant_id", "merchant_sk"])
    merchants_df = workspace.read("dim_merchants")
    revenue_df = (
        join_dimension(
            subtotals_df, merchants_df, MERCHANT_LINK, "merchant_state", how="inner"
        )
        .groupBy("merchant_state", "merchant_id")
        .agg(*_total_aggregates())
    )
    order_by = [desc("total_amount"), "merchant_id"]
    ranked_df = top_n_per_key(revenue_df, ["merchant_state"], order_by, places, "place")
    return ranked_df.select(
        "merchant_state", "place", "merchant_id", "row_count", "total_amount"
    )


def card_limit_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credit utilization (net spend over credit limit) for each card and month.

    Uses the highest limit among the card versions referenced by that month's payments.
    ``limit_share`` and ``over_limit`` are null unless the limit is positive.
    """
    workspace = Workspace(spark, data_dir)
    facts_df = workspace.read(FACT.target).where(
        "transaction_date IS NOT NULL AND amount IS NOT NULL"
    )
    subtotals_df = _compute_subtotals(
        facts_df, ["card_id", "card_sk", _transaction_month()]
    )
    return (
        join_dimension(
            subtotals_df, workspace.read("dim_cards"), CARD_LINK, "credit_limit"
        )
        .groupBy("card_id", "transaction_month")
        .agg(*_total_aggregates(), F.max("credit_limit").alias("credit_limit"))
        .selectExpr(
            "*",
            "if(credit_limit > 0, total_amount / credit_limit, NULL) AS limit_share",
            "if(credit_limit > 0, total_amount > credit_limit, NULL) AS over_limit",
        )
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and spend for customer cohorts defined by first payment month.

    Both windows run over pre-aggregated data, with one row per month in each partition.
    """
    facts_df = (
        Workspace(spark, data_dir)
        .read(FACT.target)
        .where("transaction_date IS NOT NULL")
    )
    first_month = F.min("transaction_month").over(Window.partitionBy("customer_id"))
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    monthly_df = (
        _compute_subtotals(facts_df, ["customer_id", _transaction_month()])
        .withColumn("cohort_month", first_month)
        .withColumn(
            "months_since", calendar_months_between("cohort_month", "transaction_month")
        )
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_customers"), F.sum("cents").alias("cents"))
    )
    return (
        monthly_df.withColumn("cohort_size", cohort_size)
        .withColumn("retention", expr("active_customers / cohort_size"))
        .withColumn("total_amount", to_dollars("cents"))
        .drop("cents")
    )


def _transaction_month() -> Column:
    return truncate_to_month("transaction_date").alias("transaction_month")


def _compute_subtotals(facts_df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    return facts_df.groupBy(*keys).agg(
        count("*").alias("rows"), sum_cents("amount").alias("cents")
    )


def _total_aggregates(**distinct_counts: str) -> list[Column]:
    """Build row count, distinct count and amount aggregates over :func:`_compute_subtotals`."""
    return [
        F.sum("rows").alias("row_count"),
        *[
            count_distinct(column).alias(name)
            for name, column in distinct_counts.items()
        ],
        to_dollars(F.sum("cents")).alias("total_amount"),
    ]
