"""Approximate aggregations that use bounded-size sketches to avoid shuffling every row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from cupel.functions.columns import finite_or_null
from cupel.functions.times import truncate_to_month
from cupel.loads.merge import merge_aggregates
from cupel.operators.joins import union_by_name
from cupel.operators.profile import find_frequent_values
from cupel.plans.workspace import Workspace
from cupel.sources.versioned import Step
from cupel.streaming.runner import process_available_batches

# 2 ** 14 registers give a standard error of 0.8 percent in at most 16 KB.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def approx_customer_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers per merchant category, monthly and overall (null month).

    Stores one HyperLogLog sketch per category and month, and unions them for the overall estimates.
    Each call incrementally updates the sketches with transactions added since the previous call.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    keys = ["mcc", "transaction_month"]
    table = workspace.table("customer_reach")
    measures = {"row_count": F.sum, "sketch": hll_union_agg}
    transactions = (
        workspace.stream("bronze_transactions")
        .select(
            "mcc",
            truncate_to_month("transaction_date").alias("transaction_month"),
            "client_id",
        )
        .dropna()
    )

    def merge_sketches(batch: DataFrame, offset: Step) -> None:
        sketches = batch.groupBy(*keys).agg(
            count("*").alias("row_count"),
            hll_sketch_agg("client_id", SKETCH_BITS).alias("sketch"),
        )
        merge_aggregates(
            table,
            sketches,
            keys,
            measures,
            bucket_by=["transaction_month"],
            step=offset,
        )

    process_available_batches(
        transactions, merge_sketches, workspace.progress("customer_reach")
    )
    monthly = table.read()
    overall = monthly.groupBy("mcc").agg(
        *[agg_fn(name).alias(name) for name, agg_fn in measures.items()]
    )
    customer_count = hll_sketch_estimate("sketch").alias("customers")
    return union_by_name(monthly, overall).select(*keys, "row_count", customer_count)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 purchase amounts per category, as thresholds for new loads.

    Refunds are excluded. Each estimate is an observed amount; the count and the maximum are
    exact.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("amount", list(quantiles.values()), QUANTILE_ACCURACY)
    purchases = (
        Workspace(spark, data_dir)
        .read("bronze_transactions")
        .where(finite_or_null("amount") > 0)
    )
    return purchases.groupBy("mcc").agg(
        count("*").alias("row_count"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        F.max("amount").alias("max_amount"),
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find merchant, card and customer IDs that are frequent enough to cause join skew.

    A sketch identifies candidate keys, which are then counted exactly. A value is included if it
    accounts for at least ``share`` of its column's non-null rows.
    """
    bronze = Workspace(spark, data_dir).read("bronze_transactions")
    hot_keys = find_frequent_values(
        bronze, ["merchant_id", "card_id", "client_id"], share
    )
    return hot_keys.withColumnRenamed("value_rows", "estimated_rows")
