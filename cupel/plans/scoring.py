"""Jobs that train a model, save it with its metrics under ``<out_dir>/models``, and apply it."""

import json
import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from cupel.functions.columns import finite_or_null
from cupel.functions.times import utc_now
from cupel.learning.errors import ErrorModel, area_under_roc, with_error_label
from cupel.learning.habits import SpendingProfiles, with_peer_stats, with_log_amount
from cupel.learning.limits import LimitModel
from cupel.learning.segments import Segmentation, is_complete
from cupel.operators.facts import join_dimensions
from cupel.operators.history import get_current_versions
from cupel.operators.joins import lookup_join
from cupel.operators.skew import find_hot_keys
from cupel.plans.model import (
    CARD_LINK,
    CARDS,
    CUSTOMER_LINK,
    FACT,
    MERCHANT_LINK,
    USERS,
)
from cupel.plans.workspace import FULL_EXTRACT_FILTER, INCREMENTAL_FILTER, Workspace
from cupel.sources.scratch import materialize
from cupel.sources.storage import Storage

log = logging.getLogger(__name__)

SEGMENT_FEATURES = ("current_age", "credit_score", "yearly_income", "total_debt")

# Hold out every fifth card, including all of its versions, for model evaluation.
HOLDOUT_CARDS_FILTER = "card_id % 5 = 0"

PAYMENT_BEHAVIOR_PROFILES = (
    SpendingProfiles("card", "card_id", ("category", "channel")),
    SpendingProfiles("customer", "customer_id", ("region", "day_part")),
)


def learn_transaction_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a transaction error classifier on the full extract and score the incremental batches.

    Returns one row per incremental transaction, with its actual label and the ``error_probability``
    predicted by the saved model. The area under the ROC curve is saved alongside the model.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    bronze_df = workspace.read("bronze_transactions")
    model_dir = _new_model_dir(workspace, "transaction_errors")
    ErrorModel.fit(bronze_df.where(FULL_EXTRACT_FILTER)).save(spark, model_dir)
    scored_df = ErrorModel.load(spark, model_dir).score(
        with_error_label(bronze_df.where(INCREMENTAL_FILTER))
    )
    eval_columns = ("had_error", "error_probability")
    _report_metrics(
        spark, model_dir, area_under_roc=area_under_roc(scored_df, *eval_columns)
    )
    return scored_df.select(
        "transaction_id", "batch_no", "amount", "use_chip", *eval_columns
    )


def learn_credit_limit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict credit limits from card and customer features, for imputation and outlier detection.

    Returns one row per active card version. The mean absolute error on the ``held_out`` cards is
    saved alongside the model.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    customers_df = get_current_versions(
        workspace.read("dim_customers"), ["customer_id"]
    ).select(*USERS.names)
    columns = (
        "surrogate_key AS card_sk",
        *CARDS.names,
        f"{HOLDOUT_CARDS_FILTER} AS held_out",
    )
    cards_df = lookup_join(
        workspace.read("dim_cards").where("is_active").selectExpr(*columns),
        customers_df.withColumnRenamed("customer_id", "client_id"),
        ["client_id"],
    )
    cards_df = materialize(cards_df)
    model_dir = _new_model_dir(workspace, "credit_limit")
    model = LimitModel.fit(cards_df.where("NOT held_out"))
    model.save(model_dir)
    predictions_df = model.predict(cards_df)
    mae = avg(F.abs(finite_or_null("credit_limit") - col("predicted_limit")))
    _report_metrics(
        spark,
        model_dir,
        mean_absolute_error=predictions_df.where("held_out").agg(mae).first()[0],
    )
    return predictions_df.select(
        "card_sk", "card_id", "held_out", "credit_limit", "predicted_limit"
    )


def learn_customer_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster current customers into segments by age, credit score, income and debt.

    Returns one row per active customer version. Rows with a missing feature have ``complete`` set
    to false and are not assigned a segment.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    customers_df = workspace.read("dim_customers").where("is_active")
    model = Segmentation.fit(customers_df, SEGMENT_FEATURES, segments)
    model.save(spark, _new_model_dir(workspace, "customer_segments"))
    return customers_df.select(
        col("surrogate_key").alias("customer_sk"),
        "customer_id",
        is_complete(SEGMENT_FEATURES).alias("complete"),
        model.segment().alias("segment"),
    )


def learn_unusual_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute an anomaly score for each payment against its card and customer spending profiles.

    Card profiles cover amount, merchant category and channel; customer profiles cover amount,
    region and time of day. Cards and customers with few payments rely on statistics from peers with
    the same card type and similar income. The result contains the six deviation scores, their sum
    as ``unusual_score``, and the name of the largest as ``main_reason``. The fitted profiles are
    stored in the ``card_habits`` and ``customer_habits`` tables.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    business_keys = [link.business_key for link in FACT.links]
    output_columns = ("transaction_id", "transaction_date", "amount", *business_keys)
    dimension_columns = {
        CUSTOMER_LINK: ["rint(log2(yearly_income)) AS income_band"],
        CARD_LINK: ["card_type"],
        MERCHANT_LINK: ["mcc AS category", "merchant_state AS region"],
    }
    payments_df = workspace.read(FACT.target).selectExpr(
        *output_columns,
        *FACT.key_columns,
        "use_chip AS channel",
        "hour(transaction_date) DIV 6 AS day_part",
    )
    payments_df = join_dimensions(payments_df, workspace.versions(), dimension_columns)
    payments_df = materialize(
        with_log_amount(payments_df.drop(*FACT.key_columns), "amount")
    )

    scored_df = with_peer_stats(payments_df, ["card_type", "income_band"])
    for profile in PAYMENT_BEHAVIOR_PROFILES:
        profile_snapshot = workspace.table(f"{profile.name}_habits").replace(
            profile.learn(payments_df)
        )
        scored_df = profile.score(
            scored_df,
            profile_snapshot.read(),
            find_hot_keys(payments_df, [profile.owner]),
        )

    deviation_columns = [
        name for profile in PAYMENT_BEHAVIOR_PROFILES for name in profile.departures
    ]
    deviation_structs = ", ".join(
        f"named_struct('size', {name}, 'name', '{name}')" for name in deviation_columns
    )
    return scored_df.selectExpr(
        *output_columns,
        *deviation_columns,
        f"{' + '.join(deviation_columns)} AS unusual_score",
        f"greatest({deviation_structs}).name AS main_reason",
    )


def _new_model_dir(workspace: Workspace, name: str) -> str:
    """Return a unique directory path per training run, so earlier models are never overwritten."""
    return (
        f"{workspace.out_dir}/models/{name}/{utc_now():%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    )


def _report_metrics(spark: SparkSession, folder: str, **metrics: float | None) -> None:
    Storage(spark, folder).create_text(f"{folder}/metrics.json", json.dumps(metrics))
    log.info("%s: %s", folder, metrics)
