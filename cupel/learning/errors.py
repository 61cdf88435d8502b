"""Predict the probability that a transaction ends in an error."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    floor,
    lit,
    ln,
    log1p,
    rint,
    struct,
)

from cupel.functions.columns import finite_or_null, has_text
from cupel.operators.joins import lookup_join, union_by_name
from cupel.sources.scratch import materialize, temporary_tables
from cupel.sources.storage import Storage

_BASE_FEATURES = ("channel_odds", "day_part", "size", "is_refund")
_INDICATOR_EXPRS = (
    *[f"day_part = {day_part}" for day_part in range(4)],
    "size IS NULL",
    "is_refund",
)
# SQL expressions for the regression features, which are never null.
_FEATURE_EXPRS = (
    "channel_odds",
    "nvl(size, 0D)",
    *[f"if({flag}, 1D, 0D)" for flag in _INDICATOR_EXPRS],
)

_CHANNEL_RATES_SCHEMA = "channel struct<use_chip: string>, error_rate double"

# Shrink rates towards 0.5 by this fraction, which keeps log-odds finite and preserves their order.
_REGULARIZATION = 0.002

_ROC_BINS = 10_000


@dataclass(frozen=True)
class ErrorModel:
    """Logistic regression on channel error rate, time of day and log amount.

    ``channel_rates`` has one row per channel in the training data, including null. With the
    default weights, the model predicts just the channel's error rate.
    """

    channel_rates: DataFrame
    overall_rate: float
    weights: Sequence[float] = (1.0,) + (0.0,) * (len(_FEATURE_EXPRS) - 1)
    intercept: float = 0.0

    @classmethod
    def fit(cls, transactions: DataFrame) -> ErrorModel:
        """Fit on all rows, aggregated by their binned features into far fewer weighted examples.

        A pseudo-count of 0.5 per class keeps the model defined when one class never occurs.
        Falls back to the channel-rate baseline unless the regression's log-likelihood gain exceeds
        the Bayesian information criterion (BIC) penalty for its weights.
        """
        labeled_df = with_error_label(transactions).withColumn(
            "label", col("had_error").cast("double")
        )
        by_channel = labeled_df.groupBy(struct("use_chip").alias("channel"))
        rates_df = materialize(
            by_channel.agg(expr("avg(label) error_rate"), expr("count(*) n"))
        )
        row_count, error_count = rates_df.selectExpr(
            "nvl(sum(n), 0)", "sum(n * error_rate)"
        ).first()
        baseline = cls(
            rates_df.drop("n"), error_count / row_count if row_count else 0.5
        )

        examples = baseline._described(labeled_df).groupBy(*_BASE_FEATURES, "label")
        examples = examples.agg(count("*").cast("double").alias("weight"))
        prior_sql = "SELECT explode(array(0D, 1D)) label, 0.5D weight, 0D channel_odds"
        feature_vector = array_to_vector(expr(f"array({', '.join(_FEATURE_EXPRS)})"))
        # The L2 penalty has the weight of one row, so it only shrinks weights of rare features.
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=1 / (1 + row_count),
            standardization=False,
            tol=1e-5,
        )
        with temporary_tables() as materialize_temp:
            examples = materialize_temp(
                union_by_name(examples, transactions.sparkSession.sql(prior_sql)).hint(
                    "rebalance"
                )
            )
            regression = estimator.fit(examples.withColumn("features", feature_vector))
            weights = regression.coefficients.toArray().tolist()
            candidate = replace(
                baseline, weights=weights, intercept=regression.intercept
            )
            row_gain = candidate._log_likelihood() - baseline._log_likelihood()
            (gain,) = examples.agg(F.sum(col("weight") * row_gain)).first()
        return (
            candidate if gain > len(weights) * math.log(2 + row_count) / 2 else baseline
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ErrorModel:
        rates_df = spark.read.schema(_CHANNEL_RATES_SCHEMA).parquet(
            f"{path}/channel_rates"
        )
        return cls(
            rates_df,
            **json.loads(Storage(spark, path).read_text(f"{path}/regression.json")),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.channel_rates.write.parquet(f"{path}/channel_rates")
        params = {
            name: getattr(self, name)
            for name in ("overall_rate", "weights", "intercept")
        }
        Storage(spark, path).create_text(f"{path}/regression.json", json.dumps(params))

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add ``error_probability``. Unseen channels fall back to the overall rate."""
        probability = 1 / (1 + exp(-self._log_odds()))
        features_df = self._described(transactions)
        return features_df.select(
            *transactions.columns, probability.alias("error_probability")
        )

    def _log_odds(self) -> Column:
        terms = [
            f"{weight!r}D * {x}"
            for weight, x in zip(self.weights, _FEATURE_EXPRS, strict=True)
        ]
        return expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def _log_likelihood(self) -> Column:
        return col("label") * self._log_odds() - log1p(exp(self._log_odds()))

    def _described(self, transactions: DataFrame) -> DataFrame:
        """Add the ``_BASE_FEATURES``. ``size`` is the log amount, rounded to the nearest 0.25."""
        keyed_df = transactions.withColumn("channel", struct("use_chip"))
        rate = (1 - _REGULARIZATION) * coalesce(
            "error_rate", lit(self.overall_rate)
        ) + _REGULARIZATION / 2
        return lookup_join(keyed_df, self.channel_rates, ["channel"]).withColumns(
            {
                "channel_odds": ln(rate / (1 - rate)),
                "day_part": expr("hour(transaction_date) DIV 6"),
                "size": rint(log1p(F.abs(finite_or_null("amount"))) * 4) / 4,
                "is_refund": expr("amount < 0"),
            }
        )


def with_error_label(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("had_error", has_text("errors"))


def area_under_roc(df: DataFrame, label_col: str, probability_col: str) -> float | None:
    """Compute ROC AUC, counting ties as half. Return None if either class is absent.

    Probabilities are compared exactly within a fixed number of bins and then across bins, so no
    single task has to rank them all.
    """

    def count_negatives_below(window: Window) -> Column:
        return F.sum("misses").over(window) - col("misses")

    counts_df = df.groupBy(
        floor(col(probability_col) * _ROC_BINS).alias("band"), probability_col
    ).agg(
        count_if(label_col).cast("double").alias("hits"),
        count_if(~col(label_col)).cast("double").alias("misses"),
    )
    bins_df = (
        counts_df.withColumn(
            "beaten",
            count_negatives_below(Window.partitionBy("band").orderBy(probability_col)),
        )
        .groupBy("band")
        .agg(
            expr("sum(hits * (beaten + misses / 2)) AS wins"),
            *[F.sum(name).alias(name) for name in ("hits", "misses")],
        )
    )
    auc_expr = "try_divide(sum(wins + hits * beaten), sum(hits) * sum(misses))"
    return (
        bins_df.withColumn("beaten", count_negatives_below(Window.orderBy("band")))
        .selectExpr(auc_expr)
        .first()[0]
    )
