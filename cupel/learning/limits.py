"""Predict a card's credit limit."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    percentile_approx,
    struct,
    try_divide,
)

from cupel.functions.columns import finite_or_null
from cupel.operators.joins import lookup_join, union_by_name
from cupel.sources.scratch import materialize
from cupel.sources.storage import Storage

# Numeric card and cardholder features for the regression, as SQL expressions.
FEATURES = {
    "income": "yearly_income",
    "score": "credit_score",
    "income_by_score": "yearly_income * credit_score",
    "debt": "total_debt",
    "local_income": "per_capita_income",
    "age": "current_age",
    "cards_held": "num_credit_cards",
    "cards_issued": "num_cards_issued",
    "chip": "int(has_chip)",
    "opened": "unix_date(acct_open_date)",
    "expiry": "unix_date(expires)",
    "pin_year": "year_pin_last_changed",
    "leaked": "int(card_on_dark_web)",
    "number": "card_number",
    "cvv": "cvv",
    "birth_year": "birth_year",
    "retirement_age": "retirement_age",
    "latitude": "latitude",
    "longitude": "longitude",
}

# Categorical features. Each adjusts the predicted multiplier by its category's mean residual.
TEXT_FEATURES = ("card_brand", "gender", "birth_month", "address")

# The mean residual is shrunk as if this many additional cards had a residual of zero.
_PRIOR_CARDS = 50

# Limits are divided by this scale before summing, so that finite values cannot overflow.
_FIXED_POINT_SCALE = 2.0**64

# Training quantiles used as each feature's lower bound, median and upper bound.
_SCALING_QUANTILES = (0.005, 0.5, 0.995)

_TYPE_MEANS_SCHEMA = "card_kind struct<card_type: string>, usual_limit double"
_TEXT_EFFECTS_SCHEMA = "text struct<feature: string, value: string>, effect double"


@dataclass(frozen=True)
class LimitModel:
    """Predicts the card type's mean limit times a multiplier that is linear in the features.

    Limits scale with income within each type, so one regression covers all types. ``type_means``
    has one row per ``card_kind``, plus a null-keyed fallback row for types unseen in training.
    ``ranges`` holds each feature's lower bound, median and upper bound. ``text_effects`` holds the
    additive adjustment to the multiplier for each value of the :data:`TEXT_FEATURES`.
    """

    type_means: DataFrame
    ranges: Mapping[str, Sequence[float]]
    regression: LinearRegressionModel
    text_effects: DataFrame

    @classmethod
    def fit(cls, cards: DataFrame) -> LimitModel:
        """Fit on the cards that have a finite limit.

        A prior row with multiplier 1 and negligible weight keeps the model defined on empty input.
        """
        valid_df = cards.where(finite_or_null("credit_limit").isNotNull())
        type_means = materialize(
            valid_df.withColumn("card_kind", struct("card_type"))
            .rollup("card_kind")
            .agg(
                (
                    avg(col("credit_limit") / _FIXED_POINT_SCALE) * _FIXED_POINT_SCALE
                ).alias("usual_limit")
            )
        )
        quantile_exprs = [
            percentile_approx(finite_or_null(expr(x)), _SCALING_QUANTILES)
            for x in FEATURES.values()
        ]
        max_limit, *quantiles = valid_df.agg(
            F.max("credit_limit"), *quantile_exprs
        ).first()
        ranges = {
            name: values or [0.0] * len(_SCALING_QUANTILES)
            for name, values in zip(FEATURES, quantiles)
        }
        label = try_divide("credit_limit", "usual_limit")
        weight = col("usual_limit") / (max_limit or 1.0)
        examples = _with_baseline_limit(valid_df, type_means).where("usual_limit > 0")
        examples = examples.withColumns({"label": label, "weight": weight})
        prior_df = cards.sparkSession.sql("SELECT 1D AS label, 1e-9D AS weight")
        estimator = LinearRegression(
            weightCol="weight", regParam=0.003, solver="normal"
        )
        regression = estimator.fit(
            _build_feature_vectors(union_by_name(examples, prior_df), ranges)
        )

        scored_df = regression.transform(_build_feature_vectors(examples, ranges))
        exploded_df = scored_df.withColumn(
            "text", explode(array(*map(_text_feature_key, TEXT_FEATURES)))
        )
        effect = expr(
            f"sum(label - prediction) / (count(*) + {_PRIOR_CARDS}) AS effect"
        )
        return cls(
            type_means,
            ranges,
            regression,
            materialize(exploded_df.groupBy("text").agg(effect)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LimitModel:
        type_means = spark.read.schema(_TYPE_MEANS_SCHEMA).parquet(f"{path}/type_means")
        ranges = json.loads(Storage(spark, path).read_text(f"{path}/ranges.json"))
        effects_df = spark.read.schema(_TEXT_EFFECTS_SCHEMA).parquet(
            f"{path}/text_effects"
        )
        return cls(
            type_means,
            ranges,
            LinearRegressionModel.load(f"{path}/regression"),
            effects_df,
        )

    def save(self, path: str) -> None:
        self.type_means.write.parquet(f"{path}/type_means")
        self.text_effects.write.parquet(f"{path}/text_effects")
        storage = Storage(self.type_means.sparkSession, path)
        storage.create_text(f"{path}/ranges.json", json.dumps(self.ranges))
        self.regression.save(f"{path}/regression")

    def predict(self, cards: DataFrame) -> DataFrame:
        """Add ``predicted_limit``, which is finite and non-negative even with missing features."""
        features_df = _build_feature_vectors(
            _with_baseline_limit(cards, self.type_means), self.ranges
        )
        scored_df = self.regression.transform(features_df)
        for name in TEXT_FEATURES:
            effects_df = self.text_effects.where(col("text.feature") == name)
            scored_df = lookup_join(
                scored_df.withColumn("text", _text_feature_key(name)),
                effects_df,
                ["text"],
            )
            scored_df = scored_df.withColumn(
                "prediction", expr("prediction + nvl(effect, 0)")
            )
            scored_df = scored_df.drop("effect")
        limit = greatest(finite_or_null(expr("usual_limit * prediction")), lit(0.0))
        return scored_df.select(*cards.columns, limit.alias("predicted_limit"))


def _with_baseline_limit(cards: DataFrame, type_means: DataFrame) -> DataFrame:
    overall_mean = type_means.where("card_kind IS NULL").select("usual_limit").scalar()
    joined_df = lookup_join(
        cards.withColumn("card_kind", struct("card_type")), type_means, ["card_kind"]
    )
    return joined_df.withColumn("usual_limit", coalesce("usual_limit", overall_mean))


def _text_feature_key(name: str) -> Column:
    return struct(lit(name).alias("feature"), col(name).alias("value"))


def _build_feature_vectors(
    cards: DataFrame, ranges: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Add ``features``, median-imputed, min-max scaled by training range and clipped to [0, 1]."""
    feature_exprs = []
    for name, quantiles in ranges.items():
        # Halve the values so that subtracting even the largest finite doubles cannot overflow.
        value, (lower, median, upper) = f"double({FEATURES[name]})", [
            x / 2 for x in quantiles
        ]
        imputed = f"if(abs({value}) < double('inf'), {value} / 2, {median!r}D)"
        scaled = (
            f"({imputed} - ({lower!r}D)) / {upper - lower!r}D"
            if upper > lower
            else "0D"
        )
        feature_exprs.append(f"least(greatest({scaled}, 0D), 1D)")
    return cards.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(feature_exprs)})"))
    )
