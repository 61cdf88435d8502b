"""Anomaly scores that measure how far a payment deviates from its owner's spending profile.

A profile holds the owner's typical payment amount and the value frequencies of categorical
features, such as merchant category. Scoring is leave-one-out: a payment is compared with its
owner's *other* payments, so it cannot bias its own baseline. Scores are measured in nats, which
makes amount and categorical scores comparable.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, log1p, struct, var_pop, xxhash64

from cupel.functions.columns import finite_or_null
from cupel.operators.joins import lookup_join
from cupel.operators.skew import salted_lookup_join

# Weight of the peer-group prior in an owner's profile, as a number of payments.
_PRIOR_PAYMENTS = 4

# Variance floor for log amounts, so that a fixed subscription does not make every change an outlier.
_MIN_VARIANCE = 0.05


def with_log_amount(payments: DataFrame, amount_col: str) -> DataFrame:
    """Add ``size``, the log amount. Spending is roughly normally distributed on this scale."""
    return payments.withColumn("size", log1p(F.abs(finite_or_null(amount_col))))


def with_peer_stats(payments: DataFrame, peer_cols: Sequence[str]) -> DataFrame:
    """Add the mean and variance of ``size`` within each peer group defined by ``peer_cols``."""
    keyed_df = payments.withColumn("_peers", xxhash64(*peer_cols))
    peer_stats_df = keyed_df.groupBy("_peers").agg(
        avg("size").alias("peer_mean"), var_pop("size").alias("peer_variance")
    )
    return lookup_join(keyed_df, peer_stats_df, ["_peers"]).drop("_peers")


@dataclass(frozen=True)
class SpendingProfiles:
    """Profiles of log amount and the categorical ``traits`` columns, keyed by ``owner``."""

    name: str
    owner: str
    traits: Sequence[str]

    @property
    def departures(self) -> list[str]:
        """Names of the anomaly score columns added by :meth:`score`."""
        return [f"{self.name}_{feature}" for feature in ("amount", *self.traits)]

    def learn(self, payments: DataFrame) -> DataFrame:
        """Aggregate counts and sums per owner and observed combination of categorical values."""
        return (
            self._keyed(payments)
            .groupBy(self.owner, "traits")
            .agg(
                count("*").alias("payments"),
                count("size").alias("sized"),
                F.sum("size").alias("size_sum"),
                expr("sum(size * size) AS size_squares"),
            )
        )

    def score(
        self, payments: DataFrame, stats_df: DataFrame, is_hot_key: Column | None
    ) -> DataFrame:
        """Add anomaly scores to the payments that ``stats_df`` was computed from.

        Each payment joins to one narrow row. The join is salted where ``is_hot_key`` is true.
        """
        weight = f"(sized - 1 + {_PRIOR_PAYMENTS})"
        mean = f"(size_sum - size + {_PRIOR_PAYMENTS} * peer_mean) / {weight}"
        peer_mean_square = "(peer_variance + peer_mean * peer_mean)"
        mean_square = f"(size_squares - size * size + {_PRIOR_PAYMENTS} * {peer_mean_square}) / {weight}"
        variance = f"greatest({mean_square} - pow({mean}, 2), {_MIN_VARIANCE})"
        amount_score = expr(f"nvl(pow(size - {mean}, 2) / (2 * {variance}), 0)")

        sums = [
            F.sum(name).alias(name) for name in ("sized", "size_sum", "size_squares")
        ]
        amount_stats_df = stats_df.groupBy(self.owner).agg(*sums)
        profiles_df = lookup_join(
            stats_df.select(self.owner, "traits"), amount_stats_df, [self.owner]
        )
        for feature in self.traits:
            keyed_df = profiles_df.withColumn("value", struct(f"traits.{feature}"))
            profiles_df = lookup_join(
                keyed_df, self._rarity(stats_df, feature), [self.owner, "value"]
            )
        joined_df = salted_lookup_join(
            self._keyed(payments), profiles_df, [self.owner, "traits"], is_hot_key
        )
        amount_score_col, *rarity_cols = self.departures
        return joined_df.select(
            *payments.columns, amount_score.alias(amount_score_col), *rarity_cols
        )

    def _rarity(self, stats_df: DataFrame, feature: str) -> DataFrame:
        """Score the rarity of each feature ``value`` relative to the owner's typical payment."""
        value = struct(f"traits.{feature}").alias("value")
        counts_df = stats_df.groupBy(self.owner, value).agg(
            F.sum("payments").alias("times")
        )
        mean_log_count = expr("sum(times * ln(times)) / sum(times) AS usual")
        baseline_df = counts_df.groupBy(self.owner).agg(mean_log_count)
        rarity = expr("greatest(usual - ln(times), 0D)").alias(f"{self.name}_{feature}")
        return lookup_join(counts_df, baseline_df, [self.owner]).select(
            self.owner, "value", rarity
        )

    def _keyed(self, payments: DataFrame) -> DataFrame:
        """Wrap the categorical columns in a struct to form a null-safe join key."""
        return payments.withColumn("traits", struct(*self.traits))
