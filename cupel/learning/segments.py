"""Segment rows with k-means clustering on numeric features."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    expr,
    lit,
    stddev_pop,
    when,
)

from cupel.functions.columns import quoted
from cupel.sources.storage import Storage


def is_complete(features: Sequence[str]) -> Column:
    """Return whether all features are non-null and finite."""
    predicate = " AND ".join(
        f"abs(double({quoted(name)})) < double('inf')" for name in features
    )
    return expr(f"({predicate}) IS TRUE")


@dataclass(frozen=True)
class Segmentation:
    """k-means centroids over features standardized to mean 0 and variance 1.

    ``scaling`` maps each feature to its mean and standard deviation. The centroids are sorted so
    that segment ids do not depend on the order in which k-means returns them.
    """

    scaling: Mapping[str, Sequence[float]]
    centres: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], num_segments: int
    ) -> Segmentation:
        complete_df = df.where(is_complete(features))
        row_count, *feature_stats = complete_df.agg(
            count("*"), *[array(avg(name), stddev_pop(name)) for name in features]
        ).first()
        scaling = dict(zip(features, feature_stats))
        if row_count == 0:
            return cls(scaling, [])
        feature_vector = array_to_vector(
            array(*map(expr, _standardize_features(scaling)))
        )
        estimator = KMeans(k=num_segments, seed=0, maxIter=100, tol=0.005)
        model = estimator.fit(complete_df.select(feature_vector.alias("features")))
        return cls(
            scaling, sorted(centroid.tolist() for centroid in model.clusterCenters())
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Segmentation:
        return cls(
            **json.loads(Storage(spark, path).read_text(f"{path}/segmentation.json"))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        Storage(spark, path).create_text(
            f"{path}/segmentation.json", json.dumps(asdict(self))
        )

    def segment(self) -> Column:
        """Return the index of each row's nearest centroid, or null for an incomplete row."""
        if not self.centres:
            return lit(None).cast("int")
        scaled = _standardize_features(self.scaling)
        distances = array(
            *[
                expr(
                    " + ".join(
                        f"pow({x} - {coord!r}D, 2)"
                        for x, coord in zip(scaled, centroid)
                    )
                )
                for centroid in self.centres
            ]
        )
        nearest = array_position(distances, array_min(distances)) - 1
        return when(is_complete(list(self.scaling)), nearest.cast("int"))


def _standardize_features(scaling: Mapping[str, Sequence[float]]) -> list[str]:
    return [
        f"({quoted(name)} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for name, (mean, stddev) in scaling.items()
    ]
