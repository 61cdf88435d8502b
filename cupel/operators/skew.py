"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from cupel.functions.columns import quoted
from cupel.operators.joins import lookup_join
from cupel.settings import HOT_KEY_ROWS, get_shuffle_partitions

# Expected number of sampled rows for a key exactly at the hot key threshold.
_SAMPLE_HITS = 100

# Any key outside this many largest keys accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000

# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 4


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with too many rows for one task, or None if there are none.

    Hot keys are estimated from a sample. The predicate affects only partitioning, never results,
    so it can be computed from a similar DataFrame that is cheaper to evaluate.
    """
    threshold = HOT_KEY_ROWS.value(df.sparkSession)
    fraction = min(1.0, _SAMPLE_HITS / threshold)
    columns = [quoted(key) for key in keys]
    sample = df.select(*columns).sample(fraction, seed=0)
    counts = sample.groupBy(*columns).agg(count("*").alias("_hits"))
    return build_largest_keys_filter(
        counts.where(col("_hits") > threshold * fraction), keys, "_hits"
    )


def build_largest_keys_filter(
    key_sizes: DataFrame, keys: Sequence[str], size_col: str = "count"
) -> Column | None:
    """Return a predicate matching the largest keys by ``size_col``, or None if there are none."""
    key_hash_sql = f"xxhash64({', '.join(map(quoted, keys))})"
    ranked = key_sizes.selectExpr(f"{key_hash_sql} AS key", size_col).orderBy(
        desc(size_col), "key"
    )
    hash_literals = [f"{row.key}L" for row in ranked.take(_MAX_HOT_KEYS)]
    return (
        expr(f"{key_hash_sql} IN ({', '.join(hash_literals)})")
        if hash_literals
        else None
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def find_keys_to_salt(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> Column | None:
    """Run :func:`find_hot_keys` for a join, or return None if Spark will broadcast ``other``."""
    return None if can_broadcast(other) else find_hot_keys(df, keys)


def salted_lookup_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot_key_filter: Column | None,
    tasks: int | None = None,
    **options: str,
) -> DataFrame:
    """Run a :func:`lookup_join`, salting the keys that match ``hot_key_filter``.

    The few rows in ``other`` for these keys are replicated for every salt, so load balancing does
    not depend on Spark's partition size estimates. The salt is a hash of the row and its partition
    ID, which also spreads exact duplicates and, unlike a random salt, is stable across task retries.
    """
    if hot_key_filter is None:
        return lookup_join(df, other, keys, tasks=tasks, **options)
    num_salts = _SALTS_PER_TASK * max(
        get_shuffle_partitions(df.sparkSession), tasks or 0
    )
    salt = when(
        hot_key_filter, pmod(F.hash(spark_partition_id(), *df.columns), num_salts)
    ).otherwise(0)
    all_salts = explode(
        sequence(lit(0), when(hot_key_filter, num_salts - 1).otherwise(0))
    )
    # A key's hash depends on its type, and both sides must agree on which keys are hot.
    cast_other = other.withColumns(
        {key: col(key).try_cast(df.schema[key].dataType) for key in keys}
    )
    salted = df.withColumn("_salt", salt)
    replicated = cast_other.withColumn("_salt", all_salts)
    return lookup_join(
        salted, replicated, [*keys, "_salt"], tasks=tasks, **options
    ).drop("_salt")
