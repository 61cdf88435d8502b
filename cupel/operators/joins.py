"""Joins that tolerate skewed join keys.

None of them forces a broadcast. Spark broadcasts a side automatically if it is small enough;
otherwise adaptive query execution (AQE) splits the skewed partitions.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, greatest, lit

from cupel.functions.columns import quoted
from cupel.sources.scratch import materialize

# IDs are grouped into this many bins, then split into ranges at the largest gaps between bins.
_RANGE_BINS = 4096
_RANGES = 16


def lookup_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: str = "true",
    tasks: int | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup table with few rows per key.

    Null keys never match. ``where`` is an additional SQL join condition. If ``tasks`` is set,
    ``rows`` is spread over at least that many partitions and the caller must handle hot keys.

    AQE splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on their partitioning. An aggregate or window on the join key, just before or
    after the join, would silently prevent this. Joining on ``greatest(key, key)``, which equals the
    key but is a different expression, forces dedicated shuffles. Consecutive lookups on the same
    keys would still share a shuffle, so combine those lookup tables first.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    keys_match = " AND ".join(
        f"greatest({quoted(left)}, {quoted(left)}) = greatest({quoted(right)}, {quoted(right)})"
        for left, right in key_aliases.items()
    )
    # Spark cannot infer not-null filters from this condition, so add them explicitly.
    keys_not_null = " AND ".join(
        f"{quoted(name)} IS NOT NULL" for name in (*keys, *key_aliases.values())
    )
    condition = expr(f"{keys_match} AND {keys_not_null} AND ({where})")
    if tasks:
        rows = rows.repartition(
            tasks, *[greatest(quoted(key), quoted(key)) for key in keys]
        )
    return rows.join(other.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys exist in ``other``."""
    return lookup_join(rows, other.select(*keys).distinct(), keys, "semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not exist in ``other``."""
    return lookup_join(rows, other.select(*keys).distinct(), keys, "anti")


def get_count_and_range_filter(rows: DataFrame, column: str) -> tuple[int, Column]:
    """Return the row count and a range predicate covering all values of an integer column.

    The predicate uses several ranges so that a single outlier does not widen it. It enables Parquet
    data skipping when pushed down to a much larger table. Non-integer columns get no ranges.
    """
    id_col = col(column)
    row_count, min_id, max_id = rows.agg(
        count("*"), F.min(id_col), F.max(id_col)
    ).first()
    if not isinstance(min_id, int):
        return row_count, lit(min_id is not None)
    bin_index = floor(
        (id_col.cast("double") - min_id) * (_RANGE_BINS / (max_id - min_id + 1))
    )
    bin_bounds = (
        rows.where(id_col.isNotNull())
        .groupBy(bin_index)
        .agg(F.min(id_col), F.max(id_col))
    )
    bins = sorted(row[1:] for row in bin_bounds.collect())
    indices_by_gap = sorted(
        range(1, len(bins)), key=lambda i: bins[i - 1][1] - bins[i][0]
    )
    split_points = [0, *sorted(indices_by_gap[: _RANGES - 1]), len(bins)]
    ranges = [
        (bins[start][0], bins[end - 1][1]) for start, end in pairwise(split_points)
    ]
    predicates = [
        f"({quoted(column)} >= {low} AND {quoted(column)} <= {high})"
        for low, high in ranges
    ]
    return row_count, expr(" OR ".join(predicates))


def split_by_duplicate_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into those with unique or null keys and those with duplicate keys.

    Only the keys are shuffled to find duplicates, which pays off when duplicates are rare and rows
    are wide.
    """
    duplicate_keys = materialize(
        rows.groupBy(*keys).count().where("count > 1").select(*keys)
    )
    return lookup_join(rows, duplicate_keys, keys, "anti"), lookup_join(
        rows, duplicate_keys, keys, "semi"
    )


def union_by_name(*dfs: DataFrame | None) -> DataFrame:
    """Union DataFrames by column name, skipping None and filling missing columns with null."""
    inputs = [df for df in dfs if df is not None]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), inputs)


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, adding each one's label as a new first column."""
    return union_by_name(
        *[df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()]
    )
