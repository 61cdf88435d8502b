"""Window results are the same whether a key is sorted in one task or split into range slices."""

import random

import pytest
from pyspark.sql.functions import col, expr

from cupel.operators import sequences
from cupel.operators.sequences import Sequences
from cupel.operators.skew import find_hot_keys
from tests.support import assert_rows_equal, create_df

# Each window function in plain Python, given the non-null values before, at and after a row.
REFERENCE_IMPLEMENTATIONS = {
    sequences.running_sum: lambda before, current, after: (
        sum(before + current) if before + current else None
    ),
    sequences.running_max: lambda before, current, after: max(
        before + current, default=None
    ),
    sequences.max_before: lambda before, current, after: max(before, default=None),
    sequences.max_after: lambda before, current, after: max(after, default=None),
    sequences.previous: lambda before, current, after: before[-1] if before else None,
    sequences.following: lambda before, current, after: after[0] if after else None,
}

parametrize_hot_keys = pytest.mark.parametrize("hot", [None, "key <=> 'a'", "true"])


@parametrize_hot_keys
def test_window_functions_match_reference_implementations(spark, hot):
    rng, rows, expected = random.Random(1), [], []
    for key, length, non_null_rate in [
        ("a", 120, 0.05),
        (None, 60, 0.7),
        ("b", 9, 0),
        ("c", 1, 1),
    ]:
        values = [
            rng.randrange(99) if rng.random() < non_null_rate else None
            for _ in range(length)
        ]
        for position, value in enumerate(values):
            frames = (values[:position], [value], values[position + 1 :])
            non_null = [[x for x in frame if x is not None] for frame in frames]
            rows.append((key, position, value))
            expected.append(
                (
                    *rows[-1],
                    *[
                        reference(*non_null)
                        for reference in REFERENCE_IMPLEMENTATIONS.values()
                    ],
                )
            )

    df = create_df(
        spark, "key string, place int, value int", *rng.sample(rows, len(rows))
    )
    window_exprs = {
        func.__name__: func(col("value")) for func in REFERENCE_IMPLEMENTATIONS
    }
    window = Sequences.of(df, ["key"], ["place"], hot and expr(hot))
    assert_rows_equal(window.add(**window_exprs).rows(), expected)


@parametrize_hot_keys
def test_lookback_window_spans_multiple_slices(spark, hot):
    df = create_df(
        spark, "key string, place int", *[(key, n) for key in "ab" for n in range(12)]
    )
    window = Sequences.of(df, ["key"], ["place"], hot and expr(hot)).recent(
        "last", "place", 7
    )
    for row in window.rows().collect():
        assert row.last == list(range(max(row.place - 7, 0), row.place))


def test_hot_key_is_detected_and_split_into_balanced_slices(spark, configure):
    configure({"spark.cupel.hotKeyRows": 1000})
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, -1, id % 500) AS key", "id")
    is_hot_key = find_hot_keys(df, ["key"])
    assert_rows_equal(df.where(is_hot_key).select("key").distinct(), [(-1,)])

    slice_counts = (
        Sequences.of(df, ["key"], ["id"], is_hot_key)
        .sliced.groupBy("_slice")
        .count()
        .collect()
    )
    assert len(slice_counts) == 8
    assert max(size for _, size in slice_counts) < 20_000 / 5


def test_uniformly_distributed_keys_are_not_hot(spark, configure):
    configure({"spark.cupel.hotKeyRows": 1000})
    assert (
        find_hot_keys(spark.range(60_000).selectExpr("id % 500 AS key"), ["key"])
        is None
    )
