"""Upserts and incremental aggregation in stored tables."""

import random

import pytest
from pyspark.sql import functions as F

from cupel.loads.merge import merge_aggregates, upsert
from cupel.operators.ranking import earliest_per_key, latest_per_key
from cupel.sources.versioned import Step
from tests.awkward import INFINITY, NAN
from tests.support import assert_rows_equal, create_df

CHANGE_SCHEMA = "id int, value int, stamp int"


def test_ties_are_broken_by_remaining_columns_with_null_lowest_and_nan_highest(spark):
    low = [
        (1, None, 9.0, 5),
        (2, "a", INFINITY, 5),
        (3, "Ａ", 0.0, 5),
        (4, "z", 9.0, None),
    ]
    high = [
        (1, "", None, 5),
        (2, "a", NAN, 5),
        (3, "\U0001f3d9", 0.0, 5),
        (4, None, None, 1),
    ]
    df = create_df(
        spark, "id int, text string, number double, stamp int", *low, *high, *low
    )
    assert_rows_equal(latest_per_key(df, ["id"], "stamp"), high)
    assert_rows_equal(earliest_per_key(df, ["id"], "stamp"), low)


def test_upsert_replaces_entire_row_and_ignores_stale_updates(spark, table):
    upsert(
        table,
        create_df(spark, CHANGE_SCHEMA, (1, 10, 5), (2, 20, 5), (3, 30, 5)),
        ["id"],
        "stamp",
    )
    upsert(
        table,
        create_df(spark, CHANGE_SCHEMA, (1, None, 6), (2, 99, 4), (4, 40, 1)),
        ["id"],
        "stamp",
    )
    assert_rows_equal(table.read(), [(1, None, 6), (2, 20, 5), (3, 30, 5), (4, 40, 1)])


@pytest.mark.parametrize("seed", range(2))
def test_upsert_result_is_independent_of_batch_boundaries(
    spark, either_plan, table, seed
):
    rng = random.Random(seed)
    changes = [tuple(rng.randrange(n) for n in (40, 5, 6)) for _ in range(200)]
    boundaries = [0, *sorted(rng.sample(range(200), 3)), 200]
    for start, end in zip(boundaries, boundaries[1:]):
        upsert(
            table, create_df(spark, CHANGE_SCHEMA, *changes[start:end]), ["id"], "stamp"
        )
    latest = {row[0]: row for row in sorted(changes, key=lambda row: (row[2], row[1]))}
    assert_rows_equal(table.read(), latest.values())


def test_upsert_into_large_table_rewrites_only_affected_bucket(spark, configure, table):
    configure({"spark.cupel.bucketBytes": 20_000})
    df = spark.range(20_000).selectExpr("bigint(id)", "0 AS value", "0 AS stamp")
    upsert(table, df, ["id"], "stamp")
    bucketed = upsert(
        table, create_df(spark, CHANGE_SCHEMA, (1, 1, 1)), ["id"], "stamp"
    )
    updated = upsert(table, create_df(spark, CHANGE_SCHEMA, (2, 1, 1)), ["id"], "stamp")

    assert len(updated.folders) == len(bucketed.folders) >= 4
    assert len(updated.written_after(bucketed.version)) == 1
    assert updated.read().count() == 20_000
    assert_rows_equal(updated.read().where("value = 1"), [(1, 1, 1), (2, 1, 1)])


def test_merge_aggregates_is_idempotent_on_replay(spark, either_plan, table):
    def merge_batch(batch_id: int, *rows: tuple):
        batch_df = create_df(spark, "day int, total long", *rows)
        offset = Step("test", (batch_id,))
        return merge_aggregates(
            table, batch_df, ["day"], {"total": F.sum}, bucket_by=["day"], step=offset
        )

    merge_batch(1, (1, 5), (1, 5), (2, 7), (None, 1))
    for batch_id in (2, 2, 1):
        totals = merge_batch(batch_id, (2, 3), (3, None), (None, 1))
    assert_rows_equal(
        totals.read_with_notes().fillna({"effect": "kept"}),
        [
            (1, 10, "kept"),
            (2, 10, "updated"),
            (3, None, "inserted"),
            (None, 2, "updated"),
        ],
    )
