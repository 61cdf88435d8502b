"""Tests for the monetary and date/time functions."""

import math
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import lit

from cupel.functions import times
from cupel.functions.money import sum_dollars
from tests.awkward import INFINITY, NAN, DST_GAP_TIMESTAMP
from tests.support import assert_rows_equal, create_df


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([0.1] * 10, 1.0),
        ([1.005], 1.01),
        ([-1.005], -1.01),
        ([0.004, 0.004], 0.01),
        ([1e10, 0.01, -1e10], 0.01),
        ([None, 2.5], 2.5),
        ([None], None),
        ([1.0, NAN], NAN),
        ([1.0, INFINITY], INFINITY),
    ],
)
def test_sum_dollars_is_exact_and_rounds_half_up_once(spark, amounts, total):
    df = create_df(spark, "amount double", *[(amount,) for amount in amounts])
    assert_rows_equal(df.agg(sum_dollars("amount")), [(total,)])


def test_sum_dollars_is_independent_of_partitioning(spark):
    df = spark.range(200_000).selectExpr("(id * 7919 % 100003) / 100 AS amount")
    totals = {
        df.repartition(num_partitions).agg(sum_dollars("amount")).first()[0]
        for num_partitions in (1, 3, 8)
    }
    assert totals == {math.fsum(i * 7919 % 100003 for i in range(200_000)) / 100}


def test_time_functions_use_utc_regardless_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    ts_col = times.timestamp(DST_GAP_TIMESTAMP)
    start_time = times.utc_now()
    df = spark.range(1).select(
        ts_col,
        times.truncate_to_month(ts_col),
        times.epoch_micros(ts_col),
        times.current_utc_timestamp(),
    )
    *fixed_values, current_time = df.first()
    micros = DST_GAP_TIMESTAMP.replace(tzinfo=UTC).timestamp() * 1_000_000
    assert fixed_values == [DST_GAP_TIMESTAMP, date(2023, 3, 1), micros]
    assert start_time <= current_time <= times.utc_now()


def test_timezone_aware_datetime_is_converted_to_naive_utc():
    tokyo_time = datetime(2025, 1, 1, 9, tzinfo=timezone(timedelta(hours=9)))
    assert times.to_naive_utc(tokyo_time) == datetime(2025, 1, 1)


def test_calendar_months_between_counts_month_boundaries(spark):
    month_diff = times.calendar_months_between(
        lit(date(2023, 12, 31)), lit(date(2024, 1, 1))
    )
    assert spark.range(1).select(month_diff).first()[0] == 1
