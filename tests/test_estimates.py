"""Tests that approximate aggregations stay within tolerance of the exact results."""

from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest

from cupel.operators.profile import find_frequent_values
from cupel.plans import estimates, estimates_sql
from tests.support import append_rows, assert_rows_equal, run_sql


def assert_reach_is_close(estimated_df, data_dir) -> None:
    _, rows = run_sql(data_dir, estimates_sql.EXACT_CUSTOMER_REACH)
    expected = {
        (mcc, month, row_count): customers for mcc, month, row_count, customers in rows
    }
    actual = {tuple(row[:3]): row.customers for row in estimated_df.collect()}
    assert actual == pytest.approx(expected, rel=0.03, abs=1)


def test_approx_distinct_customers_within_three_percent(spark, any_data):
    assert_reach_is_close(estimates.approx_customer_reach(spark, any_data), any_data)


def test_persisted_sketches_update_as_bronze_table_grows(spark, tmp_path):
    for customer_ids in [range(60_000), range(30_000, 100_000), range(5), None]:
        if customer_ids:
            rows = [
                {
                    "client_id": customer_id,
                    "mcc": 1,
                    "transaction_date": datetime(2024, 1 + customer_id % 2, 9),
                }
                for customer_id in customer_ids
            ]
            append_rows(tmp_path, "bronze_transactions", rows)
        reach_df = estimates.approx_customer_reach(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert_reach_is_close(reach_df, tmp_path)


def test_approx_quantiles_are_observed_amounts_within_rank_error_bound(spark, any_data):
    amounts_by_mcc = dict(run_sql(any_data, estimates_sql.SORTED_PURCHASES)[1])
    estimated = estimates.approx_amount_quantiles(spark, any_data).collect()
    assert_rows_equal([(row.mcc,) for row in estimated], zip(amounts_by_mcc))
    for row in estimated:
        amounts = amounts_by_mcc[row.mcc]
        assert (row.row_count, row.max_amount) == (len(amounts), amounts[-1])
        assert row.p50 <= row.p90 <= row.p99
        for quantile, amount in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            ranks = range(
                bisect_left(amounts, amount) + 1, bisect_right(amounts, amount) + 1
            )
            assert (
                min(abs(rank - quantile * len(amounts)) for rank in ranks)
                <= len(amounts) / 1000 + 1
            )


def test_finds_frequent_values_among_rare_values_and_nulls(spark):
    key_expr = "CASE WHEN id < 1000 THEN -1 WHEN id < 1999 THEN -2 WHEN id < 100000 THEN id END AS key"
    df = spark.range(130_000).selectExpr(key_expr).repartition(5)
    assert_rows_equal(
        find_frequent_values(df, ["key"], 0.01), [("key", -1, 1000, 100_000)]
    )
