"""Named data quality rules."""

import pytest

from cupel.operators.rules import (
    filter_valid_rows,
    not_null_rules,
    get_rejected_rows,
    rule_count_aggregates,
    summarize_rule_results,
)
from tests.support import assert_rows_equal, create_df

RULES = {**not_null_rules("id"), "positive": "amount > 0"}


@pytest.fixture
def rows(spark):
    values = [(1, 1, 5), (1, 1, 5), (1, 2, None), (1, None, -1), (2, 3, 1)]
    return create_df(spark, "batch int, id int, amount int", *values)


def test_every_row_is_valid_or_rejected_and_null_fails_rule(rows):
    assert_rows_equal(filter_valid_rows(rows, RULES), [(1, 1, 5), (1, 1, 5), (2, 3, 1)])
    assert_rows_equal(
        get_rejected_rows(rows, RULES),
        [(1, 2, None, "positive"), (1, None, -1, "id,positive")],
    )


def test_row_is_counted_per_failed_rule_but_dropped_once(rows):
    counts = rows.agg(*rule_count_aggregates(RULES)).first().asDict()
    assert counts == {
        "rows_read": 5,
        "rows_dropped": 2,
        "failed_id": 1,
        "failed_positive": 2,
    }


def test_summary_includes_groups_without_failures(rows):
    first_batch = [("id", 1, 3, 1, 2), ("positive", 1, 2, 2, 2)]
    second_batch = [("id", 2, 1, 0, 0), ("positive", 2, 1, 0, 0)]
    assert_rows_equal(
        summarize_rule_results(rows, RULES, ["batch"]), first_batch + second_batch
    )


def test_all_rows_pass_without_rules(rows):
    assert_rows_equal(filter_valid_rows(rows, {}), rows)
    assert get_rejected_rows(rows, {}).isEmpty()
