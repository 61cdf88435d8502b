"""Tests that every deterministic job returns exactly the same rows as its reference SQL."""

import pytest

from tests.expectations import EXPECTED_SQL
from tests.support import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    submit_checks,
    create_session,
)

# Maps each scenario to its input data fixture and Spark session config.
SCENARIOS = {
    "sample": ("sample_data", {}),
    "awkward_in_new_york": (
        "awkward_data",
        {"spark.sql.session.timeZone": "America/New_York"},
    ),
    "awkward_as_if_huge": ("awkward_data", LARGE_TABLE_CONF),
    "empty": ("empty_data", {}),
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    setups = {
        scenario: (create_session(spark, conf), request.getfixturevalue(fixture_name))
        for scenario, (fixture_name, conf) in SCENARIOS.items()
    }

    def compare_with_sql(job, scenario) -> int:
        session, data_dir = setups[scenario]
        return assert_matches_sql(job(session, data_dir), data_dir, EXPECTED_SQL[job])

    yield from submit_checks(request, compare_with_sql)


@pytest.mark.parametrize("job", EXPECTED_SQL, ids=lambda job: job.__name__)
@pytest.mark.parametrize("scenario", SCENARIOS)
def test_job_matches_reference_sql(request, comparisons, job, scenario):
    rows_compared = comparisons[request.node].result()
    assert rows_compared > 0 or scenario == "empty"
