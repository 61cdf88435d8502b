"""Point-in-time and interval overlap joins, checked against brute-force results."""

import random
from datetime import datetime, timedelta

from cupel.operators.history import OPEN_END
from cupel.operators.periods import join_overlapping_versions, lookup_version_as_of
from tests.support import assert_rows_equal, create_df

PERIOD_SCHEMA = "start_date timestamp_ntz, end_date timestamp_ntz"

# Timestamps at, just before and just after time bin boundaries, on both sides of the Unix epoch.
TIMESTAMPS = [
    datetime(1970, 1, 1) + timedelta(microseconds=sign * 8**level + offset)
    for sign in (-1, 1)
    for level in (0, 1, 7, 12, 17)
    for offset in (-1, 0, 1)
]


def generate_random_versions(seed: int) -> list[tuple]:
    """Generate versions whose validity periods may overlap, leave gaps, or be empty or inverted."""
    rng = random.Random(seed)
    keys = [1] * 25 + [2, 2, 3, None]
    return [
        (key, rng.choice(TIMESTAMPS), rng.choice([*TIMESTAMPS, OPEN_END]), f"v{i}")
        for i, key in enumerate(keys)
    ]


def test_as_of_lookup_returns_latest_valid_version(spark, either_plan):
    versions = generate_random_versions(1)
    rows = [
        (key, ts) for key in (1, 1, 2, 4, None) for ts in [*TIMESTAMPS, OPEN_END, None]
    ]

    def get_expected_version(key, ts):
        candidates = [
            version[1:] for version in versions if key and ts and version[0] == key
        ]
        valid = [(start, name) for start, end, name in candidates if start <= ts < end]
        return max(valid)[1] if valid else None

    actual = lookup_version_as_of(
        create_df(spark, "id int, moment timestamp_ntz", *rows),
        create_df(spark, f"id int, {PERIOD_SCHEMA}, surrogate_key string", *versions),
        "id",
        "moment",
        "version",
    )
    assert_rows_equal(actual, [(*row, get_expected_version(*row)) for row in rows])


def test_overlap_join_returns_each_pair_exactly_once(spark, either_plan):
    left = generate_random_versions(2)
    right = generate_random_versions(3)
    expected = [
        (lhs[3], rhs[3], max(lhs[1], rhs[1]), min(lhs[2], rhs[2]))
        for lhs in left
        for rhs in right
        if lhs[0] and lhs[0] == rhs[0] and max(lhs[1], rhs[1]) < min(lhs[2], rhs[2])
    ]
    actual = join_overlapping_versions(
        create_df(spark, f"id int, {PERIOD_SCHEMA}, ours string", *left),
        create_df(spark, f"id int, {PERIOD_SCHEMA}, theirs string", *right),
        "id",
    )
    assert len(expected) > 50
    assert_rows_equal(
        actual.select("ours", "theirs", "valid_from", "valid_to"), expected
    )
