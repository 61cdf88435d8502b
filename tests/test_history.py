"""Tests for Type 2 slowly changing dimensions (SCD2)."""

import random
from dataclasses import replace
from datetime import date, datetime
from uuid import UUID

import pytest

from cupel import DimensionSpec
from cupel.loads.dimensions import (
    expire_missing_keys,
    load_dimension_incremental,
    load_dimension,
    read_active,
    read_snapshot,
    repair_dimension,
    store_snapshots,
)
from cupel.loads.merge import upsert
from cupel.operators.history import OPEN_END, classify_changes
from cupel.operators.timelines import find_invalid_histories
from cupel.sources.versioned import VersionedTable
from tests.awkward import NAN
from tests.support import assert_rows_equal, create_df

SPEC = DimensionSpec("shops", "dim_shops", ("id",), stamp="stamp")
SOURCE_SCHEMA = "id int, size double, stamp int"
VERSION_SCHEMA = f"""
    {SOURCE_SCHEMA}, surrogate_key string, is_active boolean, start_date timestamp_ntz,
    end_date timestamp_ntz"""


def day(day_of_month: int) -> datetime:
    return datetime(2025, 1, day_of_month)


def read_history(table: VersionedTable):
    return table.read().drop("surrogate_key")


# Maps each id to its existing (size, stamp), incoming (size, stamp) and expected change class.
CHANGE_CASES = {
    1: (None, (1.0, 6), "new"),
    2: ((1.0, 5), (2.0, 6), "changed"),
    3: ((None, 5), (2.0, 6), "changed"),
    4: ((1.0, 5), (None, 6), "changed"),
    5: ((1.0, 5), (1.0, 6), "touched"),
    6: ((None, 5), (None, 6), "touched"),
    7: ((NAN, 5), (NAN, 6), "touched"),
    8: ((1.0, 5), (2.0, 5), "late"),
    9: ((1.0, 5), (2.0, 4), "late"),
    10: ((1.0, 5), (2.0, None), "late"),
    11: ((1.0, 5), None, "absent"),
}


def test_only_new_keys_and_newer_changed_rows_create_versions(
    spark, either_plan, table
):
    existing_rows = [(key, *old) for key, (old, _, _) in CHANGE_CASES.items() if old]
    incoming_rows = [(key, *new) for key, (_, new, _) in CHANGE_CASES.items() if new]
    source_df = create_df(spark, SOURCE_SCHEMA, *incoming_rows, (None, 1.0, 9))
    load_dimension(table, create_df(spark, SOURCE_SCHEMA, *existing_rows), SPEC, day(1))

    classified_df = classify_changes(table.read(), source_df, SPEC).select(
        "id", "change_class"
    )
    assert dict(classified_df.collect()) == {
        key: change_class for key, (_, _, change_class) in CHANGE_CASES.items()
    }
    assert load_dimension(table, source_df, SPEC, day(2)) == {
        "expired": 3,
        "appended": 4,
    }
    assert_rows_equal(
        read_history(table),
        [(*row, False, day(1), day(2)) for row in existing_rows[:3]]
        + [(*row, True, day(1), OPEN_END) for row in existing_rows[3:]]
        + [(*row, True, day(2), OPEN_END) for row in incoming_rows[:4]],
    )


@pytest.mark.parametrize("seed", range(2))
def test_random_loads_match_reference_implementation(spark, either_plan, table, seed):
    rng, active, expired = random.Random(seed), {}, []
    for load_day in range(1, 5):
        keys = rng.sample(range(30), 20)
        rows = [(key, rng.choice([1.0, 2.0, None]), rng.randrange(8)) for key in keys]
        load_dimension(
            table, create_df(spark, SOURCE_SCHEMA, *rows), SPEC, day(load_day)
        )
        for key, size, stamp in rows:
            if key in active and stamp > active[key][1] and size != active[key][0]:
                old_size, old_stamp, start_date = active.pop(key)
                expired.append(
                    (key, old_size, old_stamp, False, start_date, day(load_day))
                )
            active.setdefault(key, (size, stamp, day(load_day)))

    current = [(key, *row[:2], True, row[2], OPEN_END) for key, row in active.items()]
    assert_rows_equal(read_history(table), expired + current)
    assert find_invalid_histories(table.read(), ["id"]).isEmpty()
    assert table.read().select("surrogate_key").distinct().count() == len(
        expired + current
    )


def test_duplicate_active_versions_are_compared_independently(spark, table):
    duplicates = [
        (1, 1.0, 5, "a"),
        (1, 2.0, 5, "b"),
        (2, 1.0, 5, "c"),
        (2, 1.0, 5, "d"),
    ]
    table.replace(
        create_df(
            spark,
            VERSION_SCHEMA,
            *[(*row, True, day(1), OPEN_END) for row in duplicates],
        )
    )
    metrics = load_dimension(
        table, create_df(spark, SOURCE_SCHEMA, (1, 2.0, 6), (2, 3.0, 6)), SPEC, day(2)
    )
    assert metrics == {"expired": 3, "appended": 1}
    assert_rows_equal(
        read_active(table.snapshot()).select("id", "size"), [(1, 2.0), (2, 3.0)]
    )


def test_small_files_do_not_accumulate_across_loads(spark, table):
    for load_day in range(1, 5):
        load_dimension(
            table,
            create_df(spark, SOURCE_SCHEMA, (load_day, 1.0, 1)),
            SPEC,
            day(load_day),
        )
    assert len(table.read().inputFiles()) <= 2


def test_small_merge_does_not_write_one_file_per_shuffle_partition(
    spark, configure, table
):
    configure({"spark.sql.shuffle.partitions": 200})
    for load_day in (1, 2):
        source_df = spark.range(300).selectExpr(
            "id", f"{load_day} AS size", f"{load_day} AS stamp"
        )
        load_dimension(table, source_df, SPEC, day(load_day))
    assert len(table.read().inputFiles()) <= 4


def test_expired_versions_are_not_rewritten_or_rescanned(spark, table):
    for load_day in (1, 2, 3):
        load_dimension(
            table,
            create_df(spark, SOURCE_SCHEMA, (1, float(load_day), load_day)),
            SPEC,
            day(load_day),
        )
    snapshot = table.snapshot()
    assert snapshot.read().count() == 3
    assert snapshot.figures["rows_written"] == 2
    assert not any("settled" in path for path in read_active(snapshot).inputFiles())


def test_no_new_version_when_all_attributes_are_untracked(spark, table):
    spec = replace(SPEC, untracked=("size",))
    load_dimension(table, create_df(spark, SOURCE_SCHEMA, (1, 1.0, 1)), spec, day(1))
    metrics = load_dimension(
        table, create_df(spark, SOURCE_SCHEMA, (1, 2.0, 2)), spec, day(2)
    )
    assert metrics == {"expired": 0, "appended": 0}


def test_added_column_creates_versions_only_for_non_null_values(spark, table):
    load_dimension(
        table, create_df(spark, SOURCE_SCHEMA, (1, 1.0, 1), (2, 1.0, 1)), SPEC, day(1)
    )
    evolved_df = create_df(
        spark, f"{SOURCE_SCHEMA}, city string", (1, 1.0, 2, "Ava"), (2, 1.0, 2, None)
    )
    load_dimension(table, evolved_df, SPEC, day(2))
    versions_df = table.read().select("id", "city", "is_active")
    assert_rows_equal(
        versions_df, [(1, None, False), (1, "Ava", True), (2, None, True)]
    )


def test_composite_keys_do_not_cause_surrogate_key_collisions(spark, table):
    keys = [("a", "bc"), ("ab", "c"), ('a","b', "c"), ("a", 'b","c')]
    source_df = create_df(
        spark, "shop string, city string, stamp int", *[(*key, 1) for key in keys]
    )
    load_dimension(table, source_df, replace(SPEC, keys=("shop", "city")), day(1))
    assert table.read().select("surrogate_key").distinct().count() == len(keys)


def test_uuid_surrogate_keys_are_stable_across_loads(spark, table):
    spec = replace(SPEC, random_keys=True)
    source_df = create_df(spark, SOURCE_SCHEMA, (1, 1.0, 1), (2, 1.0, 1))
    load_dimension(table, source_df, spec, day(1))
    load_dimension(table, source_df, spec, day(2))
    assert len({UUID(row.surrogate_key) for row in table.read().collect()}) == 2
    assert_rows_equal(table.read(), table.read(1))


def test_key_expired_as_missing_can_be_reactivated(spark, table):
    source_df = create_df(spark, SOURCE_SCHEMA, (1, 1.0, 1), (2, 1.0, 1))
    load_dimension(table, source_df, SPEC, day(1))
    assert expire_missing_keys(table, source_df.where("id = 1"), SPEC, day(2)) == 1
    assert expire_missing_keys(table, source_df.where("id = 1"), SPEC, day(3)) == 0
    load_dimension(table, source_df, SPEC, day(4))
    periods_df = table.read().where("id = 2").select("start_date", "end_date")
    assert_rows_equal(periods_df, [(day(1), day(2)), (day(4), OPEN_END)])


@pytest.mark.parametrize("bucket_bytes", [10**9, 400])
def test_incremental_load_reactivates_only_redelivered_keys(
    spark, configure, table, tmp_path, bucket_bytes
):
    configure({"spark.cupel.bucketBytes": bucket_bytes})
    silver = VersionedTable(spark, str(tmp_path / "silver"))
    extract_df = create_df(spark, SOURCE_SCHEMA, *[(key, 1.0, 1) for key in range(200)])
    upsert(silver, extract_df, SPEC.keys, SPEC.stamp)
    load_dimension_incremental(table, silver, SPEC, day(1))
    expire_missing_keys(table, extract_df.where("id < 100"), SPEC, day(2))
    for change in [(7, 2.0, 2), (150, 1.0, 1)]:
        upsert(silver, create_df(spark, SOURCE_SCHEMA, change), SPEC.keys, SPEC.stamp)
    metrics = load_dimension_incremental(table, silver, SPEC, day(3))
    assert metrics == {"rows_read": 2, "expired": 1, "appended": 2}
    assert_rows_equal(
        read_active(table.snapshot()).select("id"), zip([*range(100), 150])
    )


def test_merge_rewrites_only_changed_buckets(spark, configure, table):
    configure({"spark.cupel.bucketBytes": 20_000})
    for load_day in (1, 2, 3, 3):
        columns = ("id", f"if(id = 0, {load_day}, 0) AS size", f"{load_day} AS stamp")
        load_dimension(
            table, spark.range(2000).selectExpr(*columns), SPEC, day(load_day)
        )
    snapshot = table.snapshot()
    assert snapshot.version == 3 and snapshot.figures["rows_written"] < 2000 / 3
    assert snapshot.row_count() == snapshot.read().count() == 2002


def test_second_repair_remaps_previously_removed_keys_transitively(
    spark, table, tmp_path
):
    def make_versions(*rows: tuple):
        duplicates = [
            (1, 1.0, 1, key, True, day(start), OPEN_END) for key, start in rows
        ]
        return create_df(spark, VERSION_SCHEMA, *duplicates)

    key_map = VersionedTable(spark, str(tmp_path / "map"))
    table.replace(make_versions(("b", 2), ("c", 3)))
    repair_dimension(table, key_map, SPEC)
    table.snapshot().publish(make_versions(("a", 1)))
    repair_dimension(table, key_map, SPEC)

    assert_rows_equal(table.read(), make_versions(("a", 1)))
    assert_rows_equal(
        key_map.read().select("surrogate_key", "kept_key"),
        [(key, "a") for key in "abc"],
    )


def test_single_snapshot_date_can_be_overwritten_and_read(spark, table):
    def make_versions(size: float):
        return create_df(
            spark, VERSION_SCHEMA, (1, size, 1, "a", True, day(2), OPEN_END)
        )

    dates = [date(2025, 1, day_of_month) for day_of_month in (1, 2, 3)]
    store_snapshots(table, make_versions(1.0), ["id"], dates)
    store_snapshots(table, make_versions(2.0), ["id"], dates[2:])
    assert_rows_equal(
        table.read().select("snapshot_date", "size"), [(dates[1], 1.0), (dates[2], 2.0)]
    )
    assert_rows_equal(read_snapshot(table, dates[2]).select("size"), [(2.0,)])
