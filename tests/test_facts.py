"""Tests for fact loading and surrogate key lookups against dimension versions."""

from dataclasses import replace

import pytest

from cupel import FactSpec, Link
from cupel.loads.facts import FactLoader, upsert_facts, remap_facts
from cupel.operators.facts import filter_new_records
from cupel.operators.joins import get_count_and_range_filter
from cupel.sources.readers import ParquetSource
from cupel.sources.versioned import Step
from tests.support import assert_rows_equal, create_df, count_scanned_rows

SPEC = FactSpec(
    "sales", "fact_sales", ("id",), (Link("dim_shops", "shop", "shop_sk"),), "stamp"
)
SALES_SCHEMA = "id int, shop int, stamp int"


@pytest.fixture
def loader(spark, table):
    """Return a factory that builds a FactLoader from (shop, surrogate_key, is_active) rows."""

    def make_loader(*versions: tuple, spec: FactSpec = SPEC) -> FactLoader:
        shops_df = create_df(
            spark, "shop int, surrogate_key string, is_active boolean", *versions
        )
        return FactLoader(table, spec, {"dim_shops": shops_df})

    return make_loader


def test_surrogate_key_lookup_requires_exactly_one_active_version(spark, table, loader):
    fact_loader = loader(
        (1, "z", False), (1, "a", True), (2, "b", False), (3, "c", True), (3, "d", True)
    )
    metrics = fact_loader.merge(
        create_df(spark, SALES_SCHEMA, *[(shop, shop, 0) for shop in (1, 2, 3, 4)])
    )
    assert metrics == {"inserted": 4, "filled": 1, "waiting": 3}
    assert_rows_equal(
        table.read().select("shop", "shop_sk"),
        [(1, "a"), (2, None), (3, None), (4, None)],
    )
    assert_rows_equal(fact_loader.ambiguous_ids(), [("dim_shops", 3, 2)])


def test_merge_skips_existing_ids_but_keeps_duplicates_within_batch(
    spark, either_plan, table, loader
):
    loader().merge(create_df(spark, SALES_SCHEMA, (1, 1, 0)))
    loader().merge(create_df(spark, SALES_SCHEMA, (1, 9, 9), (2, 1, 0), (2, 1, 0)))
    assert_rows_equal(table.read().drop("shop_sk"), [(1, 1, 0), (2, 1, 0), (2, 1, 0)])


def test_deduplication_keeps_earliest_record(spark, table, loader):
    loader(spec=replace(SPEC, drop_repeats=True)).merge(
        create_df(spark, SALES_SCHEMA, (1, 1, 5), (1, 2, 4))
    )
    assert_rows_equal(table.read(), [(1, 2, 4, None)])


def test_late_arriving_dimension_backfills_only_unresolved_facts(spark, table, loader):
    loader((1, "a", True)).merge(create_df(spark, SALES_SCHEMA, (1, 1, 0), (2, 2, 0)))
    metrics = loader((1, "a", False), (1, "newer", True), (2, "b", True)).merge()
    assert metrics == {"inserted": 0, "filled": 1, "waiting": 0}
    assert table.snapshot().figures["rows_written"] == 1
    assert_rows_equal(table.read(), [(1, 1, 0, "a"), (2, 2, 0, "b")])


def test_still_unresolved_facts_are_not_rewritten(spark, either_plan, table, loader):
    for key in (1, 2):
        loader().merge(create_df(spark, SALES_SCHEMA, (key, key, 0)))
    unresolved_folder, _ = table.snapshot().folders
    loader((2, "b", True)).merge()
    assert unresolved_folder in table.snapshot().folders
    assert_rows_equal(table.read(), [(1, 1, 0, None), (2, 2, 0, "b")])


def test_append_does_not_backfill_unresolved_facts(spark, table, loader):
    loader().merge(create_df(spark, SALES_SCHEMA, (1, 1, 0)))
    loader((1, "a", True)).append(create_df(spark, SALES_SCHEMA, (2, 1, 0)))
    assert_rows_equal(table.read(), [(1, 1, 0, None), (2, 1, 0, "a")])


def test_folders_from_small_loads_are_compacted(spark, monkeypatch, table, loader):
    monkeypatch.setattr("cupel.loads.facts._PILE_FOLDERS", 3)
    fact_loader = loader((1, "a", True))
    for key in range(4):
        fact_loader.merge(create_df(spark, SALES_SCHEMA, (key, 1, 0), (10 + key, 2, 0)))
    assert sorted(folder.part for folder in table.snapshot().folders) == [
        "linked",
        "waiting",
    ]
    assert_rows_equal(table.read().groupBy("shop_sk").count(), [("a", 4), (None, 4)])


def test_append_is_idempotent_for_same_writer_offset(spark, table, loader):
    fact_loader = loader()
    df = create_df(spark, SALES_SCHEMA, (None, 1, 0))
    inserted = [fact_loader.append(df, Step("test"))["inserted"] for _ in range(2)]
    assert inserted == [1, 0]
    assert table.snapshot().version == 1


@pytest.mark.parametrize("keys", [["number", "text"], ["text", "number"]])
def test_filter_new_records_matches_on_all_key_columns(spark, either_plan, keys):
    schema = "number int, text string"
    target_df = create_df(
        spark, schema, (1, "a"), (1, "a"), (2, "b"), (9, "z"), (None, "a")
    )
    source_df = create_df(
        spark, schema, (1, "a"), (1, "b"), (1, "b"), (2, "b"), (None, "a")
    )
    assert_rows_equal(
        filter_new_records(source_df, target_df, keys),
        [(1, "b"), (1, "b"), (None, "a")],
    )


def test_upsert_keeps_surrogate_key_only_if_natural_key_is_unchanged(
    spark, table, loader
):
    fact_loader = loader((1, "a", True), (2, "b", True))
    fact_loader.merge(create_df(spark, SALES_SCHEMA, (1, 1, 5), (2, 1, 5), (3, 1, 5)))
    corrections_df = create_df(
        spark, SALES_SCHEMA, (1, 1, 6), (2, 2, 6), (3, 2, 5), (4, 2, 1)
    )
    assert_rows_equal(
        upsert_facts(table, corrections_df, SPEC)
        .read_with_notes()
        .fillna({"effect": "kept"}),
        [
            (1, 1, 6, "a", "resent"),
            (2, 2, 6, None, "corrected"),
            (3, 1, 5, "a", "kept"),
            (4, 2, 1, None, "inserted"),
        ],
    )
    assert fact_loader.merge() == {"inserted": 0, "filled": 2, "waiting": 0}


def test_small_changes_rewrite_only_affected_files(spark, table, tmp_path, loader):
    """Start from 20 files of 100 facts each, with one fact missing its shop surrogate key."""
    columns = (
        "int(id)",
        "if(id = 777, 2, 1) shop",
        "5 stamp",
        "if(id = 777, NULL, 'a') shop_sk",
    )
    facts_df = spark.range(2000, numPartitions=20).selectExpr(*columns)
    facts_df.write.parquet(str(tmp_path / "given"))
    table.start_from(ParquetSource(spark, str(tmp_path / "given"), facts_df.schema))
    shops = [(1, "a", True), (2, "b", True)]
    key_map_schema = "surrogate_key string, kept_key string"

    def get_rows_written() -> int:
        return table.snapshot().figures["rows_written"]

    loader(shops[0]).merge(create_df(spark, SALES_SCHEMA, (3, 1, 6), (2000, 1, 6)))
    assert get_rows_written() == 1
    loader(*shops).merge()
    assert get_rows_written() == 100
    for expected in (100, 0):
        upsert_facts(table, create_df(spark, SALES_SCHEMA, (150, 1, 9)), SPEC)
        assert get_rows_written() == expected
    loader(*shops).merge(create_df(spark, SALES_SCHEMA, (2001, 1, 6), (2001, 1, 7)))
    assert get_rows_written() == 2
    remap_facts(
        table, SPEC, {SPEC.links[0]: create_df(spark, key_map_schema, ("b", "c"))}
    )
    assert get_rows_written() == 100
    upsert_facts(table, create_df(spark, SALES_SCHEMA), SPEC)
    assert get_rows_written() == 1

    changed_rows = [
        (150, 1, 9, "a"),
        (777, 2, 5, "c"),
        (2000, 1, 6, "a"),
        (2001, 1, 7, "a"),
    ]
    assert_rows_equal(
        table.read(), facts_df.where("id NOT IN (150, 777)").collect() + changed_rows
    )


def test_outlier_id_does_not_cause_full_table_scan(spark, table, loader):
    loader().merge(
        spark.range(400_000, 0, -1, 2).selectExpr("int(id)", "1 shop", "0 stamp")
    )
    batch_df = create_df(spark, "id int", *zip([3, *range(399_990, 400_100)]))
    row_count, range_filter = get_count_and_range_filter(batch_df, "id")
    assert (
        row_count == 111
        and count_scanned_rows(table.read().where(range_filter)) <= 400_000 / 8
    )
    assert filter_new_records(batch_df, table.read(), ["id"]).count() == 99
