"""Catalog publishing and rollback of gold tables."""

from datetime import datetime
from uuid import uuid4

import pytest

from cupel import DimensionSpec, FactSpec, Link, Warehouse
from cupel.loads.named import load_by_name
from cupel.plans import dimensions, facts, releases
from cupel.plans.model import CARD_PAYMENTS
from cupel.sources.catalog import register_snapshot
from cupel.sources.versioned import VersionedTable
from tests.deliveries import write_landing_file, payment
from tests.expectations import EXPECTED_SQL
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    to_multiset,
    create_df,
    run_sql,
)

GOLD_TABLES = CARD_PAYMENTS.names("gold")


def create_schema(spark) -> str:
    name = f"retail_{uuid4().hex}"
    spark.sql(f"CREATE SCHEMA {name}")
    return name


def load_sale(spark, schema: str, root, day: int, columns: str, sale: tuple) -> dict:
    create_df(spark, columns, sale).write.mode("overwrite").saveAsTable(
        f"{schema}.sales"
    )
    link = Link(f"{schema}.dim_shops", "shop", "shop_sk")
    specs = [
        DimensionSpec(f"{schema}.sales", link.dimension, ("shop",), stamp="sale"),
        FactSpec(f"{schema}.sales", f"{schema}.fact_sales", ("sale",), (link,)),
    ]
    return load_by_name(spark, specs, datetime(2025, 1, day), str(root))


@pytest.mark.parametrize("made_elsewhere", [False, True])
def test_each_load_is_visible_to_other_sessions_via_catalog(
    spark, tmp_path, made_elsewhere
):
    schema = create_schema(spark)
    if made_elsewhere:
        spark.sql(f"""
            CREATE TABLE {schema}.dim_shops (
                shop int, sale int, surrogate_key string, is_active boolean,
                start_date timestamp_ntz, end_date timestamp_ntz) USING parquet""")
    star_query = f"""
        SELECT f.sale, is_active FROM {schema}.fact_sales f
        JOIN {schema}.dim_shops ON shop_sk = surrogate_key"""
    load_sale(spark, schema, tmp_path, 1, "sale int, shop int", (1, 7))
    assert_rows_equal(spark.newSession().sql(star_query), [(1, True)])

    evolved_columns = "sale int, shop int, city string"
    for day in (2, 3):
        metrics = load_sale(spark, schema, tmp_path, day, evolved_columns, (2, 7, "A"))
        for session in (spark, spark.newSession()):
            assert_rows_equal(session.sql(star_query), [(1, False), (2, True)])
            assert_rows_equal(
                session.table(f"{schema}.dim_shops").select("city"), [(None,), ("A",)]
            )
    assert not any(count for counts in metrics.values() for count in counts.values())


def test_catalog_table_exposes_only_registered_snapshot(spark, table):
    schema = create_schema(spark)
    first = table.replace(spark.range(4, numPartitions=2))
    name = f"{schema}.numbers"
    register_snapshot(first, name)
    files = first.files_holding(first.folders, lambda df: df.where("id = 0"))
    second = first.publish(spark.range(9, 10), replacing=files)
    assert_rows_equal(spark.table(name), zip(range(4)))
    register_snapshot(second, name)
    assert_rows_equal(spark.table(name), zip([2, 3, 9]))

    spark.range(1).write.saveAsTable(f"{schema}.theirs")
    with pytest.raises(ValueError, match="already holds another table"):
        register_snapshot(second, f"{schema}.theirs")


def test_replay_does_not_overwrite_existing_catalog_tables(spark, awkward_data):
    schema = create_schema(spark)
    spark.range(1).write.saveAsTable(f"{schema}.dim_cards")
    with pytest.raises(FileExistsError, match="the catalog holds"):
        releases.gold_publish_catalog(spark, awkward_data, gold=schema)


def test_corrected_batch_can_be_loaded_after_rollback(spark, tmp_path):
    schema = create_schema(spark)
    warehouse = Warehouse(spark, CARD_PAYMENTS, str(tmp_path), gold_schema=schema)
    for day, transaction_id, city in [(1, 1, "Ava"), (2, 2, "wrong"), (3, 2, "Bel")]:
        write_landing_file(
            warehouse.landing, "transactions", payment(transaction_id, city=city)
        )
        warehouse.run(datetime(2025, 1, day))
        if city == "wrong":
            releases.gold_rollback(
                spark, warehouse.root, f"{tmp_path}/gold", datetime(2025, 1, 1)
            )
    joined = spark.sql(f"""
        SELECT transaction_id, merchant_city, day(start_date), is_active FROM {schema}.dim_merchants
        FULL JOIN {schema}.fact_transactions ON merchant_sk = surrogate_key""")
    assert_rows_equal(joined, [(1, "Ava", 1, False), (2, "Bel", 3, True)])


def test_interrupted_rollback_completes_on_retry_and_later_loads_succeed(
    spark, sample_data, tmp_path, monkeypatch
):
    def inject_failure(*_):
        raise OSError("a failure made up for the test")

    def read_gold_tables(out_dir: str) -> dict:
        return {
            name: VersionedTable(spark, f"{out_dir}/{name}").read()
            for name in GOLD_TABLES
        }

    retry_dir, baseline_dir, export_dir = (
        str(tmp_path / name) for name in ("a", "b", "plain")
    )
    changes = releases.gold_rollback(spark, sample_data, baseline_dir)
    removed_counts = dict(
        changes.where("effect = 'removed'").groupBy("table_name").count().collect()
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(releases, "roll_back_dimension", inject_failure)
        releases.gold_rollback(spark, sample_data, retry_dir)
    releases.gold_rollback(spark, sample_data, retry_dir)
    assert releases.gold_rollback(spark, sample_data, retry_dir).isEmpty()

    for name, df in read_gold_tables(retry_dir).items():
        ((count_before,),) = run_sql(sample_data, f"SELECT count(*) FROM {name}")[1]
        assert (
            to_multiset(df) == to_multiset(read_gold_tables(baseline_dir)[name])
            and df.count() == count_before - removed_counts[name]
        )
        df.write.parquet(f"{export_dir}/{name}.parquet")
    bronze = "bronze_transactions.parquet"
    spark.read.parquet(f"{sample_data}/{bronze}").write.parquet(
        f"{export_dir}/{bronze}"
    )
    assert not run_sql(export_dir, EXPECTED_SQL[releases.gold_rollback])[1]
    merged = facts.gold_fact_merge(spark, export_dir, retry_dir)
    assert_matches_sql(merged, export_dir, EXPECTED_SQL[facts.gold_fact_merge])
    resumed_df, fresh_df = (
        dimensions.gold_dim_merchants(spark, export_dir, out)
        for out in (retry_dir, None)
    )
    assert_rows_equal(resumed_df.drop("surrogate_key"), fresh_df.drop("surrogate_key"))
