"""End-to-end tests for warehouse runs, from JSON files to the star schema."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from cupel import (
    DimensionSpec,
    FactSpec,
    FlowSpec,
    Link,
    LoadFailed,
    Warehouse,
    WarehouseSpec,
)
from cupel.operators.rules import not_null_rules
from cupel.plans import drills, drills_sql, facts, monitoring, runs, streams
from cupel.plans.model import CARD_PAYMENTS
from cupel.sources.readers import CatalogSource
from cupel.sources.versioned import VersionedTable
from tests.deliveries import card, customer, write_landing_file, payment
from tests.support import assert_matches_sql, assert_rows_equal, to_multiset, create_df

FIRST, SECOND, THIRD = (datetime(2025, 1, 1, 0, minute) for minute in (0, 20, 40))


def read_all_tables(warehouse: Warehouse) -> dict:
    return {
        name: to_multiset(warehouse.read(name).drop("source_file"))
        for name in warehouse.spec.names()
    }


@pytest.fixture(scope="module")
def after_two_runs(spark, tmp_path_factory) -> tuple[Warehouse, dict, dict]:
    """Return a warehouse after an initial and an incremental load, plus both runs' metrics."""
    warehouse = Warehouse(
        spark, CARD_PAYMENTS, str(tmp_path_factory.mktemp("warehouse"))
    )
    landing_dir = warehouse.landing
    write_landing_file(
        landing_dir, "users", [customer(customer_id) for customer_id in range(1, 51)]
    )
    write_landing_file(
        landing_dir, "cards", [card(card_id) for card_id in range(1, 51)]
    )
    initial_payments = [
        payment(1),
        payment(2, payer=60),
        payment(None),
        payment(3, payer=None),
    ]
    write_landing_file(landing_dir, "transactions", initial_payments)
    first_metrics = warehouse.run(FIRST)

    updated_customers = [
        customer(customer_id, credit_score=650) for customer_id in range(1, 10)
    ]
    write_landing_file(
        landing_dir,
        "users",
        updated_customers + [customer(n) for n in [*range(10, 18), *range(51, 71)]],
    )
    write_landing_file(
        landing_dir,
        "cards",
        [card(n, "$2,000") for n in [*range(1, 15), *range(51, 71)]],
    )
    write_landing_file(
        landing_dir, "transactions", [payment(100 + n, city="Bel") for n in range(139)]
    )
    return warehouse, first_metrics, warehouse.run(SECOND)


def test_invalid_rows_are_dropped_and_counted(after_two_runs):
    _, first_metrics, _ = after_two_runs
    rule_failures = {
        "failed_rule_1": 1,
        "failed_rule_2": 1,
        "failed_rule_3": 1,
        "failed_rule_4": 0,
    }
    row_counts = {"rows_read": 4, "rows_dropped": 2, "rows_total": 2}
    assert first_metrics["transactions_data"] == row_counts | rule_failures


def test_incremental_load_reports_metrics_for_every_layer(after_two_runs):
    _, _, second_metrics = after_two_runs
    rows_read = {
        name: metrics.get("rows_read") for name, metrics in second_metrics.items()
    }
    assert rows_read["bronze_cards"] == rows_read["cards_data"] == 34
    assert rows_read["bronze_users"] == rows_read["customers_data"] == 37
    assert rows_read["bronze_transactions"] == rows_read["transactions_data"] == 139
    assert (
        second_metrics["cards_data"]["rows_total"]
        == second_metrics["customers_data"]["rows_total"]
        == 50 + 20
    )
    expected_customer_metrics = {
        "rows_read": 37,
        "expired": 9,
        "appended": 29,
        "rows_total": 50 + 29,
    }
    assert second_metrics["dim_customers"] == expected_customer_metrics
    assert second_metrics["dim_merchants"] == {
        "rows_read": 1,
        "expired": 1,
        "appended": 1,
        "rows_total": 2,
    }
    expected_fact_metrics = {
        "inserted": 139,
        "filled": 3 * 139 + 2,
        "waiting": 0,
        "rows_total": 2 + 139,
    }
    assert second_metrics["fact_transactions"] == {
        "rows_read": 139,
        **expected_fact_metrics,
    }


def test_resolved_facts_keep_surrogate_keys_and_unresolved_facts_are_backfilled(
    spark, after_two_runs
):
    warehouse, _, _ = after_two_runs
    warehouse.create_views("gold")
    joined_df = spark.sql("""
        SELECT transaction_id, credit_score, c.is_active, credit_limit, expires, merchant_city
        FROM fact_transactions
        JOIN dim_customers c ON customer_sk = c.surrogate_key
        JOIN dim_cards k ON card_sk = k.surrogate_key
        JOIN dim_merchants m ON merchant_sk = m.surrogate_key
        WHERE transaction_id <= 100""")
    expiry_date = date(2026, 2, 1)
    assert_rows_equal(
        joined_df,
        [
            (1, 700, False, 1000.0, expiry_date, "Ava"),
            (2, 700, True, 2000.0, expiry_date, "Ava"),
            (100, 650, True, 2000.0, expiry_date, "Bel"),
        ],
    )


def test_run_without_new_files_is_noop_and_reports_zero_records(spark, after_two_runs):
    warehouse, _, second_metrics = after_two_runs
    tables_before = read_all_tables(warehouse)
    files_before = set(Path(warehouse.root).rglob("*.parquet"))
    third_metrics = warehouse.run(THIRD)
    assert read_all_tables(warehouse) == tables_before
    assert set(Path(warehouse.root).rglob("*.parquet")) == files_before
    assert all(
        third_metrics[name]["rows_total"] == rows.total()
        for name, rows in tables_before.items()
    )
    assert warehouse.resume() == {}

    job_runs_df = monitoring.monitor_job_runs(spark, warehouse.root).where("run_id > 1")
    incremental_row_count = sum(
        metrics["rows_read"] for metrics in second_metrics.values()
    )
    assert_rows_equal(
        job_runs_df.select("run_id", "records_loaded"),
        [(2, incremental_row_count), (3, 0)],
    )
    status_df = monitoring.monitor_table_status(spark, warehouse.root)
    records_loaded = dict(status_df.select("target_table", "records_loaded").collect())
    assert [records_loaded[name] for name in CARD_PAYMENTS.names("bronze")] == [
        50 + 34,
        50 + 37,
        4 + 139,
    ]


def test_total_row_count_does_not_scan_previously_written_files(spark, tmp_path):
    warehouse = Warehouse(spark, CARD_PAYMENTS, str(tmp_path))
    table_names = ["bronze_cards"]
    write_landing_file(warehouse.landing, "cards", [card(1), card(2)])
    warehouse.run(FIRST, table_names)
    for path in tmp_path.rglob("*.parquet"):
        path.write_text("unreadable, as made up for the test")
    write_landing_file(warehouse.landing, "cards", card(3))
    assert warehouse.run(SECOND, table_names) == {
        "bronze_cards": {"rows_read": 1, "rows_total": 3}
    }


def test_copied_warehouse_reads_its_own_files_and_rejects_reingestion(
    spark, after_two_runs, tmp_path
):
    original, _, _ = after_two_runs
    copy = Warehouse(
        spark, CARD_PAYMENTS, str(shutil.copytree(original.root, tmp_path / "copy"))
    )
    for name in CARD_PAYMENTS.names():
        expected_files = {
            f.replace(original.root, copy.root)
            for f in original.read(name).inputFiles()
        }
        assert set(copy.read(name).inputFiles()) == expected_files
    with pytest.raises(LoadFailed) as exc_info:
        copy.run()
    assert "was moved" in str(exc_info.value.__cause__)


def test_run_timestamp_must_be_later_than_previous_run(after_two_runs):
    warehouse, _, _ = after_two_runs
    with pytest.raises(ValueError, match="must be later than the last one"):
        warehouse.run(FIRST)


def test_failed_load_is_reported_logged_and_not_committed(spark, monkeypatch, tmp_path):
    warehouse = Warehouse(spark, CARD_PAYMENTS, str(tmp_path))
    write_landing_file(warehouse.landing, "cards", card(1))
    original_record = VersionedTable.record
    table_names = ["bronze_cards", "cards_data", "dim_cards"]

    def fail_on_nonempty_commit(table, snapshot):
        if snapshot.folders:
            raise OSError("a failure made up for the test")
        original_record(table, snapshot)

    with monkeypatch.context() as patch, pytest.raises(LoadFailed, match="cards_data"):
        patch.setattr(VersionedTable, "record", fail_on_nonempty_commit)
        warehouse.run(FIRST, table_names)
    succeeded, failed = warehouse.run_log.last_run()
    assert (succeeded.run_status, failed.run_status) == ("SUCCESS", "FAILED")
    assert "made up for the test" in failed.error_text
    assert warehouse.read("cards_data").isEmpty()

    assert (
        list(Warehouse(spark, CARD_PAYMENTS, str(tmp_path)).resume(table_names))
        == table_names[1:]
    )
    assert_rows_equal(
        warehouse.read("dim_cards").select("card_id", "start_date"), [(1, FIRST)]
    )


def test_resumed_run_matches_uninterrupted_run(spark, awkward_data, tmp_path):
    resumed, uninterrupted = (
        Warehouse(spark, CARD_PAYMENTS, str(tmp_path / name)) for name in "ab"
    )
    log_df = drills.warehouse_resume_with_log(spark, awkward_data, resumed.root)
    runs.warehouse_first_load(spark, awkward_data, uninterrupted.root)
    assert read_all_tables(resumed) == read_all_tables(uninterrupted)

    sorted_log_df = log_df.orderBy("period_start_time").drop(
        "run_id", "period_start_time"
    )
    assert_matches_sql(sorted_log_df, awkward_data, drills_sql.RESUMED_LOADS)
    table_names = CARD_PAYMENTS.names()
    assert [row.table_name for row in sorted_log_df.collect()] == table_names[
        :10
    ] + table_names[9:]
    assert_rows_equal(log_df.groupBy("run_id").count().select("count"), [(10,), (3,)])

    job_runs_df = monitoring.monitor_job_runs(spark, resumed.root)
    assert_rows_equal(job_runs_df.select("attempts", "outcome"), [(13, "SUCCESS")])
    alerts_df = streams.stream_failure_alerts(spark, resumed.root)
    assert_rows_equal(alerts_df.select("failed_tasks", "unresolved_tasks"), [(1, 0)])


def test_runs_continue_after_in_place_repair(spark, tmp_path):
    warehouse = Warehouse(spark, CARD_PAYMENTS, str(tmp_path))
    write_landing_file(warehouse.landing, "transactions", payment(1))
    warehouse.run(FIRST)
    merchants_table = warehouse.table("dim_merchants")
    merchants_table.snapshot().publish(
        merchants_table.read().withColumn("surrogate_key", lit("#double"))
    )

    facts.fact_remap_keys(spark, warehouse.root, f"{warehouse.root}/gold")
    write_landing_file(warehouse.landing, "transactions", payment(2))
    warehouse.run(SECOND)
    assert_rows_equal(
        merchants_table.read().select("surrogate_key", "is_active"), [("#double", True)]
    )
    assert_rows_equal(
        warehouse.read("fact_transactions").select("merchant_sk"), [("#double",)] * 2
    )


def test_long_running_streams_feed_silver_while_batch_runs_load_gold(spark, tmp_path):
    warehouse = Warehouse(spark, CARD_PAYMENTS, str(tmp_path))
    with warehouse.start_streams(interval="500 milliseconds") as active_streams:
        for city, run_time in [("Ava", FIRST), ("Bel", SECOND)]:
            write_landing_file(
                warehouse.landing, "transactions", payment(run_time.minute, city=city)
            )
            active_streams.catch_up()
            warehouse.run(run_time, CARD_PAYMENTS.names("gold"))
    assert not spark.streams.active
    first_row, second_row = (
        warehouse.read("bronze_transactions").orderBy("transaction_id").collect()
    )
    assert 0 < first_row.batch_no < second_row.batch_no
    merchants_df = warehouse.read("dim_merchants").withColumnRenamed(
        "surrogate_key", "merchant_sk"
    )
    joined_df = warehouse.read("fact_transactions").join(merchants_df, "merchant_sk")
    assert_rows_equal(
        joined_df.select("transaction_id", "merchant_city"), [(0, "Ava"), (20, "Bel")]
    )


def test_custom_model_loads_from_catalog_table(spark, tmp_path):
    def select_shop_columns(df):
        return df.select("shop", "city", "sold")

    link = Link("dim_shops", "shop", "shop_sk")
    model = WarehouseSpec(
        "retail",
        (
            FlowSpec(
                "sales",
                "shops",
                select_shop_columns,
                not_null_rules("shop"),
                ("shop",),
                stamp="sold",
            ),
            DimensionSpec("shops", "dim_shops", ("shop",), stamp="sold"),
            FactSpec("sales", "fact_sales", ("sale",), (link,)),
        ),
    )
    external_sources = {"sales": CatalogSource(spark, "till_roll")}
    warehouse = Warehouse(spark, model, str(tmp_path), external=external_sources)
    for run_time, sale in [(FIRST, (1, "x", "Ava", 1)), (SECOND, (2, "x", "Bel", 2))]:
        sales_df = create_df(
            spark, "sale int, shop string, city string, sold int", sale
        )
        sales_df.write.mode("append").saveAsTable("till_roll")
        warehouse.run(run_time)

    shops_df = warehouse.read("dim_shops").selectExpr(
        "surrogate_key AS shop_sk", "is_active"
    )
    joined_df = warehouse.read("fact_sales").join(shops_df, "shop_sk")
    assert_rows_equal(joined_df.select("sale", "is_active"), [(1, False), (2, True)])
