"""From landing folders to bronze. The broken files are made up for the tests."""

import json
import os
from datetime import datetime
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from cupel import FlowSpec, Run, Warehouse, WarehouseSpec
from cupel.plans import audits
from cupel.plans.model import CARD_PAYMENTS, TRANSACTIONS
from cupel.sources.landing import restore_landing_files, parse_file_id
from cupel.sources.readers import read_parquet_path
from cupel.sources.storage import Storage
from tests.deliveries import write_landing_file, payment
from tests.support import (
    assert_rows_equal,
    inject_first_attempt_failure,
    remove_last_checkpoint_commit,
    create_df,
)

BRONZE_TABLE = "bronze_transactions"
ONE = json.dumps(payment(1))
TWO = json.dumps(payment(2))

# Maps file content to the transaction ids expected in bronze.
FILE_CASES = {
    ONE: [1],
    f"\n[{ONE},\n{TWO},\n{ONE}]\n": [1, 1, 2],
    f"{ONE}\n{TWO}": [1],
    f"[{ONE}] and some words": [1],
    f'[{{"transaction": {{"id": 7, "client": "no group"}}, "more": []}}, {ONE}]': [
        1,
        7,
    ],
    '{"transaction": null}': [None],
    f"[{ONE}, {TWO[:-9]}": [None],
    f'[{ONE}, {{"transaction": {{"id": oops}}}}, {TWO}]': [None],
    "{'transaction': {'id': 1}}": [None],
    f"[{ONE}, 5]": [None],
    "42": [None],
    "[]": [],
    " \n": [],
    "": [],
}


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, CARD_PAYMENTS, str(tmp_path))


def ingest(warehouse: Warehouse, run_number: int) -> int:
    run = Run(run_number, datetime(2025, 1, run_number))
    return warehouse.ingest(["transactions"], run)[BRONZE_TABLE]["rows_read"]


def test_ingests_valid_malformed_and_empty_files(warehouse):
    file_names = {
        text: write_landing_file(warehouse.landing, "transactions", text).name
        for text in FILE_CASES
    }
    ingest(warehouse, 1)
    bronze_df = warehouse.read(BRONZE_TABLE).selectExpr(
        "split_part(source_file, '/', -1)", "transaction_id"
    )
    assert_rows_equal(
        bronze_df,
        [
            (file_names[text], txn_id)
            for text, ids in FILE_CASES.items()
            for txn_id in ids
        ],
    )


def test_small_files_are_coalesced_into_few_tasks(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "16m",
            "spark.sql.files.minPartitionNum": 1,
        }
    )
    warehouse = Warehouse(spark, CARD_PAYMENTS, str(tmp_path))
    for txn_id in range(100):
        write_landing_file(warehouse.landing, "transactions", payment(txn_id))
    assert ingest(warehouse, 1) == 100
    assert len(warehouse.read(BRONZE_TABLE).inputFiles()) == 1
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_incremental_load_of_small_files_adds_one_file_per_layer(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "16m",
            "spark.sql.files.minPartitionNum": 1,
        }
    )
    warehouse = Warehouse(spark, CARD_PAYMENTS, str(tmp_path))
    table_names = [BRONZE_TABLE, "stage_transactions", "transactions_data"]
    for day in (1, 2):
        for i in range(40):
            write_landing_file(
                warehouse.landing, "transactions", payment(100 * day + i)
            )
        warehouse.run(datetime(2025, 1, day), table_names)
    dfs = map(warehouse.read, table_names)
    assert [(df.count(), len(df.inputFiles())) for df in dfs] == [(80, 2)] * 3


@pytest.mark.parametrize("mounted", [True, False])
def test_parallel_file_listing_runs_only_on_remote_storage(
    spark, monkeypatch, tmp_path, mounted
):
    warehouse = Warehouse(spark, CARD_PAYMENTS, str(tmp_path))
    if not mounted:
        monkeypatch.setattr(Storage, "mounted_path", lambda *_: None)
    metrics = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
    listing_job_counter = metrics.METRIC_PARALLEL_LISTING_JOB_COUNT()
    initial_count = listing_job_counter.getCount()
    for day in (1, 2):
        for i in range(40):
            write_landing_file(
                warehouse.landing, "transactions", payment(100 * day + i)
            )
        assert ingest(warehouse, day) == 40
    assert (listing_job_counter.getCount() == initial_count) == mounted
    assert (
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.threshold", None)
        is None
    )


def test_ingests_only_new_files_regardless_of_modification_time(warehouse):
    write_landing_file(warehouse.landing, "transactions", payment(1))
    assert [ingest(warehouse, 1), ingest(warehouse, 2)] == [1, 0]
    os.utime(
        write_landing_file(warehouse.landing, "transactions", payment(2)),
        (86400, 86400),
    )
    assert ingest(warehouse, 3) == 1
    bronze_df = warehouse.read(BRONZE_TABLE).select(
        "transaction_id", "batch_no", "loaded_at"
    )
    assert_rows_equal(
        bronze_df, [(1, 1, datetime(2025, 1, 1)), (2, 3, datetime(2025, 1, 3))]
    )


def test_batch_replay_is_idempotent(spark, warehouse):
    write_landing_file(warehouse.landing, "transactions", [payment(1), payment(2)])
    ingest(warehouse, 1)
    remove_last_checkpoint_commit(warehouse.progress(BRONZE_TABLE))
    ingest(warehouse, 2)
    assert_rows_equal(
        read_parquet_path(spark, warehouse.path(BRONZE_TABLE)).select("batch_no"),
        [(1,), (1,)],
    )


def test_backlog_is_split_into_micro_batches_and_fully_counted(spark, tmp_path):
    warehouse = Warehouse(spark, CARD_PAYMENTS, str(tmp_path), files_per_batch=2)
    for txn_id in range(5):
        write_landing_file(warehouse.landing, "transactions", payment(txn_id))
    assert ingest(warehouse, 1) == 5
    assert len(list(tmp_path.glob(f"progress/{BRONZE_TABLE}/commits/[0-9]*"))) == 3


def test_long_running_streams_stop_on_request_or_query_failure(spark, tmp_path):
    def inject_failure(df):
        return df.selectExpr(
            "string(raise_error('a failure made up for the test')) AS never"
        )

    model = WarehouseSpec(
        "doomed", (TRANSACTIONS, FlowSpec(BRONZE_TABLE, "rejected", inject_failure))
    )
    warehouse = Warehouse(spark, model, str(tmp_path))
    stop_event = Event()
    stop_event.set()
    with warehouse.start_streams(interval="100 milliseconds") as streams:
        streams.wait(stop_event)
        write_landing_file(warehouse.landing, "transactions", payment(1))
        with pytest.raises(StreamingQueryException, match="made up for the test"):
            streams.wait(Event())
    assert not spark.streams.active


def test_unknown_source_raises_before_loading(warehouse, tmp_path):
    with pytest.raises(ValueError, match="unknown source 'loans'"):
        warehouse.ingest(["cards", "loans"], Run(1, datetime(2025, 1, 1)))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("storage", ["mounted", "remote"])
def test_archived_files_are_restored_exactly_once_despite_retries(
    spark, monkeypatch, warehouse, storage
):
    if storage == "remote":
        monkeypatch.setattr(Storage, "mounted_path", lambda *_: None)
    files = [
        (-1, "transactions", ONE),
        (2, "transactions", ONE),
        (3, "transactions", TWO),
    ]
    schema = "file_id long, src string, body string"
    restore_landing_files(
        inject_first_attempt_failure(create_df(spark, schema, *files[:2])),
        warehouse.landing,
    )
    restore_landing_files(create_df(spark, schema, *files), warehouse.landing)
    ingest(warehouse, 1)
    bronze_df = warehouse.read(BRONZE_TABLE).select(
        parse_file_id("source_file"), "transaction_id"
    )
    assert_rows_equal(bronze_df, [(-1, 1), (2, 1), (3, 2)])


def test_restore_raises_if_landing_folder_is_visible_only_to_executors(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(Path, "exists", lambda _: False)
    archive_df = create_df(
        spark, "file_id long, src string, body string", (1, "transactions", ONE)
    )
    with pytest.raises(OSError, match="the executors do not share"):
        restore_landing_files(archive_df, str(tmp_path))


def test_cast_failure_report_matches_ingested_count_and_preserves_raw_values(
    spark, warehouse
):
    edge_case_fields = r'"errors": "a \\\" 1.50 \\", "amount": -2.50e1, "merchant": {"mcc": 1E2, "zip": 7}'
    payloads = [
        f"\ufeff[{ONE}, {TWO}]",
        f'{{"transaction": {{{edge_case_fields}, "id": 5.10}}}}',
        json.dumps([payment(txn_id) for txn_id in range(5000)]),
    ]
    for payload in payloads:
        write_landing_file(warehouse.landing, "transactions", payload)
    report_df = audits.cast_failure_report(spark, warehouse.root).where(
        "src = 'transactions'"
    )
    totals_df = report_df.selectExpr("missing + failed + converted").distinct()
    assert_rows_equal(totals_df, [(ingest(warehouse, 1),)])
    failures_df = report_df.where("failed > 0").select("column_name", "first_failed")
    assert_rows_equal(failures_df, [("transaction_id", "5.10"), ("mcc", "1E2")])
