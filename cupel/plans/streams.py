"""Streaming jobs that update tables. Each processes the available input and is restartable."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cupel.functions.columns import has_text
from cupel.functions.money import to_cents, to_dollars
from cupel.functions.times import truncate_to_day
from cupel.loads.facts import FactLoader
from cupel.loads.merge import merge_aggregates
from cupel.operators.history import VERSION_COLUMNS
from cupel.operators.rules import filter_valid_rows
from cupel.plans.model import (
    CUSTOMER_FLOW,
    CUSTOMER_DIMENSION,
    FACT,
    LIVE_PAYMENTS,
    PAYMENT_FLOW,
    PAYMENT_RULES,
    PAYMENT_VALUE_COLUMNS,
    TRANSACTIONS,
    USERS,
    payment_rows,
)
from cupel.plans.workspace import REPLAY_RUNS, Workspace
from cupel.sources.landing import restore_landing_files
from cupel.sources.versioned import Step
from cupel.streaming.alerts import FailureAlerts
from cupel.streaming.deliveries import Delivery, make_delivery_handler
from cupel.streaming.runner import process_available_batches
from cupel.streaming.stateful import (
    BurstTracker,
    ChangeHistory,
    KeyDeduplicator,
    FactDeduplicator,
)
from cupel.warehouse import Warehouse

BURST_GAP = timedelta(minutes=30)
BURST_MIN_ROWS = 3

_PAYMENT_COLUMNS = ("transaction_id", *PAYMENT_VALUE_COLUMNS, "modified_date")


def stream_landing_to_silver(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str = "1 minute",
) -> DataFrame:
    """Replay transaction files through running bronze and silver streams; return the silver table.

    Both streams trigger once per ``interval`` while files arrive. After the last file, they are
    stopped and restarted from their checkpoints to process the remaining input immediately.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    warehouse = Warehouse(spark, LIVE_PAYMENTS, workspace.out_dir)
    archive_df = workspace.read("landing_files").where(col("src") == TRANSACTIONS.name)
    with warehouse.start_streams(interval=interval):
        for _, batch_filter in REPLAY_RUNS:
            restore_landing_files(archive_df.where(batch_filter), warehouse.landing)
    warehouse.drain_streams()
    return warehouse.read(PAYMENT_FLOW.target)


def stream_dedup_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    late_rows: str = "refuse",
) -> DataFrame:
    """Deduplicate transactions by ID into silver, no matter how late a duplicate arrives.

    The earliest valid row is kept and never overwritten. The target table serves as the
    deduplication state, and the number of dropped duplicates is logged. If a source batch spans
    micro-batches and a later one contains a row that should have taken precedence, the stream
    fails unless ``late_rows`` is 'accept'.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    table = workspace.table("unique_transactions")
    deduplicator = KeyDeduplicator(
        table, FACT.keys, order=["batch_no", "modified_date"]
    )
    batch_handler = make_delivery_handler(deduplicator, table, late_rows)
    process_available_batches(
        _read_payment_stream(workspace),
        batch_handler,
        workspace.progress("unique_transactions"),
    )
    return table.read().select(*_PAYMENT_COLUMNS, "batch_no")


def stream_scd2_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    late_rows: str = "refuse",
) -> DataFrame:
    """Maintain the SCD2 customer dimension from the change stream, one source batch at a time.

    A version starts at its row's load time rather than the run time, and ``opened_batch`` records
    its source batch. If a source batch spans micro-batches and a later one would invalidate a
    version, the stream fails; with ``late_rows`` set to 'accept', it adds another version instead.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    flow = CUSTOMER_FLOW
    spec = CUSTOMER_DIMENSION
    history = ChangeHistory(
        workspace.table(flow.target), workspace.table(spec.target), spec
    )

    def merge_changes(changes_df: DataFrame, delivery: Delivery) -> None:
        history(filter_valid_rows(flow.shape(changes_df), flow.rules), delivery)

    batch_handler = make_delivery_handler(merge_changes, history.dimension, late_rows)
    process_available_batches(
        workspace.stream(flow.source), batch_handler, workspace.progress(spec.target)
    )
    return history.dimension.read().select(
        *USERS.names, "opened_batch", *VERSION_COLUMNS
    )


def stream_fact_link(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new transactions to the fact table, resolving their surrogate keys on arrival.

    Duplicates within a source batch are all kept, even if it spans micro-batches. Returns the
    appended rows with their batch numbers.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    loader = FactLoader(workspace.own_copy(FACT.target), FACT, workspace.dimensions())
    batch_handler = make_delivery_handler(FactDeduplicator(loader), loader.table)
    process_available_batches(
        _read_payment_stream(workspace), batch_handler, workspace.progress(FACT.target)
    )
    appended_df = loader.table.read().where("batch_no IS NOT NULL")
    return appended_df.select(*_PAYMENT_COLUMNS, *FACT.key_columns, "batch_no")


def stream_daily_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily totals per merchant category, updating past days as late rows arrive.

    No watermark is used, because a single bad timestamp could advance it past all valid rows.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    group_keys = ["transaction_day", "mcc"]
    table = workspace.table("daily_category_totals")
    payments_df = _read_payment_stream(workspace, "mcc", "errors").where(
        "transaction_date IS NOT NULL"
    )
    measures_df = payments_df.select(
        truncate_to_day("transaction_date").alias("transaction_day"),
        "mcc",
        lit(1).alias("row_count"),
        has_text("errors").cast("int").alias("error_rows"),
        to_cents("amount").alias("cents"),
    )
    aggregations = {"row_count": F.sum, "error_rows": F.sum, "cents": F.sum}

    def merge_batch(batch_df: DataFrame, offset: Step) -> None:
        merge_aggregates(
            table,
            batch_df,
            group_keys,
            aggregations,
            bucket_by=["transaction_day"],
            step=offset,
        )

    process_available_batches(
        measures_df, merge_batch, workspace.progress("daily_category_totals")
    )
    return table.read().withColumn("total_amount", to_dollars("cents")).drop("cents")


def stream_card_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track bursts: three or more transactions on a card, each within 30 minutes of the last.

    Stolen cards are tested with rapid successive transactions. A late row may extend a burst or
    merge two bursts into one.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    events_df = (
        workspace.stream("bronze_transactions")
        .where("card_id IS NOT NULL AND transaction_date IS NOT NULL")
        .select("card_id", "transaction_date", "merchant_id", "amount")
        .toDF("key", "moment", "place", "amount")
    )
    bursts_table = workspace.table("card_bursts")
    tracker = BurstTracker(
        workspace.table("card_visits"), bursts_table, BURST_GAP, BURST_MIN_ROWS
    )
    process_available_batches(events_df, tracker, workspace.progress("card_bursts"))
    column_renames = {"key": "card_id", "places": "merchants"}
    return bursts_table.read().drop("zone").withColumnsRenamed(column_renames)


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the scheduler log and maintain one alert per job run with a failed task.

    Alerts are upserted as new log entries arrive for a run. ``unresolved_tasks`` drops to 0 once
    every failed task has succeeded on a retry.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    monitor = FailureAlerts(
        workspace.table("task_outcomes"), workspace.table("failure_alerts")
    )
    process_available_batches(
        workspace.stream("task_runs"), monitor, workspace.progress("failure_alerts")
    )
    return monitor.alerts.read()


def _read_payment_stream(workspace: Workspace, *more: str) -> DataFrame:
    """Return a stream of payments that pass key validation, with their batch numbers."""
    bronze_df = workspace.stream("bronze_transactions")
    return filter_valid_rows(payment_rows(bronze_df, "batch_no", *more), PAYMENT_RULES)
