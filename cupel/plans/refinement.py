"""Silver layer jobs: data quality rules, append-only payments, and SCD Type 1 upserts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from cupel.loads.merge import upsert
from cupel.operators.joins import union_with_labels
from cupel.operators.rules import (
    filter_valid_rows,
    get_rejected_rows,
    summarize_rule_results,
)
from cupel.operators.timelines import diff_snapshots
from cupel.plans.inputs import INPUT_SCHEMAS
from cupel.plans.model import (
    CARD_FLOW,
    CARD_PAYMENTS,
    CUSTOMER_FLOW,
    KEYED_FLOWS,
    MERCHANT_FLOW,
    PAYMENT_FLOW,
    PAYMENT_RULES,
    STAGING_FLOW,
    payment_rows,
)
from cupel.plans.workspace import FIRST_RUN, REPLAY_RUNS, Workspace
from cupel.session import run_in_parallel
from cupel.sources.readers import ParquetSource
from cupel.sources.scratch import WRITE_OPTIONS
from cupel.specs import FlowSpec


def silver_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream bronze transactions through staging and key validation into the silver payments.

    Transaction, customer, card and merchant ids are required. Merchant attributes and the error
    text are dropped. Duplicates are kept; deduplication is left to the fact load.
    """
    return _run_flows(Workspace(spark, data_dir, out_dir), STAGING_FLOW, PAYMENT_FLOW)


def silver_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the customer stream into a table with the latest row for each customer.

    Rows are ordered by ``loaded_at``, so a late-arriving row never overwrites a newer one. Updates
    replace the whole row, including nulls. Rows without an id are dropped and counted.
    """
    return _run_flows(Workspace(spark, data_dir, out_dir), CUSTOMER_FLOW)


def silver_cards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the card stream into a table with the latest row for each card.

    ``expires`` and ``acct_open_date`` are parsed to the first day of the month, or null, before
    rows are compared. Otherwise behaves like :func:`silver_customers`.
    """
    return _run_flows(Workspace(spark, data_dir, out_dir), CARD_FLOW)


def silver_merchants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract merchants from transactions and upsert the latest row for each merchant.

    There is no dedicated merchant source. Every transaction with a merchant id is used, even if the
    payment itself is rejected. Otherwise behaves like :func:`silver_customers`.
    """
    return _run_flows(Workspace(spark, data_dir, out_dir), MERCHANT_FLOW)


def silver_refresh_all(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh all silver tables after the initial extract and again after the incremental batches.

    Returns one row per run and table with the rows read, rows dropped and resulting row count.
    """
    workspace = Workspace(spark, data_dir, out_dir).unused()
    bronze_sources = {
        name: ParquetSource(
            spark, f"{workspace.out_dir}/bronze/{name}", INPUT_SCHEMAS[name]
        )
        for name in CARD_PAYMENTS.names("bronze")
    }
    warehouse = workspace.warehouse(external=bronze_sources)

    def append_to_bronze(batch_filter: str, name: str) -> None:
        batch_df = workspace.read(name).where(batch_filter)
        batch_df.write.options(**WRITE_OPTIONS).mode("append").parquet(
            bronze_sources[name].path
        )

    for run, batch_filter in REPLAY_RUNS:
        run_in_parallel(
            spark, partial(append_to_bronze, batch_filter), list(bronze_sources)
        )
        warehouse.run(run.time, CARD_PAYMENTS.names("silver"))
    return warehouse.run_log.read().select(
        "run_no",
        col("target_table").alias("table_name"),
        col("records_processed").alias("rows_read"),
        "rows_dropped",
        col("record_count").alias("rows_total"),
    )


def silver_version_diff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load customers in two runs and return those that differ between the two table versions.

    Each change is 'inserted', 'updated' (with the number of changed attributes), or 'restamped'
    (only the timestamp changed). The table has no row-level history, so comparing snapshots is the
    way to see what an upsert overwrote.
    """
    workspace = Workspace(spark, data_dir, out_dir).unused()
    flow = CUSTOMER_FLOW
    table = workspace.table(flow.target)
    old_version, new_version = (
        upsert(
            table, workspace.refined(flow, batch_filter), flow.keys, flow.stamp
        ).version
        for _, batch_filter in REPLAY_RUNS
    )
    return diff_snapshots(
        table.read(old_version), table.read(new_version), flow.keys, flow.stamp
    )


def rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passed, failed and total dropped rows for each silver table, rule and batch.

    A row is counted under every rule it violates, but only once in ``rows_dropped``. Rules without
    failures are included to distinguish a clean batch from one that was not validated.
    """
    workspace = Workspace(spark, data_dir)
    flow_inputs = [
        (PAYMENT_FLOW, payment_rows(workspace.read("bronze_transactions"), "batch_no"))
    ]
    flow_inputs += [(flow, workspace.read(flow.source)) for flow in KEYED_FLOWS]
    return union_with_labels(
        "table_name",
        {
            flow.target: summarize_rule_results(df, flow.rules, ["batch_no"])
            for flow, df in flow_inputs
        },
    )


def rule_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split transactions into accepted and quarantine tables, and return the quarantined rows.

    Quarantined rows keep all their columns and list the rules they violated, so they can be
    inspected and resubmitted.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    df = workspace.read("bronze_transactions").withColumn(
        "customer_id", col("client_id")
    )
    accepted = workspace.table("accepted_transactions")
    quarantine = workspace.table("quarantine")
    accepted.replace(filter_valid_rows(df, PAYMENT_RULES).drop("customer_id"))
    return quarantine.replace(
        get_rejected_rows(df, PAYMENT_RULES).drop("customer_id")
    ).read()


def scd1_upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys inserted, replaced or skipped as not newer, per keyed silver table and batch.

    Both windows run over pre-aggregated data, with one row per batch in each partition.
    """
    workspace = Workspace(spark, data_dir)
    source_df = union_with_labels(
        "table_name",
        {
            flow.target: workspace.read(flow.source).selectExpr(
                f"{flow.keys[0]} AS key", "batch_no", "loaded_at"
            )
            for flow in KEYED_FLOWS
        },
    )
    key_window = Window.partitionBy("table_name", "key").orderBy("batch_no")
    prior_max = F.max("offered").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("batch_no")
    return (
        source_df.groupBy("table_name", "key", "batch_no")
        .agg(count("*").alias("rows"), F.max("loaded_at").alias("offered"))
        .withColumn("held", prior_max)
        .groupBy("table_name", "batch_no")
        .agg(
            expr("sum(rows) AS rows_read"),
            expr("sum(if(key IS NULL, rows, 0)) AS rows_dropped"),
            expr("count_if(key IS NOT NULL AND held IS NULL) AS inserted"),
            expr("count_if(key IS NOT NULL AND offered > held) AS replaced"),
            expr("count_if(key IS NOT NULL AND offered <= held) AS not_newer"),
        )
        .withColumn("rows_total", F.sum("inserted").over(cumulative_window))
    )


def _run_flows(workspace: Workspace, *flows: FlowSpec) -> DataFrame:
    """Run the flows on unprocessed bronze rows and read the last flow's target table."""
    warehouse = workspace.warehouse(
        external={flows[0].source: workspace.source(flows[0].source)}
    )
    warehouse.load([flow.target for flow in flows], FIRST_RUN)
    return warehouse.read(flows[-1].target)
