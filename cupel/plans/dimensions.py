"""Jobs that load the gold SCD Type 2 dimensions."""

import logging
from dataclasses import replace
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr

from cupel.loads.dimensions import (
    expire_missing_keys,
    load_dimension_incremental,
    load_dimension,
)
from cupel.loads.merge import upsert
from cupel.operators.history import VERSION_COLUMNS, classify_changes
from cupel.operators.joins import union_with_labels
from cupel.operators.summaries import create_literal_df
from cupel.plans.model import (
    CARD_DIMENSION,
    CARD_PAYMENTS,
    CUSTOMER_DIMENSION,
    DIMENSION_SPECS,
    MERCHANT_FLOW,
    MERCHANT_DIMENSION,
    merchant_rows,
)
from cupel.plans.workspace import (
    FIRST_RUN,
    FULL_EXTRACT_FILTER,
    REPLAY_RUNS,
    SECOND_RUN,
    Workspace,
)
from cupel.session import run_in_parallel
from cupel.sources.versioned import VersionedTable
from cupel.specs import DimensionSpec

log = logging.getLogger(__name__)

OUTLET_DIMENSION = replace(
    MERCHANT_DIMENSION, target="dim_outlets", keys=("merchant_id", "merchant_city")
)


def gold_dim_first_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = FIRST_RUN.time,
) -> DataFrame:
    """Run the initial load of the customer dimension, with one active version per customer.

    Each version gets a surrogate key and an open-ended validity interval starting at ``run_time``.
    If the table already exists, this merges into it and writes nothing when there are no changes.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    spec = CUSTOMER_DIMENSION
    return _merge_and_read(
        workspace.table(spec.target), _read_source(workspace, spec), spec, run_time
    )


def gold_dim_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = FIRST_RUN.time,
) -> DataFrame:
    """Merge the latest customer records into the customer dimension and return all versions.

    If a customer's latest record is newer than the active version and differs from it, that version
    expires at ``run_time`` and a new one starts. Customers missing from the source are unchanged.
    """
    return _merge_into_existing(
        Workspace(spark, data_dir, out_dir), CUSTOMER_DIMENSION, run_time
    )


def gold_dim_cards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = FIRST_RUN.time,
) -> DataFrame:
    """Merge the latest card records into the card dimension and return all versions.

    Months are compared as dates, so ``2/26`` and ``02/2026`` are equal. Otherwise this follows
    the same rules as :func:`gold_dim_customers`.
    """
    return _merge_into_existing(
        Workspace(spark, data_dir, out_dir), CARD_DIMENSION, run_time
    )


def gold_dim_merchants(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = FIRST_RUN.time,
) -> DataFrame:
    """Merge merchants derived from transactions into their dimension and return all versions.

    A merchant's attributes come from its most recently loaded transaction. Otherwise this follows
    the same rules as :func:`gold_dim_customers`.
    """
    return _merge_into_existing(
        Workspace(spark, data_dir, out_dir), MERCHANT_DIMENSION, run_time
    )


def gold_dims_from_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all declared dimensions from the full extract, then merge the incremental batches.

    Returns one row per run and dimension, with counts of source rows, expired and appended
    versions, unchanged source rows and total rows after the load.
    """
    workspace = Workspace(spark, data_dir, out_dir).unused()
    warehouse = workspace.warehouse()

    def replay_loads(spec: DimensionSpec) -> list[tuple]:
        flow = CARD_PAYMENTS.table(spec.source)
        summary_rows = []
        silver = warehouse.table(spec.source)
        gold = warehouse.table(spec.target)
        for run, batch_filter in REPLAY_RUNS:
            upsert(silver, workspace.refined(flow, batch_filter), flow.keys, flow.stamp)
            metrics = load_dimension_incremental(gold, silver, spec, run.time)
            source_count = silver.read().count()
            appended = metrics["appended"]
            counts = (
                source_count,
                metrics["expired"],
                appended,
                source_count - appended,
                gold.read().count(),
            )
            summary_rows.append((run.number, spec.target, *counts))
        return summary_rows

    schema = """
        run_no int, table_name string, source_rows long, expired long, appended long,
        unchanged long, rows_total long"""
    return create_literal_df(
        spark,
        list(chain(*run_in_parallel(spark, replay_loads, DIMENSION_SPECS))),
        schema,
    )


def scd2_composite_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD2 outlet dimension with a composite key of merchant ID and city.

    Loads the full extract, then the incremental batches. A chain operates in many cities under one
    ID, so keying by ID alone would record constant location changes. Transactions with a null city
    are excluded.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    spec = OUTLET_DIMENSION
    table = workspace.table(spec.target)
    load_dimension(
        table,
        workspace.refined(MERCHANT_FLOW, FULL_EXTRACT_FILTER),
        spec,
        FIRST_RUN.time,
    )
    return _merge_and_read(
        table, workspace.refined(MERCHANT_FLOW), spec, SECOND_RUN.time
    )


def scd2_added_column(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = FIRST_RUN.time,
) -> DataFrame:
    """Evolve the merchant dimension's schema to track the payment channel.

    The new column is null in existing versions, so any merchant with a channel counts as changed.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    spec = MERCHANT_DIMENSION
    source = merchant_rows(workspace.read("bronze_transactions"), "use_chip")
    return _merge_and_read(workspace.own_copy(spec.target), source, spec, run_time)


def scd2_close_absent(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = FIRST_RUN.time,
) -> DataFrame:
    """Treat the bronze cards as a full extract and expire the versions of cards missing from it.

    A regular merge never does this, because absence from an incremental batch does not imply
    deletion. Returns all versions, with ``closed_now`` flagging those expired by this call.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    spec = CARD_DIMENSION
    table = workspace.own_copy(spec.target)
    expired = expire_missing_keys(table, workspace.read("bronze_cards"), spec, run_time)
    closed_now = expr("change <=> 'closed'" if expired else "false").alias("closed_now")
    versions = table.snapshot().read_with_notes()
    return versions.select("surrogate_key", "card_id", *VERSION_COLUMNS[1:], closed_now)


def scd2_change_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the customer merge, classifying each ID as new, changed, touched, late or absent.

    Writes nothing and logs the number of IDs in each class.
    """
    changes = _classify_source_changes(Workspace(spark, data_dir), CUSTOMER_DIMENSION)
    counts = dict(changes.groupBy("change_class").count().collect())
    log.info("%s: a merge would find %s", CUSTOMER_DIMENSION.target, counts)
    return changes


def scd2_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run all dimension merges, counting IDs per change class and how many differ from gold.

    Differing IDs in the 'late' class are late-arriving changes that the merge will ignore.
    """
    workspace = Workspace(spark, data_dir)
    changes = {
        spec.target: _classify_source_changes(workspace, spec).drop(*spec.keys)
        for spec in DIMENSION_SPECS
    }
    return (
        union_with_labels("table_name", changes)
        .groupBy("table_name", "change_class")
        .agg(count("*").alias("ids"), count_if("differs").alias("differing_ids"))
    )


def _read_source(workspace: Workspace, spec: DimensionSpec) -> DataFrame:
    return workspace.refined(CARD_PAYMENTS.table(spec.source))


def _classify_source_changes(workspace: Workspace, spec: DimensionSpec) -> DataFrame:
    return classify_changes(
        workspace.read(spec.target), _read_source(workspace, spec), spec
    )


def _merge_into_existing(
    workspace: Workspace, spec: DimensionSpec, run_time: datetime
) -> DataFrame:
    return _merge_and_read(
        workspace.own_copy(spec.target), _read_source(workspace, spec), spec, run_time
    )


def _merge_and_read(
    table: VersionedTable, source: DataFrame, spec: DimensionSpec, run_time: datetime
) -> DataFrame:
    load_dimension(table, source, spec, run_time)
    return table.read().select(*source.columns, *VERSION_COLUMNS)
