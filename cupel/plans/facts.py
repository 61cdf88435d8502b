"""Jobs that load the transaction fact table and maintain its surrogate keys and aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from cupel.functions.money import to_cents, to_dollars
from cupel.functions.times import truncate_to_day
from cupel.loads.dimensions import repair_dimension
from cupel.loads.facts import FactLoader, upsert_facts, remap_facts
from cupel.loads.merge import merge_aggregates
from cupel.operators.facts import (
    missing_key_condition,
    resolve_keys_as_of,
    filter_new_records,
)
from cupel.operators.rules import filter_valid_rows
from cupel.plans.model import CARD_PAYMENTS, FACT, UNSTAGED_PAYMENT_FLOW
from cupel.plans.workspace import Workspace
from cupel.session import run_in_parallel
from cupel.sources.versioned import Step, VersionedTable, sorted_by
from cupel.specs import Link
from cupel.streaming.runner import process_available_batches


def gold_fact_first_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the fact table from valid transactions, using the active dimension versions' keys.

    A surrogate key stays null if its business key has no active version or more than one; the
    latter case is reported. The key lookup never drops or duplicates rows.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    return _merge_and_read(workspace, workspace.table(FACT.target))


def gold_fact_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new transactions into the fact table and backfill missing surrogate keys.

    Existing ids are skipped even if their values differ; use :func:`fact_apply_corrections` to
    update them. Resolved keys are never overwritten, so a fact keeps its original customer version.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    return _merge_and_read(workspace, workspace.own_copy(FACT.target))


def fact_late_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill surrogate keys left null by an interrupted run or a late-arriving dimension row.

    Returns the facts that had missing keys, with the number filled and whether any remain pending.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    table = workspace.own_copy(FACT.target)
    FactLoader(table, FACT, workspace.dimensions()).merge()
    facts = (
        table.snapshot().read_with_notes().drop("inserted").fillna({"keys_filled": 0})
    )
    has_missing_key = expr(missing_key_condition(FACT.links))
    return facts.withColumn("pending", has_missing_key).where(
        "keys_filled > 0 OR pending"
    )


def fact_as_of_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each fact's surrogate keys as of its transaction date instead of its load time.

    The two differ for late-arriving payments. A key is null if no version covers the date, and
    ``keys_moved`` counts the keys that differ from the stored ones. Nothing is written.
    """
    workspace = Workspace(spark, data_dir)
    return resolve_keys_as_of(
        workspace.read(FACT.target), workspace.versions(), "transaction_date"
    )


def fact_apply_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert re-sent and corrected transactions, keeping the latest values for each id.

    Returns one row per id, with ``effect`` set to 'kept', 'inserted', 'resent' (same values) or
    'corrected'.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    source = workspace.refined(UNSTAGED_PAYMENT_FLOW)
    corrected = upsert_facts(workspace.own_copy(FACT.target), source, FACT)
    return (
        corrected.read_with_notes().fillna({"effect": "kept"}).drop(*FACT.key_columns)
    )


def fact_remap_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair all three dimension histories and remap facts that reference removed versions.

    Without remapping, those facts would have orphaned surrogate keys. Returns all facts, each with
    its number of remapped keys.
    """
    workspace = Workspace(spark, data_dir, out_dir)

    def repair_linked_dimension(link: Link) -> DataFrame:
        name = link.dimension
        key_map = workspace.table(f"{link.dimension}_key_map")
        repair_dimension(workspace.own_copy(name), key_map, CARD_PAYMENTS.table(name))
        return key_map.read()

    key_maps = dict(
        zip(FACT.links, run_in_parallel(spark, repair_linked_dimension, FACT.links))
    )
    remapped = remap_facts(workspace.own_copy(FACT.target), FACT, key_maps)
    return remapped.read_with_notes().fillna({"keys_moved": 0})


def daily_totals_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build daily merchant totals from the stored facts, then incrementally merge new transactions.

    Each call processes the bronze rows added since the previous call. Rows are new if their id is
    not in the baseline snapshot of the facts taken at the first build, so fact loads can continue
    in the meantime. A total is 'kept' if it has only baseline rows, 'inserted' if it has only new
    rows, and 'updated' otherwise.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    totals = workspace.table("daily_merchant_totals")
    baseline = workspace.table("facts_first_counted")
    columns = (*FACT.keys, "merchant_id", "transaction_date", "amount")
    if not baseline.snapshot().exists:
        baseline.replace(
            workspace.read(FACT.target).select(*columns), layout=sorted_by(*FACT.keys)
        )
    _add_daily_totals(totals, baseline.read(), Step("stored facts"), new=False)

    def merge_batch(batch: DataFrame, step: Step) -> None:
        _add_daily_totals(
            totals,
            filter_new_records(batch, baseline.read(), FACT.keys),
            step,
            new=True,
        )

    flow = UNSTAGED_PAYMENT_FLOW
    payments = filter_valid_rows(flow.shape(workspace.stream(flow.source)), flow.rules)
    process_available_batches(
        payments.select(*columns),
        merge_batch,
        workspace.progress("daily_merchant_totals"),
    )
    effect_sql = "CASE new_rows WHEN 0 THEN 'kept' WHEN row_count THEN 'inserted' ELSE 'updated' END"
    derived_columns = {"total_amount": to_dollars("cents"), "effect": expr(effect_sql)}
    return totals.read().withColumns(derived_columns).drop("cents", "new_rows")


def _merge_and_read(workspace: Workspace, table: VersionedTable) -> DataFrame:
    FactLoader(table, FACT, workspace.dimensions()).merge(
        workspace.refined(UNSTAGED_PAYMENT_FLOW)
    )
    return table.read()


def _add_daily_totals(
    table: VersionedTable, payments: DataFrame, step: Step, new: bool
) -> None:
    increments = payments.where("transaction_date IS NOT NULL").select(
        "merchant_id",
        truncate_to_day("transaction_date").alias("transaction_day"),
        lit(1).alias("row_count"),
        lit(int(new)).alias("new_rows"),
        to_cents("amount").alias("cents"),
    )
    keys = increments.columns[:2]
    measures = dict.fromkeys(increments.columns[2:], F.sum)
    merge_aggregates(
        table, increments, keys, measures, bucket_by=["transaction_day"], step=step
    )
