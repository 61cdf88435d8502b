"""End-to-end warehouse runs, from archived JSON files to the star schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cupel.operators.facts import join_dimensions
from cupel.plans.model import CARD_LINK, CUSTOMER_LINK, FACT, MERCHANT_LINK
from cupel.plans.workspace import FIRST_RUN, REPLAY_RUNS, SECOND_RUN, Workspace
from cupel.run_log import COUNT_COLUMNS
from cupel.sources.landing import restore_landing_files
from cupel.specs import Link
from cupel.warehouse import Warehouse


def warehouse_first_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build all twelve tables in one run and return the facts with their dimension attributes.

    The archived files are restored to the landing directories and ingested by a regular run.
    Use this job to rebuild a warehouse from scratch.
    """
    workspace = Workspace(spark, data_dir, out_dir).unused()
    warehouse = workspace.warehouse()
    restore_landing_files(workspace.read("landing_files"), warehouse.landing)
    warehouse.run(FIRST_RUN.time)

    dimension_columns = {
        CUSTOMER_LINK: ["credit_score"],
        CARD_LINK: ["card_brand", "expires"],
        MERCHANT_LINK: ["merchant_city", "mcc"],
    }
    return _join_star_schema(warehouse, dimension_columns)


def warehouse_second_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full load and then the incremental load, preserving history and foreign keys.

    Returns the facts with the start date and active flag of each referenced dimension version.
    """
    warehouse = _replay_runs(Workspace(spark, data_dir, out_dir).unused())
    entities = {link: link.key_column.removesuffix("_sk") for link in FACT.links}
    dimension_columns = {
        link: (f"start_date AS {entity}_since", f"is_active AS {entity}_active")
        for link, entity in entities.items()
    }
    version_columns = [
        f"{entity}_{suffix}"
        for suffix in ("since", "active")
        for entity in entities.values()
    ]
    joined_df = _join_star_schema(warehouse, dimension_columns)
    return joined_df.select(
        *joined_df.drop(*FACT.key_columns, *version_columns).columns, *version_columns
    )


def warehouse_records_processed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a full load, an incremental load and a load with no new files, and return the run log.

    ``records_processed`` counts a load's new source rows, or their distinct keys for a dimension.
    The other counts cover rows added, keys updated or versions expired, and rows that failed
    validation. Unlike total table size, these make an empty or duplicated batch easy to spot.
    """
    warehouse = _replay_runs(Workspace(spark, data_dir, out_dir).unused())
    warehouse.run(SECOND_RUN.time + (SECOND_RUN.time - FIRST_RUN.time))
    output_columns = (
        "run_no",
        "target_table AS table_name",
        "run_time",
        "run_status",
        *COUNT_COLUMNS,
    )
    return warehouse.run_log.read().selectExpr(*output_columns)


def _replay_runs(workspace: Workspace) -> Warehouse:
    warehouse = workspace.warehouse()
    for run, batch_filter in REPLAY_RUNS:
        restore_landing_files(
            workspace.read("landing_files").where(batch_filter), warehouse.landing
        )
        warehouse.run(run.time)
    return warehouse


def _join_star_schema(
    warehouse: Warehouse, dimension_columns: Mapping[Link, Sequence[str]]
) -> DataFrame:
    dimension_dfs = {link: warehouse.read(link.dimension) for link in dimension_columns}
    return join_dimensions(
        warehouse.read(FACT.target), dimension_dfs, dimension_columns
    )
