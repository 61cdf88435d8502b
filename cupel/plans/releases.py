"""Jobs that publish the whole gold layer to the catalog or roll it back to an earlier time."""

from dataclasses import replace
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cupel.loads.dimensions import roll_back_dimension
from cupel.loads.facts import roll_back_facts
from cupel.loads.merge import upsert
from cupel.loads.named import load_by_name
from cupel.operators.joins import union_by_name, union_with_labels
from cupel.plans.model import FACT, DIMENSION_SPECS, KEYED_FLOWS, UNSTAGED_PAYMENT_FLOW
from cupel.plans.workspace import REPLAY_RUNS, Workspace
from cupel.session import run_in_parallel
from cupel.sources.catalog import (
    literal,
    register_snapshot,
    get_registered_table,
    quote_table_name,
    unregister_table,
)
from cupel.sources.scratch import is_scratch_path, materialize
from cupel.specs import DimensionSpec, FactSpec, FlowSpec, Link

# All sessions in an application share one catalog, so serialize replays to avoid name conflicts.
_CATALOG_LOCK = Lock()


def gold_publish_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    silver: str = "silver",
    gold: str = "gold",
) -> DataFrame:
    """Replay the initial and incremental loads into catalog tables that can be queried with SQL.

    Tables in the ``silver`` schema are merged into those in ``gold``. Returns the gold state after
    each run: every dimension version with its fact count, plus a row of nulls for unmatched facts.
    The table names must be unused, or left over from a replay without ``out_dir``.
    """
    workspace = Workspace(spark, data_dir, out_dir).unused()
    *_, fact = specs = [
        _qualify_table_names(spec, silver, gold) for spec in (*DIMENSION_SPECS, FACT)
    ]
    run_results = []
    with _CATALOG_LOCK:
        _prepare_catalog_names(
            workspace, [name for spec in specs for name in (spec.source, spec.target)]
        )
        for run, batch_filter in REPLAY_RUNS:
            _refresh_silver(workspace, batch_filter, silver)
            load_by_name(spark, specs, run.time, workspace.out_dir)
            usage = {
                link.dimension: _query_version_usage(spark, fact, link)
                for link in fact.links
            }
            result_df = materialize(union_with_labels("table_name", usage))
            run_results.append(result_df.select(lit(run.number).alias("run_no"), "*"))
    return union_by_name(*run_results)


def gold_rollback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    back_to: datetime = datetime(2023, 10, 1),
) -> DataFrame:
    """Undo bad loads by rolling the star schema back to ``back_to`` using only its row timestamps.

    Dimension versions and facts added later are 'removed', versions closed later are 'reopened',
    and older facts are 'unlinked' from removed versions. Returns the affected rows with their
    ``effect``. The rolled-back data can then be redelivered and reloaded. An interrupted job can be
    completed by rerunning it, because facts are rolled back first, while the dimension versions
    they reference still exist.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    dim_tables = {link: workspace.own_copy(link.dimension) for link in FACT.links}
    dim_dfs = {link: table.read() for link, table in dim_tables.items()}
    fact_changes_df = roll_back_facts(
        workspace.own_copy(FACT.target), FACT, dim_dfs, back_to
    )

    def roll_back(link: Link) -> DataFrame:
        changes_df = roll_back_dimension(dim_tables[link], back_to)
        output_columns = (
            "surrogate_key",
            "modified_date",
            "effect",
            "0 AS keys_cleared",
        )
        return changes_df.selectExpr(
            f"{link.business_key} AS business_id", *output_columns
        )

    dim_changes = run_in_parallel(spark, roll_back, FACT.links)
    changes_by_table = {link.dimension: df for link, df in zip(FACT.links, dim_changes)}
    changes_by_table[FACT.target] = fact_changes_df.selectExpr(
        "transaction_id AS business_id", "modified_date", "effect", "keys_cleared"
    )
    return union_with_labels("table_name", changes_by_table)


def _qualify_table_names[Spec: (DimensionSpec, FactSpec)](
    spec: Spec, silver: str, gold: str
) -> Spec:
    spec = replace(
        spec, source=f"{silver}.{spec.source}", target=f"{gold}.{spec.target}"
    )
    if isinstance(spec, DimensionSpec):
        return spec
    links = [replace(link, dimension=f"{gold}.{link.dimension}") for link in spec.links]
    return replace(spec, links=tuple(links))


def _prepare_catalog_names(workspace: Workspace, table_names: list[str]) -> None:
    """Ensure the table names are available and their schemas exist."""
    spark = workspace.spark
    for name in table_names:
        table = get_registered_table(spark, name)
        if spark.catalog.tableExists(name) and not (
            table and is_scratch_path(spark, table.path)
        ):
            raise FileExistsError(
                f"this job starts without tables, and the catalog holds {name}"
            )
    for name in table_names:
        unregister_table(spark, name)
        schema = name.rpartition(".")[0]
        location = literal(f"{workspace.out_dir}/{schema}")
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_table_name(schema)} LOCATION {location}"
        )


def _refresh_silver(workspace: Workspace, batch_filter: str, schema: str) -> None:
    def refresh_table(flow: FlowSpec) -> None:
        table = workspace.table(flow.target)
        batch_df = workspace.refined(flow, batch_filter)
        if flow.keys:
            upsert(table, batch_df, flow.keys, flow.stamp)
        else:
            table.snapshot().publish(batch_df)
        register_snapshot(table.snapshot(), f"{schema}.{flow.target}")

    run_in_parallel(
        workspace.spark, refresh_table, [*KEYED_FLOWS, UNSTAGED_PAYMENT_FLOW]
    )


def _query_version_usage(spark: SparkSession, fact: FactSpec, link: Link) -> DataFrame:
    """Count facts per dimension version using plain SQL, as a catalog user would."""
    return spark.sql(f"""
        SELECT {link.business_key} AS business_id, start_date, end_date, is_active,
               nvl(facts, 0) AS fact_rows
        FROM {quote_table_name(link.dimension)}
        FULL JOIN (
            SELECT {link.key_column} AS surrogate_key, count(*) AS facts
            FROM {quote_table_name(fact.target)} GROUP BY ALL) USING (surrogate_key)""")
