"""Bronze ingestion jobs. Input files come from the ``landing_files`` archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, when

from cupel.operators.joins import union_by_name
from cupel.plans.model import CARD_PAYMENTS, CARDS, TRANSACTIONS, USERS
from cupel.plans.workspace import FIRST_RUN, REPLAY_RUNS, Workspace
from cupel.sources.landing import restore_landing_files
from cupel.sources.readers import read_parquet_path
from cupel.specs import SourceSpec


def bronze_ingest_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest new customer files and return the flattened, typed bronze rows.

    One row per record, including duplicates. Dollar signs and thousands separators are stripped
    from numbers; values that still cannot be parsed become null.
    """
    return _ingest(Workspace(spark, data_dir, out_dir), USERS)


def bronze_ingest_cards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest new card files and return the flattened, typed bronze rows.

    One row per record, including duplicates. Flags such as ``YES`` are parsed as booleans and the
    credit limit as a number; the two month columns remain strings until silver.
    """
    return _ingest(Workspace(spark, data_dir, out_dir), CARDS)


def bronze_ingest_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest new transaction files and return the flattened, typed bronze rows.

    One row per record, plus an all-null row for each malformed file, so bad files neither fail the
    load nor go unnoticed. The not-null key rules in silver drop those rows.
    """
    return _ingest(Workspace(spark, data_dir, out_dir), TRANSACTIONS)


def bronze_ingest_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sources: Sequence[str] = ("cards", "users", "transactions"),
) -> DataFrame:
    """Run a full load and then an incremental load of the sources, and report what each added.

    One row per source and run, with the rows added and the resulting row count and maximum id.
    """
    specs = [CARD_PAYMENTS.source(name) for name in sources]
    workspace = Workspace(spark, data_dir, out_dir)
    warehouse = workspace.warehouse()
    archive = workspace.read("landing_files").where(col("src").isin(*sources))
    for run, batch_filter in REPLAY_RUNS:
        restore_landing_files(archive.where(batch_filter), warehouse.landing)
        warehouse.ingest(sources, run)
    return union_by_name(
        *[_summarize_growth(warehouse.read(spec.target), spec) for spec in specs]
    )


def newest_rows_check(
    spark: SparkSession, data_dir: str, count: int = 200
) -> DataFrame:
    """Return the bronze transactions with the highest ids, to spot-check that a load has arrived.

    An id-only scan finds the cutoff first, so predicate pushdown lets the full-row scan skip
    nearly all of the data.
    """
    transactions = read_parquet_path(
        spark, Workspace(spark, data_dir).source("bronze_transactions").path
    )
    id_column = col("transaction_id")
    top_ids = transactions.select(id_column).orderBy(id_column.desc()).limit(count)
    (cutoff_id,) = top_ids.agg(
        when(F.count(id_column) == count, F.min(id_column))
    ).first()
    if cutoff_id is not None:
        transactions = transactions.where(id_column >= cutoff_id)
    return transactions.orderBy(transactions.columns, ascending=False).limit(count)


def _ingest(workspace: Workspace, source: SourceSpec) -> DataFrame:
    warehouse = workspace.warehouse()
    restore_landing_files(
        workspace.read("landing_files").where(col("src") == source.name),
        warehouse.landing,
    )
    warehouse.ingest([source.name], FIRST_RUN)
    return warehouse.read(source.target).select(*source.names)


def _summarize_growth(bronze: DataFrame, source: SourceSpec) -> DataFrame:
    run_metrics = [
        expr(f"""named_struct(
            'run_no', {run.number},
            'rows_added', count_if(batch_no = {run.number}),
            'rows_total', count_if(batch_no <= {run.number}),
            'max_id', max(if(batch_no <= {run.number}, {source.names[0]}, NULL)))""")
        for run, _ in REPLAY_RUNS
    ]
    summary = bronze.agg(array(*run_metrics).alias("runs"))
    return summary.select(lit(source.name).alias("src"), inline("runs"))
