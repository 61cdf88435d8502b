"""Recovery drills: interrupt a load at its worst moment, and show that the next attempt heals it.

Run them on a new cluster or storage system before trusting it with the real warehouse.
"""

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from cupel.plans.model import CARD_PAYMENTS, TRANSACTIONS
from cupel.plans.workspace import (
    FIRST_RUN,
    FULL_EXTRACT_FILTER,
    INCREMENTAL_FILTER,
    SECOND_RUN,
    Workspace,
)
from cupel.sources.landing import restore_landing_files, parse_file_id, get_source_dir
from cupel.sources.versioned import Snapshot, Step, VersionedTable
from cupel.specs import SourceSpec
from cupel.streaming.ingest import read_bronze_stream
from cupel.streaming.runner import start_foreach_batch
from cupel.warehouse import LoadFailed, Run, Warehouse

log = logging.getLogger(__name__)


class DrillInterruption(RuntimeError):
    """The failure that a drill brings about."""


def bronze_ingest_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stop an ingestion between writing rows and recording them, then start it again.

    Returns, for every file in the final table, the run that loaded it and its number of rows.
    """
    space = Workspace(spark, data_dir, out_dir).unused()
    source = TRANSACTIONS
    warehouse = space.warehouse()
    archive = space.read("landing_files").where(col("src") == source.name)

    restore_landing_files(archive.where(FULL_EXTRACT_FILTER), warehouse.landing)
    warehouse.ingest([source.name], FIRST_RUN)
    restore_landing_files(archive.where(INCREMENTAL_FILTER), warehouse.landing)
    _ingest_and_fail_after_write(warehouse, source, SECOND_RUN)
    warehouse.ingest([source.name], SECOND_RUN)
    warehouse.ingest([source.name], Run(3, SECOND_RUN.time))

    return (
        warehouse.read(source.target)
        .groupBy("source_file", "batch_no")
        .agg(count("*").alias("rows_loaded"))
        .select(parse_file_id("source_file"), "batch_no", "rows_loaded")
        .toDF("file_id", "run_no", "rows_loaded")
    )


def warehouse_resume_with_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    failing: str = "dim_cards",
) -> DataFrame:
    """Let one load of a full run fail midway, resume, and return the log of both attempts.

    The table ``failing`` dies after writing its files and before publishing them. The second
    attempt knows only what is stored, and skips the loads that the log shows as finished.
    """
    space = Workspace(spark, data_dir, out_dir).unused()
    doomed = _FailingWarehouse(spark, space.out_dir, failing)
    restore_landing_files(space.read("landing_files"), doomed.landing)
    try:
        doomed.run(FIRST_RUN.time)
    except LoadFailed as failure:
        if not isinstance(failure.__cause__, DrillInterruption):
            raise
        log.info("%s, as the drill intended", failure)

    recovered = space.warehouse(one_at_a_time=True)
    recovered.resume()
    outcome = ("run_id", "period_start_time", "run_status", "record_count")
    return recovered.run_log.read().selectExpr(
        "attempt", "target_table AS table_name", *outcome
    )


def _ingest_and_fail_after_write(
    warehouse: Warehouse, source: SourceSpec, run: Run
) -> None:
    """Continue the table's stream, and die once the next rows lie in the table's folder."""
    name = source.target
    folder = get_source_dir(warehouse.landing, source.name)

    def write_and_die(batch: DataFrame, _: Step) -> None:
        batch.write.mode("append").parquet(warehouse.path(name))
        raise DrillInterruption(f"rows of {name} are written but not recorded")

    rows = read_bronze_stream(warehouse.spark, source, folder, run.number, run.time)
    try:
        start_foreach_batch(
            rows, write_and_die, warehouse.progress(name)
        ).awaitTermination()
    except StreamingQueryException as failure:
        if DrillInterruption.__name__ not in str(failure):
            raise


class _FailingTable(VersionedTable):
    """Dies after a load has written its files and before they become visible."""

    def record(self, snapshot: Snapshot) -> None:
        raise DrillInterruption(f"rows of {self.path} are written but not recorded")


class _FailingWarehouse(Warehouse):
    """Loads its tables one at a time, up to the versioned table that fails."""

    def __init__(self, spark: SparkSession, root: str, failing: str):
        super().__init__(spark, CARD_PAYMENTS, root, one_at_a_time=True)
        self._failing = failing

    def table(self, name: str):
        if name == self._failing:
            return _FailingTable(self.spark, self.path(name))
        return super().table(name)
