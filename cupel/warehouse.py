"""Table access and landing-to-gold load orchestration for a warehouse on shared storage."""

import logging
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import datetime
from threading import Event
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cupel.functions.times import to_naive_utc, utc_now
from cupel.loads.dimensions import load_dimension_incremental, load_dimension
from cupel.loads.facts import FactLoader, get_active_keys_table
from cupel.run_log import FAILED, SUCCESS, LogEntry, RunLog, extract_load_counts
from cupel.session import preferring
from cupel.sources.catalog import register_snapshot
from cupel.sources.landing import (
    PARALLEL_DISCOVERY_THRESHOLD_KEY,
    SMALL_FILE_SETTINGS,
    get_source_dir,
)
from cupel.sources.readers import ParquetSource, Source
from cupel.sources.storage import Storage
from cupel.sources.versioned import Snapshot, Step, VersionedTable
from cupel.specs import (
    DimensionSpec,
    FactSpec,
    FlowSpec,
    SourceSpec,
    TableSpec,
    WarehouseSpec,
)
from cupel.streaming.ingest import read_bronze_stream, build_bronze_schema
from cupel.streaming.refine import RunningFlow, start_flow
from cupel.streaming.runner import (
    StreamingQueryGroup,
    await_progress_reports,
    start_append_stream,
    start_foreach_batch,
)
from cupel.streaming.sizes import SinkRowCounter

log = logging.getLogger(__name__)

Metrics = dict[str, int]


@dataclass(frozen=True)
class Run:
    """A pipeline run. Bronze rows get its number and time; dimension versions start at its time."""

    number: int
    time: datetime


class LoadFailed(RuntimeError):
    """Raised when a table load fails. The table is unchanged and the run can be resumed."""

    def __init__(self, table: str):
        super().__init__(f"the load of {table} failed")
        self.table = table


class Warehouse:
    """Manages the tables defined by ``spec``, stored at ``<root>/<layer>/<table>``.

    Files arrive in ``<landing>/src=<source>``, under the root by default. ``external`` maps table
    names used in the specs to tables stored elsewhere. Independent tables are loaded in parallel
    unless ``one_at_a_time`` is set. A backlog is ingested ``files_per_batch`` files at a time, so
    only that batch is reprocessed after a failure. If ``gold_schema`` is set, each gold table is
    registered under its own name in that catalog schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: WarehouseSpec,
        root: str,
        *,
        landing: str | None = None,
        external: Mapping[str, Source] | None = None,
        one_at_a_time: bool = False,
        files_per_batch: int = 100_000,
        gold_schema: str | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.root = root
        self.landing = landing or f"{root}/landing"
        self.external = dict(external or {})
        self.one_at_a_time = one_at_a_time
        self.files_per_batch = files_per_batch
        self.gold_schema = gold_schema
        self.run_log = RunLog(spark, f"{root}/run_log")

    def path(self, name: str) -> str:
        return f"{self.root}/{self.spec.table(name).layer}/{name}"

    def progress(self, name: str) -> str:
        """Return the checkpoint directory of the stream that writes to a table."""
        return f"{self.root}/progress/{name}"

    def table(self, name: str) -> Source | VersionedTable:
        if name in self.external:
            return self.external[name]
        match self.spec.table(name):
            case SourceSpec() as source:
                schema = build_bronze_schema(source)
            case FlowSpec(keys=()) as flow:
                schema = flow.shape(self.table(flow.source).empty()).schema
            case _:
                return VersionedTable(self.spark, self.path(name))
        return ParquetSource(self.spark, self.path(name), schema)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def exists(self, name: str) -> bool:
        """Return whether the table is external or has been created by a load."""
        table = self.table(name)
        if isinstance(table, VersionedTable):
            return table.snapshot().exists
        return name in self.external or Storage(self.spark, self.root).exists(
            self.path(name)
        )

    def create_views(self, layer: str | None = None) -> None:
        """Register temp views for ``run_log`` and the current state of each existing table."""
        self.run_log.read().createOrReplaceTempView("run_log")
        for name in filter(self.exists, self.spec.names(layer)):
            self.read(name).createOrReplaceTempView(name)

    def unused_folders(self, keep: int) -> list[str]:
        """List the folders that can be deleted while retaining ``keep`` recent versions per table."""
        tables = []
        for spec in self._own(self.spec.names()):
            if isinstance(table := self.table(spec.target), VersionedTable):
                tables.append(table)
            if isinstance(spec, FactSpec):
                tables += [get_active_keys_table(table, link) for link in spec.links]
        return [folder for table in tables for folder in table.unused_folders(keep)]

    def run(
        self, run_time: datetime | None = None, names: Collection[str] | None = None
    ) -> dict[str, Metrics]:
        """Incrementally load the named tables (default: all) and record each load in the run log.

        Returns the metrics for each table. On failure, starts no further loads and raises
        :class:`LoadFailed` once those in progress have finished.
        """
        run_time = to_naive_utc(run_time) if run_time else utc_now()
        last_run = self.run_log.last_run()
        if last_run and run_time <= last_run[0].run_time:
            raise ValueError(
                f"a run must be later than the last one, at {last_run[0].run_time}"
            )
        run = Run(last_run[0].run_no + 1 if last_run else 1, run_time)
        return self._attempt(run, 1, self.spec.names() if names is None else names)

    def resume(self, names: Collection[str] | None = None) -> dict[str, Metrics]:
        """Resume the last run with its original run time, skipping loads that already succeeded."""
        last_run = self.run_log.last_run()
        if not last_run:
            raise ValueError(f"no run has been logged in {self.root}")
        succeeded = {
            entry.target_table for entry in last_run if entry.run_status == SUCCESS
        }
        remaining = set(self.spec.names() if names is None else names) - succeeded
        return self._attempt(
            Run(last_run[0].run_no, last_run[0].run_time),
            last_run[-1].attempt + 1,
            remaining,
        )

    def ingest(self, sources: Collection[str], run: Run) -> dict[str, Metrics]:
        """Load the bronze tables for the named sources. Raises if a source is unknown."""
        return self.load([self.spec.source(name).target for name in sources], run)

    def load(self, names: Collection[str], run: Run) -> dict[str, Metrics]:
        """Load only the named tables, in dependency order, without writing to the run log."""
        return self._in_order(names, lambda spec: self._load(spec, run))

    def start_streams(
        self, names: Collection[str] | None = None, interval: str = "1 minute"
    ) -> StreamingQueryGroup:
        """Start long-running streams for the named bronze and silver tables (default: all).

        Rows ingested this way belong to no run; their timestamp and increasing ``batch_no`` come
        from the clock. While the streams are active, do not pass their target tables to :meth:`run`.
        """
        streams = StreamingQueryGroup()
        streams.until_stopped.enter_context(self._reading_files())
        try:
            for spec in self._streamed(names):
                streams.queries.append(self._start_stream(spec, interval))
        except BaseException:
            streams.stop()
            raise
        return streams

    def drain_streams(self, names: Collection[str] | None = None) -> None:
        """Process any remaining input after the long-running streams have stopped."""
        with self._reading_files():
            for spec in self._streamed(names):
                self._start_stream(spec, None).awaitTermination()

    def _reading_files(self) -> AbstractContextManager:
        """Tune the session for many small files. File listing stays distributed on remote storage."""
        settings = dict(SMALL_FILE_SETTINGS)
        if all(
            Storage(self.spark, path).mounted_path(path)
            for path in (self.landing, self.root)
        ):
            settings[PARALLEL_DISCOVERY_THRESHOLD_KEY] = str(self.files_per_batch)
        return preferring(self.spark, settings)

    def _streamed(self, names: Collection[str] | None) -> list[TableSpec]:
        return self._own(names or self.spec.names("bronze") + self.spec.names("silver"))

    def _start_stream(self, spec: TableSpec, interval: str | None) -> StreamingQuery:
        if isinstance(spec, SourceSpec):
            return self._start_ingestion(spec, None, None, interval)
        if isinstance(spec, FlowSpec):
            return self._start_flow(spec, interval).query
        raise ValueError(f"{spec.target} is loaded by runs, not by a standing stream")

    def _own(self, names: Collection[str]) -> list[TableSpec]:
        """Return the specs of the named tables in declaration order, excluding external tables."""
        managed_names = {self.spec.table(name).target for name in names} - set(
            self.external
        )
        return [spec for spec in self.spec.tables if spec.target in managed_names]

    def _in_order(
        self, names: Collection[str], load_fn: Callable[[TableSpec], Metrics]
    ) -> dict[str, Metrics]:
        failed = Event()

        def load_after_upstream(
            upstream: list[Future], spec: TableSpec
        ) -> Metrics | None:
            wait(upstream)
            try:
                return None if failed.is_set() else load_fn(spec)
            except Exception as error:
                failed.set()
                raise LoadFailed(spec.target) from error

        futures: dict[str, Future] = {}
        max_workers = 1 if self.one_at_a_time else len(self.spec.tables)
        with self._reading_files(), ThreadPoolExecutor(max_workers) as pool:
            for spec in self._own(names):
                upstream = [futures[name] for name in spec.inputs if name in futures]
                task = inheritable_thread_target(self.spark)(load_after_upstream)
                futures[spec.target] = pool.submit(task, upstream, spec)
        return {name: future.result() for name, future in futures.items()}

    def _attempt(
        self, run: Run, attempt: int, names: Collection[str]
    ) -> dict[str, Metrics]:
        run_id = uuid4().hex

        def load_and_log(spec: TableSpec) -> Metrics:
            start_time = utc_now()

            def write_log_entry(run_status: str, **extra_fields) -> None:
                entry = LogEntry(
                    run_no=run.number,
                    run_time=run.time,
                    attempt=attempt,
                    run_id=run_id,
                    job_id=self.spec.name,
                    task_key=f"load_{spec.target}",
                    target_table=spec.target,
                    compute_name=self.spark.sparkContext.applicationId,
                    period_start_time=start_time,
                    period_end_time=utc_now(),
                    run_status=run_status,
                    **extra_fields,
                )
                self.run_log.append(entry)

            try:
                metrics, row_count = self._load_and_measure(spec, run)
            except Exception as error:
                write_log_entry(FAILED, error_text=f"{type(error).__name__}: {error}")
                raise
            write_log_entry(
                SUCCESS,
                record_count=row_count,
                figures=metrics,
                **extract_load_counts(metrics),
            )
            return metrics | {"rows_total": row_count}

        return self._in_order(names, load_and_log)

    def _load_and_measure(self, spec: TableSpec, run: Run) -> tuple[Metrics, int]:
        """Load a table and return the metrics and its new row count, avoiding a full scan."""
        table = self.table(spec.target)
        if isinstance(table, VersionedTable):
            return self._load(spec, run), table.snapshot().row_count()
        row_counter = SinkRowCounter(table)
        count_before = row_counter.rows()
        metrics = self._load(spec, run)
        return metrics, row_counter.note(
            count_before + extract_load_counts(metrics)["rows_added"]
        )

    def _load(self, spec: TableSpec, run: Run) -> Metrics:
        match spec:
            case SourceSpec():
                reports = await_progress_reports(
                    self._start_ingestion(spec, run.number, run.time)
                )
                metrics = {"rows_read": sum(report.numInputRows for report in reports)}
            case FlowSpec():
                metrics = self._start_flow(spec).finish()
            case DimensionSpec():
                metrics = self._load_dimension(spec, run.time)
            case FactSpec():
                metrics = self._load_fact(spec)
        if spec.layer != "gold":
            log.info("%s: %s", spec.target, metrics)
        elif self.gold_schema:
            register_snapshot(
                self.table(spec.target).snapshot(), f"{self.gold_schema}.{spec.target}"
            )
        return metrics

    def _start_ingestion(
        self,
        source: SourceSpec,
        batch_no: int | None,
        run_time: datetime | None,
        interval: str | None = None,
    ) -> StreamingQuery:
        source_dir = get_source_dir(self.landing, source.name)
        name = source.target
        bronze_df = read_bronze_stream(
            self.spark, source, source_dir, batch_no, run_time, self.files_per_batch
        )
        return start_append_stream(
            bronze_df, self.path(name), self.progress(name), interval
        )

    def _start_flow(self, flow: FlowSpec, interval: str | None = None) -> RunningFlow:
        source_df = self.table(flow.source).stream()
        name = flow.target
        return start_flow(
            flow, source_df, self.path(name), self.progress(name), interval
        )

    def _load_dimension(self, spec: DimensionSpec, run_time: datetime) -> Metrics:
        source = self.table(spec.source)
        target = self.table(spec.target)
        if isinstance(source, VersionedTable):
            return load_dimension_incremental(target, source, spec, run_time)
        source_df = source.read()
        return {
            "rows_read": source_df.count(),
            **load_dimension(target, source_df, spec, run_time),
        }

    def _load_fact(self, spec: FactSpec) -> Metrics:
        source = self.table(spec.source)
        dimensions = {
            link.dimension: self._versions(link.dimension) for link in spec.links
        }
        loader = FactLoader(self.table(spec.target), spec, dimensions)
        batch_metrics: list[Metrics] = []

        def merge_batch(batch_df: DataFrame, offset: Step) -> None:
            batch_metrics.append(
                {"rows_read": batch_df.count(), **loader.merge(batch_df, offset)}
            )

        start_foreach_batch(
            source.stream(), merge_batch, self.progress(spec.target)
        ).awaitTermination()
        if not batch_metrics:
            # Even with no new facts, a late-arriving dimension row may resolve unmatched ones.
            batch_metrics.append({"rows_read": 0, **loader.merge(source.empty())})
        return {
            name: sum(metrics[name] for metrics in batch_metrics)
            for name in batch_metrics[0]
        }

    def _versions(self, name: str) -> DataFrame | Snapshot:
        table = self.table(name)
        return table.snapshot() if isinstance(table, VersionedTable) else table.read()
