"""Audit log of warehouse loads, also used to resume interrupted runs."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cupel.sources.readers import create_file_stream_reader
from cupel.sources.storage import Storage

SUCCESS = "SUCCESS"
FAILED = "FAILED"

_SCHEMA = """
    run_no int, run_time timestamp_ntz, attempt int, run_id string, job_id string, task_key string,
    target_table string, compute_name string, period_start_time timestamp_ntz,
    period_end_time timestamp_ntz, run_status string, record_count bigint, error_text string,
    records_processed bigint, rows_added bigint, rows_replaced bigint, rows_dropped bigint,
    figures string
"""
COUNT_COLUMNS = ("records_processed", "rows_added", "rows_replaced", "rows_dropped")
_TIMESTAMP_COLUMNS = ("run_time", "period_start_time", "period_end_time")


@dataclass(frozen=True)
class LogEntry:
    """A single attempt to load a table.

    ``record_count`` is the table's row count after the load. :data:`COUNT_COLUMNS` are the standard
    metrics shared by every layer, and ``figures`` holds metrics specific to the load type.
    """

    run_no: int
    run_time: datetime
    attempt: int
    run_id: str
    job_id: str
    task_key: str
    target_table: str
    compute_name: str
    period_start_time: datetime
    period_end_time: datetime
    run_status: str
    record_count: int | None = None
    error_text: str | None = None
    records_processed: int | None = None
    rows_added: int | None = None
    rows_replaced: int | None = None
    rows_dropped: int | None = None
    figures: dict[str, int] = field(default_factory=dict)


def extract_load_counts(metrics: Mapping[str, int]) -> dict[str, int]:
    """Map load-specific metrics to the standard :data:`COUNT_COLUMNS`."""
    rows_read = metrics["rows_read"]
    rows_dropped = metrics.get("rows_dropped", 0)
    rows_added = metrics.get(
        "inserted", metrics.get("appended", rows_read - rows_dropped)
    )
    rows_replaced = metrics.get("replaced", metrics.get("expired", 0))
    return dict(
        zip(
            COUNT_COLUMNS,
            (rows_read, rows_added, rows_replaced, rows_dropped),
            strict=True,
        )
    )


class RunLog:
    """An append-only table with one JSON file per entry.

    Writes do not launch a Spark job, so failures are recorded even if no executors are available.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._storage = Storage(spark, path)

    def append(self, entry: LogEntry) -> None:
        relative_path = (
            f"run-{entry.run_no:010d}/{entry.attempt:04d}-{entry.target_table}.json"
        )
        entry_json = json.dumps(asdict(entry), default=datetime.isoformat)
        self._storage.create_text(f"{self.path}/{relative_path}", entry_json)

    def read(self) -> DataFrame:
        """Read all entries. ``figures`` is a JSON string, as Spark cannot compare map columns."""
        self._storage.make_folder(self.path)
        return self.spark.read.json(self.path, _SCHEMA, recursiveFileLookup=True)

    def stream(self) -> DataFrame:
        self._storage.make_folder(self.path)
        return create_file_stream_reader(self.spark, _SCHEMA).json(
            self.path, recursiveFileLookup=True
        )

    def last_run(self) -> list[LogEntry]:
        """Return the entries of the latest run in ascending attempt order."""
        run_dir = self._storage.last_name(f"{self.path}/run-*")
        file_names = (
            self._storage.names(f"{self.path}/{run_dir}/*.json") if run_dir else []
        )
        return [self._entry(f"{self.path}/{run_dir}/{name}") for name in file_names]

    def _entry(self, path: str) -> LogEntry:
        record = json.loads(self._storage.read_text(path))
        return LogEntry(
            **record
            | {
                name: datetime.fromisoformat(record[name])
                for name in _TIMESTAMP_COLUMNS
            }
        )


@dataclass(frozen=True)
class TaskRuns:
    """Adapter that exposes a :class:`RunLog` in the scheduler log schema the monitors expect.

    All attempts of a run use its run number as ``run_id``, and ``record_count`` is the number of
    records processed by a load.
    """

    log: RunLog

    @property
    def path(self) -> str:
        return self.log.path

    def read(self) -> DataFrame:
        return self._converted(self.log.read())

    def stream(self) -> DataFrame:
        return self._converted(self.log.stream())

    @staticmethod
    def _converted(entries_df: DataFrame) -> DataFrame:
        column_overrides = {
            "run_id": expr("bigint(run_no)"),
            "record_count": col("records_processed"),
        }
        return entries_df.withColumns(column_overrides).drop(
            "run_no", "run_time", *COUNT_COLUMNS, "figures"
        )
