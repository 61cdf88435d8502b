"""Build failure alerts from a task log stream. Alerts are only written to a table, not sent."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr

from cupel.loads.merge import merge_aggregates, refresh_derived_table
from cupel.sources.versioned import Step, VersionedTable

_RUN_KEYS = ["job_id", "run_id"]
_ATTEMPT_KEYS = [*_RUN_KEYS, "task_key", "attempt"]


@dataclass(frozen=True)
class FailureAlerts:
    """Maintains one row in ``alerts`` for each job run with a failed task.

    ``outcomes`` stores the result of every attempt because log events can arrive out of order:
    a task's successful retry may be reported before the failure it resolved.
    """

    outcomes: VersionedTable
    alerts: VersionedTable

    def __call__(self, log_df: DataFrame, step: Step) -> None:
        completed_df = log_df.where("run_status IN ('SUCCESS', 'FAILED')").selectExpr(
            *_ATTEMPT_KEYS,
            "if(run_status = 'FAILED', period_start_time, NULL) AS failed_at",
            "run_status = 'SUCCESS' AS succeeded",
        )
        measures = {"failed_at": F.min, "succeeded": bool_or}
        state = merge_aggregates(
            self.outcomes,
            completed_df,
            _ATTEMPT_KEYS,
            measures,
            bucket_by=_RUN_KEYS,
            step=step,
        )
        refresh_derived_table(
            self.alerts,
            state,
            completed_df.select(*_RUN_KEYS),
            _build_alerts,
            bucket_by=_RUN_KEYS,
            step=step,
        )


def _build_alerts(outcomes: DataFrame) -> DataFrame:
    tasks_df = outcomes.groupBy(*_RUN_KEYS, "task_key").agg(
        F.min("failed_at").alias("failed_at"),
        count("failed_at").alias("failures"),
        bool_or("succeeded").alias("succeeded"),
    )
    return (
        tasks_df.where("failures > 0")
        .groupBy(*_RUN_KEYS)
        .agg(
            F.min("failed_at").alias("first_failure"),
            F.sum("failures").alias("failed_attempts"),
            count("*").alias("failed_tasks"),
            expr("count_if(NOT succeeded) AS unresolved_tasks"),
        )
    )
