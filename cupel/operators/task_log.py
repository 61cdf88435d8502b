"""Reports over a log with one row per task attempt.

They support both scheduler logs and the warehouse's own :class:`cupel.run_log.RunLog`. Logs can
contain duplicates, so identical rows are always counted once.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from cupel.functions.times import truncate_to_day, seconds_between, timestamp
from cupel.operators.events import count_concurrent_periods
from cupel.operators.joins import union_by_name
from cupel.operators.sequences import Sequences, following, running_sum
from cupel.operators.skew import find_hot_keys

_TASK_KEYS = ["job_id", "task_key"]
_START = "period_start_time"
_END = "period_end_time"
_ATTEMPT_ORDER = [_START, "run_id", "attempt"]
_SUCCEEDED = "run_status = 'SUCCESS'"
_FAILED = "run_status = 'FAILED'"


def get_recent_attempts(
    log: DataFrame, now: datetime, lookback: timedelta
) -> DataFrame:
    """Return the attempts that started within ``lookback`` before ``now``, with their duration."""
    start = col(_START)
    recent = log.where(
        (start >= timestamp(now - lookback)) & (start < timestamp(now))
    ).distinct()
    return recent.withColumn("duration_seconds", _duration_seconds().cast("double"))


def get_table_status(log: DataFrame) -> DataFrame:
    """Summarize attempts, failures, records loaded, last success and latest status per table."""
    latest = F.max(struct(*_ATTEMPT_ORDER, "run_status"))
    return (
        log.where("target_table IS NOT NULL")
        .distinct()
        .groupBy("target_table")
        .agg(
            expr("count(*) AS attempts"),
            expr(f"count_if({_FAILED}) AS failures"),
            expr(
                f"coalesce(sum(if({_SUCCEEDED}, record_count, 0)), 0) AS records_loaded"
            ),
            expr(f"max(if({_SUCCEEDED}, {_START}, NULL)) AS last_success"),
            latest[_START].alias("last_start"),
            latest["run_status"].alias("last_status"),
        )
    )


def aggregate_job_runs(log: DataFrame) -> DataFrame:
    """Summarize start and end times, tasks, attempts, records loaded and ``outcome`` per job run.

    A task succeeds if any of its attempts does. The run is 'FAILED' if a task failed and never
    succeeded, or else 'UNFINISHED' if a task has reported neither success nor failure.
    """
    attempts = log.distinct()
    tasks = attempts.groupBy("job_id", "run_id", "task_key").agg(
        F.min(_START).alias("started_at"),
        F.max(_END).alias("ended_at"),
        expr("count(*) AS attempts"),
        expr(f"coalesce(sum(if({_SUCCEEDED}, record_count, 0)), 0) AS records_loaded"),
        expr(f"count_if({_SUCCEEDED}) > 0 AS succeeded"),
        expr(f"count_if({_FAILED}) > 0 AS failed"),
    )
    outcome = """
        CASE WHEN bool_and(succeeded) THEN 'SUCCESS'
             WHEN bool_or(failed AND NOT succeeded) THEN 'FAILED'
             ELSE 'UNFINISHED' END AS outcome"""
    return tasks.groupBy("job_id", "run_id").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        count("*").alias("tasks"),
        F.sum("attempts").alias("attempts"),
        F.sum("records_loaded").alias("records_loaded"),
        expr(outcome),
    )


def get_failure_streaks(log: DataFrame) -> DataFrame:
    """Return each task's streaks of consecutive failures, with their recovery times.

    Failures belong to the same streak if they are followed by the same success, or by none.
    """
    completed = log.where(f"{_SUCCEEDED} OR {_FAILED}")
    hot_key_filter = find_hot_keys(completed, _TASK_KEYS)
    streaks = (
        Sequences.of(
            completed.distinct(),
            _TASK_KEYS,
            [*_ATTEMPT_ORDER, "run_status"],
            hot_key_filter,
        )
        .add(recovery=following(when(expr(_SUCCEEDED), struct(*_ATTEMPT_ORDER))))
        .rows()
        .where(_FAILED)
        .groupBy(*_TASK_KEYS, "recovery")
        .agg(
            count("*").alias("failures"),
            F.min(_START).alias("first_failure"),
            F.max(_START).alias("last_failure"),
        )
        .withColumn("ongoing", isnull("recovery"))
    )
    streak_window = Sequences.of(
        streaks, _TASK_KEYS, ["ongoing", "recovery"], hot_key_filter
    )
    numbered = streak_window.add(spell_no=running_sum(lit(1))).rows()
    return numbered.select(
        *_TASK_KEYS,
        col("spell_no").cast("int"),
        "failures",
        "first_failure",
        "last_failure",
        col("recovery")[_START].alias("recovered_at"),
    )


def aggregate_cluster_usage(log: DataFrame) -> DataFrame:
    """Summarize attempts started, total runtime and peak concurrency per cluster and day."""
    executed = log.where(f"{_END} > {_START}")
    cluster_keys = ["compute_name"]
    attempts = executed.distinct()
    concurrency = count_concurrent_periods(
        attempts, cluster_keys, _START, _END, find_hot_keys(executed, cluster_keys)
    )
    starts = attempts.select(
        *cluster_keys, col(_START).alias("moment"), _duration_seconds().alias("seconds")
    )
    return (
        union_by_name(starts, concurrency)
        .groupBy(*cluster_keys, truncate_to_day("moment").alias("start_day"))
        .agg(
            count("seconds").alias("attempts"),
            F.sum("seconds").cast("double").alias("busy_seconds"),
            F.max("running").alias("peak_tasks"),
        )
    )


def get_volume_outliers(
    log: DataFrame, window_size: int = 7, factor: int = 3
) -> DataFrame:
    """Return successful loads with volume above ``baseline * factor`` or below ``baseline / factor``.

    The baseline is the median record count of the task's previous ``window_size`` loads.
    ``window_size`` must be odd.
    """
    loads = log.where(f"{_SUCCEEDED} AND record_count IS NOT NULL")
    output_cols = [*_TASK_KEYS, "run_id", "attempt", _START, "record_count"]
    order_by = [*_ATTEMPT_ORDER, "record_count"]
    hot_key_filter = find_hot_keys(loads, _TASK_KEYS)
    direction = f"""
        CASE WHEN record_count > {factor}BD * usual_count THEN 'high'
             WHEN {factor}BD * record_count < usual_count THEN 'low' END"""
    return (
        Sequences.of(
            loads.distinct().select(*output_cols), _TASK_KEYS, order_by, hot_key_filter
        )
        .recent("earlier", "record_count", window_size)
        .rows()
        .where(size("earlier") == window_size)
        .select(
            *output_cols,
            get(sort_array("earlier"), window_size // 2).alias("usual_count"),
        )
        .withColumn("direction", expr(direction))
        .where("direction IS NOT NULL")
    )


def _duration_seconds() -> Column:
    return seconds_between(_START, _END)
