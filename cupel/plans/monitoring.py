"""Operational monitoring reports on the scheduler log and ingested batches."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_diff, expr, struct

from cupel.functions.money import sum_dollars
from cupel.functions.times import truncate_to_day, truncate_to_month
from cupel.operators import task_log
from cupel.operators.joins import lookup_join
from cupel.plans.workspace import Workspace

REPORT_TIME = datetime(2024, 9, 30)


def monitor_recent_runs(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME, days: int = 7
) -> DataFrame:
    """List the task attempts in the given number of days before ``now``.

    One row per attempt, with its job, task, time, cluster, status and duration. The duration is
    null if the attempt never reported completion.
    """
    return task_log.get_recent_attempts(
        _read_task_runs(spark, data_dir), now, timedelta(days=days)
    )


def monitor_table_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's latest load status, last success, failures and records processed.

    Check this first when a table looks stale. Only successful loads are included in the record
    count.
    """
    return task_log.get_table_status(_read_task_runs(spark, data_dir))


def monitor_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the timing, attempt count and final status of each job run.

    A failed task that succeeds on retry does not fail the run.
    """
    return task_log.aggregate_job_runs(_read_task_runs(spark, data_dir))


def monitor_failure_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each streak of consecutive task failures and when the task recovered.

    A streak may span several job runs. ``recovered_at`` is null while it is ongoing.
    """
    return task_log.get_failure_streaks(_read_task_runs(spark, data_dir))


def monitor_compute_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the task count, runtime and peak concurrency per cluster and day.

    An attempt is attributed to its start date, but counts towards concurrency for as long as it
    runs. Use the peak to size the cluster.
    """
    return task_log.aggregate_cluster_usage(_read_task_runs(spark, data_dir))


def monitor_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful loads with an unusually high or low record count for their task.

    Empty or duplicated batches raise no error. A load is flagged if its count is more than three
    times, or less than a third of, the median of the previous seven loads.
    """
    return task_log.get_volume_outliers(_read_task_runs(spark, data_dir))


def monitor_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the months affected by each batch and the arrival delay of its rows.

    An old month in the result means its published figures have changed. Negative delays indicate
    clock skew at the source.
    """
    delay_days = date_diff(
        truncate_to_day("loaded_at"), truncate_to_day("transaction_date")
    )
    return (
        Workspace(spark, data_dir)
        .read("bronze_transactions")
        .groupBy(
            "batch_no", truncate_to_month("transaction_date").alias("transaction_month")
        )
        .agg(
            count("*").alias("row_count"),
            F.min(delay_days).alias("min_delay_days"),
            F.max(delay_days).alias("max_delay_days"),
            sum_dollars("amount").alias("total_amount"),
        )
    )


def monitor_transaction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and rate of each transaction error type per month and channel.

    Reads bronze because silver drops the comma-separated ``errors`` column. A transaction counts
    once for each distinct error it lists.
    """
    channel = struct(
        truncate_to_month("transaction_date").alias("transaction_month"), "use_chip"
    )
    # Also count every row under a null fault to compute the channel total in the same pass.
    explode_errors_sql = """explode(array_append(
        array_except(transform(split(nvl(errors, ''), ','), piece -> trim(piece)), array('')),
        string(NULL)))"""
    counts = (
        Workspace(spark, data_dir)
        .read("bronze_transactions")
        .groupBy(channel.alias("channel"), "errors")
        .count()
        .withColumn("fault", expr(explode_errors_sql))
        .groupBy("channel", "fault")
        .agg(F.sum("count").alias("row_count"))
    )
    totals = counts.where("fault IS NULL").selectExpr(
        "channel", "row_count AS channel_rows"
    )
    return lookup_join(
        counts.where("fault IS NOT NULL"), totals, ["channel"], "inner"
    ).selectExpr(
        "channel.*",
        "fault",
        "row_count",
        "channel_rows",
        "row_count / channel_rows AS fault_rate",
    )


def _read_task_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).read("task_runs")
