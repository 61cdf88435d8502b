"""DuckDB reference queries for the monitoring reports."""

from cupel.plans.shared_sql import MONTH, TOTAL_AMOUNT

_LOG = "(SELECT DISTINCT * FROM task_runs)"
_DURATION_MICROS = "(epoch_us(period_end_time) - epoch_us(period_start_time))"

RECENT_ATTEMPTS = f"""
    SELECT *, {_DURATION_MICROS} / 1e6 AS duration_seconds FROM {_LOG}
    WHERE period_start_time >= TIMESTAMP '2024-09-23' AND period_start_time < TIMESTAMP '2024-09-30'
"""

TABLE_STATUS = f"""
    SELECT target_table, count(*) AS attempts, count(*) FILTER (run_status = 'FAILED') AS failures,
           coalesce(sum(record_count) FILTER (run_status = 'SUCCESS'), 0)::BIGINT AS records_loaded,
           max(period_start_time) FILTER (run_status = 'SUCCESS') AS last_success,
           max(period_start_time) AS last_start,
           last(run_status ORDER BY period_start_time, run_id, attempt, run_status NULLS FIRST)
               AS last_status
    FROM {_LOG} WHERE target_table IS NOT NULL GROUP BY target_table
"""

JOB_RUNS = f"""
    WITH judged AS (
        SELECT *, count(*) FILTER (run_status = 'SUCCESS')
                      OVER (PARTITION BY job_id, run_id, task_key) = 0 AS unsettled
        FROM {_LOG})
    SELECT job_id, run_id, min(period_start_time) AS started_at, max(period_end_time) AS ended_at,
           count(DISTINCT task_key) AS tasks, count(*) AS attempts,
           coalesce(sum(record_count) FILTER (run_status = 'SUCCESS'), 0)::BIGINT AS records_loaded,
           CASE WHEN count(*) FILTER (unsettled AND run_status = 'FAILED') > 0 THEN 'FAILED'
                WHEN count(*) FILTER (unsettled) > 0 THEN 'UNFINISHED'
                ELSE 'SUCCESS' END AS outcome
    FROM judged GROUP BY job_id, run_id
"""

FAILURE_STREAKS = f"""
    WITH counted AS (
        SELECT *, run_status = 'FAILED' AS failed,
               count(*) FILTER (run_status = 'SUCCESS') OVER (
                   PARTITION BY job_id, task_key
                   ORDER BY period_start_time, run_id, attempt, run_status
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS successes_before
        FROM {_LOG} WHERE run_status IN ('SUCCESS', 'FAILED'))
    SELECT job_id, task_key,
           (row_number() OVER (PARTITION BY job_id, task_key ORDER BY successes_before))::INT
               AS spell_no,
           count(*) FILTER (failed) AS failures,
           min(period_start_time) FILTER (failed) AS first_failure,
           max(period_start_time) FILTER (failed) AS last_failure,
           min(period_start_time) FILTER (NOT failed) AS recovered_at
    FROM counted GROUP BY job_id, task_key, successes_before HAVING bool_or(failed)
"""

CLUSTER_USAGE = f"""
    WITH ran AS (SELECT * FROM {_LOG} WHERE period_end_time > period_start_time),
    loaded AS (
        SELECT *, (SELECT count(*) FROM ran other
                   WHERE other.compute_name IS NOT DISTINCT FROM own.compute_name
                     AND other.period_start_time <= own.period_start_time
                     AND other.period_end_time > own.period_start_time) AS at_once
        FROM ran own)
    SELECT compute_name, period_start_time::DATE AS start_day, count(*) AS attempts,
           sum({_DURATION_MICROS})::BIGINT / 1e6 AS busy_seconds, max(at_once) AS peak_tasks
    FROM loaded GROUP BY ALL
"""

VOLUME_OUTLIERS = f"""
    WITH judged AS (
        SELECT job_id, task_key, run_id, attempt, period_start_time, record_count,
               quantile_disc(record_count, 0.5) OVER earlier AS usual_count
        FROM {_LOG} WHERE run_status = 'SUCCESS' AND record_count IS NOT NULL
        WINDOW earlier AS (PARTITION BY job_id, task_key
                           ORDER BY period_start_time, run_id, attempt, record_count
                           ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
        QUALIFY count(*) OVER earlier = 7)
    SELECT *, CASE WHEN record_count > 3::HUGEINT * usual_count THEN 'high'
                   WHEN 3::HUGEINT * record_count < usual_count THEN 'low' END AS direction
    FROM judged WHERE direction IS NOT NULL
"""

DELAYS_PER_BATCH = f"""
    SELECT batch_no, {MONTH} AS transaction_month, count(*) AS row_count,
           min(loaded_at::DATE - transaction_date::DATE)::INT AS min_delay_days,
           max(loaded_at::DATE - transaction_date::DATE)::INT AS max_delay_days,
           {TOTAL_AMOUNT} AS total_amount
    FROM bronze_transactions GROUP BY ALL
"""

ERROR_RATES = f"""
    WITH numbered AS (
        SELECT row_number() OVER () AS row_no, {MONTH} AS transaction_month, use_chip, errors,
               count(*) OVER (PARTITION BY {MONTH}, use_chip) AS channel_rows
        FROM bronze_transactions),
    pieces AS (SELECT *, trim(unnest(string_split(errors, ',')), ' ') AS fault FROM numbered)
    SELECT transaction_month, use_chip, fault, count(DISTINCT row_no) AS row_count, channel_rows,
           row_count / channel_rows AS fault_rate
    FROM pieces WHERE fault <> '' GROUP BY transaction_month, use_chip, fault, channel_rows
"""
