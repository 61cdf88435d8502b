"""DuckDB SQL for the expected final tables of the streaming jobs."""

from cupel.plans.ingestion_sql import typed_records_sql
from cupel.plans.shared_sql import (
    ACTIVE_KEY,
    CUSTOMER_ATTRIBUTES,
    HAS_ALL_IDS,
    OPEN_END,
    PAYMENT_VALUE_COLUMNS,
    DIMENSION_ENTITIES,
    TOTAL_AMOUNT,
    any_differs_sql,
    expand_template,
    hash_key_sql,
    valid_payments_sql,
)

# Exclude modified_date because it depends on wall-clock time.
LANDED_PAYMENTS = f"""
    WITH landed AS ({typed_records_sql("transactions", ", batch_no, arrived_at AS loaded_at")})
    SELECT * EXCLUDE (modified_date, batch_no) FROM {valid_payments_sql("landed")}
"""

DEDUPLICATED_PAYMENTS = f"""
    SELECT * FROM {valid_payments_sql()}
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY batch_no, modified_date, {expand_template("@ NULLS FIRST", PAYMENT_VALUE_COLUMNS)}) = 1
"""

STREAMED_CUSTOMER_VERSIONS = f"""
    WITH RECURSIVE steps AS (
        SELECT batch_no AS opened_batch, row_number() OVER (ORDER BY batch_no) AS step
        FROM bronze_users GROUP BY batch_no),
    states AS MATERIALIZED (
        SELECT * FROM steps JOIN bronze_users ON batch_no <= opened_batch
        WHERE customer_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY step, customer_id
            ORDER BY loaded_at DESC, {expand_template("@ DESC NULLS LAST", CUSTOMER_ATTRIBUTES)}) = 1),
    openings(customer_id, step) AS (
        SELECT customer_id, min(step) FROM states GROUP BY customer_id
        UNION ALL
        SELECT s.customer_id, min(s.step)
        FROM openings JOIN states t USING (customer_id, step)
        JOIN states s ON s.customer_id = t.customer_id AND s.loaded_at > t.loaded_at
        WHERE {any_differs_sql("s", "t", CUSTOMER_ATTRIBUTES)} GROUP BY s.customer_id)
    SELECT customer_id, {expand_template("@", CUSTOMER_ATTRIBUTES)}, opened_batch,
           {hash_key_sql("customer_id", "loaded_at", "opened_batch")} AS surrogate_key,
           lead(step) OVER history IS NULL AS is_active, loaded_at AS start_date,
           coalesce(lead(loaded_at) OVER history, {OPEN_END}) AS end_date
    FROM openings JOIN states USING (customer_id, step)
    WINDOW history AS (PARTITION BY customer_id ORDER BY step)
"""

APPENDED_FACTS = f"""
    WITH appended AS (
        SELECT * FROM {valid_payments_sql()} ANTI JOIN fact_transactions USING (transaction_id)
        QUALIFY batch_no = min(batch_no) OVER (PARTITION BY transaction_id))
    SELECT * EXCLUDE (batch_no), {expand_template(f"{ACTIVE_KEY} AS @_sk", DIMENSION_ENTITIES)}, batch_no FROM appended f
"""

DAILY_CATEGORY_TOTALS = f"""
    SELECT transaction_date::DATE AS transaction_day, mcc, count(*) AS row_count,
           count(*) FILTER (regexp_matches(errors, '[^ ]')) AS error_rows,
           {TOTAL_AMOUNT} AS total_amount
    FROM bronze_transactions WHERE transaction_date IS NOT NULL AND {HAS_ALL_IDS} GROUP BY ALL
"""

CARD_BURSTS = f"""
    WITH paused AS (
        SELECT *, transaction_date - INTERVAL 30 MINUTES > lag(transaction_date) OVER (
                      PARTITION BY card_id ORDER BY transaction_date) AS after_pause
        FROM bronze_transactions WHERE card_id IS NOT NULL AND transaction_date IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (
                      PARTITION BY card_id ORDER BY transaction_date) AS burst
        FROM paused)
    SELECT card_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
           count(*) AS row_count, count(DISTINCT merchant_id) AS merchants,
           {TOTAL_AMOUNT} AS total_amount
    FROM numbered GROUP BY card_id, burst HAVING count(*) >= 3
"""

FAILURE_ALERTS = """
    WITH failed AS (
        SELECT *, EXISTS (
            SELECT 1 FROM task_runs s
            WHERE s.job_id = f.job_id AND s.run_id = f.run_id AND s.task_key = f.task_key
              AND s.run_status = 'SUCCESS') AS resolved
        FROM task_runs f WHERE run_status = 'FAILED')
    SELECT job_id, run_id, min(period_start_time) AS first_failure,
           count(DISTINCT (task_key, attempt)) AS failed_attempts,
           count(DISTINCT task_key) AS failed_tasks,
           count(DISTINCT task_key) FILTER (NOT resolved) AS unresolved_tasks
    FROM failed GROUP BY job_id, run_id
"""
