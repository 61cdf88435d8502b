"""DuckDB reference queries for the recovery drills."""

from cupel.plans.ingestion_sql import RECORDS
from cupel.plans.runs_sql import bronze_ctes_sql
from cupel.plans.shared_sql import FIRST_RUN, valid_payments_sql

ROWS_PER_FILE = f"""
    SELECT file_id, if(batch_no <= 1, 1, 2) AS run_no, count(*) AS rows_loaded
    FROM {RECORDS} WHERE src = 'transactions' GROUP BY ALL
"""

# Expected run log, excluding the run ID and timestamp because they are nondeterministic.
RESUMED_LOADS = f"""
    WITH {bronze_ctes_sql(FIRST_RUN)},
    sizes(attempt, table_name, record_count) AS (
        SELECT 1, 'bronze_cards', count(*) FROM cards
        UNION ALL SELECT 1, 'bronze_users', count(*) FROM users
        UNION ALL SELECT 1, 'bronze_transactions', count(*) FROM transactions
        UNION ALL SELECT 1, 'stage_transactions', count(*) FROM transactions
        UNION ALL SELECT 1, 'transactions_data', count(*) FROM {valid_payments_sql("transactions")}
        UNION ALL SELECT 1, 'merchants_data', count(DISTINCT merchant_id) FROM transactions
        UNION ALL SELECT 1, 'cards_data', count(DISTINCT card_id) FROM cards
        UNION ALL SELECT 1, 'customers_data', count(DISTINCT customer_id) FROM users
        UNION ALL SELECT 1, 'dim_merchants', count(DISTINCT merchant_id) FROM transactions
        UNION ALL SELECT 1, 'dim_cards', NULL
        UNION ALL SELECT 2, 'dim_cards', count(DISTINCT card_id) FROM cards
        UNION ALL SELECT 2, 'dim_customers', count(DISTINCT customer_id) FROM users
        UNION ALL SELECT 2, 'fact_transactions', count(*) FROM {valid_payments_sql("transactions")})
    SELECT attempt, table_name, if(record_count IS NULL, 'FAILED', 'SUCCESS') AS run_status,
           record_count
    FROM sizes
"""
