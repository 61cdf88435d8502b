"""DuckDB reference queries for the star schema reports."""

from cupel.plans.shared_sql import (
    MONTH,
    DIMENSION_ENTITIES,
    TOTAL_AMOUNT,
    current_versions_sql,
    expand_template,
)

MONTHLY_SPEND = f"""
    SELECT {MONTH} AS transaction_month, gender, card_brand, merchant_state, count(*) AS row_count,
           count(DISTINCT f.customer_id) AS customers, {TOTAL_AMOUNT} AS total_amount
    FROM fact_transactions f {expand_template("LEFT JOIN dim_@s @ ON @.surrogate_key = f.@_sk", DIMENSION_ENTITIES, " ")}
    GROUP BY ALL
"""

SPEND_ROLLUP = f"""
    SELECT (3 - grouping(merchant_state) - grouping(merchant_city) - grouping(mcc))::INT AS depth,
           merchant_state, merchant_city, mcc, count(*) AS row_count,
           count(DISTINCT card_id) AS cards, {TOTAL_AMOUNT} AS total_amount
    FROM fact_transactions LEFT JOIN dim_merchants ON surrogate_key = merchant_sk
    GROUP BY ROLLUP (merchant_state, merchant_city, mcc) HAVING count(*) > 0
"""

SPEND_BY_BANDS = f"""
    SELECT (floor(was.credit_score / 50) * 50)::INT AS band_then,
           (floor(present.credit_score / 50) * 50)::INT AS band_now, count(*) AS row_count,
           count(DISTINCT f.customer_id) AS customers, {TOTAL_AMOUNT} AS total_amount
    FROM fact_transactions f
    LEFT JOIN dim_customers was ON was.surrogate_key = f.customer_sk
    LEFT JOIN {current_versions_sql("dim_customers", "customer_id")} present
        ON present.customer_id = f.customer_id
    GROUP BY ALL
"""

CUSTOMER_SUMMARIES = f"""
    WITH wallets AS (
        SELECT client_id AS customer_id, count(*) AS cards, sum(credit_limit) AS total_limit
        FROM {current_versions_sql("dim_cards", "card_id")} GROUP BY ALL),
    spending AS (
        SELECT customer_id, count(*) AS row_count, count(DISTINCT merchant_id) AS merchants,
               {TOTAL_AMOUNT} AS total_amount, min(transaction_date) AS first_date,
               max(transaction_date) AS last_date
        FROM fact_transactions GROUP BY ALL)
    SELECT customer_id, credit_score, yearly_income, coalesce(cards, 0) AS cards, total_limit,
           coalesce(row_count, 0) AS row_count, coalesce(merchants, 0) AS merchants, total_amount,
           first_date, last_date
    FROM {current_versions_sql("dim_customers", "customer_id")}
    LEFT JOIN wallets USING (customer_id) LEFT JOIN spending USING (customer_id)
"""

TOP_MERCHANTS = f"""
    WITH takings AS (
        SELECT merchant_state, f.merchant_id, count(*) AS row_count, {TOTAL_AMOUNT} AS total_amount
        FROM fact_transactions f JOIN dim_merchants ON surrogate_key = merchant_sk
        WHERE amount IS NOT NULL GROUP BY ALL)
    SELECT merchant_state, (row_number() OVER (
               PARTITION BY merchant_state ORDER BY total_amount DESC, merchant_id))::INT AS place,
           merchant_id, row_count, total_amount
    FROM takings QUALIFY place <= 10
"""

LIMIT_USAGE = f"""
    WITH months AS (
        SELECT f.card_id, {MONTH} AS transaction_month, count(*) AS row_count,
               {TOTAL_AMOUNT} AS total_amount, max(credit_limit) AS credit_limit
        FROM fact_transactions f LEFT JOIN dim_cards ON surrogate_key = card_sk
        WHERE transaction_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
    SELECT *, CASE WHEN credit_limit > 0 THEN total_amount / credit_limit END AS limit_share,
           CASE WHEN credit_limit > 0 THEN total_amount > credit_limit END AS over_limit
    FROM months
"""

COHORTS = f"""
    WITH dated AS (
        SELECT *, min({MONTH}) OVER (PARTITION BY customer_id) AS cohort_month
        FROM fact_transactions WHERE transaction_date IS NOT NULL),
    sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY 1)
    SELECT cohort_month, date_diff('month', cohort_month, {MONTH})::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers, cohort_size,
           active_customers / cohort_size AS retention, {TOTAL_AMOUNT} AS total_amount
    FROM dated JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""
