"""DuckDB reference queries that compute exact results for validating the estimates."""

from cupel.plans.shared_sql import MONTH, expand_template

EXACT_CUSTOMER_REACH = f"""
    SELECT mcc, transaction_month, count(*) AS row_count, count(DISTINCT client_id) AS customers
    FROM (SELECT *, {MONTH} AS transaction_month FROM bronze_transactions)
    WHERE client_id IS NOT NULL AND mcc IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY mcc, ROLLUP (transaction_month)
"""

SORTED_PURCHASES = """
    SELECT mcc, list(amount ORDER BY amount) AS amounts
    FROM bronze_transactions WHERE isfinite(amount) AND amount > 0 GROUP BY mcc
"""

HOT_KEYS = expand_template(
    """
    SELECT '@' AS column_name, @ AS key_value, count(*) AS estimated_rows,
           (SELECT count(@) FROM bronze_transactions) AS column_rows
    FROM bronze_transactions WHERE @ IS NOT NULL GROUP BY @
    HAVING 100 * count(*) >= (SELECT count(@) FROM bronze_transactions)""",
    ["merchant_id", "card_id", "client_id"],
    " UNION ALL ",
)
