"""DuckDB reference queries for the silver jobs."""

from cupel.plans.shared_sql import (
    CUSTOMER_ATTRIBUTES,
    HAS_ALL_IDS,
    expand_template,
    latest_cards,
    latest_customers,
    latest_merchants,
    valid_payments_sql,
)

_KEYED_TABLES = (
    ("merchants_data", "bronze_transactions", "merchant_id"),
    ("cards_data", "bronze_cards", "card_id"),
    ("customers_data", "bronze_users", "customer_id"),
)
_PAYMENT_RULES = {
    "rule_1": "transaction_id",
    "rule_2": "client_id",
    "rule_3": "card_id",
    "rule_4": "merchant_id",
}

VALID_PAYMENTS = f"SELECT * EXCLUDE (batch_no) FROM {valid_payments_sql()}"
LATEST_CUSTOMERS = f"SELECT * FROM {latest_customers()}"
LATEST_CARDS = f"SELECT * FROM {latest_cards()}"
LATEST_MERCHANTS = f"SELECT * FROM {latest_merchants()}"

REFRESH_METRICS = " UNION ALL ".join(
    f"""
    SELECT {run_no} AS run_no, '{table}' AS table_name, count(*) FILTER ({is_new}) AS rows_read,
           count(*) FILTER ({is_new} AND NOT ({is_valid})) AS rows_dropped,
           count({count_expr}) FILTER ({is_loaded} AND {is_valid}) AS rows_total
    FROM {source}"""
    for run_no, is_new, is_loaded in (
        (1, "batch_no <= 1", "batch_no <= 1"),
        (2, "batch_no > 1", "true"),
    )
    for table, source, is_valid, count_expr in (
        ("stage_transactions", "bronze_transactions", "true", "*"),
        ("transactions_data", "bronze_transactions", HAS_ALL_IDS, "*"),
        *[
            (name, src, f"{key} IS NOT NULL", f"DISTINCT {key}")
            for name, src, key in _KEYED_TABLES
        ],
    )
)

CHANGED_CUSTOMERS = f"""
    WITH compared AS (
        SELECT b.customer_id, a.modified_date AS modified_before, b.modified_date AS modified_after,
               CASE WHEN a.customer_id IS NOT NULL THEN
                   {expand_template("(a.@ IS DISTINCT FROM b.@)::INT", CUSTOMER_ATTRIBUTES, " + ")}
               END AS changed_count
        FROM {latest_customers()} b
        LEFT JOIN {latest_customers("batch_no <= 1")} a ON a.customer_id = b.customer_id)
    SELECT customer_id,
           CASE WHEN changed_count IS NULL THEN 'inserted' WHEN changed_count > 0 THEN 'updated'
                ELSE 'restamped' END AS change_kind,
           changed_count, modified_before, modified_after
    FROM compared WHERE changed_count > 0 OR modified_before IS DISTINCT FROM modified_after
"""

RULE_RESULTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{rule}' AS rule_name, batch_no, count({column}) AS passed,
           count(*) - count({column}) AS failed, count(*) FILTER (NOT ({is_valid})) AS rows_dropped
    FROM {source} GROUP BY batch_no"""
    for table, source, rule, column, is_valid in (
        *[
            ("transactions_data", "bronze_transactions", name, key, HAS_ALL_IDS)
            for name, key in _PAYMENT_RULES.items()
        ],
        *[
            (name, src, key, key, f"{key} IS NOT NULL")
            for name, src, key in _KEYED_TABLES
        ],
    )
)

_VIOLATED_RULES = ", ".join(
    f"if({key} IS NULL, '{name}', NULL)" for name, key in _PAYMENT_RULES.items()
)
QUARANTINED_ROWS = f"""
    SELECT *, concat_ws(',', {_VIOLATED_RULES}) AS broken_rules
    FROM bronze_transactions WHERE NOT ({HAS_ALL_IDS})
"""

UPSERT_EFFECTS = " UNION ALL ".join(f"""(
    WITH offers AS (
        SELECT {key} AS id, batch_no, count(*) AS n, max(loaded_at) AS offered
        FROM {source} GROUP BY ALL),
    judged AS (
        SELECT *, (SELECT max(offered) FROM offers e WHERE e.id = o.id AND e.batch_no < o.batch_no)
                  AS held
        FROM offers o)
    SELECT '{table}' AS table_name, batch_no, sum(n)::BIGINT AS rows_read,
           sum(if(id IS NULL, n, 0))::BIGINT AS rows_dropped,
           count(id) FILTER (held IS NULL) AS inserted,
           count(id) FILTER (offered > held) AS replaced,
           count(id) FILTER (offered <= held) AS not_newer,
           (SELECT count(DISTINCT id) FROM offers e WHERE e.batch_no <= j.batch_no) AS rows_total
    FROM judged j GROUP BY batch_no)""" for table, source, key in _KEYED_TABLES)
