"""DuckDB SQL queries that compute the expected results of the fact loads."""

from cupel.plans.dimensions_sql import DIMENSIONS
from cupel.plans.histories_sql import key_map_sql
from cupel.plans.shared_sql import (
    ACTIVE_KEY,
    PAYMENT_VALUE_COLUMNS,
    DIMENSION_ENTITIES,
    TOTAL_AMOUNT,
    any_differs_sql,
    expand_template,
    valid_payments_sql,
)

_PAYMENTS = f"(SELECT * EXCLUDE (batch_no) FROM {valid_payments_sql()})"
_NEW_PAYMENTS = (
    f"(SELECT * FROM {_PAYMENTS} ANTI JOIN fact_transactions USING (transaction_id))"
)
_FILLED_KEYS = expand_template(
    f"coalesce(f.@_sk, {ACTIVE_KEY}) AS @_sk", DIMENSION_ENTITIES
)

INITIAL_FACTS = f"SELECT *, {expand_template(f'{ACTIVE_KEY} AS @_sk', DIMENSION_ENTITIES)} FROM {_PAYMENTS} f"

MERGED_FACTS = f"""
    SELECT * REPLACE ({_FILLED_KEYS})
    FROM (SELECT * FROM fact_transactions UNION ALL BY NAME SELECT * FROM {_NEW_PAYMENTS}) f
"""

_MISSING_KEY_COUNT = expand_template("(@_sk IS NULL)::INT", DIMENSION_ENTITIES, " + ")
LATE_ARRIVING_KEYS = f"""
    WITH waiting AS (SELECT *, {_MISSING_KEY_COUNT} AS missed FROM fact_transactions),
    linked AS (SELECT * REPLACE ({_FILLED_KEYS}) FROM waiting f WHERE missed > 0)
    SELECT * EXCLUDE (missed), missed - ({_MISSING_KEY_COUNT}) AS keys_filled, {_MISSING_KEY_COUNT} > 0 AS pending
    FROM linked
"""

_KEY_AS_OF = """(
    SELECT surrogate_key FROM dim_@s d
    WHERE d.@_id = f.@_id AND start_date <= transaction_date AND transaction_date < end_date
    ORDER BY start_date DESC, surrogate_key DESC LIMIT 1) AS @_then"""
POINT_IN_TIME_KEYS = f"""
    SELECT * EXCLUDE ({expand_template("@_then", DIMENSION_ENTITIES)}) REPLACE ({expand_template("@_then AS @_sk", DIMENSION_ENTITIES)}),
           {expand_template("(@_then IS DISTINCT FROM linked.@_sk)::INT", DIMENSION_ENTITIES, " + ")} AS keys_moved
    FROM (SELECT *, {expand_template(_KEY_AS_OF, DIMENSION_ENTITIES)} FROM fact_transactions f) linked
"""

CORRECTED_FACTS = f"""
    WITH candidates AS (
        SELECT * EXCLUDE ({expand_template("@_sk", DIMENSION_ENTITIES)}), true AS held FROM fact_transactions
        UNION ALL SELECT *, false FROM {_PAYMENTS}),
    winners AS (
        SELECT * FROM candidates
        QUALIFY row_number() OVER (
            PARTITION BY transaction_id
            ORDER BY modified_date DESC, held DESC,
                     {expand_template("@ DESC NULLS LAST", PAYMENT_VALUE_COLUMNS)}) = 1)
    SELECT * EXCLUDE (held),
           CASE WHEN held THEN 'kept'
                WHEN transaction_id NOT IN (SELECT transaction_id FROM fact_transactions)
                    THEN 'inserted'
                WHEN EXISTS (SELECT 1 FROM fact_transactions f
                             WHERE f.transaction_id = w.transaction_id
                               AND NOT {any_differs_sql("f", "w", PAYMENT_VALUE_COLUMNS)}) THEN 'resent'
                ELSE 'corrected' END AS effect
    FROM winners w
"""

_KEY_MAPS = ", ".join(
    f"{name}_map AS ({key_map_sql(name, key, attributes)})"
    for name, key, attributes, _ in DIMENSIONS
)
REMAPPED_FACTS = f"""
    WITH {_KEY_MAPS}
    SELECT f.* REPLACE ({expand_template("coalesce(@.kept_key, f.@_sk) AS @_sk", DIMENSION_ENTITIES)}),
           {expand_template("coalesce(@.kept_key != f.@_sk, false)::INT", DIMENSION_ENTITIES, " + ")} AS keys_moved
    FROM fact_transactions f
    {expand_template("LEFT JOIN dim_@s_map @ ON @.surrogate_key = f.@_sk", DIMENSION_ENTITIES, " ")}
"""

DAILY_MERCHANT_TOTALS = f"""
    SELECT merchant_id, transaction_date::DATE AS transaction_day, count(*) AS row_count,
           {TOTAL_AMOUNT} AS total_amount,
           CASE WHEN bool_and(held) THEN 'kept' WHEN bool_or(held) THEN 'updated'
                ELSE 'inserted' END AS effect
    FROM (SELECT *, true AS held FROM fact_transactions
          UNION ALL BY NAME SELECT *, false AS held FROM {_NEW_PAYMENTS})
    WHERE transaction_date IS NOT NULL GROUP BY ALL
"""
