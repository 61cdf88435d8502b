"""DuckDB SQL queries that compute the expected results of the SCD2 history jobs."""

from collections.abc import Sequence

from cupel.plans.shared_sql import (
    CARD_ATTRIBUTES,
    CUSTOMER_ATTRIBUTES,
    MERCHANT_ATTRIBUTES,
    OPEN_END,
    DIMENSION_ENTITIES,
    current_versions_sql,
    expand_template,
    hash_key_sql,
)

_COLUMN_CHANGED = "@ IS DISTINCT FROM lag(@) OVER history"

CARDS_WITH_OWNERS = f"""
    SELECT c.surrogate_key AS card_sk, card_id, client_id, card_brand, card_type, expires,
           credit_limit, o.surrogate_key AS customer_sk, credit_score, yearly_income
    FROM dim_cards c
    LEFT JOIN {current_versions_sql("dim_customers", "customer_id")} o ON customer_id = client_id
    WHERE c.is_active
"""

INVALID_HISTORIES = expand_template(
    """
    SELECT 'dim_@s' AS table_name, @_id AS business_id, count(*) AS versions,
           count(*) FILTER (is_active) AS active_versions,
           count(*) FILTER (start_date > last_end) AS gap_count,
           count(*) FILTER (start_date < last_end) AS overlap_count
    FROM (SELECT *, lag(end_date) OVER (
              PARTITION BY @_id ORDER BY start_date, end_date, surrogate_key) AS last_end
          FROM dim_@s)
    GROUP BY @_id HAVING active_versions <> 1 OR gap_count + overlap_count > 0""",
    DIMENSION_ENTITIES,
    " UNION ALL ",
)

CUSTOMER_CHANGE_LOG = f"""
    WITH steps AS (
        SELECT *, lag(surrogate_key) OVER history AS previous_key,
               concat_ws(',', {expand_template(f"if({_COLUMN_CHANGED}, '@', NULL)", CUSTOMER_ATTRIBUTES)})
                   AS changed_columns,
               {expand_template(f"({_COLUMN_CHANGED})::INT", CUSTOMER_ATTRIBUTES, " + ")} AS changed_count
        FROM dim_customers
        WINDOW history AS (PARTITION BY customer_id ORDER BY start_date, surrogate_key))
    SELECT surrogate_key, customer_id, start_date, previous_key, changed_columns, changed_count
    FROM steps WHERE previous_key IS NOT NULL
"""

REBUILT_MERCHANTS = f"""
    WITH states AS (
        SELECT * FROM bronze_transactions WHERE merchant_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY merchant_id, loaded_at
                                   ORDER BY {expand_template("@ DESC NULLS LAST", MERCHANT_ATTRIBUTES)}) = 1),
    changes AS (
        SELECT * FROM states WINDOW history AS (PARTITION BY merchant_id ORDER BY loaded_at)
        QUALIFY row_number() OVER history = 1 OR {expand_template(_COLUMN_CHANGED, MERCHANT_ATTRIBUTES, " OR ")})
    SELECT merchant_id, {expand_template("@", MERCHANT_ATTRIBUTES)},
           (row_number() OVER versions)::INT AS version_no,
           {hash_key_sql("merchant_id", "loaded_at")} AS surrogate_key,
           lead(loaded_at) OVER versions IS NULL AS is_active, loaded_at AS start_date,
           coalesce(lead(loaded_at) OVER versions, {OPEN_END}) AS end_date
    FROM changes WINDOW versions AS (PARTITION BY merchant_id ORDER BY loaded_at)
"""


def key_map_sql(dimension: str, key: str, attributes: Sequence[str]) -> str:
    """Build SQL that maps each stored version to its repaired surrogate key and validity period."""
    return f"""
    WITH marked AS (
        SELECT *, row_number() OVER history = 1 OR {expand_template(_COLUMN_CHANGED, attributes, " OR ")} AS opens
        FROM {dimension} WINDOW history AS (PARTITION BY {key} ORDER BY start_date, surrogate_key)),
    numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY {key} ORDER BY start_date, surrogate_key)
                  AS stretch
        FROM marked),
    stretches AS (
        SELECT *, lead(start_date) OVER (PARTITION BY {key} ORDER BY stretch) AS next_start
        FROM numbered WHERE opens)
    SELECT v.surrogate_key, {key}, s.surrogate_key AS kept_key, next_start IS NULL AS is_active,
           s.start_date, coalesce(next_start, {OPEN_END}) AS end_date
    FROM numbered v JOIN stretches s USING ({key}, stretch)"""


CARD_KEY_MAP = key_map_sql("dim_cards", "card_id", CARD_ATTRIBUTES)

CUSTOMER_SNAPSHOTS = """
    SELECT t::DATE AS snapshot_date, customer_id, surrogate_key, credit_score, total_debt,
           yearly_income
    FROM generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2024-01-01', INTERVAL 1 MONTH) days(t)
    JOIN dim_customers ON start_date <= t AND t < end_date
    QUALIFY row_number() OVER (
        PARTITION BY t, customer_id ORDER BY start_date DESC, surrogate_key DESC) = 1
"""

OVERLAPPING_PERIODS = """
    SELECT c.surrogate_key AS card_sk, o.surrogate_key AS customer_sk, card_id, customer_id,
           greatest(c.start_date, o.start_date) AS valid_from,
           least(c.end_date, o.end_date) AS valid_to, credit_limit, credit_score, yearly_income
    FROM dim_cards c JOIN dim_customers o ON customer_id = client_id
    WHERE valid_from < valid_to
"""
