"""DuckDB reference queries for publishing and rolling back the gold layer."""

from cupel.plans.dimensions_sql import DIMENSIONS, scd2_merge_sql, initial_load_sql
from cupel.plans.shared_sql import (
    DIMENSION_ENTITIES,
    SECOND_RUN,
    expand_template,
    valid_payments_sql,
)

_DIMENSION_STATE_CTES = ", ".join(
    f"""first_{name} AS MATERIALIZED ({initial_load_sql(source("batch_no <= 1"), [key])}),
    second_{name} AS MATERIALIZED (
        {scd2_merge_sql(f"first_{name}", source("true"), [key], attributes, SECOND_RUN)})"""
    for name, key, attributes, source in DIMENSIONS
)

# A fact keeps the surrogate key assigned in the first run, if any; otherwise it gets the key of
# the version active in the second run.
_VERSION_USAGE = """
    SELECT run_no, 'gold.dim_@s' AS table_name, @_id AS business_id, start_date, end_date,
           is_active, coalesce(facts, 0) AS fact_rows
    FROM (SELECT 1 AS run_no, * FROM first_dim_@s UNION ALL SELECT 2, * FROM second_dim_@s)
    FULL JOIN (
        SELECT run_no, count(*) AS facts, coalesce(
            if(f.batch_no <= 1, a.surrogate_key, NULL),
            if(run_no = 2, b.surrogate_key, NULL)) AS surrogate_key
        FROM loaded f
        LEFT JOIN first_dim_@s a ON a.@_id = f.@_id
        LEFT JOIN second_dim_@s b ON b.@_id = f.@_id AND b.is_active
        GROUP BY ALL) USING (run_no, surrogate_key)"""
PUBLISHED_VERSIONS = f"""
    WITH {_DIMENSION_STATE_CTES},
    extract AS (SELECT * FROM {valid_payments_sql()} WHERE batch_no <= 1),
    loaded AS (
        SELECT unnest([1, 2]) AS run_no, * FROM extract
        UNION ALL
        SELECT 2, * FROM {valid_payments_sql()} ANTI JOIN extract USING (transaction_id))
    {expand_template(_VERSION_USAGE, DIMENSION_ENTITIES, " UNION ALL ")}
"""

_ROLLBACK_TIMESTAMP = "TIMESTAMP '2023-10-01 00:00:00'"
_ROLLED_BACK_VERSIONS = f"""
    SELECT 'dim_@s' AS table_name, @_id AS business_id, surrogate_key, modified_date,
           if(start_date > {_ROLLBACK_TIMESTAMP}, 'removed', 'reopened') AS effect, 0 AS keys_cleared
    FROM dim_@s WHERE start_date > {_ROLLBACK_TIMESTAMP} OR NOT is_active AND end_date > {_ROLLBACK_TIMESTAMP}"""
_REFERENCES_REMOVED_VERSION = f"""(
    SELECT count(*) FROM dim_@s WHERE surrogate_key = @_sk AND start_date > {_ROLLBACK_TIMESTAMP})"""
ROLLED_BACK_ROWS = f"""
    {expand_template(_ROLLED_BACK_VERSIONS, DIMENSION_ENTITIES, " UNION ALL ")}
    UNION ALL
    SELECT 'fact_transactions', transaction_id, NULL, modified_date,
           if(later, 'removed', 'unlinked'), if(later, 0, cleared)::INTEGER
    FROM (
        SELECT *, modified_date > {_ROLLBACK_TIMESTAMP} AS later,
               {expand_template(_REFERENCES_REMOVED_VERSION, DIMENSION_ENTITIES, " + ")} AS cleared
        FROM fact_transactions)
    WHERE later OR cleared > 0
"""
