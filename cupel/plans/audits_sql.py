"""DuckDB reference queries for the audit jobs."""

from cupel.plans.ingestion_sql import (
    FILE_SHAPES,
    LEAF_FIELDS,
    RECORDS,
    TEXT,
    raw_fields_sql,
)
from cupel.plans.shared_sql import (
    HAS_ALL_IDS,
    MERCHANT_ATTRIBUTES,
    PAYMENT_VALUE_COLUMNS,
    DIMENSION_ENTITIES,
    TOTAL_AMOUNT,
    expand_template,
)

FILE_FINDINGS = f"""
    WITH counted AS (
        SELECT *, CASE shape WHEN 'array' THEN json_array_length(body) WHEN 'object' THEN 1
                             ELSE 0 END::BIGINT AS record_count
        FROM {FILE_SHAPES})
    SELECT file_id, src, batch_no, shape, record_count, strlen(body) AS size_bytes,
           CASE WHEN record_count > 0
                THEN nullif(min(file_id) OVER (PARTITION BY src, body), file_id) END AS copy_of
    FROM counted
"""

CAST_RESULTS = "WITH {} {}".format(
    ", ".join(
        f"{source} AS MATERIALIZED {raw_fields_sql(source)}" for source in LEAF_FIELDS
    ),
    " UNION ALL ".join(
        f"""
        SELECT '{source}' AS src, '{name}' AS column_name, count(*) - count(raw) AS missing,
               count(raw) - count(typed) AS failed, count(typed) AS converted,
               min(raw) FILTER (typed IS NULL) AS first_failed
        FROM (SELECT {name} AS raw, {expand_template(cast_template, [name])} AS typed
              FROM {source} WHERE shape <> 'unparsable')"""
        for source, fields in LEAF_FIELDS.items()
        for name, (_, cast_template) in fields.items()
        if cast_template != TEXT
    ),
)

_DECLARED_FIELDS = sorted(
    {
        (
            source,
            "".join(f"{parent}." for parent in path_parts[:depth]),
            path_parts[depth],
        )
        for source, fields in LEAF_FIELDS.items()
        for path_parts in [path.split(".") for path, _ in fields.values()]
        for depth in range(len(path_parts))
    }
)
DRIFTED_FIELDS = f"""
    WITH layout AS (
        SELECT src, prefix, list(field) AS declared, rtrim('$.' || prefix, '.') AS path
        FROM (VALUES {", ".join(map(repr, _DECLARED_FIELDS))}) fields(src, prefix, field)
        GROUP BY src, prefix),
    examined AS (
        SELECT *, json_keys(record, path) AS present FROM {RECORDS} JOIN layout USING (src)
        WHERE shape <> 'unparsable' AND json_type(record, path) = 'OBJECT'),
    named AS (SELECT *, unnest(list_distinct(present || declared)) AS field FROM examined)
    SELECT src, prefix || field AS field_path,
           if(list_contains(present, field), 'undeclared', 'missing') AS drift,
           count(*) AS record_count, count(DISTINCT file_id) AS file_count,
           min(arrived_at) AS first_seen
    FROM named WHERE list_contains(present, field) <> list_contains(declared, field) GROUP BY ALL
"""

COLUMN_PROFILES = expand_template(
    """
    SELECT batch_no, '@' AS column_name, sum(n)::BIGINT AS row_count,
           sum(if(@ IS NULL, n, 0))::BIGINT AS null_count, count(@) AS distinct_count,
           max(if(@ IS NULL, 0, n)) AS top_count
    FROM (SELECT batch_no, @, count(*) AS n FROM bronze_transactions GROUP BY ALL)
    GROUP BY batch_no""",
    list(LEAF_FIELDS["transactions"]),
    " UNION ALL ",
)

ROW_OUTCOMES = f"""
    WITH judged AS (
        SELECT *, CASE WHEN NOT ({HAS_ALL_IDS}) THEN 'dropped'
                       WHEN transaction_id IN (SELECT transaction_id FROM fact_transactions)
                           THEN 'already_loaded'
                       ELSE 'inserted' END AS outcome
        FROM bronze_transactions)
    SELECT batch_no, outcome, count(*) AS row_count, count(DISTINCT transaction_id) AS distinct_ids,
           {TOTAL_AMOUNT} AS total_amount
    FROM judged GROUP BY ALL
"""

DUPLICATE_IDS = f"""
    SELECT transaction_id, count(*) FILTER (in_fact) AS fact_rows,
           count(*) FILTER (NOT in_fact) AS bronze_rows,
           count(DISTINCT row({expand_template("@", PAYMENT_VALUE_COLUMNS)})) AS variants,
           min(amount) AS min_amount, max(amount) AS max_amount
    FROM (SELECT *, true AS in_fact FROM fact_transactions
          UNION ALL BY NAME
          SELECT *, client_id AS customer_id, false AS in_fact FROM bronze_transactions)
    WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
"""

ORPHAN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS kind, {column} AS business_id, count(*) AS row_count,
           min(transaction_date) AS first_date, max(transaction_date) AS last_date,
           {TOTAL_AMOUNT} AS total_amount
    FROM bronze_transactions t
    WHERE {column} IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM {bronze_table} m WHERE m.{entity}_id = t.{column})
      AND NOT EXISTS (SELECT 1 FROM dim_{entity}s m WHERE m.{entity}_id = t.{column})
    GROUP BY {column}"""
    for entity, column, bronze_table in (
        ("customer", "client_id", "bronze_users"),
        ("card", "card_id", "bronze_cards"),
    )
)

CONFLICTING_MERCHANTS = f"""
    WITH described AS (
        SELECT *, struct_pack({expand_template("@", MERCHANT_ATTRIBUTES)}) AS variant,
               loaded_at = max(loaded_at) OVER (PARTITION BY merchant_id) AS is_latest,
               count(merchant_city) OVER (PARTITION BY merchant_id, merchant_city) AS city_rows
        FROM bronze_transactions WHERE merchant_id IS NOT NULL)
    SELECT merchant_id, count(*) AS row_count, count(DISTINCT variant) AS variants,
           count(DISTINCT variant) FILTER (is_latest) AS tied_variants,
           first(merchant_city ORDER BY city_rows DESC, merchant_city) AS usual_city,
           max(city_rows) AS usual_city_rows
    FROM described GROUP BY merchant_id HAVING variants > 1
"""

FOREIGN_KEY_STATUS = expand_template(
    f"""
    SELECT 'dim_@s' AS table_name,
           CASE WHEN f.@_sk IS NULL THEN 'unlinked' WHEN d.surrogate_key IS NULL THEN 'dangling'
                WHEN d.@_id <> f.@_id THEN 'wrong_id' WHEN NOT d.is_active THEN 'expired'
                ELSE 'active' END AS link_state,
           count(*) AS row_count, count(DISTINCT f.@_id) AS distinct_ids,
           {TOTAL_AMOUNT} AS total_amount
    FROM fact_transactions f LEFT JOIN dim_@s d ON d.surrogate_key = f.@_sk GROUP BY ALL""",
    DIMENSION_ENTITIES,
    " UNION ALL ",
)
