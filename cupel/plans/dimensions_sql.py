"""DuckDB reference queries for the dimension load jobs."""

from collections.abc import Sequence

from cupel.plans.shared_sql import (
    CARD_ATTRIBUTES,
    CUSTOMER_ATTRIBUTES,
    FIRST_RUN,
    MERCHANT_ATTRIBUTES,
    OPEN_END,
    SECOND_RUN,
    any_differs_sql,
    current_versions_sql,
    expand_template,
    hash_key_sql,
    latest,
    latest_cards,
    latest_customers,
    latest_merchants,
    with_modified_date_sql,
)

DIMENSIONS = (
    ("dim_merchants", "merchant_id", MERCHANT_ATTRIBUTES, latest_merchants),
    ("dim_cards", "card_id", CARD_ATTRIBUTES, latest_cards),
    ("dim_customers", "customer_id", CUSTOMER_ATTRIBUTES, latest_customers),
)


def initial_load_sql(
    source: str, keys: Sequence[str], run_time: str = FIRST_RUN, load_no: int = 1
) -> str:
    return f"""
        SELECT *, {hash_key_sql(*keys, run_time, str(load_no))} AS surrogate_key, true AS is_active,
               {run_time} AS start_date, {OPEN_END} AS end_date
        FROM {source}"""


def scd2_merge_sql(
    target: str,
    source: str,
    keys: Sequence[str],
    attributes: Sequence[str],
    run_time: str = FIRST_RUN,
) -> str:
    """Build SQL for a table's second load: expire changed rows, then insert keys with no active row."""
    join_condition = expand_template("t.@ = s.@", keys, " AND ")
    return f"""
        WITH offered AS ({initial_load_sql(source, keys, run_time, 2)}),
        judged AS (
            SELECT t.*, t.is_active AND EXISTS (
                SELECT 1 FROM offered s
                WHERE {join_condition} AND s.modified_date > t.modified_date
                  AND {any_differs_sql("s", "t", attributes)}) AS ends
            FROM {target} t)
        SELECT {expand_template("@", [*keys, *attributes])}, modified_date, surrogate_key,
               is_active AND NOT ends AS is_active, start_date,
               if(ends, {run_time}, end_date) AS end_date
        FROM judged
        UNION ALL
        SELECT * FROM offered s
        WHERE NOT EXISTS (SELECT 1 FROM judged t WHERE {join_condition} AND t.is_active AND NOT t.ends)"""


def _classify_changes_sql(
    dimension: str, key: str, attributes: Sequence[str], source: str
) -> str:
    differs = any_differs_sql("s", "t", attributes)
    return f"""
        SELECT coalesce(s.{key}, t.{key}) AS {key},
               CASE WHEN t.{key} IS NULL THEN 'new' WHEN s.{key} IS NULL THEN 'absent'
                    WHEN s.modified_date <= t.modified_date THEN 'late'
                    WHEN {differs} THEN 'changed' ELSE 'touched' END AS change_class,
               CASE WHEN s.{key} = t.{key} THEN {differs} END AS differs,
               t.surrogate_key AS active_key, s.modified_date AS source_modified,
               t.modified_date AS target_modified
        FROM {source} s FULL JOIN {current_versions_sql(dimension, key)} t ON s.{key} = t.{key}"""


INITIAL_CUSTOMER_VERSIONS = initial_load_sql(latest_customers(), ["customer_id"])
MERGED_CUSTOMERS = scd2_merge_sql(
    "dim_customers", latest_customers(), ["customer_id"], CUSTOMER_ATTRIBUTES
)
MERGED_CARDS = scd2_merge_sql("dim_cards", latest_cards(), ["card_id"], CARD_ATTRIBUTES)
MERGED_MERCHANTS = scd2_merge_sql(
    "dim_merchants", latest_merchants(), ["merchant_id"], MERCHANT_ATTRIBUTES
)

_ATTRIBUTES_WITH_CHANNEL = [*MERCHANT_ATTRIBUTES, "use_chip"]
SCHEMA_EVOLVED_MERCHANTS = scd2_merge_sql(
    "(SELECT *, NULL::VARCHAR AS use_chip FROM dim_merchants)",
    latest(
        with_modified_date_sql("bronze_transactions"),
        ["merchant_id"],
        _ATTRIBUTES_WITH_CHANNEL,
    ),
    ["merchant_id"],
    _ATTRIBUTES_WITH_CHANNEL,
)

_OUTLET = ["merchant_id", "merchant_city"]
_OUTLET_ATTRIBUTES = MERCHANT_ATTRIBUTES[1:]
_INITIAL_OUTLETS = latest(
    with_modified_date_sql("bronze_transactions", "batch_no <= 1"),
    _OUTLET,
    _OUTLET_ATTRIBUTES,
)
OUTLET_VERSIONS = scd2_merge_sql(
    f"({initial_load_sql(_INITIAL_OUTLETS, _OUTLET)})",
    latest(with_modified_date_sql("bronze_transactions"), _OUTLET, _OUTLET_ATTRIBUTES),
    _OUTLET,
    _OUTLET_ATTRIBUTES,
    SECOND_RUN,
)

VERSIONS_PER_RUN = " UNION ALL ".join(
    f"""
    SELECT {run_no} AS run_no, '{dimension}' AS table_name, count(*) AS source_rows,
           count(*) FILTER (
               s.modified_date > t.modified_date
               AND {any_differs_sql("s", "t", attributes)}) AS expired,
           expired + count(*) - count(t.{key}) AS appended, source_rows - appended AS unchanged,
           count(t.{key}) + appended AS rows_total
    FROM {source_sql(current_filter)} s LEFT JOIN {source_sql(previous_filter)} t ON s.{key} = t.{key}"""
    for run_no, current_filter, previous_filter in (
        (1, "batch_no <= 1", "false"),
        (2, "true", "batch_no <= 1"),
    )
    for dimension, key, attributes, source_sql in DIMENSIONS
)

CUSTOMER_CHANGE_CLASSES = _classify_changes_sql(
    "dim_customers", "customer_id", CUSTOMER_ATTRIBUTES, latest_customers()
)

IDS_PER_CHANGE_CLASS = " UNION ALL ".join(
    f"""
    SELECT '{dimension}' AS table_name, change_class, count(*) AS ids,
           count(*) FILTER (differs) AS differing_ids
    FROM ({_classify_changes_sql(dimension, key, attributes, source_sql())}) GROUP BY change_class"""
    for dimension, key, attributes, source_sql in DIMENSIONS
)

CLOSED_CARDS = f"""
    WITH judged AS (
        SELECT *, is_active AND NOT EXISTS (
            SELECT 1 FROM bronze_cards b WHERE b.card_id = d.card_id) AS closed_now
        FROM dim_cards d)
    SELECT surrogate_key, card_id, is_active AND NOT closed_now AS is_active, start_date,
           if(closed_now, {FIRST_RUN}, end_date) AS end_date, closed_now
    FROM judged
"""
