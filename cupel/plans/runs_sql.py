"""DuckDB SQL for the expected results of end-to-end warehouse runs."""

from cupel.plans.dimensions_sql import DIMENSIONS, scd2_merge_sql, initial_load_sql
from cupel.plans.ingestion_sql import typed_records_sql
from cupel.plans.shared_sql import (
    FIRST_RUN,
    HAS_ALL_IDS,
    DIMENSION_ENTITIES,
    SECOND_RUN,
    expand_template,
    valid_payments_sql,
)

_SOURCE_BY_DIMENSION = {
    "dim_merchants": "transactions",
    "dim_cards": "cards",
    "dim_customers": "users",
}


def bronze_ctes_sql(loaded_at: str) -> str:
    """Build the ``users``, ``cards`` and ``transactions`` CTEs containing the bronze rows."""
    lineage_columns = f", batch_no, {loaded_at} AS loaded_at"
    return ", ".join(
        f"{source} AS MATERIALIZED ({typed_records_sql(source, lineage_columns)})"
        for source in _SOURCE_BY_DIMENSION.values()
    )


_INITIAL_VERSIONS = ", ".join(
    f"new_{name} AS ({initial_load_sql(build_source_sql('true', _SOURCE_BY_DIMENSION[name]), [key])})"
    for name, key, _, build_source_sql in DIMENSIONS
)
STAR_AFTER_ONE_RUN = f"""
    WITH {bronze_ctes_sql(FIRST_RUN)}, {_INITIAL_VERSIONS}
    SELECT f.* EXCLUDE (batch_no), {expand_template("@.surrogate_key AS @_sk", DIMENSION_ENTITIES)},
           credit_score, card_brand, expires, merchant_city, mcc
    FROM {valid_payments_sql("transactions")} f
    {expand_template("LEFT JOIN new_dim_@s @ ON @.@_id = f.@_id", DIMENSION_ENTITIES, " ")}
"""

_ALL_VERSIONS = ", ".join(
    "new_{} AS MATERIALIZED ({})".format(
        name,
        scd2_merge_sql(
            f"({initial_load_sql(build_source_sql('batch_no <= 1', _SOURCE_BY_DIMENSION[name]), [key])})",
            build_source_sql("batch_no > 1", _SOURCE_BY_DIMENSION[name]),
            [key],
            attributes,
            SECOND_RUN,
        ),
    )
    for name, key, attributes, build_source_sql in DIMENSIONS
)

# Join each fact to the earliest dimension version that had not expired when the fact was loaded.
_DIMENSION_JOIN = """LEFT JOIN LATERAL (
    SELECT start_date, is_active FROM new_dim_@s d
    WHERE d.@_id = f.@_id AND d.end_date > f.modified_date ORDER BY start_date LIMIT 1) @ ON true"""
STAR_AFTER_TWO_RUNS = f"""
    WITH {bronze_ctes_sql(f"if(batch_no <= 1, {FIRST_RUN}, {SECOND_RUN})")}, {_ALL_VERSIONS},
    accepted AS {valid_payments_sql("transactions")}
    SELECT f.* EXCLUDE (batch_no), {expand_template("@.start_date AS @_since", DIMENSION_ENTITIES)},
           {expand_template("@.is_active AS @_active", DIMENSION_ENTITIES)}
    FROM accepted f {expand_template(_DIMENSION_JOIN, DIMENSION_ENTITIES, " ")}
    WHERE batch_no <= 1
       OR transaction_id NOT IN (SELECT transaction_id FROM accepted WHERE batch_no <= 1)
"""


def _log_entries_sql(table: str, source: str, *count_exprs: str) -> str:
    """Build SQL for a table's log entry per run, aggregating the run's source rows (alias ``s``)."""
    return f"""
        SELECT r.run_no, '{table}', r.run_time, 'SUCCESS', {", ".join(count_exprs)}
        FROM runs r LEFT JOIN {source} s ON s.loaded_at = r.run_time
        GROUP BY r.run_no, r.run_time"""


def _keyed_loads_sql(dimension: str, key: str) -> list[str]:
    source = _SOURCE_BY_DIMENSION[dimension]
    silver_table = f"{dimension.removeprefix('dim_')}_data"
    key_count = f"count(DISTINCT s.{key})"
    updated_count = f"""{key_count} FILTER (
        s.batch_no > 1 AND s.{key} IN (SELECT {key} FROM {source} WHERE batch_no <= 1))"""
    version_count_template = (
        f"(SELECT count(*) FROM new_{dimension} WHERE @_date = r.run_time)"
    )
    return [
        _log_entries_sql(
            silver_table,
            source,
            _ROW_COUNT,
            f"{key_count} - {updated_count}",
            updated_count,
            f"{_ROW_COUNT} - count(s.{key})",
        ),
        _log_entries_sql(
            dimension,
            source,
            key_count,
            expand_template(version_count_template, ["start", "end"]),
            "0",
        ),
    ]


_ROW_COUNT = "count(s.loaded_at)"
_VALID_ROW_COUNT = f"{_ROW_COUNT} FILTER ({HAS_ALL_IDS})"
_NEW_ROW_COUNT = f"""{_ROW_COUNT} FILTER ({HAS_ALL_IDS} AND (s.batch_no <= 1 OR s.transaction_id NOT IN (
    SELECT transaction_id FROM {valid_payments_sql("transactions")} WHERE batch_no <= 1)))"""
_LOAD_QUERIES = [
    *[
        _log_entries_sql(f"bronze_{source}", source, _ROW_COUNT, _ROW_COUNT, "0", "0")
        for source in _SOURCE_BY_DIMENSION.values()
    ],
    _log_entries_sql(
        "stage_transactions", "transactions", _ROW_COUNT, _ROW_COUNT, "0", "0"
    ),
    _log_entries_sql(
        "transactions_data",
        "transactions",
        _ROW_COUNT,
        _VALID_ROW_COUNT,
        "0",
        f"{_ROW_COUNT} - {_VALID_ROW_COUNT}",
    ),
    *[query for name, key, _, _ in DIMENSIONS for query in _keyed_loads_sql(name, key)],
    _log_entries_sql(
        "fact_transactions", "transactions", _VALID_ROW_COUNT, _NEW_ROW_COUNT, "0", "0"
    ),
]
COUNTS_PER_LOAD = f"""
    WITH {bronze_ctes_sql(f"if(batch_no <= 1, {FIRST_RUN}, {SECOND_RUN})")}, {_ALL_VERSIONS},
    runs(run_no, run_time) AS (
        VALUES (1, {FIRST_RUN}), (2, {SECOND_RUN}), (3, {SECOND_RUN} + INTERVAL 20 MINUTE))
    SELECT * FROM ({" UNION ALL ".join(_LOAD_QUERIES)}) AS log(
        run_no, table_name, run_time, run_status,
        records_processed, rows_added, rows_replaced, rows_dropped)
"""
