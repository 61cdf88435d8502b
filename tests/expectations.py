"""Map each job with a fully deterministic result to its reference SQL query."""

from cupel.plans import (
    audits,
    audits_sql,
    dimensions,
    dimensions_sql,
    drills,
    drills_sql,
    estimates,
    estimates_sql,
    facts,
    facts_sql,
    histories,
    histories_sql,
    ingestion,
    ingestion_sql,
    monitoring,
    monitoring_sql,
    refinement,
    refinement_sql,
    releases,
    releases_sql,
    reports,
    reports_sql,
    risk,
    risk_sql,
    runs,
    runs_sql,
    streams,
    streams_sql,
)

EXPECTED_SQL = {
    ingestion.bronze_ingest_users: ingestion_sql.TYPED_USERS,
    ingestion.bronze_ingest_cards: ingestion_sql.TYPED_CARDS,
    ingestion.bronze_ingest_transactions: ingestion_sql.TYPED_TRANSACTIONS,
    ingestion.bronze_ingest_sources: ingestion_sql.GROWTH_PER_RUN,
    ingestion.newest_rows_check: ingestion_sql.HIGHEST_IDS,
    refinement.silver_transactions: refinement_sql.VALID_PAYMENTS,
    refinement.silver_customers: refinement_sql.LATEST_CUSTOMERS,
    refinement.silver_cards: refinement_sql.LATEST_CARDS,
    refinement.silver_merchants: refinement_sql.LATEST_MERCHANTS,
    refinement.silver_refresh_all: refinement_sql.REFRESH_METRICS,
    refinement.silver_version_diff: refinement_sql.CHANGED_CUSTOMERS,
    refinement.rule_metrics: refinement_sql.RULE_RESULTS,
    refinement.rule_quarantine: refinement_sql.QUARANTINED_ROWS,
    refinement.scd1_upsert_counts: refinement_sql.UPSERT_EFFECTS,
    dimensions.gold_dim_first_load: dimensions_sql.INITIAL_CUSTOMER_VERSIONS,
    dimensions.gold_dim_customers: dimensions_sql.MERGED_CUSTOMERS,
    dimensions.gold_dim_cards: dimensions_sql.MERGED_CARDS,
    dimensions.gold_dim_merchants: dimensions_sql.MERGED_MERCHANTS,
    dimensions.gold_dims_from_list: dimensions_sql.VERSIONS_PER_RUN,
    dimensions.scd2_composite_key: dimensions_sql.OUTLET_VERSIONS,
    dimensions.scd2_added_column: dimensions_sql.SCHEMA_EVOLVED_MERCHANTS,
    dimensions.scd2_close_absent: dimensions_sql.CLOSED_CARDS,
    dimensions.scd2_change_classes: dimensions_sql.CUSTOMER_CHANGE_CLASSES,
    dimensions.scd2_class_counts: dimensions_sql.IDS_PER_CHANGE_CLASS,
    histories.scd2_current_view: histories_sql.CARDS_WITH_OWNERS,
    histories.scd2_integrity_audit: histories_sql.INVALID_HISTORIES,
    histories.scd2_changed_columns: histories_sql.CUSTOMER_CHANGE_LOG,
    histories.scd2_backfill: histories_sql.REBUILT_MERCHANTS,
    histories.scd2_repair: histories_sql.CARD_KEY_MAP,
    histories.scd2_monthly_snapshots: histories_sql.CUSTOMER_SNAPSHOTS,
    histories.scd2_joint_timeline: histories_sql.OVERLAPPING_PERIODS,
    facts.gold_fact_first_load: facts_sql.INITIAL_FACTS,
    facts.gold_fact_merge: facts_sql.MERGED_FACTS,
    facts.fact_late_dimension: facts_sql.LATE_ARRIVING_KEYS,
    facts.fact_as_of_link: facts_sql.POINT_IN_TIME_KEYS,
    facts.fact_apply_corrections: facts_sql.CORRECTED_FACTS,
    facts.fact_remap_keys: facts_sql.REMAPPED_FACTS,
    facts.daily_totals_upsert: facts_sql.DAILY_MERCHANT_TOTALS,
    runs.warehouse_first_load: runs_sql.STAR_AFTER_ONE_RUN,
    runs.warehouse_second_batch: runs_sql.STAR_AFTER_TWO_RUNS,
    runs.warehouse_records_processed: runs_sql.COUNTS_PER_LOAD,
    releases.gold_publish_catalog: releases_sql.PUBLISHED_VERSIONS,
    releases.gold_rollback: releases_sql.ROLLED_BACK_ROWS,
    drills.bronze_ingest_restart: drills_sql.ROWS_PER_FILE,
    audits.landing_file_audit: audits_sql.FILE_FINDINGS,
    audits.cast_failure_report: audits_sql.CAST_RESULTS,
    audits.schema_drift_report: audits_sql.DRIFTED_FIELDS,
    audits.bronze_column_profile: audits_sql.COLUMN_PROFILES,
    audits.layer_reconciliation: audits_sql.ROW_OUTCOMES,
    audits.duplicate_transactions: audits_sql.DUPLICATE_IDS,
    audits.orphan_keys: audits_sql.ORPHAN_KEYS,
    audits.merchant_conflicts: audits_sql.CONFLICTING_MERCHANTS,
    audits.fact_link_audit: audits_sql.FOREIGN_KEY_STATUS,
    monitoring.monitor_recent_runs: monitoring_sql.RECENT_ATTEMPTS,
    monitoring.monitor_table_status: monitoring_sql.TABLE_STATUS,
    monitoring.monitor_job_runs: monitoring_sql.JOB_RUNS,
    monitoring.monitor_failure_spells: monitoring_sql.FAILURE_STREAKS,
    monitoring.monitor_compute_usage: monitoring_sql.CLUSTER_USAGE,
    monitoring.monitor_volume_outliers: monitoring_sql.VOLUME_OUTLIERS,
    monitoring.monitor_late_arrivals: monitoring_sql.DELAYS_PER_BATCH,
    monitoring.monitor_transaction_errors: monitoring_sql.ERROR_RATES,
    reports.star_monthly_spend: reports_sql.MONTHLY_SPEND,
    reports.star_spend_rollup: reports_sql.SPEND_ROLLUP,
    reports.star_as_was_as_is: reports_sql.SPEND_BY_BANDS,
    reports.customer_summary_mart: reports_sql.CUSTOMER_SUMMARIES,
    reports.top_merchants_by_state: reports_sql.TOP_MERCHANTS,
    reports.card_limit_usage: reports_sql.LIMIT_USAGE,
    reports.customer_cohorts: reports_sql.COHORTS,
    risk.risky_card_usage: risk_sql.RISKY_PAYMENTS,
    risk.card_rolling_spend: risk_sql.ROLLING_TOTALS,
    risk.refund_matching: risk_sql.REFUNDS_WITH_PURCHASES,
    risk.linked_customer_groups: risk_sql.CUSTOMER_GROUPS,
    risk.leak_exposure_hops: risk_sql.HOPS_FROM_COMPROMISED_CARDS,
    estimates.approx_hot_keys: estimates_sql.HOT_KEYS,
    streams.stream_dedup_transactions: streams_sql.DEDUPLICATED_PAYMENTS,
    streams.stream_scd2_customers: streams_sql.STREAMED_CUSTOMER_VERSIONS,
    streams.stream_fact_link: streams_sql.APPENDED_FACTS,
    streams.stream_daily_totals: streams_sql.DAILY_CATEGORY_TOTALS,
    streams.stream_card_bursts: streams_sql.CARD_BURSTS,
    streams.stream_failure_alerts: streams_sql.FAILURE_ALERTS,
}
