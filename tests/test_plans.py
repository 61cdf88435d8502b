"""Physical plan properties that matter at scale but are not visible in small test results."""

import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import spark_partition_id

from cupel import Link
from cupel.functions.times import current_utc_timestamp
from cupel.operators.facts import (
    get_active_keys,
    fill_surrogate_keys,
    join_dimensions,
    filter_new_records,
)
from cupel.operators.history import merge_scd2
from cupel.operators.joins import lookup_join
from cupel.operators.periods import join_overlapping_versions
from cupel.operators.ranking import latest_per_key, top_n_per_key
from cupel.operators.skew import find_hot_keys, salted_lookup_join
from cupel.plans import audits, ingestion, monitoring, reports
from cupel.plans.model import CUSTOMER_FLOW, CUSTOMER_DIMENSION
from cupel.plans.workspace import Workspace
from cupel.sources.scratch import materialize, get_scratch_root, temporary_tables
from tests.support import assert_rows_equal, get_executed_plan

# Scale down the AQE thresholds so that kilobytes of test data are planned like gigabytes.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    df = spark.range(60_000, numPartitions=8)
    return df.selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "id", "md5(string(id)) AS text"
    )


def test_lookup_join_handles_skew_between_aggregations_on_join_key(configure, skewed):
    configure(SKEW_JOIN_CONF)
    key_counts = skewed.groupBy("key").count()
    aggs = {"text": "max", "count": "sum"}
    baseline_df = skewed.join(key_counts, "key", "left").groupBy("key").agg(aggs)
    assert "skew=true" not in get_executed_plan(baseline_df)
    assert "skew=true" in get_executed_plan(
        lookup_join(skewed, key_counts, ["key"]).groupBy("key").agg(aggs)
    )


def test_surrogate_key_lookup_uses_skew_join_when_dimension_is_too_large_to_broadcast(
    spark, configure, skewed
):
    configure(SKEW_JOIN_CONF)
    link = Link("dim", "key", "key_sk")
    dim_df = spark.range(1000).selectExpr(
        "id key", "string(id) surrogate_key", "true is_active"
    )
    plan = get_executed_plan(
        fill_surrogate_keys(skewed, {link: get_active_keys(dim_df, link)})
    )
    assert "skew=true" in plan
    assert "Broadcast" not in plan


def test_salting_balances_hot_key_without_aqe(spark, configure, skewed):
    configure(
        {
            **SKEW_JOIN_CONF,
            "spark.sql.adaptive.enabled": False,
            "spark.cupel.hotKeyRows": 1000,
        }
    )
    lookup_df = spark.range(900).selectExpr("int(id) AS key", "string(id) AS name")
    joined = salted_lookup_join(
        skewed, lookup_df, ["key"], find_hot_keys(skewed, ["key"])
    )
    rows = joined.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 15
    assert_rows_equal([row[:-1] for row in rows], skewed.join(lookup_df, "key", "left"))


def test_salting_balances_duplicate_rows_from_many_partitions(spark, configure):
    configure(
        {
            **SKEW_JOIN_CONF,
            "spark.sql.adaptive.enabled": False,
            "spark.cupel.hotKeyRows": 1000,
        }
    )
    duplicates = spark.range(60_000, numPartitions=64).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    lookup_df = spark.range(900).selectExpr("id AS key", "string(id) AS name")
    joined = salted_lookup_join(
        duplicates, lookup_df, ["key"], find_hot_keys(duplicates, ["key"])
    )
    rows = joined.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 12
    assert_rows_equal(
        [row[:-1] for row in rows], duplicates.join(lookup_df, "key", "left")
    )


def test_large_dimension_join_spreads_null_foreign_keys_across_partitions(
    spark, configure, skewed
):
    configure(
        {
            **SKEW_JOIN_CONF,
            "spark.sql.adaptive.enabled": False,
            "spark.cupel.hotKeyRows": 1000,
        }
    )
    link = Link("dim", "key", "sk")
    fact_df = skewed.selectExpr("id", "string(nullif(key, 0)) AS sk")
    dim_df = spark.range(1000).selectExpr("string(id) AS surrogate_key", "id AS number")
    joined = join_dimensions(fact_df, {link: dim_df}, {link: ["number"]})
    rows = joined.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 15
    assert len(rows) == 60_000 and all(
        row.sk == (row.number and str(row.number)) for row in rows
    )


def test_overlap_join_uses_skew_join_for_key_with_many_versions(spark, configure):
    configure(SKEW_JOIN_CONF)
    periods = spark.range(9000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key",
        "md5(string(id)) AS text",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2023-01-01') AS start_date",
        "start_date + INTERVAL 1 MICROSECOND AS end_date",
    )
    assert "skew=true" in get_executed_plan(
        join_overlapping_versions(periods, periods.drop("text"), "key")
    )


def test_ranking_reduces_rows_map_side_before_single_shuffle(skewed):
    _, before_shuffle = get_executed_plan(latest_per_key(skewed, ["key"], "id")).split(
        "Exchange"
    )
    assert "partial_max" in before_shuffle
    _, before_shuffle = get_executed_plan(
        top_n_per_key(skewed, ["key"], ["id"], 3, "place")
    ).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_incoming_keys_are_broadcast_only_within_threshold(spark, configure):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.cupel.broadcastKeys": 20}
    )
    existing_df = materialize(spark.range(1000).selectExpr("id", "string(id) AS wide"))
    small_batch_plan = get_executed_plan(
        filter_new_records(spark.range(990, 1010), existing_df, ["id"])
    )
    assert "SortMergeJoin" not in small_batch_plan
    assert "GreaterThanOrEqual(id,990)" in small_batch_plan
    assert "ReadSchema: struct<id:bigint>" in small_batch_plan
    assert "Broadcast" not in get_executed_plan(
        filter_new_records(spark.range(990, 1011), existing_df, ["id"])
    )


def test_scd2_merge_avoids_joins_and_reads_each_version_once(spark, sample_data):
    workspace = Workspace(spark, sample_data)
    spec = CUSTOMER_DIMENSION
    merged = merge_scd2(
        workspace.read(spec.target),
        workspace.refined(CUSTOMER_FLOW),
        spec,
        current_utc_timestamp(),
    )
    plan = get_executed_plan(merged)
    assert "Join" not in plan and plan.count("Exchange") == 2
    filter_prefixes = re.findall(
        r"DataFilters: \[isnotnull\(is_active\S+ (NOT )?is_active", plan
    )
    assert sorted(filter_prefixes) == ["", "NOT "] and plan.count("FileScan") == 3


@pytest.mark.parametrize("job", [audits.fact_link_audit, audits.orphan_keys])
def test_multi_key_audit_scans_payments_once(spark, sample_data, job):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[\S*amount#",
                get_executed_plan(job(spark, sample_data)),
            )
        )
        == 1
    )


def test_lookup_join_pushes_down_not_null_key_filters(spark):
    df, lookup_df = (
        materialize(spark.range(9).selectExpr("nullif(id, 3) AS id")) for _ in range(2)
    )
    assert (
        get_executed_plan(lookup_join(df, lookup_df, ["id"], "inner")).count(
            "PushedFilters: [IsNotNull(id)"
        )
        == 2
    )


def test_temporary_tables_are_deleted_on_exit(spark):
    with temporary_tables() as write_temp_table:
        (file,) = write_temp_table(spark.range(3, numPartitions=1)).inputFiles()
        table_dir = Path(urlparse(file).path).parent
        assert table_dir.exists()
    assert not table_dir.exists()


def test_filters_are_pushed_down_to_scan(spark, configure, sample_data):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    recent_runs_plan = get_executed_plan(
        monitoring.monitor_recent_runs(spark, sample_data)
    )
    assert "GreaterThanOrEqual(period_start_time,2024-09-23" in recent_runs_plan
    newest_rows_plan = get_executed_plan(
        ingestion.newest_rows_check(spark, sample_data)
    )
    assert "GreaterThanOrEqual(transaction_id" in newest_rows_plan
    assert "TakeOrderedAndProject" in newest_rows_plan


def test_star_join_prunes_each_dimension_to_two_columns(spark, configure, sample_data):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_executed_plan(reports.star_monthly_spend(spark, sample_data))
    scanned_columns = re.findall(
        r"ReadSchema: struct<surrogate_key:string,(.*):string>", plan
    )
    assert sorted(scanned_columns) == ["card_brand", "gender", "merchant_state"]


def test_intermediate_tables_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert get_scratch_root(spark) == checkpoint_dir
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
