"""Tests for broadcast join selection and per-task row counts during loads."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrame

from cupel import FactSpec, Link
from cupel.loads.facts import FactLoader
from cupel.sources.versioned import Snapshot, Step, VersionedTable
from cupel.streaming.stateful import BurstTracker
from tests.support import LARGE_TABLE_CONF, get_executed_plan

SPEC = FactSpec(
    "sales", "fact_sales", ("id",), (Link("dim_shops", "shop", "shop_sk"),), "stamp"
)


def create_sales_df(spark, start: int, stop: int) -> DataFrame:
    return spark.range(start, stop, numPartitions=1).selectExpr(
        "id", "id % 200 shop", "0 stamp"
    )


def loader(table, num_shops: int) -> FactLoader:
    columns = ("id shop", "string(id) surrogate_key", "true is_active")
    return FactLoader(
        table, SPEC, {"dim_shops": table.spark.range(num_shops).selectExpr(*columns)}
    )


@pytest.fixture
def plans(monkeypatch, configure) -> list[str]:
    """Capture the physical plan of each published DataFrame, with auto-broadcast disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    captured_plans = []
    original_publish = Snapshot.publish

    def capture_plan_and_publish(snapshot, rows, **options):
        captured_plans.append(get_executed_plan(rows))
        return original_publish(snapshot, rows, **options)

    monkeypatch.setattr(Snapshot, "publish", capture_plan_and_publish)
    return captured_plans


def get_max_rows_per_task(table: VersionedTable) -> int:
    """Return the largest per-file row count, since each task writes its sorted rows to one file."""
    return max(
        row_count
        for _, row_count in table.read()
        .groupBy("_metadata.file_path")
        .count()
        .collect()
    )


def broadcasts_shops(plan: str) -> bool:
    return "BroadcastHashJoin [greatest(shop" in plan


def test_dimension_is_not_rebroadcast_for_small_batches(spark, table, plans):
    fact_loader = loader(table, 200)
    fact_loader.append(create_sales_df(spark, 0, 4000))
    assert broadcasts_shops(plans[-1])
    assert fact_loader.append(create_sales_df(spark, 4000, 4100)) == {
        "inserted": 100,
        "filled": 100,
        "waiting": 0,
    }
    assert not broadcasts_shops(plans[-1])


def test_sessionization_task_count_scales_with_event_count(
    spark, configure, table, tmp_path
):
    configure({"spark.cupel.taskRows": 500})
    event_time_expr = "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2024-01-01') AS moment"
    events_df = spark.range(9000).selectExpr(
        "id DIV 3 AS key", event_time_expr, "id AS place", "1D AS amount"
    )
    bursts_table = VersionedTable(spark, str(tmp_path / "bursts"))
    BurstTracker(table, bursts_table, timedelta(minutes=30), 3)(events_df, Step("test"))
    assert get_max_rows_per_task(table) < 750
    assert bursts_table.read().where("row_count = 3").count() == 3000


def test_large_merge_distributes_sort_across_tasks(spark, configure, table):
    loader(table, 0).merge(create_sales_df(spark, 0, 1000))
    configure({"spark.cupel.taskRows": 500})
    metrics = loader(table, 200).merge(create_sales_df(spark, 900, 6000))
    assert metrics == {"inserted": 5000, "filled": 6000, "waiting": 0}
    assert get_max_rows_per_task(table) < 750


def test_dimension_keys_are_not_broadcast_with_few_facts_per_key(spark, table, plans):
    metrics = loader(table, 150).merge(create_sales_df(spark, 0, 800))
    assert metrics == {"inserted": 800, "filled": 600, "waiting": 200}
    assert not broadcasts_shops(plans[-1])


def test_second_run_backfills_unresolved_facts_without_broadcasting_keys(
    spark, table, plans
):
    loader(table, 150).merge(create_sales_df(spark, 0, 800))
    fact_loader = loader(table, 200)
    resolvable_df = fact_loader._fillable(
        table.read().selectExpr("*", "_metadata.file_path AS _file")
    )
    assert not broadcasts_shops(get_executed_plan(resolvable_df))
    assert fact_loader.merge(create_sales_df(spark, 700, 900)) == {
        "inserted": 100,
        "filled": 300,
        "waiting": 0,
    }
    assert not broadcasts_shops(plans[-1])


@pytest.mark.parametrize("ids", ["id", "if(id < 3000, 0, id)"])
def test_large_initial_load_distributes_sort_across_tasks(spark, configure, table, ids):
    configure({"spark.cupel.taskRows": 500})
    sales_df = create_sales_df(spark, 0, 6000).selectExpr(
        f"{ids} AS id", "shop", "stamp"
    )
    assert loader(table, 200).merge(sales_df) == {
        "inserted": 6000,
        "filled": 6000,
        "waiting": 0,
    }
    assert get_max_rows_per_task(table) < 750


@pytest.mark.parametrize("shops", ["id % 2000", "if(id < 10000, 0, id % 2000)"])
def test_dimension_shuffle_join_is_distributed_across_tasks(
    spark, configure, table, shops
):
    configure(
        {**LARGE_TABLE_CONF, "spark.cupel.hotKeyRows": 200, "spark.cupel.taskRows": 500}
    )
    sales_df = spark.range(20_000).selectExpr("id", f"{shops} AS shop", "0 AS stamp")
    assert loader(table, 2000).merge(sales_df) == {
        "inserted": 20_000,
        "filled": 20_000,
        "waiting": 0,
    }
    assert table.read().where("shop_sk = string(shop)").count() == 20_000
    assert get_max_rows_per_task(table) < 1000
