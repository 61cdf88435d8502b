"""Test helpers for building tables and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel.plans.inputs import INPUT_SCHEMAS

# Low thresholds that make small test inputs use the query plans meant for large tables.
LARGE_TABLE_CONF = {
    "spark.cupel.hotKeyRows": 6,
    "spark.cupel.longHistoryVersions": 3,
    "spark.cupel.broadcastKeys": 0,
    "spark.cupel.bucketBytes": 3000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, str(value))
    return session


def submit_checks(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict[object, Future]]:
    """Submit ``check`` to a thread pool for each selected test in the module that uses the calling fixture.

    Jobs on small tables mostly wait, so running them concurrently is much faster. ``check`` receives
    each test's parameters as keyword arguments, and the test looks up its future by ``request.node``.
    """
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    dependent_items = [
        item for item in module_items if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(min(os.cpu_count(), 8))
    yield {item: pool.submit(check, **item.callspec.params) for item in dependent_items}
    pool.shutdown(cancel_futures=True)


def create_df(spark: SparkSession, schema_ddl: str, *rows: Sequence) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it needs no Python worker."""
    schema = _to_arrow_schema(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema), StructType.fromDDL(schema_ddl)
    )


def inject_first_attempt_failure(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted all its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a failure made up for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


def remove_last_checkpoint_commit(checkpoint_dir: str | Path) -> None:
    """Roll a streaming checkpoint back to just before its last batch was committed."""
    last_commit = max(
        Path(checkpoint_dir, "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def _to_arrow_schema(schema_ddl: str) -> pa.Schema:
    fields = [column.split() for column in schema_ddl.split(",")]
    return pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in fields])


def append_rows(data_dir: Path, table: str, rows: Sequence[dict]) -> None:
    """Append rows to an input table as a new Parquet file. Omitted columns are null."""
    schema = _to_arrow_schema(INPUT_SCHEMAS[table])
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Parquet statistics exclude NaN, so predicate pushdown could skip rows that contain it.
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), path, write_statistics=False
    )


def run_sql(data_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the input tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset in which NaN values compare equal."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(
        tuple(
            "NaN" if isinstance(value, float) and math.isnan(value) else value
            for value in row
        )
        for row in rows
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {sorted(extra, key=repr)[:3]}\n"
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]}"
    )


def assert_matches_sql(actual_df: DataFrame, data_dir: str | Path, sql: str) -> int:
    """Assert that the columns and rows exactly match the DuckDB result, and return the row count."""
    columns, rows = run_sql(data_dir, sql)
    assert actual_df.columns == columns
    assert_rows_equal(actual_df, rows)
    return len(rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows scanned after Parquet data skipping, for a query that only filters one table."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()
