"""Gold-layer loads whose sources and targets are tables in the session catalog."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cupel.loads.dimensions import load_dimension
from cupel.loads.facts import FactLoader
from cupel.sources.catalog import (
    add_missing_columns,
    literal,
    register_snapshot,
    get_registered_table,
    quote_table_name,
)
from cupel.sources.readers import CatalogSource, ParquetSource
from cupel.sources.scratch import temporary_folder
from cupel.sources.versioned import Snapshot, VersionedTable
from cupel.specs import DimensionSpec, FactSpec

_CHANGE_METRICS = ("appended", "expired", "inserted", "filled")


def load_by_name(
    spark: SparkSession,
    specs: Sequence[DimensionSpec | FactSpec],
    run_time: datetime,
    root: str,
) -> dict[str, dict[str, int]]:
    """Run loads whose sources, targets and dimensions are all specified as ``schema.table``.

    Targets missing from the catalog are created under ``root``; existing targets are merged into.
    After each load, the updated table can be queried by name in SQL. Returns metrics per target.
    """
    metrics = {}
    for spec in specs:
        source_df = CatalogSource(spark, quote_table_name(spec.source)).read()
        with _open_table(spark, spec.target, root) as table:
            if isinstance(spec, DimensionSpec):
                metrics[spec.target] = load_dimension(table, source_df, spec, run_time)
            else:
                dimensions = {
                    link.dimension: _versions(spark, link.dimension)
                    for link in spec.links
                }
                metrics[spec.target] = FactLoader(table, spec, dimensions).merge(
                    source_df
                )
    return metrics


def _versions(spark: SparkSession, name: str) -> DataFrame | Snapshot:
    table = get_registered_table(spark, name)
    return table.snapshot() if table else spark.table(quote_table_name(name))


@contextmanager
def _open_table(spark: SparkSession, name: str, root: str) -> Iterator[VersionedTable]:
    """Yield the versioned table for ``name`` and update its catalog entry on successful exit."""
    new_path = f"{root}/{name}-{uuid4().hex}"
    table = get_registered_table(spark, name)
    if table is None and spark.catalog.tableExists(quote_table_name(name)):
        yield from _open_copy_on_write(spark, quote_table_name(name), new_path)
        return
    table = table or VersionedTable(spark, new_path)
    yield table
    register_snapshot(table.snapshot(), name)


def _open_copy_on_write(
    spark: SparkSession, name: str, new_path: str
) -> Iterator[VersionedTable]:
    """Open an externally created Parquet table for merging, without converting its format.

    The table has a single location, so any change rewrites all rows to a new location. The old
    files are not deleted.
    """
    metadata = {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    }
    if (
        metadata.get("Provider", "").lower() != "parquet"
        or "# Partition Information" in metadata
    ):
        raise ValueError(f"{name} is not a Parquet table without partitions")
    parquet_source = ParquetSource(
        spark, metadata["Location"], spark.table(name).schema
    )
    with temporary_folder(spark) as temp_dir:
        table = VersionedTable(spark, temp_dir).start_from(parquet_source)
        yield table
        if any(table.snapshot().figures.get(metric) for metric in _CHANGE_METRICS):
            table.read().write.parquet(new_path)
            add_missing_columns(spark, name, table.read().schema)
            spark.sql(f"ALTER TABLE {name} SET LOCATION {literal(new_path)}")
