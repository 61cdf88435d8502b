"""Register versioned tables in the catalog so plain SQL can query them without this library.

Each table is exposed as a view over an external Parquet table, ``<name>_folders``, with one
partition per directory. Registering a version adds its directories as partitions and then replaces
the view, so readers switch atomically and no data is copied. This module never deletes files.
"""

from collections.abc import Iterable
from hashlib import sha256

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField

from cupel.functions.columns import quoted
from cupel.sources.versioned import PartitionFiles, Snapshot, VersionedTable

# View property that stores the path of the underlying versioned table.
_PATH_PROPERTY = "cupel.path"
_PARTITION_COLUMN = "folder_id"


def get_registered_table(spark: SparkSession, name: str) -> VersionedTable | None:
    """Return the versioned table registered as ``schema.table``, or None if there is none."""
    if not spark.catalog.tableExists(quote_table_name(name)):
        return None
    path = dict(
        spark.sql(f"SHOW TBLPROPERTIES {quote_table_name(name)}").collect()
    ).get(_PATH_PROPERTY)
    return VersionedTable(spark, path) if path else None


def register_snapshot(snapshot: Snapshot, name: str) -> None:
    """Register the snapshot as ``schema.table``. Fail if a non-versioned table or view has that name."""
    spark = snapshot.table.spark
    view = quote_table_name(name)
    backing_table = quote_table_name(f"{name}_folders")
    if spark.catalog.tableExists(view) and get_registered_table(spark, name) is None:
        raise ValueError(f"the catalog already holds another table named {name}")
    schema = snapshot.read([]).schema
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_table_name(name.rpartition('.')[0])}"
    )
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS {backing_table} ({_columns_ddl(schema)}, {_PARTITION_COLUMN} string)
        USING parquet PARTITIONED BY ({_PARTITION_COLUMN}) LOCATION {literal(snapshot.table.path)}"""
    )
    add_missing_columns(spark, backing_table, schema)

    partitions = {
        sha256(partition.path.encode()).hexdigest()[:16]: partition
        for partition in snapshot.folders
    }
    registered_keys = {
        row[0].partition("=")[2]
        for row in spark.sql(f"SHOW PARTITIONS {backing_table}").collect()
    }
    if new_keys := partitions.keys() - registered_keys:
        add_clauses = [
            f"{_partition_clause(key)} LOCATION {literal(partitions[key].path)}"
            for key in new_keys
        ]
        spark.sql(f"ALTER TABLE {backing_table} ADD {' '.join(add_clauses)}")
    spark.sql(f"""
        CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('{_PATH_PROPERTY}' = {literal(snapshot.table.path)})
        AS SELECT {", ".join(map(quoted, schema.names))} FROM {backing_table}
        WHERE {_current_files_filter(partitions)}""")
    if stale_keys := registered_keys - partitions.keys():
        spark.sql(
            f"ALTER TABLE {backing_table} DROP {', '.join(map(_partition_clause, stale_keys))}"
        )


def unregister_table(spark: SparkSession, name: str) -> None:
    """Drop the catalog entries created by :func:`register_snapshot`, leaving the data intact."""
    if get_registered_table(spark, name):
        spark.sql(f"DROP VIEW {quote_table_name(name)}")
        spark.sql(f"DROP TABLE {quote_table_name(f'{name}_folders')}")


def add_missing_columns(
    spark: SparkSession, table: str, columns: Iterable[StructField]
) -> None:
    """Add any of the given columns that are missing from a catalog table."""
    existing_columns = spark.table(table).columns
    if missing_columns := [
        column for column in columns if column.name not in existing_columns
    ]:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({_columns_ddl(missing_columns)})")


def quote_table_name(name: str) -> str:
    return ".".join(map(quoted, name.split(".")))


def literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _columns_ddl(columns: Iterable[StructField]) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in columns
    )


def _partition_clause(key: str) -> str:
    return f"PARTITION ({_PARTITION_COLUMN} = '{key}')"


def _current_files_filter(partitions: dict[str, PartitionFiles]) -> str:
    conditions = [
        (
            f"{_PARTITION_COLUMN} IN ({', '.join(map(literal, partitions))})"
            if partitions
            else "false"
        )
    ]
    for key, partition in partitions.items():
        if excluded_files := ", ".join(map(literal, partition.retired)):
            conditions.append(
                f"NOT ({_PARTITION_COLUMN} = '{key}' AND _metadata.file_name IN ({excluded_files}))"
            )
    return " AND ".join(conditions)
