"""Table sources that support batch reads and append-only streaming reads."""

import json
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cupel.functions.columns import quoted
from cupel.session import apply_default_settings
from cupel.sources.storage import Storage

# An autoscaling cluster may have very few cores when a stream starts.
_MIN_LOOKUP_TASKS = 16


class Table(Protocol):
    def read(self) -> DataFrame:
        """Return the table's current rows."""


class Source(Table, Protocol):
    def stream(self) -> DataFrame:
        """Stream the existing rows and any rows appended later."""

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema, even before the first write."""


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer detect that it is empty."""
    return spark.createDataFrame([], schema).limit(0)


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that picks up new files regardless of their modification time.

    By default Spark ignores files more than a week older than the latest file it has seen, which
    would silently drop late-arriving deliveries.
    """
    # By default Spark runs one lookup task per file in a micro-batch, up to 10,000 tasks.
    parallelism = str(max(spark.sparkContext.defaultParallelism, _MIN_LOOKUP_TASKS))
    apply_default_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet file or directory with an explicit schema.

    If a streaming sink writes the directory, Spark reads only files from committed micro-batches.
    """

    spark: SparkSession
    path: str
    schema: StructType | str

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        storage = Storage(self.spark, self.path)
        if not storage.was_moved(self.path):
            return reader.parquet(self.path)
        # The sink's metadata log still has the old paths, so Spark would not find any of the files.
        logs = map(
            storage.read_text, storage.paths(f"{self.path}/_spark_metadata/[0-9]*")
        )
        committed_paths = {
            json.loads(entry)["path"] for log in logs for entry in log.splitlines()[1:]
        }
        return reader.parquet(
            *[f"{self.path}/{path.rpartition('/')[2]}" for path in committed_paths]
        )

    def stream(self) -> DataFrame:
        path = self.path
        if Storage(self.spark, path).is_file(path):
            # File streams require a directory or a glob, so convert the file path to a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        return create_file_stream_reader(self.spark, self.schema).parquet(path)

    def empty(self) -> DataFrame:
        return create_empty_df(self.spark, self.schema)


@dataclass(frozen=True)
class CatalogSource:
    """A table or view registered in the session catalog."""

    spark: SparkSession
    name: str

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def stream(self) -> DataFrame:
        return self.spark.readStream.table(self.name)

    def empty(self) -> DataFrame:
        return self.read().limit(0)


def read_parquet_path(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet path for ad hoc queries, without a catalog entry or an explicit schema."""
    return spark.sql(
        f"SELECT * FROM parquet.{quoted(Storage(spark, path).absolute(path))}"
    )
