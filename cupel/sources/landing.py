"""Read raw JSON files from a landing directory or an archive table.

Each file contains one record or an array of records and may span multiple lines. An archive has
one row per file, with at least the columns ``file_id``, ``src`` (source) and ``body`` (content).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    expr,
    from_json,
    inline,
    lit,
    regexp_extract,
    regexp_like,
    regexp_replace,
    substr,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from cupel.functions.columns import ColumnOrName, as_column
from cupel.functions.times import to_utc_ntz
from cupel.session import runs_on_executors
from cupel.sources.readers import create_file_stream_reader
from cupel.sources.storage import Storage

# Disable two non-standard JSON extensions that Spark's parser accepts by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark adds a 4 MB open cost to each file by default, so each task would get only a few small
# files. Every task adds driver overhead and writes a file that the next layer must list.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}

# A file stream lists its directory, then looks up each file in a batch again, and once more on
# restart. Above this threshold the lookups run as a Spark job, which returns about 470 bytes per
# file to the driver. On a mounted file system, a direct lookup costs no more than the listing.
PARALLEL_DISCOVERY_THRESHOLD_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.threshold"
)

# Capture the JSON text before the next unquoted number with a fraction or exponent, and the number.
_INTEGER_PATTERN = r"-?(?:0|[1-9]\d*+)"
_NEXT_FLOAT_PATTERN = (
    rf"""(?s)\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|{_INTEGER_PATTERN}(?![.eE]))*+)"""
    rf"({_INTEGER_PATTERN}(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)"
)


def get_source_dir(landing: str, source: str) -> str:
    """Return the landing directory for a source."""
    return f"{landing}/src={quote(source, safe='')}"


def stream_records(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream JSON records from ``source_dir`` and its subdirectories.

    A blank file produces no rows, and a malformed file produces one row of nulls.
    """
    Storage(spark, source_dir).make_folder(source_dir)
    reader = create_file_stream_reader(spark, schema, files_per_batch)
    return reader.options(
        multiLine=True, recursiveFileLookup=True, **STRICT_JSON_OPTIONS
    ).json(source_dir)


@dataclass(frozen=True)
class LandingArchive:
    """An archive view of the landing files under ``path``, with an extra file path column."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Return one row per file, with a hash of its path as ``file_id`` and ``batch_no`` 1."""
        return self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        ).select(
            xxhash64("path").alias("file_id"),
            url_decode(regexp_extract("path", r".*/src=([^/]*)/", 1)).alias("src"),
            lit(1).alias("batch_no"),
            to_utc_ntz("modificationTime").alias("arrived_at"),
            col("content").cast("string").alias("body"),
            "path",
        )


def restore_landing_files(archive_df: DataFrame, landing: str) -> None:
    """Restore archived files to their landing directories to load or reload a warehouse.

    The files are written on the executors. Each file write is atomic and idempotent.
    """
    files_df = archive_df.select("src", "file_id", "body")
    storage = Storage(archive_df.sparkSession, landing)
    storage.make_folder(landing)
    local_path = storage.mounted_path(landing)
    if local_path:
        # Bypass Hadoop's local file system, which spawns a process for every file it creates.
        sample_paths = files_df.mapInArrow(
            partial(_write_files, local_path), "path string"
        ).collect()
        if not all(Path(path).exists() for (path,) in sample_paths):
            raise OSError(
                f"the executors do not share {landing}; use a folder that all can reach"
            )
        return
    existing_df = archive_df.sparkSession.read.load(
        landing, "binaryFile", recursiveFileLookup=True
    )
    missing_df = files_df.join(
        existing_df.select(parse_file_id("path").alias("file_id")), "file_id", "anti"
    )
    missing_df.write.mode("append").partitionBy("src", "file_id").text(landing)


@runs_on_executors
def _write_files(
    landing: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write missing files and yield the task's last path so the driver can verify it is visible."""
    path = None
    for batch in batches:
        for source, file_id, body in zip(batch["src"], batch["file_id"], batch["body"]):
            source_dir = Path(get_source_dir(landing, source.as_py()))
            path = source_dir / f"file_id={file_id.as_py()}.json"
            if not path.exists():
                source_dir.mkdir(exist_ok=True)
                temp_path = source_dir / f"_draft-{uuid4().hex}"
                temp_path.write_bytes(body.as_buffer())
                temp_path.rename(path)
    if path:
        yield pa.record_batch({"path": [str(path)]})


def parse_file_id(path: ColumnOrName) -> Column:
    """Extract the archive file ID from a path written by :func:`restore_landing_files`."""
    return regexp_extract(path, r".*/file_id=(-?\d+)", 1).try_cast("bigint")


def strip_bom(body: ColumnOrName) -> Column:
    """Remove a leading byte order mark, which ingestion also ignores."""
    body = as_column(body)
    return when(body.startswith("\ufeff"), substr(body, lit(2))).otherwise(body)


def quote_json_floats(body: ColumnOrName) -> Column:
    """Quote float literals in JSON text so that ``from_json`` does not turn 5.10 into 5.1."""
    return regexp_replace(body, _NEXT_FLOAT_PATTERN, '$1"$2"')


def starts_with_bracket(body: ColumnOrName, bracket: str) -> Column:
    return regexp_like(body, lit(rf"\A\s*\{bracket}"))


def split_json_records(body: ColumnOrName) -> Column:
    """Return an array of record strings for a JSON array or single object, and null otherwise."""
    body = as_column(body)
    is_object = from_json(body, "map<string,string>", STRICT_JSON_OPTIONS).isNotNull()
    elements = from_json(body, "array<string>", STRICT_JSON_OPTIONS)
    return when(starts_with_bracket(body, "["), elements).when(is_object, array(body))


def parse_archived_records(archive_df: DataFrame, **schemas: DataType) -> DataFrame:
    """Explode valid files into one row per record, replacing ``body`` with a column per schema."""
    archive_df = archive_df.withColumn("body", strip_bom("body"))
    parsed_df = archive_df.withColumns(
        {name: _parse_records(schema) for name, schema in schemas.items()}
    )
    all_records_valid = expr(
        " AND ".join(f"forall({name}, it -> it IS NOT NULL)" for name in schemas)
    )
    records = inline(when(all_records_valid, arrays_zip(*schemas)))
    return parsed_df.select(*archive_df.drop("body").columns, records)


def _parse_records(schema: DataType) -> Column:
    parsed_array = from_json("body", ArrayType(schema), STRICT_JSON_OPTIONS)
    if isinstance(schema, StructType):
        # Spark parses a single object as a one-element array only for struct types.
        return parsed_array
    wrapped_record = array(from_json("body", schema, STRICT_JSON_OPTIONS))
    return when(starts_with_bracket("body", "["), parsed_array).otherwise(
        wrapped_record
    )
