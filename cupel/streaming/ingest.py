"""Landing-to-bronze ingestion: flatten nested JSON files into typed rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cupel.functions.columns import quoted
from cupel.functions.times import current_utc_timestamp, seconds_between, timestamp
from cupel.sources.landing import stream_records
from cupel.specs import SourceSpec

# Lineage columns added to each record at ingestion: batch number, load time and source file.
LINEAGE_COLUMNS = {
    "batch_no": "int",
    "loaded_at": "timestamp_ntz",
    "source_file": "string",
}


def build_bronze_schema(source: SourceSpec) -> str:
    types = {
        **{leaf.name: leaf.parser.sql_type for leaf in source.fields},
        **LINEAGE_COLUMNS,
    }
    return ", ".join(f"{quoted(name)} {data_type}" for name, data_type in types.items())


def read_bronze_stream(
    spark: SparkSession,
    source: SourceSpec,
    source_dir: str,
    batch_no: int | None,
    loaded_at: datetime | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream typed rows with lineage columns from the files in ``source_dir``.

    ``loaded_at`` defaults to the processing time of each micro-batch. If ``batch_no`` is None,
    each micro-batch is a separate delivery, numbered by the seconds elapsed since 2020-01-01.
    """
    default_batch_no = seconds_between(
        timestamp(datetime(2020, 1, 1)), current_utc_timestamp()
    ).cast("int")
    return stream_records(
        spark, source_dir, source.record_schema, files_per_batch
    ).select(
        *source.columns(),
        (default_batch_no if batch_no is None else lit(batch_no)).alias("batch_no"),
        (timestamp(loaded_at) if loaded_at else current_utc_timestamp()).alias(
            "loaded_at"
        ),
        col("_metadata.file_path").alias("source_file"),
    )
