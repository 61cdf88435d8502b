"""Data quality checks on archived JSON files for issues that ingestion would silently ignore."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    isnull,
    lit,
    map_keys,
    nullif,
    octet_length,
    sha2,
    struct,
    when,
)
from pyspark.sql.types import DataType, MapType, StringType, StructField, StructType

from cupel.operators.joins import lookup_join
from cupel.sources.landing import (
    parse_archived_records,
    split_json_records,
    starts_with_bracket,
    quote_json_floats,
    strip_bom,
)
from cupel.sources.scratch import materialize
from cupel.specs import SourceSpec


def audit_files(archive_df: DataFrame) -> DataFrame:
    """Replace each file's ``body`` with its ``shape``, ``record_count``, size and ``copy_of``.

    For files that contain records, ``copy_of`` is the lowest ID of an earlier file with the same
    source and content. File bodies are read once and compared by hash to avoid shuffling them.
    """
    shape = (
        when(~col("_text").rlike(r"\S"), "blank")
        .when(isnull("_values"), "unparsable")
        .when(starts_with_bracket("_text", "["), "array")
        .otherwise("object")
    )
    audit_columns = {
        "shape": shape,
        "record_count": expr("bigint(coalesce(array_size(_values), 0))"),
        "size_bytes": octet_length("body").cast("bigint"),
        "_digest": sha2("body", 256),
    }
    parsed_df = archive_df.withColumn("_text", strip_bom("body"))
    parsed_df = parsed_df.withColumn("_values", split_json_records("_text"))
    files_df = materialize(
        parsed_df.withColumns(audit_columns).drop("body", "_text", "_values")
    )
    duplicate_groups_df = (
        files_df.where("record_count > 0")
        .groupBy("src", "_digest")
        .agg(F.min("file_id").alias("_first"), F.max("file_id").alias("_last"))
        .where("_first < _last")
    )
    return (
        lookup_join(files_df, duplicate_groups_df, ["src", "_digest"])
        .withColumn("copy_of", nullif("_first", "file_id"))
        .drop("_digest", "_first", "_last")
    )


def count_cast_outcomes(archive_df: DataFrame, source: SourceSpec) -> DataFrame:
    """Count the ``missing``, ``failed`` and ``converted`` values in each non-string column."""
    typed_fields = [
        field for field in source.fields if field.parser.sql_type != "string"
    ]
    archive_df = archive_df.withColumn("body", quote_json_floats("body"))
    records_df = _get_source_records(
        archive_df, source, record=source.record_schema
    ).select("record.*")
    raw_values_df = records_df.select(
        *[col(field.path).alias(field.name) for field in typed_fields],
        *[
            when(isnull(field.parser(field.path)), col(field.path)).alias(
                f"_bad_{field.name}"
            )
            for field in typed_fields
        ],
    )
    outcomes = [expr(f"""named_struct(
            'column_name', '{field.name}',
            'missing', count(*) - count({field.name}),
            'failed', count(_bad_{field.name}),
            'converted', count({field.name}) - count(_bad_{field.name}),
            'first_failed', min(_bad_{field.name}))""") for field in typed_fields]
    summary_df = raw_values_df.agg(array(*outcomes).alias("outcomes"))
    return summary_df.select(lit(source.name).alias("src"), inline("outcomes"))


def detect_schema_drift(archive_df: DataFrame, source: SourceSpec) -> DataFrame:
    """Report 'undeclared' and 'missing' fields with their counts and first-seen timestamps.

    Only the top-level record and declared structs that arrive as JSON objects are checked. A field
    set to null counts as present. ``archive_df`` must have an ``arrived_at`` column.
    """
    schema = source.record_schema
    fields_by_path = dict(_iter_struct_paths(schema))
    schemas_by_depth = {
        f"_depth_{len(path)}": _structs_to_maps_at_depth(schema, len(path))
        for path in fields_by_path
    }
    observed_fields = [
        map_keys(".".join([f"_depth_{len(path)}", *path])) for path in fields_by_path
    ]
    observed_schemas_df = (
        _get_source_records(archive_df, source, **schemas_by_depth)
        .groupBy("file_id", "arrived_at", array(*observed_fields).alias("_found"))
        .agg(count("*").alias("_records"))
    )
    drift_structs = []
    for index, (path, declared_fields) in enumerate(fields_by_path.items()):
        actual = col("_found")[index]
        expected = lit(declared_fields)
        drift_structs.append(
            _build_drift_struct(path, "undeclared", array_except(actual, expected))
        )
        drift_structs.append(
            _build_drift_struct(path, "missing", array_except(expected, actual))
        )
    return (
        observed_schemas_df.select("*", inline(array(*drift_structs)))
        .withColumn("_name", explode("_names"))
        .groupBy(concat("_prefix", "_name").alias("field_path"), "drift")
        .agg(
            F.sum("_records").alias("record_count"),
            count_distinct("file_id").alias("file_count"),
            F.min("arrived_at").alias("first_seen"),
        )
        .select(lit(source.name).alias("src"), "*")
    )


def _get_source_records(
    archive_df: DataFrame, source: SourceSpec, **schemas: DataType
) -> DataFrame:
    return parse_archived_records(
        archive_df.where(col("src") == source.name), **schemas
    )


def _iter_struct_paths(
    schema: StructType, path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], list[str]]]:
    """Yield the path and direct field names of the root struct and each nested struct."""
    yield path, schema.names
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_struct_paths(field.dataType, (*path, field.name))


def _structs_to_maps_at_depth(schema: StructType, depth: int) -> DataType:
    """Build a schema that reads the structs at ``depth`` as maps, preserving every field name."""
    if depth == 0:
        return MapType(StringType(), StringType())
    struct_fields = [
        field for field in schema if isinstance(field.dataType, StructType)
    ]
    return StructType(
        [
            StructField(f.name, _structs_to_maps_at_depth(f.dataType, depth - 1))
            for f in struct_fields
        ]
    )


def _build_drift_struct(
    path: Sequence[str], drift_type: str, field_names: Column
) -> Column:
    prefix = "".join(f"{segment}." for segment in path)
    return struct(
        lit(prefix).alias("_prefix"),
        lit(drift_type).alias("drift"),
        field_names.alias("_names"),
    )
