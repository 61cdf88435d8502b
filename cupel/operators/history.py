"""Slowly changing dimension (SCD Type 2) operators.

A version is valid from ``start_date`` (inclusive) to ``end_date`` (exclusive). The current version
is flagged ``is_active`` and ends at :data:`OPEN_END`. Facts reference versions by ``surrogate_key``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, desc, expr, first, lit, md5, to_json, when

from cupel.functions.columns import ColumnOrName, as_column, quoted
from cupel.functions.times import timestamp
from cupel.operators.joins import lookup_join, union_by_name
from cupel.operators.ranking import first_per_key, latest_per_key
from cupel.specs import DimensionSpec

# Sentinel end date for active versions.
OPEN_END = datetime(3000, 1, 1)
VERSION_COLUMNS = ("surrogate_key", "is_active", "start_date", "end_date")


def get_tracked_columns(df: DataFrame, spec: DimensionSpec) -> list[str]:
    """Return the columns of ``df`` whose changes trigger a new version."""
    excluded = {*spec.keys, spec.stamp, *spec.untracked, *VERSION_COLUMNS}
    return [name for name in df.columns if name not in excluded]


def hash_key(*columns: ColumnOrName) -> Column:
    """Build a deterministic surrogate key that is stable across task retries and load reruns."""
    return md5(
        to_json(array(*[as_column(column).cast("string") for column in columns]))
    )


def get_current_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one active version per key, by latest start date and then highest surrogate key."""
    return get_latest_versions(versions.where("is_active"), keys)


def get_latest_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return first_per_key(versions, keys, [desc("start_date"), desc("surrogate_key")])


def build_active_versions(
    source: DataFrame, spec: DimensionSpec, valid_from: Column, load_no: int = 1
) -> DataFrame:
    """Build an active version from the latest source row per key, dropping rows with null keys.

    ``load_no`` prevents surrogate key collisions when loads of a table share a ``valid_from``.
    """
    latest = latest_per_key(_keyed(source, spec.keys), spec.keys, spec.stamp)
    key = (
        expr("uuid()")
        if spec.random_keys
        else hash_key(*spec.keys, valid_from, lit(load_no))
    )
    values = (key, lit(True), valid_from, timestamp(OPEN_END))
    return latest.withColumns(dict(zip(VERSION_COLUMNS, values)))


def merge_scd2(
    target: DataFrame | None,
    source: DataFrame,
    spec: DimensionSpec,
    valid_from: Column,
    load_no: int = 1,
) -> DataFrame:
    """Merge ``source`` into ``target`` and return all versions, with the action in ``change``.

    An active version is 'expired' if its key's source row has a strictly later timestamp and
    differs in a tracked column. A source row is 'appended' if its key then has no active version.
    All other versions are 'kept', including keys missing from the source. The old version ends
    exactly where the new one starts, at ``valid_from``, which may reference source columns.

    Source-only columns are treated as null in existing versions. ``target`` is None for the
    initial load.

    A single shuffle co-locates each key's active versions and source row, so no join is needed.
    """
    incoming = build_active_versions(source, spec, valid_from, load_no)
    if target is None:
        return incoming.withColumn("change", lit("appended"))

    key_window = Window.partitionBy(*spec.keys)
    ts_col = quoted(spec.stamp)
    tracked_sql = _null_safe_struct_sql(get_tracked_columns(source, spec))
    incoming_struct = expr(
        f"if(_offered, struct({ts_col} AS stamp, {tracked_sql} AS values, start_date), NULL)"
    )
    should_expire = expr(
        f"(_offer.stamp > {ts_col}) IS TRUE AND _offer.values != {tracked_sql}"
    )
    active = target.where("is_active").withColumn("_offered", lit(False))
    merged = (
        union_by_name(active, incoming.withColumn("_offered", lit(True)))
        .withColumn("_offer", first(incoming_struct, ignorenulls=True).over(key_window))
        .withColumn("_ends", should_expire)
        .withColumn("_vacant", expr("bool_and(_offered OR _ends)").over(key_window))
        .where("_vacant OR NOT _offered")
    )
    merged = _expire_where(merged, col("_ends"), col("_offer.start_date"), "expired")
    merged = merged.withColumn("change", expr("if(_offered, 'appended', change)"))
    return union_by_name(
        target.where("NOT is_active").withColumn("change", lit("kept")),
        merged.drop("_offered", "_offer", "_ends", "_vacant"),
    )


def classify_changes(
    target: DataFrame, source: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Classify how a merge would treat each key that has a source row or an active version.

    ``change_class`` is 'new' without an active version, 'absent' without a source row, 'late' if
    the source row is not strictly newer, 'changed' if a tracked column differs, else 'touched'.
    """
    keys = [quoted(key) for key in spec.keys]
    ts_col = quoted(spec.stamp)
    tracked_sql = _null_safe_struct_sql(get_tracked_columns(source, spec))
    incoming = latest_per_key(
        _keyed(source, spec.keys), spec.keys, spec.stamp
    ).selectExpr(*keys, f"{ts_col} AS source_modified", f"{tracked_sql} AS _new")
    current = get_current_versions(
        union_by_name(target, source.limit(0)), spec.keys
    ).selectExpr(
        *keys,
        "surrogate_key AS active_key",
        f"{ts_col} AS target_modified",
        f"{tracked_sql} AS _old",
    )
    change_class = """
        CASE WHEN _old IS NULL THEN 'new'
             WHEN _new IS NULL THEN 'absent'
             WHEN (source_modified > target_modified) IS NOT TRUE THEN 'late'
             WHEN _new != _old THEN 'changed'
             ELSE 'touched' END AS change_class
    """
    return incoming.join(current, list(spec.keys), "full").select(
        *spec.keys,
        expr(change_class),
        expr("_new != _old AS differs"),
        "active_key",
        "source_modified",
        "target_modified",
    )


def close_absent(
    target: DataFrame, extract: DataFrame, keys: Sequence[str], closed_at: Column
) -> DataFrame:
    """Expire active versions of keys missing from a full extract, setting ``change`` to 'closed'."""
    extract_keys = extract.select(*keys).distinct().withColumn("_delivered", lit(True))
    active = lookup_join(target.where("is_active"), extract_keys, keys)
    updated = _expire_where(active, col("_delivered").isNull(), closed_at, "closed")
    inactive = target.where("NOT is_active").withColumn("change", lit("kept"))
    return union_by_name(inactive, updated.drop("_delivered"))


def compute_version_rollback(versions: DataFrame, as_of: Column) -> DataFrame:
    """Compute a rollback to ``as_of``, recording each version's ``effect`` (null if unchanged).

    Versions that started later are marked 'removed'. Those that only ended later are reactivated
    and marked 'reopened'.
    """
    effect = when(col("start_date") > as_of, "removed")
    effect = effect.when(~col("is_active") & (col("end_date") > as_of), "reopened")
    is_reopened = effect.eqNullSafe("reopened")
    end_date = when(is_reopened, timestamp(OPEN_END)).otherwise(col("end_date"))
    return versions.withColumns(
        {
            "effect": effect,
            "is_active": col("is_active") | is_reopened,
            "end_date": end_date,
        }
    )


def _keyed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.where(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))


def _null_safe_struct_sql(columns: Sequence[str]) -> str:
    """Build SQL that packs the columns into a non-null value for null- and NaN-safe comparison."""
    return f"struct({', '.join(map(quoted, columns))})" if columns else "0"


def _expire_where(
    active: DataFrame, condition: Column, end_date: Column, change_type: str
) -> DataFrame:
    return (
        active.withColumn("is_active", ~condition)
        .withColumn(
            "end_date", when(col("is_active"), col("end_date")).otherwise(end_date)
        )
        .withColumn("change", when(col("is_active"), "kept").otherwise(change_type))
    )
