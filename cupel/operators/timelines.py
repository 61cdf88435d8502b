"""SCD Type 2 history operations: backfill, validation, repair and point-in-time queries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    explode,
    expr,
    lit,
    size,
    struct,
    when,
)

from cupel.functions.columns import is_distinct_from, matching_condition_names
from cupel.functions.times import timestamp
from cupel.operators.history import (
    OPEN_END,
    hash_key,
    get_latest_versions,
    get_tracked_columns,
)
from cupel.operators.joins import union_by_name
from cupel.operators.ranking import latest_per_key
from cupel.operators.sequences import (
    Sequences,
    following,
    previous,
    running_max,
    running_sum,
)
from cupel.operators.skew import find_hot_keys
from cupel.sources.scratch import materialize
from cupel.specs import DimensionSpec

_VERSION_ORDER = ("start_date", "surrogate_key")


def backfill_history(changes: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Build SCD2 history from a change log, with each version valid from its row's timestamp.

    Rows with the same key and timestamp are deduplicated by keeping the greatest row. Reverting
    to earlier values creates a new version. ``version_no`` numbers each key's versions from 1.
    """
    tracked_columns = get_tracked_columns(changes, spec)
    tracked_values = struct(*tracked_columns)
    deduplicated = materialize(
        latest_per_key(changes, [*spec.keys, spec.stamp], spec.stamp)
    )
    versions = (
        _build_history_window(deduplicated, spec.keys, [spec.stamp])
        .add(_before=previous(tracked_values))
        .where(is_distinct_from(tracked_values, "_before"))
        .add(version_no=running_sum(lit(1)), _next_start=following(col(spec.stamp)))
        .rows()
    )
    return versions.select(
        *spec.keys,
        *tracked_columns,
        col("version_no").cast("int"),
        hash_key(*spec.keys, spec.stamp).alias("surrogate_key"),
        *_validity_columns(col(spec.stamp), col("_next_start")),
    )


def find_invalid_histories(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys whose history has gaps or overlaps, or does not have exactly one active version."""
    window = _build_history_window(
        versions, keys, ["start_date", "end_date", "surrogate_key"]
    )
    return (
        window.add(_last_end=previous(col("end_date")))
        .rows()
        .groupBy(*keys)
        .agg(
            expr("count(*) AS versions"),
            expr("count_if(is_active) AS active_versions"),
            expr("count_if(start_date > _last_end) AS gap_count"),
            expr("count_if(start_date < _last_end) AS overlap_count"),
        )
        .where("gap_count > 0 OR overlap_count > 0 OR active_versions != 1")
    )


def changed_field_names(
    columns: Sequence[str], before: Column, after: Column
) -> Column:
    """Return an array of the names of the fields that differ between two structs."""
    return matching_condition_names(
        {name: is_distinct_from(before[name], after[name]) for name in columns}
    )


def build_change_log(versions: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return the previous surrogate key and changed columns for each version after a key's first."""
    tracked_columns = get_tracked_columns(versions, spec)
    current_row = struct("surrogate_key", *tracked_columns)
    previous_row = col("_before")
    changes = (
        _build_history_window(versions, spec.keys, _VERSION_ORDER)
        .add(_before=previous(current_row))
        .rows()
        .where(previous_row.isNotNull())
        .withColumn(
            "_changed", changed_field_names(tracked_columns, previous_row, current_row)
        )
    )
    return changes.select(
        "surrogate_key",
        *spec.keys,
        "start_date",
        previous_row["surrogate_key"].alias("previous_key"),
        array_join("_changed", ",").alias("changed_columns"),
        size("_changed").alias("changed_count"),
    )


def repair_history(versions: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return every version with a corrected validity interval and its ``kept_key``.

    Consecutive versions with identical tracked columns are grouped, and ``kept_key`` identifies
    the first version in the group. Each group is valid until the next starts; the last is active.
    To get the repaired dimension, filter to rows where ``kept_key`` equals ``surrogate_key``.
    """
    tracked_values = struct(*get_tracked_columns(versions, spec))
    is_group_start = is_distinct_from(tracked_values, "_before")
    grouped_versions = (
        _build_history_window(versions, spec.keys, _VERSION_ORDER)
        .add(_before=previous(tracked_values))
        .add(
            _first=running_max(when(is_group_start, struct(*_VERSION_ORDER))),
            _next_start=following(when(is_group_start, col("start_date"))),
        )
        .rows()
    )
    return grouped_versions.select(
        *versions.drop("is_active", "start_date", "end_date").columns,
        col("_first.surrogate_key").alias("kept_key"),
        *_validity_columns(col("_first.start_date"), col("_next_start")),
    )


def get_versions_on_dates(
    versions: DataFrame, keys: Sequence[str], dates: Sequence[date]
) -> DataFrame:
    """Return each key's version as of the start of each date, labeled with ``snapshot_date``."""

    def is_valid_on(snapshot_date: Column) -> Column:
        midnight = snapshot_date.cast("timestamp_ntz")
        return (col("start_date") <= midnight) & (midnight < col("end_date"))

    snapshot_dates = lit([day.isoformat() for day in dates]).cast("array<date>")
    valid_versions = versions.withColumn(
        "snapshot_date", explode(F.filter(snapshot_dates, is_valid_on))
    )
    return get_latest_versions(valid_versions, ["snapshot_date", *keys])


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Return the keys that differ between two snapshots of a table with one row per key.

    ``change_kind`` is 'inserted', 'deleted', 'updated', or 'restamped' if only the timestamp
    changed.
    """
    attributes = [name for name in after.columns if name not in (*keys, timestamp_col)]

    def prepare_snapshot(df: DataFrame, suffix: str) -> DataFrame:
        modified = col(timestamp_col).alias(f"modified_{suffix}")
        return df.select(*keys, struct(*attributes).alias(f"_{suffix}"), modified)

    old, new = col("_before"), col("_after")
    joined = prepare_snapshot(union_by_name(before, after.limit(0)), "before").join(
        prepare_snapshot(after, "after"), list(keys), "full"
    )
    change_kind = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old != new, "updated")
        .when(is_distinct_from("modified_before", "modified_after"), "restamped")
    )
    changed_count = when(
        old.isNotNull() & new.isNotNull(),
        size(changed_field_names(attributes, old, new)),
    )
    return joined.select(
        *keys,
        change_kind.alias("change_kind"),
        changed_count.alias("changed_count"),
        "modified_before",
        "modified_after",
    ).where("change_kind IS NOT NULL")


def _build_history_window(
    versions: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Sequences:
    return Sequences.of(versions, keys, order_by, find_hot_keys(versions, keys))


def _validity_columns(start: Column, next_start: Column) -> list[Column]:
    return [
        next_start.isNull().alias("is_active"),
        start.alias("start_date"),
        coalesce(next_start, timestamp(OPEN_END)).alias("end_date"),
    ]
