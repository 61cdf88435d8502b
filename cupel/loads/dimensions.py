"""Load SCD Type 2 dimension tables.

Expiring a version and inserting its successor is one atomic write, so a failure cannot leave a key
without an active version. Expired versions are stored in a separate partition, and later merges
read only the active ones.
"""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from cupel.functions.times import timestamp
from cupel.loads.merge import SETTLED, merge_into
from cupel.operators.history import close_absent, merge_scd2, compute_version_rollback
from cupel.operators.joins import lookup_join, union_by_name, anti_join
from cupel.operators.timelines import repair_history, get_versions_on_dates
from cupel.sources.scratch import materialize
from cupel.sources.versioned import PartitionSpec, Snapshot, Step, VersionedTable
from cupel.specs import DimensionSpec

log = logging.getLogger(__name__)

_BY_SNAPSHOT_DATE = PartitionSpec("snapshot_date", many_parts=True)


def load_dimension(
    table: VersionedTable,
    source_df: DataFrame,
    spec: DimensionSpec,
    valid_from: datetime | Column,
    offset: Step | None = None,
    load_no: int | None = None,
) -> dict[str, int]:
    """Merge ``source_df`` into the dimension, creating the table if it does not exist.

    New versions start at ``valid_from``, either the run time or a source column. Returns the counts
    of ``expired`` and ``appended`` versions. ``load_no`` is used to generate surrogate keys and
    defaults to the table's next version.
    """
    snapshot = table.snapshot()
    load_no = snapshot.version + 1 if load_no is None else load_no
    start_time = (
        timestamp(valid_from) if isinstance(valid_from, datetime) else valid_from
    )

    def merge_changes(
        existing_df: DataFrame | None, changes_df: DataFrame
    ) -> DataFrame:
        return merge_scd2(existing_df, changes_df, spec, start_time, load_no)

    return _merge_versions(
        snapshot, source_df, spec, merge_changes, ["expired", "appended"], offset
    )


def load_dimension_incremental(
    table: VersionedTable,
    source: VersionedTable,
    spec: DimensionSpec,
    run_time: datetime,
) -> dict[str, int]:
    """Run :func:`load_dimension` for the keys delivered to ``source`` since the last call.

    The returned metrics include their count as ``rows_read``.
    """
    source_snapshot = source.snapshot()
    (last_version,) = table.snapshot().positions.get(source_snapshot.table_id, (0,))
    changes_df = source_snapshot.read_delivered_after(last_version)
    metrics = load_dimension(
        table,
        changes_df,
        spec,
        run_time,
        Step(source_snapshot.table_id, (source_snapshot.version,)),
    )
    return {
        "rows_read": (
            changes_df.count() if last_version else source_snapshot.row_count()
        ),
        **metrics,
    }


def expire_missing_keys(
    table: VersionedTable,
    extract_df: DataFrame,
    spec: DimensionSpec,
    run_time: datetime,
) -> int:
    """Expire the active versions of keys missing from a full extract and return their count."""
    snapshot = table.snapshot()

    def expire_versions(existing_df: DataFrame, _: DataFrame) -> DataFrame:
        return close_absent(existing_df, extract_df, spec.keys, timestamp(run_time))

    missing_keys_df = anti_join(
        read_active(snapshot).select(*spec.keys), extract_df, spec.keys
    )
    return _merge_versions(
        snapshot, missing_keys_df, spec, expire_versions, ["closed"]
    )["closed"]


def read_active(dimension: Snapshot) -> DataFrame:
    """Read the active versions, pruning the partition of expired ones."""
    return dimension.read(f for f in dimension.folders if f.part != SETTLED).where(
        "is_active"
    )


def roll_back_dimension(table: VersionedTable, rollback_time: datetime) -> DataFrame:
    """Revert all changes made after ``rollback_time``, rewriting only the affected files.

    Returns the affected versions with an ``effect`` column.
    """
    snapshot = table.snapshot()

    def find_affected(versions_df: DataFrame) -> DataFrame:
        return compute_version_rollback(versions_df, timestamp(rollback_time)).where(
            "effect IS NOT NULL"
        )

    if files := snapshot.files_holding(snapshot.folders, find_affected):
        rollback_df = compute_version_rollback(
            snapshot.read_to_rewrite(files), timestamp(rollback_time)
        )
        snapshot.publish(
            rollback_df.where("NOT effect <=> 'removed'").drop("effect"),
            replacing=files,
        )
    return find_affected(snapshot.read(files))


def repair_dimension(
    table: VersionedTable, key_map: VersionedTable, spec: DimensionSpec
) -> None:
    """Repair an inconsistent history and record the surrogate key mappings in ``key_map``.

    The map is written first and carries forward the entries from earlier repairs, so a fact that
    references a removed version can always be remapped to its replacement.
    """
    snapshot = table.snapshot()
    versions_df = snapshot.read()
    repaired_df = materialize(repair_history(versions_df, spec))
    mapping_cols = [*spec.keys, "kept_key", "is_active", "start_date", "end_date"]
    mapping_df = repaired_df.select("surrogate_key", *mapping_cols)
    if key_map.snapshot().exists:
        previous_df = key_map.read().selectExpr("surrogate_key", "kept_key AS _via")
        removed_df = anti_join(previous_df, mapping_df, ["surrogate_key"])
        lookup_df = mapping_df.withColumnRenamed("surrogate_key", "_via")
        mapping_df = union_by_name(
            mapping_df,
            lookup_join(removed_df, lookup_df, ["_via"], "inner").drop("_via"),
        )
    key_map.replace(mapping_df)
    retained_df = repaired_df.where("surrogate_key = kept_key").select(
        *versions_df.columns
    )
    snapshot.publish(retained_df, replacing=snapshot.folders)


def store_snapshots(
    table: VersionedTable,
    versions_df: DataFrame,
    keys: Sequence[str],
    snapshot_dates: Sequence[date],
) -> Snapshot:
    """Write each key's version as of the given dates, overwriting only those date partitions."""
    snapshot = table.snapshot()
    replaced_files = snapshot.holding(
        _BY_SNAPSHOT_DATE, [day.isoformat() for day in snapshot_dates]
    )
    as_of_df = get_versions_on_dates(versions_df, keys, snapshot_dates)
    return snapshot.publish(
        as_of_df, replacing=replaced_files, layout=_BY_SNAPSHOT_DATE
    )


def read_snapshot(table: VersionedTable, snapshot_date: date) -> DataFrame:
    """Read a single date partition of a table written by :func:`store_snapshots`."""
    snapshot = table.snapshot()
    return snapshot.read(
        snapshot.holding(_BY_SNAPSHOT_DATE, [snapshot_date.isoformat()])
    )


def _merge_versions(
    snapshot: Snapshot,
    changes_df: DataFrame,
    spec: DimensionSpec,
    merge_fn,
    change_types: Sequence[str],
    offset: Step | None = None,
) -> dict[str, int]:
    """Apply ``merge_fn`` to the affected versions, commit, and return counts per change type."""
    if snapshot.has_applied(offset):
        return dict.fromkeys(change_types, 0)
    committed = merge_into(
        snapshot,
        changes_df,
        spec.keys,
        merge_fn,
        settled="NOT is_active",
        changed="change != 'kept'",
        step=offset,
        notes=["change"],
        counters={
            change_type: count_if(col("change") == change_type)
            for change_type in change_types
        },
    )
    metrics = {
        change_type: committed.figures.get(change_type, 0)
        for change_type in change_types
    }
    log.info("%s: %s", spec.target, metrics)
    return metrics
