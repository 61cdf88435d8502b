"""Merge operations for keyed tables.

Rows are stored in hash buckets, and a merge rewrites only the buckets affected by its changes.
The number of buckets doubles as the table grows; a small table is a single bucket.
"""

import math
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from cupel.functions.columns import quoted
from cupel.operators.joins import union_by_name, semi_join, anti_join
from cupel.operators.ranking import latest_per_key
from cupel.settings import BUCKET_BYTES
from cupel.sources.scratch import cached
from cupel.sources.versioned import (
    DELIVERY_VERSION,
    UNPARTITIONED,
    PartitionSpec,
    Snapshot,
    Step,
    VersionedTable,
)

# Partition for finalized rows that no later merge can change.
SETTLED = "settled"

# Cap the bucket count to keep the partition list short. Past this limit, buckets grow in size.
_MAX_BUCKETS = 4096


def merge_into(
    snapshot: Snapshot,
    changes_df: DataFrame,
    bucket_by: Sequence[str],
    merge_fn: Callable[[DataFrame | None, DataFrame], DataFrame],
    *,
    settled: str = "false",
    changed: str | None = None,
    step: Step | None = None,
    **options,
) -> Snapshot:
    """Overwrite the buckets affected by ``changes_df`` with ``merge_fn(target_df, changes_df)``.

    ``merge_fn`` receives the existing rows of those buckets (None for a new table) and must pass
    unchanged rows through. Rows matching the SQL predicate ``settled`` move to a separate partition
    that later merges skip. If the predicate ``changed`` is given to identify new or modified rows,
    buckets without such rows are not written. Replaying an already applied ``step`` is a no-op.
    Additional options are forwarded to ``Snapshot.publish``.
    """
    if snapshot.has_applied(step):
        return snapshot
    num_buckets = _bucket_count(snapshot)
    bucket_expr = (
        f"pmod(xxhash64({', '.join(map(quoted, bucket_by))}), {num_buckets})"
        if num_buckets > 1
        else 0
    )
    partition_spec = PartitionSpec(
        f"if({settled}, '{SETTLED}', string({bucket_expr}))", many_parts=num_buckets > 1
    )

    def collect_bucket_ids(df: DataFrame) -> set[str]:
        return {
            bucket_id
            for (bucket_id,) in df.selectExpr(f"string({bucket_expr})")
            .distinct()
            .collect()
        }

    def publish(df: DataFrame, bucket_ids: Collection[str]) -> Snapshot:
        folders = snapshot.holding(partition_spec, bucket_ids)
        return snapshot.publish(
            df, replacing=folders, layout=partition_spec, step=step, **options
        )

    def rewrite_buckets(bucket_ids: Collection[str]) -> Snapshot:
        folders = snapshot.holding(partition_spec, bucket_ids)
        merged_df = merge_fn(
            snapshot.read_to_rewrite(folders) if snapshot.exists else None, changes_df
        )
        # Always write if there are new columns or files that no merge has partitioned yet.
        new_columns = set(changes_df.columns) - set(snapshot.schema.names)
        if (
            changed is None
            or new_columns
            or any(f.layout == UNPARTITIONED.label for f in folders)
        ):
            return publish(merged_df, bucket_ids)
        with cached(merged_df):
            if not (changed_buckets := collect_bucket_ids(merged_df.where(changed))):
                return snapshot.unchanged_by(step)
            if any(folder.layout != partition_spec.label for folder in folders):
                return publish(merged_df, bucket_ids)
            return publish(
                merged_df.where(expr(f"string({bucket_expr})").isin(changed_buckets)),
                changed_buckets,
            )

    if num_buckets == 1:
        return rewrite_buckets(["0"])
    with cached(changes_df):
        # A key's hash depends on its type, and the changes may use a narrower type than the table.
        keys_df = changes_df.select(
            *[col(key).cast(snapshot.schema[key].dataType) for key in bucket_by]
        )
        return rewrite_buckets(collect_bucket_ids(keys_df))


def upsert(
    table: VersionedTable,
    changes_df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    step: Step | None = None,
) -> Snapshot:
    """Upsert rows, keeping the latest record for each key (SCD type 1). Keys are never deleted.

    The metrics count ``inserted`` keys and ``replaced`` keys (existing keys that were redelivered).
    Both kinds of rows can be read later with ``Snapshot.read_delivered_after``.
    """
    snapshot = table.snapshot()
    next_version = snapshot.version + 1
    aggregates = {
        DELIVERY_VERSION: F.max(DELIVERY_VERSION),
        "_held": count("_held") > 0,
    }

    def merge_rows(target_df: DataFrame | None, source_df: DataFrame) -> DataFrame:
        source_df = source_df.withColumn(DELIVERY_VERSION, lit(next_version))
        if not snapshot.folders:
            return source_df.withColumn("_held", lit(False))
        combined_df = union_by_name(target_df.withColumn("_held", lit(True)), source_df)
        return latest_per_key(combined_df, keys, timestamp_col, **aggregates)

    counters = {
        "inserted": expr("count_if(NOT _held)"),
        "replaced": expr(f"count_if(_held AND {DELIVERY_VERSION} = {next_version})"),
    }
    latest_df = latest_per_key(changes_df, keys, timestamp_col)
    return merge_into(
        snapshot,
        latest_df,
        keys,
        merge_rows,
        step=step,
        notes=["_held"],
        counters=counters,
    )


def merge_aggregates(
    table: VersionedTable,
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Callable[[str], Column]],
    *,
    bucket_by: Sequence[str],
    step: Step,
) -> Snapshot:
    """Incrementally merge rows into an aggregate table, exactly once per ``step``.

    ``measures`` maps columns to functions that can re-aggregate their own results, such as ``sum``
    or ``min``. The ``effect`` annotation marks each key as 'kept', 'inserted' or 'updated'.
    """
    aggregates = [agg_fn(name).alias(name) for name, agg_fn in measures.items()]
    effect = expr(
        "CASE count(_new) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END"
    )

    def merge_rows(target_df: DataFrame | None, increment_df: DataFrame) -> DataFrame:
        combined_df = union_by_name(
            target_df, increment_df.withColumn("_new", lit(True))
        )
        return combined_df.groupBy(*keys).agg(*aggregates, effect.alias("effect"))

    increment_df = df.groupBy(*keys).agg(*aggregates)
    return merge_into(
        table.snapshot(),
        increment_df,
        bucket_by,
        merge_rows,
        step=step,
        notes=["effect"],
    )


def refresh_derived_table(
    table: VersionedTable,
    source_snapshot: Snapshot,
    changed_keys_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    *,
    bucket_by: Sequence[str],
    step: Step,
) -> Snapshot:
    """Incrementally refresh a derived table after the merge that just produced ``source_snapshot``.

    ``changed_keys_df`` lists the keys that the merge may have changed. Their rows are recomputed by
    applying ``transform`` to the matching rows of ``source_snapshot``.
    """
    rewritten_df = source_snapshot.read(
        source_snapshot.written_after(source_snapshot.version - 1)
    )

    def merge_rows(target_df: DataFrame | None, keys_df: DataFrame) -> DataFrame:
        if target_df is None:
            return transform(source_snapshot.read())
        recomputed_df = transform(semi_join(rewritten_df, keys_df, keys_df.columns))
        return union_by_name(
            anti_join(target_df, keys_df, keys_df.columns), recomputed_df
        )

    return merge_into(
        table.snapshot(), changed_keys_df, bucket_by, merge_rows, step=step
    )


def _bucket_count(snapshot: Snapshot) -> int:
    """Return the smallest power of two that meets the size target without coalescing buckets."""
    folders = [folder for folder in snapshot.folders if folder.part != SETTLED]
    buckets_by_size = sum(folder.size for folder in folders) / BUCKET_BYTES.value(
        snapshot.table.spark
    )
    min_buckets = max(1, buckets_by_size, len({folder.part for folder in folders}))
    return min(2 ** math.ceil(math.log2(min_buckets)), _MAX_BUCKETS)
