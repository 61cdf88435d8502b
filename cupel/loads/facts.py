"""Load fact tables at a cost roughly proportional to the amount of changed data.

New rows are appended in files sorted by id, so later lookups of a few ids scan little data. Rows
with missing surrogate keys are stored in a separate partition. Updates are copy-on-write: they
find the files containing the affected rows and rewrite only those.
"""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr, isnull, lit, xxhash64

from cupel.functions.times import timestamp
from cupel.loads.dimensions import read_active
from cupel.operators.facts import (
    get_active_keys,
    compute_fact_upserts,
    apply_key_maps,
    missing_key_condition,
    fill_surrogate_keys,
    compute_fact_rollback,
    filter_new_records,
)
from cupel.operators.joins import lookup_join, get_count_and_range_filter, union_by_name
from cupel.operators.ranking import earliest_per_key
from cupel.operators.skew import find_hot_keys, can_broadcast
from cupel.session import run_in_parallel
from cupel.settings import (
    MAX_BROADCAST_KEYS,
    BUCKET_BYTES,
    get_shuffle_partitions,
    estimate_task_count,
)
from cupel.sources.scratch import temporary_tables
from cupel.sources.storage import Storage
from cupel.sources.versioned import (
    PartitionFiles,
    PartitionSpec,
    Snapshot,
    Step,
    VersionedTable,
)
from cupel.specs import FactSpec, Link

log = logging.getLogger(__name__)

_BY_KEY_STATUS = PartitionSpec("if(active_versions = 1, 'usable', 'ambiguous')")
_CORRECTIONS = "corrections"
_PILE_FOLDERS = 32
# Lookups are rebroadcast on every load, which only pays off with at least this many facts per key.
_FACTS_PER_KEY = 16


class FactLoader:
    """Load ``table`` and resolve its surrogate keys against the active versions in ``dimensions``.

    Each dimension's active keys are cached in a narrow lookup table next to the facts. For a
    versioned dimension, the lookup is refreshed only when the dimension changes. A lookup that is
    small, in bytes or relative to the load, is broadcast; otherwise a shuffle join is used with hot
    keys salted. Ids with multiple active versions stay unresolved and are reported by
    :meth:`ambiguous_ids`.

    Each load returns the counts of rows ``inserted``, surrogate keys ``filled``, and written rows
    still ``waiting`` for a key.
    """

    def __init__(
        self,
        table: VersionedTable,
        spec: FactSpec,
        dimensions: Mapping[str, DataFrame | Snapshot],
    ):
        self.table, self.spec = table, spec
        self._waits = missing_key_condition(spec.links)
        self._layout = _layout_by_link_state(spec)

        def refresh_keys(link: Link) -> Snapshot:
            return _refresh_active_keys(
                get_active_keys_table(table, link), dimensions[link.dimension], link
            )

        self._keys = dict(
            zip(spec.links, run_in_parallel(table.spark, refresh_keys, spec.links))
        )
        self._lookups = {link: self._read_keys(link, "usable") for link in spec.links}
        if ambiguous_count := sum(
            snapshot.figures["ambiguous"] for snapshot in self._keys.values()
        ):
            log.warning(
                "%s: %d ids have several active versions", spec.target, ambiguous_count
            )

    def ambiguous_ids(self) -> DataFrame:
        """Return the ids with multiple ``active_versions``, labeled with their ``dimension``."""
        link_dfs = [
            self._read_keys(link, "ambiguous").select(
                lit(link.dimension).alias("dimension"), "*"
            )
            for link in self.spec.links
        ]
        return union_by_name(*link_dfs).drop("surrogate_key")

    def merge(
        self, source_df: DataFrame | None = None, offset: Step | None = None
    ) -> dict[str, int]:
        """Insert new source rows and fill missing surrogate keys in both existing and new rows."""
        snapshot = self.table.snapshot()
        return self._load(snapshot, source_df, self._worth_reopening(snapshot), offset)

    def append(
        self,
        source_df: DataFrame,
        offset: Step | None = None,
        existing_df: DataFrame | None = None,
    ) -> dict[str, int]:
        """Insert new source rows and resolve their surrogate keys, leaving existing rows unchanged.

        Source rows are skipped if their id is in ``existing_df``, which defaults to the whole table.
        """
        return self._load(self.table.snapshot(), source_df, [], offset, existing_df)

    def _load(
        self,
        snapshot: Snapshot,
        source_df: DataFrame | None,
        files_to_rewrite: Sequence[PartitionFiles],
        offset: Step | None,
        existing_df: DataFrame | None = None,
    ) -> dict[str, int]:
        counters = {
            "inserted": expr("count_if(inserted)"),
            "filled": expr("sum(keys_filled)"),
            "waiting": expr(f"count_if({self._waits})"),
        }
        if snapshot.has_applied(offset):
            return dict.fromkeys(counters, 0)

        resolved_df = unresolved_df = new_df = None
        if files_to_rewrite or source_df is None:
            stored_df = snapshot.read_to_rewrite(files_to_rewrite).withColumn(
                "inserted", lit(False)
            )
            resolved_df = stored_df.where(f"NOT ({self._waits})")
            unresolved_df = stored_df.where(self._waits)
        if source_df is not None:
            if snapshot.exists:
                existing_df = snapshot.read() if existing_df is None else existing_df
            new_df = self._new_rows(source_df, existing_df).withColumn(
                "inserted", lit(True)
            )
        committed = snapshot.publish(
            union_by_name(
                resolved_df,
                self._link(
                    union_by_name(unresolved_df, new_df),
                    union_by_name(unresolved_df, source_df),
                ),
            ),
            replacing=files_to_rewrite,
            layout=self._layout,
            step=offset,
            notes=["inserted", "keys_filled"],
            counters=counters,
        )
        metrics = {name: committed.figures[name] for name in counters}
        log.info("%s: %s", self.spec.target, metrics)
        return metrics

    def _worth_reopening(self, snapshot: Snapshot) -> list[PartitionFiles]:
        """Return the files with keys that can now be resolved, plus small folders to compact.

        A table initialized from a single external file is partitioned right away, since rewriting
        the file costs little more than scanning it.
        """
        folders = snapshot.holding(self._layout, ["waiting"])
        if len(folders) == 1 and Storage(
            self.table.spark, path := folders[0].path
        ).is_file(path):
            return folders
        to_compact = _find_compaction_candidates(
            snapshot.folders, BUCKET_BYTES.value(self.table.spark)
        )
        to_scan = [folder for folder in folders if folder not in to_compact]
        return to_compact + snapshot.files_holding(to_scan, self._fillable)

    def _fillable(self, df: DataFrame) -> DataFrame:
        link_dfs = [
            _find_files_with_values(
                df.where(isnull(link.key_column)), lookup_df, link.business_key
            )
            for link, lookup_df in self._lookups.items()
        ]
        return union_by_name(df.select("_file").limit(0), *link_dfs)

    def _new_rows(
        self, source_df: DataFrame, existing_df: DataFrame | None
    ) -> DataFrame:
        if existing_df is not None:
            source_df = filter_new_records(source_df, existing_df, self.spec.keys)
        if self.spec.drop_repeats:
            source_df = earliest_per_key(source_df, self.spec.keys, self.spec.stamp)
        return source_df

    def _link(self, facts_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
        """Resolve the surrogate keys of ``facts_df``.

        Size and skew are estimated from ``candidates_df``, a superset that is cheaper to evaluate.
        """
        row_count = candidates_df.count()
        lookups = dict(self._lookups)
        hot_keys = {}
        for link in self.spec.links:
            if self._worth_broadcasting(link, row_count):
                lookups[link] = broadcast(lookups[link])
            else:
                hot_keys[link] = find_hot_keys(candidates_df, [link.business_key])
        if not hot_keys:
            return fill_surrogate_keys(
                _range_partition_facts(facts_df, self.spec, row_count), lookups
            )
        # Shuffle joins repartition the facts, so the last one determines the output partitioning.
        return fill_surrogate_keys(
            facts_df,
            lookups,
            hot_keys,
            _estimate_join_partitions(self.table.spark, row_count),
        )

    def _worth_broadcasting(self, link: Link, fact_count: int) -> bool:
        key_count = self._keys[link].figures["usable"]
        if key_count > MAX_BROADCAST_KEYS.value(self.table.spark):
            return False
        return key_count * _FACTS_PER_KEY <= fact_count or can_broadcast(
            self._lookups[link]
        )

    def _read_keys(self, link: Link, partition: str) -> DataFrame:
        snapshot = self._keys[link]
        return snapshot.read(snapshot.holding(_BY_KEY_STATUS, [partition]))


def get_active_keys_table(fact_table: VersionedTable, link: Link) -> VersionedTable:
    """Return the table in which fact loads cache a dimension's active keys and ambiguous ids."""
    return VersionedTable(
        fact_table.spark, f"{fact_table.path}/active_keys/{link.key_column}"
    )


def upsert_facts(
    table: VersionedTable, source_df: DataFrame, spec: FactSpec
) -> Snapshot:
    """Upsert ``source_df`` into the fact table, leaving one row per key with its latest values.

    Rows covered by an earlier upsert are already deduplicated, so they are searched only for ids in
    the source or in rows loaded since. The ``effect`` note records what happened to each written row.
    """
    snapshot, keys = table.snapshot(), spec.keys
    (last_upsert_version,) = snapshot.positions.get(_CORRECTIONS, (0,))
    candidates_df = snapshot.read()
    if last_upsert_version:
        _, range_filter = get_count_and_range_filter(
            union_by_name(
                source_df, snapshot.read(snapshot.written_after(last_upsert_version))
            ),
            keys[0],
        )
        candidates_df = candidates_df.where(range_filter)
    with temporary_tables() as store:
        upserts_df = store(compute_fact_upserts(candidates_df, source_df, spec))
        stale_keys_df = upserts_df.where("effect != 'inserted'").select(*keys)
        _, range_filter = get_count_and_range_filter(stale_keys_df, keys[0])
        files = snapshot.files_holding(
            snapshot.folders,
            lambda df: lookup_join(df.where(range_filter), stale_keys_df, keys, "semi"),
        )
        unchanged_df = lookup_join(
            snapshot.read_to_rewrite(files), stale_keys_df, keys, "anti"
        )
        return snapshot.publish(
            union_by_name(unchanged_df.withColumn("effect", lit("kept")), upserts_df),
            replacing=files,
            layout=_layout_by_link_state(spec),
            step=Step(_CORRECTIONS, (snapshot.version + 1,)),
            notes=["effect"],
        )


def remap_facts(
    table: VersionedTable, spec: FactSpec, key_maps: Mapping[Link, DataFrame]
) -> Snapshot:
    """Remap surrogate keys from removed versions to retained ones after a dimension repair.

    The ``keys_moved`` note counts the keys replaced in each written row.
    """
    snapshot = table.snapshot()
    removed_versions = {
        link: mapping_df.where("surrogate_key != kept_key")
        for link, mapping_df in key_maps.items()
    }
    files = snapshot.files_holding(
        snapshot.folders, lambda df: _find_files_referencing(df, removed_versions)
    )
    committed = snapshot.publish(
        apply_key_maps(snapshot.read_to_rewrite(files), key_maps),
        replacing=files,
        layout=_layout_by_link_state(spec),
        notes=["keys_moved"],
        counters={"moved": F.sum("keys_moved")},
    )
    log.info("%s: %d keys moved", spec.target, committed.figures["moved"])
    return committed


def roll_back_facts(
    table: VersionedTable,
    spec: FactSpec,
    dimensions: Mapping[Link, DataFrame],
    rollback_time: datetime,
) -> DataFrame:
    """Delete facts loaded after ``rollback_time`` and clear references to later dimension versions.

    ``dimensions`` must still contain those versions. Returns the affected rows with an ``effect``
    column.
    """
    snapshot = table.snapshot()
    cutoff = timestamp(rollback_time)
    later_versions = {
        link: df.where(col("start_date") > cutoff) for link, df in dimensions.items()
    }

    def find_affected(df: DataFrame) -> DataFrame:
        return union_by_name(
            df.where(col(spec.stamp) > cutoff),
            _find_files_referencing(df, later_versions),
        )

    files = snapshot.files_holding(snapshot.folders, find_affected)
    rollback_df = compute_fact_rollback(
        snapshot.read_to_rewrite(files), spec.stamp, cutoff, dimensions
    )
    if files:
        retained_df = rollback_df.where("NOT effect <=> 'removed'").drop(
            "effect", "keys_cleared"
        )
        snapshot.publish(
            retained_df, replacing=files, layout=_layout_by_link_state(spec)
        )
    return rollback_df.where("effect IS NOT NULL")


def _refresh_active_keys(
    table: VersionedTable, dimension: DataFrame | Snapshot, link: Link
) -> Snapshot:
    cached_snapshot, fingerprint = table.snapshot(), 0
    if isinstance(dimension, Snapshot):
        # Data files are immutable, so an unchanged file list means the keys are unchanged.
        fingerprint = int.from_bytes(sha256(repr(dimension.folders).encode()).digest())
        if fingerprint in cached_snapshot.positions.get("dimension", ()):
            return cached_snapshot
        dimension = read_active(dimension)
    key_status = expr(_BY_KEY_STATUS.label)
    counters = {name: count_if(key_status == name) for name in ("usable", "ambiguous")}
    keys_df = get_active_keys(dimension, link)
    offset = Step("dimension", (fingerprint,))
    return table.replace(keys_df, layout=_BY_KEY_STATUS, counters=counters, step=offset)


def _range_partition_facts(
    facts_df: DataFrame, spec: FactSpec, row_count: int
) -> DataFrame:
    """Partition facts into id ranges that one task can sort, before surrogate keys widen the rows."""
    if (num_tasks := estimate_task_count(facts_df.sparkSession, row_count)) == 1:
        return facts_df
    # The hash lets unrelated facts that share an id be split across partitions.
    hash_cols = [*spec.keys, *[link.business_key for link in spec.links]]
    return facts_df.repartitionByRange(num_tasks, *spec.keys, xxhash64(*hash_cols))


def _estimate_join_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count needed to sort facts for a join, or None if the default suffices."""
    num_tasks = estimate_task_count(spark, row_count)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_tasks if num_tasks > min(num_cores, get_shuffle_partitions(spark)) else None
    )


def _find_compaction_candidates(
    folders: Sequence[PartitionFiles], target_bytes: int
) -> list[PartitionFiles]:
    """Return folders below ``target_bytes`` whose size tier has enough folders to compact.

    With size-tiered compaction, a row is rewritten only a few times before its folder reaches the
    target size.
    """
    size_tiers = defaultdict(list)
    for folder in folders:
        if folder.size < target_bytes:
            size_tiers[folder.part, folder.size.bit_length() // 3].append(folder)
    return [
        folder
        for tier in size_tiers.values()
        if len(tier) >= _PILE_FOLDERS
        for folder in tier
    ]


def _find_files_with_values(
    df: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the ``_file`` of rows matching ``lookup_df``. A hot key is shuffled once per file."""
    return lookup_join(
        df.select("_file", join_key).distinct(), lookup_df, [join_key], "semi"
    ).select("_file")


def _find_files_referencing(
    df: DataFrame, versions: Mapping[Link, DataFrame]
) -> DataFrame:
    """Return the ``_file`` of rows that reference any of the given dimension versions."""
    link_dfs = [
        _find_files_with_values(
            df,
            versions_df.select("surrogate_key").toDF(link.key_column),
            link.key_column,
        )
        for link, versions_df in versions.items()
    ]
    return union_by_name(df.select("_file").limit(0), *link_dfs)


def _layout_by_link_state(spec: FactSpec) -> PartitionSpec:
    return PartitionSpec(
        f"if({missing_key_condition(spec.links)}, 'waiting', 'linked')", order=spec.keys
    )
