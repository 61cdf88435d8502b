"""Versioned Parquet tables with atomic commits.

Spark cannot update Parquet in place, so each load writes its rows to a new directory and then
commits a small, numbered manifest listing the directories that make up the table::

    <table>/data/<version>-<random>/part_label=<label>/*.parquet
    <table>/versions/<version>.json

Readers use the latest manifest. They never see a partial load, a failed load leaves only orphan
files, and earlier versions stay readable. This module never deletes data;
:meth:`VersionedTable.unused_folders` lists what is safe to delete. A table supports one writer at
a time and can be copied or moved as a whole.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.types import StructType

from cupel.sources.readers import ParquetSource, create_empty_df
from cupel.sources.scratch import WRITE_OPTIONS
from cupel.sources.storage import Storage

# Optional column holding the last table version whose input contained the row's key. It is
# stored and rewritten with the row, but hidden from readers.
DELIVERY_VERSION = "_delivered_in"

_PARTITION_COLUMN = "part_label"
_MIN_TASK_BYTES = 1024 * 1024


@dataclass(frozen=True)
class Step:
    """A writer's input offset. A table applies each offset once, so replays are idempotent."""

    writer: str
    position: tuple[int, ...] = (0,)


@dataclass(frozen=True)
class PartitionSpec:
    """Defines partitions that can be read and overwritten independently.

    ``label`` is a SQL expression for the partition value and must not be null. Set ``many_parts``
    to rebalance by partition before writing, so that not every task writes to every partition.
    Each file is sorted by the ``order`` columns, which enables data skipping for filters on them.
    """

    label: str
    many_parts: bool = False
    order: tuple[str, ...] = ()


UNPARTITIONED = PartitionSpec("'all'")


def sorted_by(*columns: str) -> PartitionSpec:
    return replace(UNPARTITIONED, order=columns)


@dataclass(frozen=True)
class PartitionFiles:
    """A partition directory written by one version, or a single file within it.

    ``retired`` lists the files whose rows were rewritten by a later version.
    """

    path: str
    version: int
    layout: str
    part: str
    size: int
    retired: tuple[str, ...] = ()


@dataclass(frozen=True)
class Snapshot:
    """The state of a table at one version. Version 0 is the table before its first load."""

    table: VersionedTable
    version: int = 0
    schema: StructType = field(default_factory=StructType)
    notes: StructType = field(default_factory=StructType)
    folders: tuple[PartitionFiles, ...] = ()
    positions: Mapping[str, Sequence[int]] = field(default_factory=dict)
    figures: Mapping[str, int] = field(default_factory=dict)
    table_id: str = field(default_factory=lambda: uuid4().hex)
    known_rows: int | None = 0

    @property
    def exists(self) -> bool:
        return self.version > 0

    def row_count(self) -> int:
        """Return the tracked row count. Only tables initialized from external files need a scan."""
        return self.read().count() if self.known_rows is None else self.known_rows

    def written_after(self, version: int) -> list[PartitionFiles]:
        return [folder for folder in self.folders if folder.version > version]

    def has_applied(self, step: Step | None) -> bool:
        return (
            step is not None
            and tuple(self.positions.get(step.writer, ())) >= step.position
        )

    def holding(
        self, layout: PartitionSpec, partitions: Collection[str]
    ) -> list[PartitionFiles]:
        """Prune directories to ``partitions``, keeping any written with another partition spec."""
        return [
            f for f in self.folders if f.layout != layout.label or f.part in partitions
        ]

    def files_holding(
        self,
        folders: Sequence[PartitionFiles],
        filter_rows: Callable[[DataFrame], DataFrame],
    ) -> list[PartitionFiles]:
        """Find the files to rewrite: those in ``folders`` with a row that passes ``filter_rows``.

        ``filter_rows`` receives the rows with an extra ``_file`` column, which it must preserve.
        """
        if not folders:
            return []
        file_metadata = struct("_metadata.file_path", "_metadata.file_size")
        files_df = (
            filter_rows(self.read(folders).withColumn("_file", file_metadata))
            .select("_file.*")
            .distinct()
        )
        sizes = {
            self.table.storage.from_uri(uri): size for uri, size in files_df.collect()
        }
        folder_by_path = _map_paths_to_folders(folders, sizes)
        return [
            replace(folder_by_path[path], path=path, size=sizes[path], retired=())
            for path in sizes
        ]

    def read(self, folders: Iterable[PartitionFiles] | None = None) -> DataFrame:
        """Read all rows, or only those in ``folders``. Columns added later are null in old rows."""
        return self._scan(self.folders if folders is None else folders, self._shown())

    def read_delivered_after(self, version: int) -> DataFrame:
        """Read rows written after ``version``, filtering on :data:`DELIVERY_VERSION` if present."""
        rows = self._scan(self.written_after(version), self.schema)
        if DELIVERY_VERSION not in self.schema.names:
            return rows
        return rows.where(col(DELIVERY_VERSION) > version).drop(DELIVERY_VERSION)

    def read_to_rewrite(self, folders: Collection[PartitionFiles]) -> DataFrame:
        """Read all stored columns from ``folders``, coalesced according to their total size.

        Each task writes one file, so small files would otherwise carry over from load to load.
        """
        total_bytes = sum(folder.size for folder in folders)
        return self._scan(folders, self.schema).coalesce(
            1 + total_bytes // _MIN_TASK_BYTES
        )

    def read_with_notes(self) -> DataFrame:
        """Read all rows with this version's audit columns, which are null in older rows."""
        audit_schema = StructType([*self._shown(), *self.notes])
        current_df = self._scan(self.written_after(self.version - 1), audit_schema)
        older_df = self.read(
            folder for folder in self.folders if folder.version < self.version
        )
        return current_df.unionByName(older_df, allowMissingColumns=True)

    def publish(
        self,
        rows: DataFrame,
        *,
        replacing: Iterable[PartitionFiles] = (),
        layout: PartitionSpec = UNPARTITIONED,
        step: Step | None = None,
        notes: Collection[str] = (),
        counters: Mapping[str, Column] | None = None,
    ) -> Snapshot:
        """Commit a new version that adds ``rows`` and excludes the files in ``replacing``.

        ``notes`` lists audit columns describing what the load did to each row; they are written
        but not added to the table schema. ``counters`` are aggregates observed during the write
        and stored as the new version's metrics in ``figures``.
        """
        schema = _merge_schemas(
            self.schema, StructType([f for f in rows.schema if f.name not in notes])
        )
        new_folders, metrics = self._write(rows, layout, counters or {})
        replaced = set(replacing)
        retained_folders = self._without(replaced)
        retained_count = self.known_rows if retained_folders else 0
        if retained_count and replaced:
            retained_count -= self.read(replaced).count()
        return self._record_next(
            step,
            schema=schema,
            notes=StructType([rows.schema[name] for name in notes]),
            folders=(*retained_folders, *new_folders),
            figures=metrics,
            known_rows=(
                None
                if retained_count is None
                else retained_count + metrics["rows_written"]
            ),
        )

    def unchanged_by(self, step: Step | None) -> Snapshot:
        """Return the snapshot after a no-op load, committing only the writer offset, if given."""
        if step is None:
            return replace(self, figures={})
        return self._record_next(step, figures={})

    def _record_next(self, step: Step | None, **changes) -> Snapshot:
        positions = {**self.positions, **({step.writer: step.position} if step else {})}
        next_snapshot = replace(
            self, version=self.version + 1, positions=positions, **changes
        )
        self.table.record(next_snapshot)
        return next_snapshot

    def _shown(self) -> StructType:
        return StructType(
            [column for column in self.schema if column.name != DELIVERY_VERSION]
        )

    def _without(self, replaced: Collection[PartitionFiles]) -> list[PartitionFiles]:
        """Return the directories that remain after excluding the replaced directories and files."""
        remaining = {folder.path: folder for folder in self.folders}
        folder_by_path = _map_paths_to_folders(
            self.folders, [entry.path for entry in replaced]
        )
        for entry in replaced:
            folder = remaining.pop(folder_by_path[entry.path].path)
            if entry.path != folder.path:
                retired = (*folder.retired, entry.path.removeprefix(f"{folder.path}/"))
                remaining[folder.path] = replace(
                    folder, size=folder.size - entry.size, retired=retired
                )
        affected_paths = {parent.path for parent in folder_by_path.values()}
        return [
            f
            for f in remaining.values()
            if f.path not in affected_paths or self._paths(f)
        ]

    def _paths(self, folder: PartitionFiles) -> list[str]:
        if not folder.retired:
            return [folder.path]
        file_uris = (
            self.table.spark.read.schema(self.schema).parquet(folder.path).inputFiles()
        )
        retired_paths = {f"{folder.path}/{name}" for name in folder.retired}
        return sorted(set(map(self.table.storage.from_uri, file_uris)) - retired_paths)

    def _scan(self, folders: Iterable[PartitionFiles], schema: StructType) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"no table has been loaded at {self.table.path}")
        spark = self.table.spark
        paths = [path for f in folders for path in self._paths(f)]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )

    def _write(
        self, rows: DataFrame, layout: PartitionSpec, counters: Mapping[str, Column]
    ) -> tuple[list[PartitionFiles], dict[str, int]]:
        version = self.version + 1
        storage = self.table.storage
        root = self.table.new_data_folder(version)
        output_df = rows.withColumn(_PARTITION_COLUMN, expr(f"string({layout.label})"))
        if layout.many_parts:
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        # Observe metrics in the write stage, where Spark counts a retried task only once.
        observation = Observation()
        aggregates = [aggregate.alias(name) for name, aggregate in counters.items()]
        observed_df = output_df.observe(
            observation, expr("count(1) AS rows_written"), *aggregates
        )
        if layout.order:
            observed_df = observed_df.sortWithinPartitions(
                _PARTITION_COLUMN, *layout.order
            )
        observed_df.write.options(**WRITE_OPTIONS).partitionBy(
            _PARTITION_COLUMN
        ).parquet(root)

        folders = []
        for name in storage.names(f"{root}/{_PARTITION_COLUMN}=*"):
            path = f"{root}/{name}"
            partition = unquote(name.partition("=")[2])
            folders.append(
                PartitionFiles(
                    path, version, layout.label, partition, storage.size(path)
                )
            )
        return folders, {name: value or 0 for name, value in observation.get.items()}


class VersionedTable:
    """A versioned Parquet table at ``path``, which does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.storage = Storage(spark, path)
        self.path = self.storage.absolute(path)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, or the latest snapshot by default."""
        if version is None:
            latest_file = self.storage.last_name(f"{self.path}/versions/*.json")
            version = int(latest_file.removesuffix(".json")) if latest_file else 0
        if version == 0:
            return Snapshot(self)
        manifest = json.loads(self.storage.read_text(self._version_file(version)))
        return Snapshot(
            table=self,
            version=version,
            schema=StructType.fromJson(manifest["schema"]),
            notes=StructType.fromJson(manifest["notes"]),
            folders=tuple(
                self._resolved(PartitionFiles(**folder))
                for folder in manifest["folders"]
            ),
            positions=manifest["positions"],
            figures=manifest["figures"],
            table_id=manifest["table_id"],
            known_rows=manifest.get("known_rows"),
        )

    def read(self, version: int | None = None) -> DataFrame:
        return self.snapshot(version).read()

    def replace(self, rows: DataFrame, **options) -> Snapshot:
        """Overwrite the table with ``rows``. Options are passed to ``Snapshot.publish``."""
        current = self.snapshot()
        return current.publish(rows, replacing=current.folders, **options)

    def create(self, schema: StructType) -> VersionedTable:
        """Create an empty table if it does not already exist."""
        if not self.snapshot().exists:
            self.record(Snapshot(self, 1, schema))
        return self

    def start_from(self, source: ParquetSource | VersionedTable) -> VersionedTable:
        """Initialize the table as a shallow clone of ``source``, without copying or changing files.

        This is a no-op if the table already exists.
        """
        if self.snapshot().exists:
            return self
        if isinstance(source, VersionedTable):
            folders = [
                replace(folder, version=1) for folder in source.snapshot().folders
            ]
        else:
            storage = Storage(self.spark, source.path)
            path = storage.absolute(source.path)
            size = storage.size(source.path)
            folders = [PartitionFiles(path, 1, UNPARTITIONED.label, "all", size)]
        schema = source.read().schema
        self.record(Snapshot(self, 1, schema, folders=tuple(folders), known_rows=None))
        return self

    def unused_folders(self, keep: int) -> list[str]:
        """List directories not referenced by the last ``keep`` versions, for an operator to delete.

        Directories that belong to an in-progress load are excluded.
        """
        if keep < 1:
            raise ValueError("the newest version must be kept")
        latest = self.snapshot().version
        retained = [
            self.snapshot(version)
            for version in range(latest, max(latest - keep, 0), -1)
        ]
        referenced_paths = {
            folder.path for snapshot in retained for folder in snapshot.folders
        }
        in_progress_prefix = self._data_prefix(latest + 1)
        data_paths = self.storage.paths(f"{self.path}/data/*/{_PARTITION_COLUMN}=*")
        return [
            path
            for path in data_paths
            if path < in_progress_prefix and path not in referenced_paths
        ]

    def new_data_folder(self, version: int) -> str:
        """Return a unique directory path for one attempt to write ``version``."""
        return f"{self._data_prefix(version)}{uuid4().hex}"

    def record(self, snapshot: Snapshot) -> None:
        """Commit a snapshot. Raise FileExistsError if another writer committed its version."""
        manifest = {
            "schema": snapshot.schema.jsonValue(),
            "notes": snapshot.notes.jsonValue(),
            "folders": [asdict(self._relative(folder)) for folder in snapshot.folders],
            "positions": snapshot.positions,
            "figures": snapshot.figures,
            "table_id": snapshot.table_id,
            "known_rows": snapshot.known_rows,
        }
        self.storage.create_text(
            self._version_file(snapshot.version), json.dumps(manifest)
        )

    def _relative(self, folder: PartitionFiles) -> PartitionFiles:
        is_managed = folder.path.startswith(f"{self.path}/data/")
        return (
            replace(folder, path=folder.path.removeprefix(f"{self.path}/"))
            if is_managed
            else folder
        )

    def _resolved(self, folder: PartitionFiles) -> PartitionFiles:
        path = (
            f"{self.path}/{folder.path}"
            if folder.path.startswith("data/")
            else folder.path
        )
        return replace(folder, path=path, retired=tuple(folder.retired))

    def _data_prefix(self, version: int) -> str:
        return f"{self.path}/data/{version:010d}-"

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"


def _map_paths_to_folders(
    folders: Iterable[PartitionFiles], paths: Iterable[str]
) -> dict[str, PartitionFiles]:
    """Map each path to the entry in ``folders`` that matches or contains it."""
    folder_by_path = {folder.path: folder for folder in folders}
    result = {}
    for path in paths:
        prefixes = (path.rsplit("/", levels)[0] for levels in range(path.count("/")))
        result[path] = next(
            folder_by_path[prefix] for prefix in prefixes if prefix in folder_by_path
        )
    return result


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Raise TypeError if a column's type changes."""
    types = {column.name: column.dataType.simpleString() for column in existing}
    for column in incoming:
        data_type = column.dataType.simpleString()
        if types.get(column.name, data_type) != data_type:
            raise TypeError(
                f"{column.name} is stored as {types[column.name]}, not as {data_type}"
            )
    return StructType(
        [*existing, *[column for column in incoming if column.name not in types]]
    )
