"""Corpus-wide aggregations over records that are too numerous to store as one Spark row each.

Map tasks pack the records into arrays, and Spark shuffles slices of those arrays to the reducers.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cupel.llm.batches import (
    Batches,
    rows_to_batch,
    is_run_start,
    buffer_arrays,
    concat_ranges,
    split_batches,
    rebatch_by_key,
)
from cupel.settings import get_shuffle_partitions

# Within a buffer, a record's key is either not yet known to be duplicated ("lone"), or the record
# is the first ("leading") or a subsequent ("further") occurrence of a duplicate key.
_RECORD_KINDS = ("lone", "leading", "further")
_BLOCK_SCHEMA = pa.schema(
    {"bucket": pa.int32(), **dict.fromkeys(_RECORD_KINDS, pa.binary())}
)
_BUFFERED_RECORDS = 1 << 20
# A task holds one bucket in memory at a time.
_BUCKETS_PER_TASK = 8
# Minimum text size per bucket that justifies sending a block from every buffer to every bucket.
_MIN_BUCKET_BYTES = 1 << 19
# Maximum number of "lone" records that a buffer emits per key.
_SMALL_GROUP_RECORDS = 8

_CHUNK_SCHEMA = pa.schema(
    {"piece": pa.int32(), "team": pa.int32(), "values": pa.binary()}
)
_CHUNK_SIZE = 1 << 13
_TASKS_PER_REDUCE_GROUP = 256


def find_duplicate_key_records(
    texts_df: DataFrame,
    records_of: Callable[[pa.RecordBatch], np.ndarray],
    record: np.dtype,
    *,
    flag: str | None = None,
    text_bytes: int | None = None,
) -> DataFrame:
    """Extract records from the texts with ``records_of`` and return those with a duplicate key.

    ``record`` is a structured dtype whose ``key`` field is a well-mixed signed 64-bit hash. Records
    that are equal in every field count as one, though they may be returned more than once.

    If ``flag`` names a field, a key may be omitted unless that field is true in one of its records.
    ``text_bytes``, the total text size, prevents a small corpus from being split into tiny blocks.

    Hot keys do not cause skew: a key's bucket receives only a few of its records per million
    extracted. The rest are detected as duplicates map-side and spread evenly across all buckets.
    """
    buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(texts_df.sparkSession)
    if text_bytes is not None:
        buckets = min(buckets, text_bytes // _MIN_BUCKET_BYTES + 1)
    schema = pa.schema(
        {name: pa.from_numpy_dtype(record[name]) for name in record.names}
    )
    assign_buckets = partial(_bucket_records, records_of, buckets, flag=flag)
    return (
        texts_df.mapInArrow(assign_buckets, from_arrow_schema(_BLOCK_SCHEMA))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_filter_duplicate_keys, record, flag), from_arrow_schema(schema)
        )
    )


def tree_sum_partitions(
    df: DataFrame, tally: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum, element-wise, the arrays of ``size`` integers that ``tally`` returns per partition.

    Array chunks are summed within groups of tasks and then across groups, so each reducer receives
    few chunks regardless of the task count, and only the final sum is collected to the driver.
    """
    schema = from_arrow_schema(_CHUNK_SCHEMA)
    chunks_df = df.mapInArrow(partial(_chunk_partition_counts, tally), schema)
    for keys in (["piece", "team"], ["piece"]):
        chunks_df = chunks_df.repartition(*keys).mapInArrow(_sum_chunks, schema)
    total = np.zeros(size, np.int64)
    for chunk_id, _, values in chunks_df.collect():
        total[chunk_id * _CHUNK_SIZE : (chunk_id + 1) * _CHUNK_SIZE] = np.frombuffer(
            values, np.int64
        )
    return total


def _bucket_records(
    records_of: Callable, buckets: int, batches: Batches, flag: str | None = None
) -> Batches:
    """Yield one block per buffer and non-empty bucket. Cost scales with records, not buckets."""
    for buffer in buffer_arrays(
        map(records_of, split_batches(batches)), _BUFFERED_RECORDS
    ):
        records, is_first, is_duplicate = _group_by_key(buffer, flag)
        by_kind = [
            records.compress(mask)
            for mask in (
                ~is_duplicate,
                is_duplicate & is_first,
                is_duplicate & ~is_first,
            )
        ]
        targets = [
            ((subset["key"] >> 32) + (1 << 31)) * buckets >> 32
            for subset in by_kind[:2]
        ]
        # Vary the starting bucket per buffer, or small runs of "further" records would cause skew.
        start_bucket = records["key"].sum() % buckets
        n_subsequent = len(by_kind[2])
        targets.append(
            (start_bucket + buckets * np.arange(n_subsequent)) // max(n_subsequent, 1)
        )
        used_buckets = np.unique(
            np.concatenate([target[is_run_start(target)] for target in targets])
        )
        blocks = [
            _serialize_buckets(*assignment, used_buckets)
            for assignment in zip(by_kind, targets, strict=True)
        ]
        yield pa.record_batch(
            [used_buckets.astype(np.int32), *blocks], schema=_BLOCK_SCHEMA
        )


def _serialize_buckets(
    records: np.ndarray, targets: np.ndarray, buckets: np.ndarray
) -> pa.Array:
    """Serialize each bucket's records to bytes. ``targets`` and ``buckets`` must be sorted."""
    offsets = np.r_[np.searchsorted(targets, buckets), len(records)] * records.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(buckets), buffers).cast(
        pa.binary()
    )


def _sort_by_key(records: np.ndarray) -> np.ndarray:
    """Sort records by key, packing each index into its key's low bits for a plain integer sort."""
    index_mask = (1 << len(records).bit_length()) - 1
    order = np.sort(records["key"] & ~index_mask | np.arange(len(records))) & index_mask
    # Keys can still be out of order if they differ only in those low bits.
    return records.take(
        order.take(np.argsort(records["key"].take(order), kind="stable"))
    )


def _group_by_key(
    records: np.ndarray, flag: str | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return records sorted by key, with masks for first occurrences and for duplicate keys."""
    records = _sort_by_key(records)
    is_first = is_run_start(records["key"])
    non_first_indices = np.flatnonzero(~is_first)
    if len(
        repeat_indices := non_first_indices[
            records.take(non_first_indices) == records.take(non_first_indices - 1)
        ]
    ):
        keep_mask = np.ones(len(records), bool)
        keep_mask[repeat_indices] = False
        records = records.compress(keep_mask)
        is_first = is_first[keep_mask]
    is_duplicate = ~is_first
    is_duplicate[:-1] |= ~is_first[1:]
    if flag and len(duplicate_indices := np.flatnonzero(is_duplicate)):
        group_ids = np.cumsum(is_first[duplicate_indices]) - 1
        keep_group = np.bincount(group_ids) > _SMALL_GROUP_RECORDS
        keep_group[group_ids[records[flag][duplicate_indices]]] = True
        is_duplicate[duplicate_indices] = keep_group[group_ids]
    return records, is_first, is_duplicate


def _filter_duplicate_keys(
    record: np.dtype, flag: str | None, batches: Batches
) -> Batches:
    for bucket in rebatch_by_key(batches, "bucket"):
        unresolved, leading, subsequent = (
            np.frombuffer(b"".join(bucket[kind].to_pylist()), record)
            for kind in _RECORD_KINDS
        )
        unresolved, _, is_duplicate = _group_by_key(unresolved, flag)
        keys = unresolved["key"].copy()
        duplicate_keys = np.unique(leading["key"])
        starts = np.searchsorted(keys, duplicate_keys)
        is_duplicate[
            concat_ranges(
                starts, np.searchsorted(keys, duplicate_keys, "right") - starts
            )
        ] = True
        duplicates = np.concatenate(
            [leading, subsequent, unresolved.compress(is_duplicate)]
        )
        yield pa.record_batch({name: duplicates[name].copy() for name in record.names})


def _chunk_partition_counts(tally: Callable, batches: Batches) -> Batches:
    values = tally(batches).astype(np.int64, copy=False).ravel()
    reduce_group = TaskContext.get().partitionId() // _TASKS_PER_REDUCE_GROUP
    chunks = np.split(values, range(_CHUNK_SIZE, len(values), _CHUNK_SIZE))
    rows = [
        (chunk_id, reduce_group, chunk.tobytes())
        for chunk_id, chunk in enumerate(chunks)
        if chunk.any()
    ]
    yield rows_to_batch(rows, _CHUNK_SCHEMA)


def _sum_chunks(batches: Batches) -> Batches:
    sums = {}
    for batch in batches:
        for chunk_id, values in zip(
            batch["piece"].to_pylist(), batch["values"], strict=True
        ):
            sums[chunk_id] = sums.get(chunk_id, 0) + np.frombuffer(
                values.as_buffer(), np.int64
            )
    yield rows_to_batch(
        [(chunk_id, 0, values.tobytes()) for chunk_id, values in sums.items()],
        _CHUNK_SCHEMA,
    )
