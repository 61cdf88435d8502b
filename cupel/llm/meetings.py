"""Self-join lines on keys that are too numerous to store as one Spark row each.

Each key is packed into a 64-bit entry: its hash prefix, the low bits of its line id, and its role
bits. The high bits of the line id are stored once per block of entries, as ``page``. Hash prefix
collisions can cause false positives, but never false negatives.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cupel.llm.batches import (
    Batches,
    is_run_start,
    buffer_arrays,
    concat_ranges,
    split_batches,
    rebatch_by_key,
)
from cupel.llm.words import HASH_MULTIPLIER
from cupel.settings import get_shuffle_partitions

KeyArrays = dict[str, np.ndarray]

# Minimum total weight of matching keys for two lines to form a pair.
FULL_WEIGHT = 2

_PAGE_BITS = 16
_ROLE_BITS = 3
_KEY_SHIFT = _PAGE_BITS + _ROLE_BITS
_PAGE_OFFSET_MASK = (1 << _PAGE_BITS) - 1
_WEIGHT, _PROBES = 0b011, 0b100
# A key with more entries than this is hot, and its pairs are not enumerated.
_HOT_KEY_THRESHOLD = 32
_BUFFERED_ENTRIES = 1 << 21
_FILTER_PASSES = 3
# A task holds one bucket in memory at a time.
_BUCKETS_PER_TASK = 8
# Minimum text per bucket to justify the overhead of every buffer sending it a block.
_MIN_BUCKET_BYTES = 1 << 21

_BLOCK_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "page": pa.int64(),
        "surplus": pa.bool_(),
        "words": pa.binary(),
    }
)
_COLLISION_SCHEMA = pa.schema(
    {
        "line": pa.int64(),
        "other": pa.int64(),
        "crowded": pa.bool_(),
        "weight": pa.int8(),
    }
)


def find_key_collisions(
    lines: DataFrame, keys_of: Callable[[pa.RecordBatch], KeyArrays], text_bytes: int
) -> DataFrame:
    """Pair each ``line`` with every ``other`` line that matches it, and with each of its hot keys.

    ``lines`` has a ``text`` column and a numeric ``line`` id, ideally ascending within a partition.
    ``keys_of`` returns four arrays per batch: ``key`` (a uint64 hash with well-mixed high bits),
    its ``line``, the ``weight`` with which the line is indexed under the key (0 if not indexed),
    and whether the line ``probes`` with the key.

    A line matches another if the keys it probes with have a total weight of at least
    :data:`FULL_WEIGHT` in the other line. Hot keys do not count towards this total. Instead, each
    of their lines gets a ``crowded`` row in which ``other`` identifies the key. To limit skew, each
    buffer sends only a few entries per key to the key's bucket and distributes the overflow evenly
    across all buckets.
    """
    buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(lines.sparkSession)
    buckets = min(buckets, text_bytes // _MIN_BUCKET_BYTES + 1)
    return (
        lines.mapInArrow(
            partial(_bucket_entries, keys_of, buckets), from_arrow_schema(_BLOCK_SCHEMA)
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_find_bucket_collisions, from_arrow_schema(_COLLISION_SCHEMA))
        .groupBy("line", "other", "crowded")
        .agg(F.sum("weight").alias("weight"))
        .where(f"crowded OR weight >= {FULL_WEIGHT}")
    )


def _encode_entries(
    keys_of: Callable, batches: Batches
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(page, entries)`` for each run of lines in a batch that share a page."""
    for batch in split_batches(batches):
        pages = batch["line"].to_numpy() >> _PAGE_BITS
        for start, stop in pairwise([*np.flatnonzero(is_run_start(pages)), len(batch)]):
            keys = keys_of(batch[start:stop])
            payloads = (
                keys["line"].astype(np.uint32) & _PAGE_OFFSET_MASK
            ) << _ROLE_BITS
            payloads |= keys["weight"] | keys["probes"] * np.uint8(_PROBES)
            entries = keys["key"] & ~np.uint64((1 << _KEY_SHIFT) - 1)
            entries |= payloads
            yield pages[start], entries


def _bucket_entries(keys_of: Callable, buckets: int, batches: Batches) -> Batches:
    boundaries = np.arange(buckets, dtype=np.uint64) * (
        (1 << 64 - _KEY_SHIFT) // buckets
    )
    # Just enough entries for the key's bucket to detect that the key is hot.
    max_per_key = _HOT_KEY_THRESHOLD + 1
    for page, group in groupby(_encode_entries(keys_of, batches), itemgetter(0)):
        for entries in buffer_arrays(map(itemgetter(1), group), _BUFFERED_ENTRIES):
            entries.sort()
            overflow_idx = (
                np.flatnonzero(
                    (entries[max_per_key:] ^ entries[:-max_per_key]) < (1 << _KEY_SHIFT)
                )
                + max_per_key
            )
            if len(overflow_idx):
                entries, overflow = (
                    np.delete(entries, overflow_idx),
                    entries[overflow_idx],
                )
                overflow = overflow[is_run_start(overflow)]
                # Vary the offset per buffer so small overflows do not all land in the same buckets.
                offset = int(overflow.sum() >> _ROLE_BITS) % buckets
                yield _build_bucket_blocks(
                    overflow,
                    (np.arange(buckets) * len(overflow) + offset) // buckets,
                    page,
                    True,
                )
            yield _build_bucket_blocks(
                entries, np.searchsorted(entries, boundaries << _KEY_SHIFT), page, False
            )


def _build_bucket_blocks(
    entries: np.ndarray, starts: np.ndarray, page: int, is_overflow: bool
) -> pa.RecordBatch:
    """Build one block per non-empty bucket, given each bucket's start index in ``entries``."""
    non_empty = np.flatnonzero(np.diff(starts, append=len(entries))).astype(np.int32)
    offsets = np.r_[starts[non_empty], len(entries)] * entries.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries)]
    packed = pa.Array.from_buffers(pa.large_binary(), len(non_empty), buffers).cast(
        pa.binary()
    )
    metadata_columns = [np.full(len(non_empty), value) for value in (page, is_overflow)]
    return pa.record_batch([non_empty, *metadata_columns, packed], schema=_BLOCK_SCHEMA)


def _find_bucket_collisions(batches: Batches) -> Batches:
    for bucket in rebatch_by_key(batches, "bucket"):
        blocks = bucket["words"].to_pylist()
        entries = np.frombuffer(b"".join(blocks), np.uint64)
        sizes = [len(block) // entries.itemsize for block in blocks]
        pages = np.repeat(bucket["page"].to_numpy(), sizes)
        is_overflow = np.repeat(np.array(bucket["surplus"]), sizes)
        candidate_idx = _prefilter_duplicate_keys(entries)
        candidate_idx = candidate_idx[~is_overflow[candidate_idx]]
        candidate_idx = candidate_idx[np.argsort(entries[candidate_idx] >> _KEY_SHIFT)]
        yield _build_hot_key_batch(entries[is_overflow], pages[is_overflow])
        yield from _iter_group_collisions(entries[candidate_idx], pages[candidate_idx])


def _prefilter_duplicate_keys(entries: np.ndarray) -> np.ndarray:
    """Return the indices of all entries with a duplicate key, plus a few false positives.

    An entry alone in its hash table slot has a unique key. Checking this is cheaper than sorting.
    """
    indices = np.arange(len(entries))
    hashes = entries >> _KEY_SHIFT
    for _ in range(_FILTER_PASSES):
        hashes *= HASH_MULTIPLIER
        slots = (hashes >> 63 - len(hashes).bit_length()).view(np.int64)
        colliding = np.flatnonzero((np.bincount(slots) > 1).take(slots))
        indices = indices.take(colliding)
        hashes = hashes.take(colliding)
    return indices


def _iter_group_collisions(entries: np.ndarray, pages: np.ndarray) -> Batches:
    """Yield the collisions among ``entries``, which must be sorted by key."""
    starts = np.flatnonzero(is_run_start(entries >> _KEY_SHIFT))
    sizes = np.diff(starts, append=len(entries))
    starts = np.repeat(starts, sizes)
    sizes = np.repeat(sizes, sizes)
    is_hot = sizes > _HOT_KEY_THRESHOLD
    yield _build_hot_key_batch(entries[is_hot], pages[is_hot])

    line_ids = _decode_line_ids(entries, pages)
    indexed = np.flatnonzero(~is_hot & (entries & _WEIGHT > 0))
    left = np.repeat(indexed, sizes[indexed])
    right = concat_ranges(starts[indexed], sizes[indexed])
    is_match = (entries[right] & _PROBES > 0) & (line_ids[left] != line_ids[right])
    yield _build_collision_batch(
        entries[left[is_match]],
        line_ids[left[is_match]],
        line_ids[right[is_match]],
        False,
    )


def _build_hot_key_batch(entries: np.ndarray, pages: np.ndarray) -> pa.RecordBatch:
    return _build_collision_batch(
        entries,
        _decode_line_ids(entries, pages),
        (entries >> _KEY_SHIFT).view(np.int64),
        True,
    )


def _decode_line_ids(entries: np.ndarray, pages: np.ndarray) -> np.ndarray:
    return pages << _PAGE_BITS | (entries >> _ROLE_BITS & _PAGE_OFFSET_MASK).view(
        np.int64
    )


def _build_collision_batch(
    entries: np.ndarray, line_ids: np.ndarray, other_ids: np.ndarray, is_hot: bool
) -> pa.RecordBatch:
    weights = (entries & _WEIGHT).astype(np.int8)
    return pa.record_batch(
        [line_ids, other_ids, np.full(len(entries), is_hot), weights],
        schema=_COLLISION_SCHEMA,
    )
