"""Arrow rebatching helpers and array utilities shared by several operators."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Small enough that arrays derived from a slice of text have good CPU cache locality.
_SLICE_BYTES = 1 << 19


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices covering about 512 KiB of text each. Longer texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(is_run_start((np.cumsum(sizes) - sizes) // _SLICE_BYTES))
    for start, stop in pairwise([*starts.tolist(), len(texts)]):
        yield slice(start, stop)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split each batch by applying :func:`iter_text_slices` to its ``text`` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 1
) -> Batches:
    """Rebatch input sorted by ``key``, ending each batch at the first new key after ``min_rows``."""
    buffer, rows_needed, last_key = [], min_rows, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        key_starts = np.flatnonzero(np.r_[keys[0] != last_key, keys[1:] != keys[:-1]])
        offset, last_key = 0, keys[-1]
        while (idx := np.searchsorted(key_starts, offset + rows_needed)) < len(
            key_starts
        ):
            yield pa.concat_batches([*buffer, batch[offset : key_starts[idx]]])
            buffer = []
            rows_needed = min_rows
            offset = key_starts[idx]
        buffer.append(batch[offset:])
        rows_needed = max(rows_needed - len(buffer[-1]), 0)
    if buffer:
        yield pa.concat_batches(buffer)


def buffer_arrays(arrays: Iterable[np.ndarray], min_size: int) -> Iterator[np.ndarray]:
    """Concatenate arrays into chunks of at least ``min_size`` elements. The last may be smaller."""
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array)
        count += len(array)
        if count >= min_size:
            chunk = np.concatenate(buffer)
            buffer = []
            count = 0
            yield chunk
    if count:
        yield np.concatenate(buffer)


def rows_to_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from tuples that match the schema."""
    return pa.RecordBatch.from_struct_array(pa.array(list(rows), pa.struct(schema)))


def iter_rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    """Iterate over the given columns row by row, as tuples of Python values."""
    return zip(*[batch[name].to_pylist() for name in columns], strict=True)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
