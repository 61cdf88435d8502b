"""Assign documents to equal-sized shards by partitioning their metadata with a k-d tree.

Each shard is a leaf with a small bounding box, so readers filtering by source, language or length
can skip most shards. The tree is built level by level from aggregates over a narrow table, and no
documents are shuffled until it is complete. Executors run only DataFrame operations; the driver
holds a few numbers per shard.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    floor,
    lit,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from cupel.functions.columns import ColumnOrName, as_column, finite_or_null
from cupel.llm.documents import KEY_COLUMNS, annotate, key_columns
from cupel.llm.spreading import with_exclusive_prefix_sum
from cupel.sources.scratch import temporary_tables

# Per-document storage overhead for the id, in addition to the text.
_ID_BYTES = 8

# A row's position on an axis has its coordinate in the high bits and a tiebreak hash in the low bits.
_COORDINATE_BITS = 24
_TIEBREAK_BITS = 38
_POSITION_UPPER_BOUND = 1 << (_COORDINATE_BITS + _TIEBREAK_BITS)

_HISTOGRAM_BINS = 4096


class _Node(NamedTuple):
    """A k-d tree node to be split into ``shards`` shards, numbered from ``first_shard``."""

    first_shard: int
    shards: int
    bytes_before: int
    size: int

    def split(self, left_size: int) -> tuple["_Node", "_Node"]:
        first, shards, offset, size = self
        left_shards = (shards + 1) // 2
        return (
            _Node(first, left_shards, offset, left_size),
            _Node(
                first + left_shards,
                shards - left_shards,
                offset + left_size,
                size - left_size,
            ),
        )


def assign_shards(
    docs_df: DataFrame,
    dimensions: Sequence[ColumnOrName],
    *,
    target_bytes: int = 1 << 30,
    shards: int | None = None,
) -> DataFrame:
    """Add each document's ``size`` in bytes, its ``shard`` and a contiguous ``slot`` in that shard.

    Nodes are split at the byte-weighted median of their widest dimension until each holds about
    ``target_bytes``. If ``shards`` is set, the target is the total size divided by ``shards``. A
    shard's size differs from the mean by at most the size of the largest document, and a shard can
    be empty only if a document is larger than the mean.

    Numeric and temporal values keep their order; other types are ordered by hash. Null, NaN and
    infinite values sort first. Ties are broken by a document hash, so a value shared by a third of
    the rows spans a third of the shards. Null text counts as zero bytes. Duplicate rows get
    consecutive slots. See :mod:`cupel.llm.documents` for null ids and column name conflicts.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "sharding needs a dimension, and a positive size or number of shards"
        )
    axes = [_as_number(docs_df, as_column(dimension)) for dimension in dimensions]
    axis_names = [f"x{i}" for i in range(len(axes))]
    size = coalesce(octet_length("text"), lit(0)).cast("long") + _ID_BYTES
    metadata_df = docs_df.select(*key_columns(axes), size, *axes).toDF(
        *KEY_COLUMNS, "size", *axis_names
    )

    with temporary_tables() as store:
        counts_df = metadata_df.groupBy(*metadata_df.columns).count()
        points_df, total_bytes = _scale_axes(
            store(counts_df.withColumn("bytes", expr("size * count"))), axis_names
        )
        leaves_df = _build_kd_tree(
            points_df,
            axis_names,
            shards or max(-(-total_bytes // target_bytes), 1),
            total_bytes,
        )
        assigned_df = leaves_df.select(*KEY_COLUMNS, "size", "count", "shard")
        slots_df = with_exclusive_prefix_sum(
            assigned_df, ["shard"], KEY_COLUMNS, "count", "first_slot"
        )
    output_exprs = {"size": "size", "shard": "shard", "slot": "first_slot + repeat_no"}
    return annotate(docs_df, slots_df, output_exprs, axes, numbered=True)


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _as_number(docs_df: DataFrame, column: Column) -> Column:
    data_type = docs_df.select(column).schema[0].dataType
    if isinstance(data_type, NumericType):
        return finite_or_null(column)
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return column.cast("timestamp").cast("double")
    return when(column.isNotNull(), xxhash64(column.cast("string")).cast("double"))


def _scale_axes(points_df: DataFrame, axes: Sequence[str]) -> tuple[DataFrame, int]:
    """Min-max scale each axis to a common integer range; return the points and their total bytes."""
    min_max_exprs = [array(F.min(axis), F.max(axis)) for axis in axes]
    total_bytes, *bounds = points_df.agg(F.sum("bytes"), *min_max_exprs).first()
    columns = {"tie": shiftrightunsigned(xxhash64(*KEY_COLUMNS), 64 - _TIEBREAK_BITS)}
    for axis, (low, high) in zip(axes, bounds, strict=True):
        low, high = (low or 0) / 2, (high or 0) / 2
        normalized = (col(axis) / 2 - low) / (high - low or 1)
        columns[axis] = coalesce(
            1 + floor(normalized * (2**_COORDINATE_BITS - 2)), lit(0)
        )
    return points_df.withColumns(columns), total_bytes or 0


def _build_kd_tree(
    points_df: DataFrame, axes: Sequence[str], shards: int, total_bytes: int
) -> DataFrame:
    """Assign a ``shard`` to each point. Node n has children 2n and 2n + 1 on the next level."""
    level, points_df = [_Node(0, shards, 0, total_bytes)], points_df.withColumn(
        "node", lit(0)
    )
    while any(node.shards > 1 for node in level):
        # Target the global shard boundary so rounding errors from earlier splits don't accumulate.
        targets = {
            node_id: total_bytes * node.split(0)[1].first_shard // shards
            - node.bytes_before
            for node_id, node in enumerate(level)
            if node.shards > 1 and node.size
        }
        split_axes = _widest_axes(points_df, axes, len(level))
        coordinate = array(*axes)[
            _lookup_by_node(axis for axis, _, _ in split_axes).cast("int")
        ]
        points_df = points_df.withColumn(
            "position", shiftleft(coordinate, _TIEBREAK_BITS) + col("tie")
        )
        ranges = [
            (low << _TIEBREAK_BITS, (high + 1) << _TIEBREAK_BITS)
            for _, low, high in split_axes
        ]
        clamped_targets = {
            n: min(max(target, 1), level[n].size) for n, target in targets.items()
        }

        split_positions, left_sizes = [_POSITION_UPPER_BOUND] * len(level), [
            node.size for node in level
        ]
        for median in _weighted_medians(points_df, clamped_targets, ranges):
            goes_left = 2 * (targets[median.node] - median.before) >= median.bytes
            split_positions[median.node] = median.low + goes_left
            left_sizes[median.node] = median.before + goes_left * median.bytes
        goes_right = (col("position") >= _lookup_by_node(split_positions)).cast("int")
        points_df = points_df.withColumn("node", 2 * col("node") + goes_right)
        level = [
            child for n, node in enumerate(level) for child in node.split(left_sizes[n])
        ]
    return points_df.withColumn(
        "shard", _lookup_by_node(node.first_shard for node in level).cast("int")
    )


def _widest_axes(
    points_df: DataFrame, axes: Sequence[str], num_nodes: int
) -> list[tuple[int, int, int]]:
    """Return the index and the minimum and maximum coordinates of each node's widest axis."""
    widest = [(0, 0, 0)] * num_nodes
    bounds_df = points_df.groupBy("node").agg(
        *[array(F.min(axis), F.max(axis)) for axis in axes]
    )
    for node, *bounds in bounds_df.collect():
        widths = [high - low for low, high in bounds]
        axis = widths.index(max(widths))
        widest[node] = (axis, *bounds[axis])
    return widest


def _weighted_medians(
    points_df: DataFrame, targets: Mapping[int, int], ranges: Sequence[tuple[int, int]]
) -> list[Row]:
    """Find the exact position at which each node's cumulative bytes reach its target.

    Returns one row per ``node`` in ``targets``, with the position as ``low``, the ``bytes`` at that
    position and the bytes ``before`` it. Each pass builds a byte-weighted histogram of the
    remaining search range and narrows the range to one bin.
    """
    ranges = list(ranges)
    target = _lookup_by_node(targets.get(node, 0) for node in range(len(ranges)))
    bytes_before = F.sum("bytes").over(Window.partitionBy("node").orderBy("bin")) - col(
        "bytes"
    )
    while True:
        offset = col("position") - _lookup_by_node(low for low, _ in ranges)
        bin_width = _lookup_by_node(
            (high - low) // _HISTOGRAM_BINS + 1 for low, high in ranges
        )
        binned_df = points_df.withColumns(
            {"offset": offset, "width": bin_width}
        ).withColumn(
            "bin",
            expr(f"if(offset < 0, -1, least(offset DIV width, {_HISTOGRAM_BINS}))"),
        )
        histogram_df = binned_df.groupBy("node", "bin").agg(
            F.sum("bytes").alias("bytes"),
            F.min("position").alias("low"),
            F.max("position").alias("high"),
        )
        contains_target = target.between(expr("before + 1"), expr("before + bytes"))
        medians = (
            histogram_df.withColumn("before", bytes_before)
            .where(contains_target)
            .collect()
        )
        if all(median.low == median.high for median in medians):
            return medians
        for median in medians:
            ranges[median.node] = (median.low, median.high)


def _lookup_by_node(values: Iterable[int]) -> Column:
    """Build an expression that indexes a literal array of ``values`` by the ``node`` column."""
    return expr(f"array({', '.join(f'{value}L' for value in values)})[node]")
