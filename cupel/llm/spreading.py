"""Process skewed groups that may be too large for one task, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from cupel.sources.scratch import materialize


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight_col`` over the preceding rows in the same group.

    Rows are range-partitioned evenly, regardless of group size. Each partition computes a local
    prefix sum and adds a carry for the group that started in an earlier partition.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df).withColumn(
        "_group", struct(lit(0), *group_cols)
    )

    def sum_preceding(window: Window) -> Column:
        return F.sum(weight_col).over(window.rowsBetween(Window.unboundedPreceding, -1))

    totals_df = partitioned_df.groupBy("_range", "_group").agg(
        F.sum(weight_col).alias(weight_col)
    )
    carry = sum_preceding(Window.partitionBy("_group").orderBy("_range")).alias(
        "_carry"
    )
    carries_df = totals_df.select("_range", "_group", carry).where("_carry IS NOT NULL")
    # Safe to broadcast: there is at most one carry per shuffle partition.
    joined_df = partitioned_df.join(broadcast(carries_df), ["_range", "_group"], "left")
    local_sum = sum_preceding(
        Window.partitionBy("_range", *group_cols).orderBy(*order_by)
    )
    prefix_sum = coalesce("_carry", lit(0)) + coalesce(local_sum, lit(0))
    return joined_df.withColumn(output_col, prefix_sum).drop(
        "_range", "_group", "_carry"
    )


def replicate_to_cells(
    df: DataFrame, block_col: str, member_col: str, rows_per_tile: int
) -> DataFrame:
    """Replicate the rows of large blocks across bounded-size cells, preserving all candidate pairs.

    The ``indexed`` and ``probes`` flags mark which join sides a row is on, and ``n_indexed`` and
    ``n_probing`` hold its block's row count for each side. Both sides are hashed into tiles of about
    ``rows_per_tile`` rows. Each pair of an indexed tile and a probe tile forms a ``cell``, where a
    row keeps a flag only if it belongs to that side's tile. Every probe row therefore shares exactly
    one cell with every indexed row in its block. Small blocks form one cell and are not replicated.
    """
    tiled_df = df.withColumns(
        {
            "_across": expr(f"greatest(ceil(n_indexed / {rows_per_tile}), 1)"),
            "_down": expr(f"greatest(ceil(n_probing / {rows_per_tile}), 1)"),
        }
    ).withColumns(
        {
            "_x": pmod(xxhash64(member_col, block_col), "_across"),
            "_y": pmod(xxhash64(block_col, member_col), "_down"),
        }
    )
    cell_ids = expr("""array_union(
            if(indexed, sequence(_x * _down, _x * _down + _down - 1), array()),
            if(probes, sequence(_y, _y + (_across - 1) * _down, _down), array()))""")
    replicated_df = tiled_df.withColumn("cell", explode(cell_ids)).withColumns(
        {
            "indexed": expr("indexed AND cell DIV _down = _x"),
            "probes": expr("probes AND cell % _down = _y"),
            "cell": xxhash64(block_col, "cell"),
        }
    )
    return replicated_df.drop("n_indexed", "n_probing", "_across", "_down", "_x", "_y")
