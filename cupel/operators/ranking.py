"""Top-N selection and deduplication by key.

Rows are reduced both before and after the shuffle, so each map task emits only its top rows per
key, no matter how many rows that key has.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cupel.functions.columns import ColumnOrName, quoted


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in the new column ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    return top_n_per_key(rows, keys, order_by, 1, "_place").drop("_place")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], *order_cols: str, **aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_cols``.

    Ties are broken by the highest remaining values, compared in column order with null lowest and
    NaN highest, so the result never depends on input order. Columns named in ``aggregates`` are
    computed over all rows of the key instead of being taken from the selected row.
    """
    return _extreme_per_key(rows, keys, order_cols, F.max, aggregates)


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], *order_cols: str
) -> DataFrame:
    """Return the earliest row per key, breaking ties by the lowest remaining column values."""
    return _extreme_per_key(rows, keys, order_cols, F.min, {})


def _extreme_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[Column], Column],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Select the minimum or maximum row per key.

    An aggregate sorts by the key alone, whereas a window would sort by every column.
    """
    excluded = {*keys, *aggregates}
    struct_cols = [
        name
        for name in dict.fromkeys([*order_cols, *rows.columns])
        if name not in excluded
    ]
    row_struct = F.expr(f"struct({', '.join(map(quoted, struct_cols))})")
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    aggregated = rows.groupBy(*keys).agg(
        agg_func(row_struct).alias("_winner"), *agg_exprs
    )
    output_cols = dict.fromkeys([*rows.columns, *aggregates])
    return aggregated.selectExpr(
        *[
            quoted(name) if name in excluded else f"_winner.{quoted(name)}"
            for name in output_cols
        ]
    )
