"""Column-level data profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from cupel.functions.columns import quoted


def profile_columns(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Compute exact row, null, distinct and most-frequent-value counts per group and column.

    All columns are profiled in one scan. Values are unpivoted into one column per data type, so
    nothing is cast to string and numbers compare by value.
    """
    dtypes = {name: dtype for name, dtype in df.dtypes if name in columns}
    value_cols = {
        dtype: f"_slot_{i}" for i, dtype in enumerate(sorted(set(dtypes.values())))
    }
    stack_args = [
        f"{position}, "
        + ", ".join(
            quoted(name) if dtype == dtypes[name] else "NULL" for dtype in value_cols
        )
        for position, name in enumerate(columns)
    ]
    unpivoted = expr(f"stack({len(columns)}, {', '.join(stack_args)})")
    is_null = " AND ".join(f"{value_col} IS NULL" for value_col in value_cols.values())
    return (
        df.select(*group_by, unpivoted.alias("_position", *value_cols.values()))
        .groupBy(*group_by, "_position", *value_cols.values())
        .agg(count("*").alias("_rows"))
        .groupBy(*group_by, get(lit(list(columns)), "_position").alias("column_name"))
        .agg(
            expr("sum(_rows) AS row_count"),
            expr(f"sum(if({is_null}, _rows, 0)) AS null_count"),
            expr(f"count_if(NOT ({is_null})) AS distinct_count"),
            expr(f"max(if({is_null}, 0, _rows)) AS top_count"),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find values that occur in at least a ``min_support`` fraction of a column's non-null rows.

    The columns must have the same type. A frequent-items sketch yields at most ``2 / min_support``
    candidates per column. A second scan counts only those, so other values are never shuffled.
    """
    # Null can occupy one of the sketch's counters, so allocate twice as many as needed.
    candidates = df.freqItems(list(columns), support=min_support / 2).first()
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            when(col(name).isin(values or []), col(name)).alias("key_value"),
            isnotnull(name).alias("_present"),
        )
        for name, values in zip(columns, candidates)
    ]
    value_counts = (
        df.select(inline(array(*column_structs)))
        .where("_present")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("value_rows"))
    )
    non_null_count = F.sum("value_rows").over(Window.partitionBy("column_name"))
    return value_counts.withColumn("column_rows", non_null_count).where(
        f"key_value IS NOT NULL AND value_rows >= {min_support}BD * column_rows"
    )
