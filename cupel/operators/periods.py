"""Range joins on validity intervals that avoid a per-key cross product on long histories.

Most keys have few versions, so each row is simply checked against all of them. For keys with a long
history, time is divided into hierarchical cells, each level eight times as wide as the one below.
An interval is covered by the widest cells that fit inside it, and a timestamp falls in one cell per
level. An interval contains a timestamp if and only if they share a cell, and they share at most
one. This turns the range join into an equi-join, which distributes a single key across many tasks
and produces no false matches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    least,
    posexplode,
    struct,
)

from cupel.functions.columns import quoted
from cupel.functions.times import epoch_micros
from cupel.operators.joins import lookup_join, union_by_name, semi_join
from cupel.operators.skew import salted_lookup_join
from cupel.settings import LONG_HISTORY_VERSIONS

_BITS_PER_LEVEL = 3
_CHILDREN_PER_CELL = 2**_BITS_PER_LEVEL

# Top-level cells are 2 ** 60 microseconds wide, over 36,000 years.
_LEVELS = f"explode(sequence(0, 60, {_BITS_PER_LEVEL}))"
_CELL_COLUMNS = ["_bits", "_cell"]


def lookup_version_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    ts_col: str,
    output_col: str,
    hot_key_filter: Column | None = None,
) -> DataFrame:
    """Add ``output_col`` with the surrogate key of the version of ``key`` valid at ``ts_col``.

    Overlapping versions are resolved by latest start date, then highest surrogate key. The column
    is null if none matches. No rows are dropped or duplicated. Rows matching ``hot_key_filter`` are
    salted.
    """
    version = struct("start_date", "surrogate_key", "end_date")
    short_history, long_history = _split_by_history_length(versions, key)
    in_interval = f"_from <= {quoted(ts_col)} AND {quoted(ts_col)} < _to"
    intervals = _resolve_validity_intervals(
        short_history.groupBy(key).agg(collect_list(version).alias("_history")),
        output_col,
    )
    result = salted_lookup_join(
        df, intervals, [key], hot_key_filter, where=in_interval
    ).drop("_from", "_to")
    if long_history is None:
        return result

    timestamps = semi_join(df.select(key, ts_col), long_history, [key]).distinct()
    latest_per_cell = (
        _explode_interval_cells(long_history)
        .groupBy(key, *_CELL_COLUMNS)
        .agg(F.max(version).alias("_version"))
    )
    matches = (
        lookup_join(
            _explode_point_cells(timestamps, ts_col),
            latest_per_cell,
            [key, *_CELL_COLUMNS],
            "inner",
        )
        .groupBy(key, ts_col)
        .agg(F.max("_version")["surrogate_key"].alias("_found"))
    )
    result = lookup_join(result, matches, [key, ts_col])
    return result.withColumn(output_col, coalesce(output_col, "_found")).drop("_found")


def join_overlapping_versions(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join versions that have the same ``key`` and overlapping validity intervals.

    Both sides must have ``start_date`` and ``end_date`` and share no other column except the key.
    The result has their remaining columns plus the overlap, from ``valid_from`` to ``valid_to``.
    """
    right_aliases = {"start_date": "_start", "end_date": "_end"}
    short_history, long_history = _split_by_history_length(right, key)
    short_history = short_history.withColumnsRenamed(right_aliases)
    history = collect_list(struct(*short_history.drop(key).columns)).alias("_history")
    pairs = lookup_join(left, short_history.groupBy(key).agg(history), [key], "inner")
    pairs = pairs.select(*left.columns, inline("_history"))
    if long_history is not None:
        # Two intervals overlap if one of them starts within the other.
        left = semi_join(left, long_history, [key])
        long_history = long_history.withColumnsRenamed(right_aliases)
        join_keys = [key, *_CELL_COLUMNS]
        left_starts = _explode_point_cells(left, "start_date").join(
            _explode_interval_cells(long_history, ["_start", "_end"]), join_keys
        )
        right_starts = _explode_interval_cells(left).join(
            _explode_point_cells(long_history, "_start"), join_keys
        )
        pairs = union_by_name(
            pairs, left_starts, right_starts.where("_start > start_date")
        ).drop(*_CELL_COLUMNS)
    overlap = {
        "valid_from": greatest("start_date", "_start"),
        "valid_to": least("end_date", "_end"),
    }
    return (
        pairs.withColumns(overlap)
        .where("valid_from < valid_to")
        .drop(*right_aliases, *right_aliases.values())
    )


def _split_by_history_length(
    versions: DataFrame, key: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split versions into short-history keys and long-history keys (None if there are none)."""
    threshold = LONG_HISTORY_VERSIONS.value(versions.sparkSession)
    long_history_keys = (
        versions.groupBy(key).count().where(col("count") > threshold).select(key)
    )
    if long_history_keys.isEmpty():
        return versions, None
    return lookup_join(versions, long_history_keys, [key], "anti"), lookup_join(
        versions, long_history_keys, [key], "semi"
    )


def _resolve_validity_intervals(histories: DataFrame, output_col: str) -> DataFrame:
    """Split each short ``_history`` into disjoint intervals, each with its effective surrogate key."""
    boundaries = "array_sort(array_union(_history.start_date, _history.end_date))"
    valid_versions = (
        "filter(_history, it -> it.start_date <= _from AND _from < it.end_date)"
    )
    return (
        histories.withColumn("_dates", expr(boundaries))
        .select("*", posexplode("_dates").alias("_position", "_from"))
        .withColumn("_to", expr("get(_dates, _position + 1)"))
        .where("_to IS NOT NULL")
        .withColumn(output_col, expr(f"array_max({valid_versions}).surrogate_key"))
        .drop("_history", "_dates", "_position")
    )


def _explode_point_cells(df: DataFrame, ts_col: str) -> DataFrame:
    """Explode each row into one row per level, with the cell that contains its timestamp."""
    return (
        df.withColumn("_micros", epoch_micros(ts_col))
        .withColumn("_bits", expr(_LEVELS))
        .withColumn("_cell", expr("shiftright(_micros, _bits)"))
        .drop("_micros")
    )


def _explode_interval_cells(
    intervals: DataFrame, bounds: Sequence[str] = ("start_date", "end_date")
) -> DataFrame:
    """Explode each interval into the cells that it contains but whose parent cell it does not.

    At each level, only the first and last few cells in the interval can qualify.
    """

    def cell_in_interval_sql(cell: str, bits: str) -> str:
        return f"({cell} > shiftright(_from - 1, {bits}) AND {cell} < shiftright(_to, {bits}))"

    boundary_cells = f"""explode(array_union(
        sequence(shiftright(_from, _bits), shiftright(_from, _bits) + {_CHILDREN_PER_CELL}),
        sequence(shiftright(_to, _bits) - {_CHILDREN_PER_CELL}, shiftright(_to, _bits))))"""
    parent = (f"shiftright(_cell, {_BITS_PER_LEVEL})", f"_bits + {_BITS_PER_LEVEL}")
    return (
        intervals.withColumns(
            {"_from": epoch_micros(bounds[0]), "_to": epoch_micros(bounds[1])}
        )
        .withColumn("_bits", expr(_LEVELS))
        .withColumn("_cell", expr(boundary_cells))
        .where(
            f"{cell_in_interval_sql('_cell', '_bits')} AND NOT {cell_in_interval_sql(*parent)}"
        )
        .drop("_from", "_to")
    )
