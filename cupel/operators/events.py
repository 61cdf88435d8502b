"""Per-key time series operators: rolling totals, as-of joins, sessionization and concurrency."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from cupel.functions.money import to_cents, to_dollars
from cupel.functions.times import epoch_micros, interval
from cupel.operators.joins import lookup_join, union_by_name, semi_join
from cupel.operators.sequences import (
    Sequences,
    following,
    max_after,
    max_before,
    running_max,
    running_sum,
)
from cupel.operators.skew import find_hot_keys

# Dollar amounts this large get a separate running sum so smaller amounts keep cent precision.
_LARGE_AMOUNT_THRESHOLD = 1e9


def add_rolling_totals(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    amount_col: str,
    durations: Mapping[str, timedelta],
) -> DataFrame:
    """Add a rolling count ``rows_<name>`` and sum ``amount_<name>`` for each window duration.

    Each window covers ``(timestamp - duration, timestamp]``. Keys and timestamps must not be null.
    Each total is the difference of two running sums, so the cost per row does not grow with the
    number of rows in the window, as it would with a sliding window frame.
    """
    components = _decompose_amount(col(amount_col))
    lookbacks = {
        "now": 0,
        **{
            name: duration // timedelta(microseconds=1)
            for name, duration in durations.items()
        },
    }
    events_df = df.withColumns({"_micros": epoch_micros(timestamp_col), **components})

    time_window = Window.partitionBy(*keys).orderBy("_micros")
    running_sums = {}
    for name, lookback in lookbacks.items():
        frame = time_window.rangeBetween(Window.unboundedPreceding, -lookback)
        running_sums |= {
            f"{component}_{name}": F.sum(component).over(frame)
            for component in components
        }

    is_hot_key = find_hot_keys(df, keys)
    if is_hot_key is None:
        running_sums_df = events_df.withColumns(running_sums)
    else:
        running_sums_df = union_by_name(
            events_df.where(~is_hot_key).withColumns(running_sums),
            _compute_sliced_running_sums(
                events_df.where(is_hot_key), keys, list(components), lookbacks
            ),
        )
    return running_sums_df.select(
        *df.columns,
        *[total for name in durations for total in _window_total_columns(name)],
    )


def _decompose_amount(amount: Column) -> dict[str, Column]:
    """Split an amount into components that, unlike NaN and infinity, are safe to subtract."""
    abs_amount, infinity = F.abs(amount), float("inf")
    return {
        "_rows": lit(1),
        "_valued": amount.isNotNull().cast("int"),
        "_cents": when(abs_amount < _LARGE_AMOUNT_THRESHOLD, to_cents(amount)),
        "_outsized": when(
            (abs_amount >= _LARGE_AMOUNT_THRESHOLD) & (abs_amount < infinity),
            to_cents(amount),
        ),
        "_too_high": (amount >= infinity).cast("int"),
        "_too_low": (-amount >= infinity).cast("int"),
    }


def _window_total_columns(window_name: str) -> list[Column]:
    def window_sum_sql(component: str) -> str:
        return (
            f"(coalesce({component}_now, 0) - coalesce({component}_{window_name}, 0))"
        )

    # NaN is counted as both positive and negative infinity, which add back up to NaN.
    total_cents = f"""CASE WHEN {window_sum_sql("_valued")} > 0 THEN
        {window_sum_sql("_cents")} + {window_sum_sql("_outsized")}
        + if({window_sum_sql("_too_high")} > 0, double('inf'), 0)
        - if({window_sum_sql("_too_low")} > 0, double('inf'), 0) END"""
    return [
        expr(window_sum_sql("_rows")).alias(f"rows_{window_name}"),
        to_dollars(expr(total_cents)).alias(f"amount_{window_name}"),
    ]


def _compute_sliced_running_sums(
    events_df: DataFrame,
    keys: Sequence[str],
    components: Sequence[str],
    lookbacks: Mapping[str, int],
) -> DataFrame:
    """Compute running sums for hot keys by sampling them at marker rows at each window start."""
    join_keys = [*keys, "_micros"]
    totals_df = events_df.groupBy(*join_keys).agg(
        *[F.sum(component).alias(component) for component in components]
    )
    offsets = array(
        *[lit(lookback).cast("bigint") for lookback in set(lookbacks.values())]
    )
    lookback = col("_back")
    markers_df = totals_df.withColumn("_back", explode(offsets)).withColumn(
        "_at", col("_micros") - lookback
    )
    running_sums = Sequences.of(markers_df, keys, ["_at"], hot=lit(True)).add(
        **{
            f"{component}_sum": running_sum(when(lookback == 0, col(component)))
            for component in components
        }
    )
    pivot_exprs = [
        F.max(when(lookback == offset, col(f"{component}_sum"))).alias(
            f"{component}_{name}"
        )
        for name, offset in lookbacks.items()
        for component in components
    ]
    return lookup_join(
        events_df, running_sums.rows().groupBy(*join_keys).agg(*pivot_exprs), join_keys
    )


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    id_col: str,
) -> DataFrame:
    """Add ``match``: the latest right row with the same keys at or before the left row's timestamp.

    The match is a struct of ``timestamp_col`` and ``id_col``; the highest ID breaks ties. Null keys
    and timestamps never match. Both sides are unioned and sorted to avoid a range join.
    """
    join_keys = [*keys, timestamp_col]
    candidates_df = semi_join(right_df.select(*join_keys, id_col), left_df, keys)
    events_df = union_by_name(
        candidates_df, left_df.select(*join_keys, lit(True).alias("_asked"))
    )
    timeline_df = (
        events_df.where(isnotnull(timestamp_col))
        .groupBy(*join_keys)
        .agg(F.max(id_col).alias(id_col), F.max("_asked").alias("_asked"))
    )
    is_hot_key = find_hot_keys(
        union_by_name(right_df.select(*keys), left_df.select(*keys)), keys
    )
    candidate = when(isnotnull(id_col), struct(timestamp_col, id_col))
    matches_df = (
        Sequences.of(timeline_df, keys, [timestamp_col], is_hot_key)
        .add(match=running_max(candidate))
        .rows()
    )
    return lookup_join(
        left_df, matches_df.where("_asked").select(*join_keys, "match"), join_keys
    )


def sessionize(
    periods_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    tiebreak_cols: Sequence[str],
    max_gap: timedelta,
    is_hot_key: Column | None,
) -> DataFrame:
    """Replace each period's ``start_col`` and ``end_col`` with the bounds of its session.

    A session is a maximal run of a key's periods separated by at most ``max_gap``.
    ``tiebreak_cols`` must uniquely order rows that have the same key and period.
    """
    period_start = col(start_col)
    period_end = col(end_col)
    prev_max_end = col("_reach")
    is_new_session = prev_max_end.isNull() | (
        period_start > prev_max_end + interval(max_gap)
    )
    boundaries_df = (
        Sequences.of(periods_df, keys, [start_col, end_col, *tiebreak_cols], is_hot_key)
        .add(_reach=max_before(period_end))
        .add(
            _start=running_max(when(is_new_session, period_start)),
            _reach_of_next=following(when(is_new_session, prev_max_end)),
            _beyond=max_after(period_end),
        )
        .rows()
    )
    # Use the latest end before the next session starts, or the key's latest end if none follows.
    session_end = coalesce(
        "_reach_of_next", greatest(prev_max_end, period_end, "_beyond")
    )
    return boundaries_df.withColumns(
        {start_col: col("_start"), end_col: session_end}
    ).select(*periods_df.columns)


def count_concurrent_periods(
    periods_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    is_hot_key: Column | None,
) -> DataFrame:
    """Count each key's concurrent periods (``running``) at every period start (``moment``).

    Periods are half-open intervals: ``[start, end)``.
    """
    boundary_events = array(
        struct(col(start_col).alias("moment"), lit(1).alias("_step")),
        struct(col(end_col).alias("moment"), lit(-1).alias("_step")),
    )
    deltas_df = (
        periods_df.select(*keys, inline(boundary_events))
        .groupBy(*keys, "moment")
        .agg(F.sum("_step").alias("_net"), F.max("_step").alias("_highest"))
    )
    concurrency = Sequences.of(deltas_df, keys, ["moment"], is_hot_key).add(
        running=running_sum(col("_net"))
    )
    return concurrency.rows().where("_highest = 1").select(*keys, "moment", "running")
