"""Skew-tolerant running aggregates over the ordered rows of each key.

A window function sorts all rows of a key in one task. That is the cheapest plan for non-skewed
keys, so they use it directly. Rows of hot keys are instead range-partitioned into equally sized
slices. Windows run within each slice, and the carry-over from preceding slices comes from a summary
with one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    greatest,
    last,
    max_by,
    min_by,
    reverse,
    spark_partition_id,
    struct,
    when,
)

from cupel.operators.ranking import top_n_per_key
from cupel.settings import get_shuffle_partitions
from cupel.sources.scratch import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """Specification of a running aggregate over ``value``.

    ``aggregate`` runs over the preceding rows, or the following rows if ``backward``. ``combine``
    merges the carry-over from other slices with the result within the row's own slice. ``pick`` is
    for order-dependent aggregates: it selects a slice's summary value by row position.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    pick: Callable[[Column, Column], Column] | None = None
    with_row: bool = False
    backward: bool = False

    def over(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        direction = desc if self.backward else asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        if not self.with_row:
            window = window.rowsBetween(Window.unboundedPreceding, -1)
        return self.aggregate(self.value).over(window)

    def slice_total(self, order_by: Sequence[str]) -> Column:
        if self.pick is None:
            return self.aggregate(self.value)
        return self.pick(self.value, when(self.value.isNotNull(), struct(*order_by)))


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum, including the current row and its ties."""
    return RunningAggregate(value, F.sum, _null_safe_add, with_row=True)


def running_max(value: Column) -> RunningAggregate:
    """Return the cumulative maximum, including the current row and its ties."""
    return RunningAggregate(value, F.max, greatest, with_row=True)


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum over the preceding rows."""
    return RunningAggregate(value, F.max, greatest)


def max_after(value: Column) -> RunningAggregate:
    """Return the maximum over the following rows."""
    return RunningAggregate(value, F.max, greatest, backward=True)


def previous(value: Column) -> RunningAggregate:
    """Return the last non-null value in the preceding rows."""
    return RunningAggregate(value, _last_non_null, _coalesce_with_carry, max_by)


def following(value: Column) -> RunningAggregate:
    """Return the first non-null value in the following rows."""
    return RunningAggregate(
        value, _last_non_null, _coalesce_with_carry, min_by, backward=True
    )


def _null_safe_add(carried: Column, own: Column) -> Column:
    return coalesce(carried + own, own, carried)


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _coalesce_with_carry(carried: Column, own: Column) -> Column:
    return coalesce(own, carried)


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by ``keys`` and sorted ascending by ``order``.

    :meth:`add` takes running aggregates by output column name, and :meth:`rows` returns the result::

        by_card = Sequences.of(payments, ["card"], ["time"], find_hot_keys(payments, ["card"]))
        by_card.add(spent=running_sum(amount), last_amount=previous(amount)).rows()

    Rows that tie in ``order`` share a slice, so pre-aggregate large groups of duplicates.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        hot: Column | None,
    ) -> Sequences:
        """Create a window over ``df``. ``hot`` is a key predicate, as from ``skew.find_hot_keys``."""
        if hot is None:
            return cls(keys, order_by, df)
        num_slices = get_shuffle_partitions(df.sparkSession)
        partitioned = df.where(hot).repartitionByRange(num_slices, *keys, *order_by)
        # Range bounds are sampled, so materialize to keep them stable across readers and retries.
        sliced = materialize(
            partitioned.withColumn(_SLICE_COLUMN, spark_partition_id())
        )
        return cls(
            keys,
            order_by,
            df.where(~hot),
            sliced.repartitionById(num_slices, _SLICE_COLUMN),
        )

    def add(self, **values: RunningAggregate) -> Sequences:
        """Add running aggregates. Prefer a single call, as each call scans hot-key rows twice."""

        def apply_windows(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
            return df.withColumns(
                {
                    name: agg.over(partition_by, self.order)
                    for name, agg in values.items()
                }
            )

        result = replace(self, ordinary=apply_windows(self.ordinary, self.keys))
        if self.sliced is None:
            return result
        slice_totals = self.sliced.groupBy(*self._slice_keys).agg(
            *[agg.slice_total(self.order).alias(name) for name, agg in values.items()]
        )
        carried = slice_totals.withColumns(
            {
                name: replace(agg, value=col(name), with_row=False).over(
                    self.keys, [_SLICE_COLUMN]
                )
                for name, agg in values.items()
            }
        )
        partials = apply_windows(self.sliced, self._slice_keys)
        combiners = {name: agg.combine for name, agg in values.items()}
        return replace(result, sliced=self._carry_into(partials, carried, combiners))

    def recent(self, output_col: str, column: str, n: int) -> Sequences:
        """Add an ordered array of up to ``n`` preceding values of ``column``, which must be non-null."""

        def collect_preceding(partition_by: Sequence[str]) -> Column:
            window = (
                Window.partitionBy(*partition_by)
                .orderBy(*self.order)
                .rowsBetween(-n, -1)
            )
            return collect_list(column).over(window)

        def combine_last_n(carried: Column, own: Column) -> Column:
            return reverse(F.slice(reverse(concat(carried, own)), 1, n))

        result = replace(
            self,
            ordinary=self.ordinary.withColumn(output_col, collect_preceding(self.keys)),
        )
        if self.sliced is None:
            return result
        descending = [desc(order_col) for order_col in self.order]
        slice_tails = top_n_per_key(
            self.sliced, self._slice_keys, descending, n, "_place"
        )
        tail_window = Window.partitionBy(*self.keys).orderBy(
            _SLICE_COLUMN, desc("_place")
        )
        carried = (
            slice_tails.withColumn(
                output_col, collect_list(column).over(tail_window.rowsBetween(-n, -1))
            )
            .groupBy(*self._slice_keys)
            .agg(max_by(output_col, "_place").alias(output_col))
        )
        partials = self.sliced.withColumn(
            output_col, collect_preceding(self._slice_keys)
        )
        return replace(
            result,
            sliced=self._carry_into(partials, carried, {output_col: combine_last_n}),
        )

    def where(self, condition: Column) -> Sequences:
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced)

    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop(_SLICE_COLUMN))

    @property
    def _slice_keys(self) -> list[str]:
        return [*self.keys, _SLICE_COLUMN]

    def _carry_into(
        self,
        own: DataFrame,
        carried: DataFrame,
        combiners: Mapping[str, Callable[[Column, Column], Column]],
    ) -> DataFrame:
        """Combine each slice's partial results with the carry-over from other slices."""
        slice_id = struct(*self._slice_keys)
        summary = carried.select(
            slice_id.alias("_into"), struct(*combiners).alias("_carried")
        )
        # Safe to broadcast: the summary has fewer rows than hot keys plus shuffle partitions.
        joined = own.join(broadcast(summary), slice_id == col("_into"), "left")
        combined = {
            name: combine(col("_carried")[name], col(name))
            for name, combine in combiners.items()
        }
        return joined.withColumns(combined).drop("_into", "_carried")
