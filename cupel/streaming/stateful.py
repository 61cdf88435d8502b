"""Stateful micro-batch handlers.

Late rows must never be dropped and ids must never expire, so a watermark cannot bound the state.
State is kept in versioned tables instead of Spark's state store, so it can be queried, is not tied
to a fixed number of partitions, and does not have to fit on the executors.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, unix_date, when

from cupel.functions.columns import ColumnOrName
from cupel.functions.money import to_cents, to_dollars
from cupel.functions.times import truncate_to_day, interval, truncate_to_month
from cupel.loads.dimensions import load_dimension
from cupel.loads.facts import FactLoader
from cupel.loads.merge import refresh_derived_table, upsert
from cupel.operators.events import sessionize
from cupel.operators.facts import filter_new_records
from cupel.operators.joins import (
    lookup_join,
    get_count_and_range_filter,
    union_by_name,
    semi_join,
)
from cupel.operators.ranking import earliest_per_key, latest_per_key
from cupel.operators.skew import find_hot_keys
from cupel.settings import estimate_task_count
from cupel.sources.scratch import temporary_tables
from cupel.sources.versioned import Snapshot, Step, VersionedTable, sorted_by
from cupel.specs import DimensionSpec
from cupel.streaming.deliveries import BATCH_NO_COLUMN, Delivery

log = logging.getLogger(__name__)

_TIME_BUCKET_KEYS = ["key", "zone"]
_GROWTH_FACTOR = 4


@dataclass
class KeyDeduplicator:
    """Appends the earliest row by ``order`` for each new key and counts the dropped duplicates."""

    table: VersionedTable
    keys: Sequence[str]
    order: Sequence[str]
    repeats_dropped: int = 0

    def __call__(self, rows: DataFrame, delivery: Delivery) -> None:
        snapshot = self.table.snapshot()
        if delivery.is_late:
            existing_df = semi_join(snapshot.read(), rows, self.keys)
            superseded_df = existing_df.exceptAll(
                self._earliest(union_by_name(existing_df, rows))
            )
            delivery.object_to(
                superseded_df, "have a row that precedes the one passed on"
            )
        new_df = (
            filter_new_records(rows, snapshot.read(), self.keys)
            if snapshot.folders
            else rows
        )
        layout = sorted_by(*self.keys)
        committed = snapshot.publish(
            self._earliest(new_df), layout=layout, step=delivery.step
        )
        duplicate_count = rows.count() - committed.figures["rows_written"]
        self.repeats_dropped += duplicate_count
        log.info("%s: %d repeats dropped", self.table.path, duplicate_count)

    def _earliest(self, rows: DataFrame) -> DataFrame:
        return earliest_per_key(rows, self.keys, *self.order)


@dataclass(frozen=True)
class FactDeduplicator:
    """Appends facts whose ids no other delivery has loaded, regardless of micro-batch boundaries."""

    loader: FactLoader

    def __call__(self, rows: DataFrame, delivery: Delivery) -> None:
        seen_df = None
        if delivery.is_late:
            snapshot = self.loader.table.snapshot()
            recent_folders = snapshot.written_after(delivery.base_version)
            other_deliveries_df = snapshot.read(recent_folders).where(
                ~col(BATCH_NO_COLUMN).eqNullSafe(delivery.number)
            )
            seen_df = union_by_name(
                snapshot.read(set(snapshot.folders) - set(recent_folders)),
                other_deliveries_df,
            )
        self.loader.append(rows, delivery.step, seen_df)


@dataclass(frozen=True)
class ChangeHistory:
    """Maintains an SCD Type 2 dimension from a change stream; versions start at the row timestamp.

    ``latest`` holds the latest row per key, which stops an out-of-order change from replacing a
    version that a newer row has already confirmed. ``opened_batch`` is a version's delivery number.
    """

    latest: VersionedTable
    dimension: VersionedTable
    spec: DimensionSpec

    def __call__(self, rows: DataFrame, delivery: Delivery) -> None:
        if delivery.is_late:
            delivery.object_to(
                self._overtaken(rows, delivery), "were versioned without these rows"
            )
        state = upsert(
            self.latest, rows, self.spec.keys, self.spec.stamp, delivery.step
        )
        changes_df = state.read_delivered_after(state.version - 1)
        source_df = changes_df.withColumn("opened_batch", lit(delivery.number))
        spec = replace(self.spec, untracked=(*self.spec.untracked, "opened_batch"))
        valid_from = col(spec.stamp)
        load_dimension(
            self.dimension, source_df, spec, valid_from, delivery.step, delivery.number
        )

    def _overtaken(self, rows: DataFrame, delivery: Delivery) -> DataFrame:
        """Return stored rows for keys whose history might differ if ``rows`` had arrived on time."""
        keys = self.spec.keys
        existing_df = semi_join(self.latest.read(), rows, keys)
        if delivery.number < delivery.newest_taken:
            return existing_df
        superseded_df = existing_df.exceptAll(
            latest_per_key(union_by_name(existing_df, rows), keys, self.spec.stamp)
        )
        opened_df = self.dimension.read().where(col("opened_batch") == delivery.number)
        return semi_join(superseded_df, opened_df, keys)


@dataclass(frozen=True)
class BurstTracker:
    """Maintains a table of bursts: per-key sessions with at least ``min_rows`` events.

    Events have the columns ``key``, ``moment``, ``place`` and ``amount``, and consecutive events in
    a session are at most ``gap`` apart. A late event can merge two sessions of any length, so the
    ``visits`` state table retains every session, with one row per place.

    Both tables are split into time buckets (the ``zone`` column) so that new events are not joined
    against the full history. A session more than ``gap`` away from midnight can only be extended by
    events from the same day, so it is bucketed by day. Other sessions are bucketed by month or, if
    they are near a month boundary, go into a single catch-all bucket.

    ``visits`` is append-only: each micro-batch writes the affected buckets of the affected keys
    under a new ``revision``. Stale revisions are compacted away whenever the table has grown
    fourfold, which adds a constant factor to the amortized cost of a micro-batch.
    """

    visits: VersionedTable
    bursts: VersionedTable
    gap: timedelta
    min_rows: int

    def __call__(self, events_df: DataFrame, step: Step) -> None:
        days_df = events_df.select(
            "key", truncate_to_day("moment").alias("day")
        ).distinct()
        affected_buckets_df = days_df.select(
            "key", explode(array(*_get_time_buckets("day"))).alias("zone")
        ).distinct()
        with temporary_tables() as materialize:
            if (state := self.visits.snapshot()).exists:
                affected_buckets_df = materialize(affected_buckets_df)
            if not state.has_applied(step):
                state = self._revise(
                    state, events_df, affected_buckets_df, materialize, step
                )
            # Most buckets never contain a burst, so they need no refresh in the bursts table.
            refresh_df = self._bursts(
                state.read(state.written_after(state.version - 1))
            )
            if self.bursts.snapshot().exists:
                refresh_df = lookup_join(
                    union_by_name(refresh_df, self.bursts.read()),
                    affected_buckets_df,
                    _TIME_BUCKET_KEYS,
                    "semi",
                )
                refresh_df = materialize(refresh_df.select(*_TIME_BUCKET_KEYS))
            keys_df = refresh_df.select(*_TIME_BUCKET_KEYS)
            refresh_derived_table(
                self.bursts, state, keys_df, self._bursts, bucket_by=["zone"], step=step
            )

    def _revise(
        self,
        state: Snapshot,
        events_df: DataFrame,
        affected_buckets_df: DataFrame,
        materialize: Callable,
        step: Step,
    ) -> Snapshot:
        visits_df = events_df.select(
            "key",
            col("moment").alias("first_date"),
            col("moment").alias("last_date"),
            "place",
            lit(1).alias("row_count"),
            to_cents("amount").alias("cents"),
        )
        hot_visits_df = None
        carryover_df = None
        replaced_folders = ()
        if state.folders:
            existing_df = state.read().where(
                get_count_and_range_filter(affected_buckets_df, "zone")[1]
            )
            existing_df = materialize(
                _get_current_visits(
                    lookup_join(
                        existing_df, affected_buckets_df, _TIME_BUCKET_KEYS, "semi"
                    )
                )
            )
            visits_df = union_by_name(visits_df, existing_df)
            if (
                sum(folder.size for folder in state.folders)
                > _GROWTH_FACTOR * state.folders[0].size
            ):
                carryover_df = _get_current_visits(
                    lookup_join(
                        state.read(), affected_buckets_df, _TIME_BUCKET_KEYS, "anti"
                    )
                )
                replaced_folders = state.folders
            else:
                # A tombstone row supersedes the old revision even if all its sessions change bucket.
                carryover_df = existing_df.select(*_TIME_BUCKET_KEYS).distinct()
        row_count = visits_df.count()
        if (is_hot_key := find_hot_keys(visits_df, ["key"])) is not None:
            visits_df, hot_visits_df = visits_df.where(~is_hot_key), self._regrouped(
                visits_df.where(is_hot_key), lit(True)
            )
        # Once repartitioned by key, non-skewed keys can be sessionized without another shuffle.
        rows = union_by_name(
            self._regrouped(_repartition_by_key(visits_df, row_count), None),
            hot_visits_df,
            carryover_df,
        )
        rows = rows.withColumn("revision", lit(state.version + 1))
        return state.publish(
            rows, replacing=replaced_folders, layout=sorted_by("zone", "key"), step=step
        )

    def _regrouped(self, visits_df: DataFrame, is_hot_key: Column | None) -> DataFrame:
        period_cols = ("first_date", "last_date")
        sessionized_df = sessionize(
            _aggregate_visits(visits_df),
            ["key"],
            *period_cols,
            ["place"],
            self.gap,
            is_hot_key,
        )
        gap_interval = interval(self.gap)
        earliest = col("first_date") - gap_interval
        latest = col("last_date") + gap_interval
        day, month, all_time = _get_time_buckets(earliest)
        time_bucket = (
            when(truncate_to_day(earliest) == truncate_to_day(latest), day)
            .when(truncate_to_month(earliest) == truncate_to_month(latest), month)
            .otherwise(all_time)
        )
        return _aggregate_visits(sessionized_df).withColumn("zone", time_bucket)

    def _bursts(self, visits_df: DataFrame) -> DataFrame:
        sessions_df = visits_df.groupBy("key", "first_date", "last_date", "zone").agg(
            F.sum("row_count").alias("row_count"),
            count("place").alias("places"),
            to_dollars(F.sum("cents")).alias("total_amount"),
        )
        return sessions_df.where(col("row_count") >= self.min_rows)


def _repartition_by_key(visits_df: DataFrame, row_count: int) -> DataFrame:
    """Size partitions by row count; visits compress so well that sizing by bytes overloads tasks."""
    spark = visits_df.sparkSession
    if (task_count := estimate_task_count(spark, row_count)) == 1:
        return visits_df.repartition("key")
    return visits_df.repartition(
        max(task_count, spark.sparkContext.defaultParallelism), "key"
    )


def _get_current_visits(visits_df: DataFrame) -> DataFrame:
    latest_df = visits_df.groupBy(*_TIME_BUCKET_KEYS).agg(
        F.max("revision").alias("revision")
    )
    return lookup_join(
        visits_df.where("row_count > 0"), latest_df, latest_df.columns, "semi"
    )


def _aggregate_visits(visits_df: DataFrame) -> DataFrame:
    return visits_df.groupBy("key", "first_date", "last_date", "place").agg(
        F.sum("row_count").alias("row_count"), F.sum("cents").alias("cents")
    )


def _get_time_buckets(timestamp: ColumnOrName) -> list[Column]:
    """Return the timestamp's day, month and catch-all bucket ids, encoded to never collide."""
    return [
        2 * unix_date(truncate_to_day(timestamp)),
        2 * unix_date(truncate_to_month(timestamp)) + 1,
        lit(-1),
    ]
