"""Helpers for starting and stopping streaming queries.

Throughout this module, ``interval`` selects the trigger. None processes all available input and
then stops, which suits a scheduled job. A duration such as ``"1 minute"`` starts a long-running
query with that processing-time trigger.
"""

import threading
from collections.abc import Callable
from contextlib import ExitStack
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from cupel.sources.readers import create_empty_df
from cupel.sources.storage import Storage
from cupel.sources.versioned import Step

BatchHandler = Callable[[DataFrame, Step], object]

# Spark retains only the last 100 progress reports, so poll for them while the query runs.
_PROGRESS_INTERVAL_SECONDS = 5


def start_append_stream(
    df: DataFrame, path: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet directory with exactly-once semantics."""
    Storage(df.sparkSession, path).note_location(path)
    writer = df.writeStream.format("parquet").outputMode("append").option("path", path)
    return _start_query(df.sparkSession, writer, checkpoint_dir, interval)


def start_foreach_batch(
    df: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch, with an offset that lets tables detect replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so a reset stream is not mistaken for a replay.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, Step(query_id, (batch_id,)))

    return _start_query(
        df.sparkSession,
        df.writeStream.foreachBatch(process_batch),
        checkpoint_dir,
        interval,
    )


def process_available_batches(
    df: DataFrame, handler: BatchHandler, checkpoint_dir: str
) -> None:
    """Process all available input with :func:`start_foreach_batch` and block until it finishes.

    If no batch has ever been committed, ``handler`` gets an empty one so it still creates its tables.
    """
    start_foreach_batch(df, handler, checkpoint_dir).awaitTermination()
    if not Storage(df.sparkSession, checkpoint_dir).names(
        f"{checkpoint_dir}/commits/[0-9]*"
    ):
        handler(create_empty_df(df.sparkSession, df.schema), Step("no input"))


def await_progress_reports(query: StreamingQuery) -> list[StreamingQueryProgress]:
    """Wait for the query to terminate and return the progress report of each micro-batch."""
    reports, terminated = {}, False
    while not terminated:
        terminated = query.awaitTermination(_PROGRESS_INTERVAL_SECONDS)
        reports |= {report.batchId: report for report in query.recentProgress}
    return list(reports.values())


class StreamingQueryGroup:
    """Running queries, added in dependency order. Exiting the ``with`` block stops them.

    A micro-batch interrupted by the stop stays invisible to readers and is replayed on restart.
    """

    def __init__(self) -> None:
        self.queries: list[StreamingQuery] = []
        self.until_stopped = ExitStack()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop()

    def catch_up(self) -> None:
        """Block until every query has processed all input that has arrived so far."""
        for query in self.queries:
            # The first call may be satisfied by a trigger that began before the latest data arrived.
            query.processAllAvailable()
            query.processAllAvailable()

    def wait(self, stop_requested: threading.Event) -> None:
        """Block until a stop is requested or any query terminates; raise its error if it failed."""
        while all(query.isActive for query in self.queries) and not stop_requested.wait(
            1
        ):
            pass
        for query in self.queries:
            if error := query.exception():
                raise error

    def stop(self) -> None:
        with self.until_stopped:
            for query in self.queries:
                query.stop()


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    storage = Storage(spark, checkpoint_dir)
    if storage.was_moved(checkpoint_dir):
        # Spark tracks processed files by absolute path.
        raise RuntimeError(
            f"{checkpoint_dir} was moved, so its stream might take old files for new ones"
        )
    storage.note_location(checkpoint_dir)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.trigger(**trigger).option("checkpointLocation", checkpoint_dir).start()
    )
