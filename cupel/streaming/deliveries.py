"""Process a stream one delivery at a time, regardless of micro-batch boundaries.

A micro-batch with multiple deliveries is split, so a stream with a backlog produces the same
result as one without. A delivery may also span multiple micro-batches. Its late rows are
applied as long as the result is the same as if they had arrived with the first rows.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cupel.sources.scratch import WRITE_OPTIONS, temporary_folder
from cupel.sources.storage import Storage
from cupel.sources.versioned import Step, VersionedTable
from cupel.streaming.runner import BatchHandler

log = logging.getLogger(__name__)

BATCH_NO_COLUMN = "batch_no"

_NO_DELIVERY_SENTINEL = -(2**31)


class LateDataError(RuntimeError):
    """Raised when late rows would have changed the result of an already processed delivery."""


@dataclass(frozen=True)
class Delivery:
    """A full or partial delivery and the stream's progress when it arrived."""

    number: int
    step: Step
    newest_taken: int  # Highest delivery number applied to the table
    base_version: int  # Table version before this stream's first write
    accepts_late_rows: bool

    @property
    def is_late(self) -> bool:
        return _NO_DELIVERY_SENTINEL < self.number <= self.newest_taken

    def object_to(self, keys_df: DataFrame, reason: str) -> None:
        """Raise LateDataError if ``keys_df`` has rows, or only warn if late rows are accepted."""
        if count := keys_df.count():
            message = (
                f"more rows came for delivery {self.number}, and {count} keys {reason}"
            )
            if not self.accepts_late_rows:
                raise LateDataError(
                    f"{message}; start over in a new folder, or accept late rows"
                )
            log.warning(message)


def make_delivery_handler(
    handler: Callable[[DataFrame, Delivery], object],
    table: VersionedTable,
    late_rows: str = "refuse",
) -> BatchHandler:
    """Return a batch handler that calls ``handler`` for each delivery, in ascending number order.

    ``handler`` must commit the delivery's offset (``step``) to ``table`` as its final action.
    """
    if late_rows not in ("refuse", "accept"):
        raise ValueError("late_rows is either 'refuse' or 'accept'")

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        with temporary_folder(batch_df.sparkSession) as temp_dir:
            for number, delivery_df in _split_by_delivery(batch_df, temp_dir):
                snapshot = table.snapshot()
                if snapshot.has_applied(Step(step.writer, (*step.position, number))):
                    continue
                *_, latest_number, base_version = snapshot.positions.get(
                    step.writer, (_NO_DELIVERY_SENTINEL, snapshot.version)
                )
                offset = Step(
                    step.writer,
                    (*step.position, number, max(latest_number, number), base_version),
                )
                handler(
                    delivery_df,
                    Delivery(
                        number,
                        offset,
                        latest_number,
                        base_version,
                        late_rows == "accept",
                    ),
                )

    return process_batch


def _split_by_delivery(
    batch_df: DataFrame, temp_dir: str
) -> Iterator[tuple[int, DataFrame]]:
    """Write the batch once, partitioned by delivery, so each delivery scans only its own rows."""
    spark = batch_df.sparkSession
    staged_df = batch_df.withColumn("delivery", col(BATCH_NO_COLUMN))
    staged_df.write.options(**WRITE_OPTIONS).partitionBy("delivery").parquet(temp_dir)
    partition_names = Storage(spark, temp_dir).names(f"{temp_dir}/delivery=*")
    for number in sorted(int(name.partition("=")[2]) for name in partition_names):
        yield number, spark.read.schema(batch_df.schema).parquet(
            f"{temp_dir}/delivery={number}"
        )
    if not partition_names:
        yield _NO_DELIVERY_SENTINEL, batch_df.limit(0)
