"""Size thresholds, configurable via Spark settings. They affect execution plans, never results."""

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    name: str
    default: int

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# A key or connected component with more rows than this is split across multiple tasks.
HOT_KEY_ROWS = Setting("spark.cupel.hotKeyRows", 200_000)

# A key with more versions than this is looked up by time bucket instead of scanning every version.
LONG_HISTORY_VERSIONS = Setting("spark.cupel.longHistoryVersions", 128)

# Broadcast up to this many keys from an incremental batch or dimension to avoid shuffling facts.
MAX_BROADCAST_KEYS = Setting("spark.cupel.broadcastKeys", 1_000_000)

# Target rows per task when repartitioning facts and events before a sort.
ROWS_PER_TASK = Setting("spark.cupel.taskRows", 500_000)

# Target bucket size for keyed tables; a merge rewrites only the affected buckets.
BUCKET_BYTES = Setting("spark.cupel.bucketBytes", 512 * 1024 * 1024)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which is how many tasks a hot key is split across."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks needed to sort the given number of rows."""
    return max(math.ceil(rows / ROWS_PER_TASK.value(spark)), 1)
