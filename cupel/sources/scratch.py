"""Materialize and cache intermediate results so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cupel.sources.storage import Storage

# Skip _SUCCESS markers: each write has its own directory, and nothing checks for them.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COALESCE_CACHED = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cupel-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/cupel/{purpose}-{uuid4().hex}"


def is_scratch_path(spark: SparkSession, path: str) -> bool:
    """Return whether an absolute path is under the directory used by :func:`new_scratch_path`."""
    root = f"{get_scratch_root(spark)}/cupel"
    return path.startswith(f"{Storage(spark, root).absolute(root)}/")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared scratch directory and read it back.

    This truncates its lineage, freezes non-deterministic values, and gives Spark accurate size
    statistics for planning downstream joins. The files are deleted when the application exits.
    """
    path = new_scratch_path(rows.sparkSession, "stage")
    materialized_df = _stored(rows, path)
    Storage(rows.sparkSession, path).remove_on_exit(path)
    return materialized_df


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch path and delete it when the context exits."""
    path = new_scratch_path(spark, "stage")
    try:
        yield path
    finally:
        Storage(spark, path).remove(path)


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`materialize` whose files are deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda rows: _stored(
            rows, stack.enter_context(temporary_folder(rows.sparkSession))
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for a ``with`` block, preserving lineage and leaving no files behind."""
    # Without coalescing, even a small cache keeps every shuffle partition and produces many files.
    with _enable_if_unset(rows.sparkSession, _COALESCE_CACHED):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` and read them back, cleaning up shuffle files immediately."""
    with _enable_if_unset(rows.sparkSession, _SHUFFLE_CLEANUP):
        rows.write.options(**WRITE_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _enable_if_unset(spark: SparkSession, setting: str) -> Iterator[None]:
    """Enable a Spark setting for a ``with`` block, unless it is already set explicitly."""
    was_unset = spark.conf.get(setting, None) is None
    if was_unset:
        spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(setting)
