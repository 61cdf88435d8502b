"""Input tables and output locations for a job."""

from datetime import datetime
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cupel.operators.rules import filter_valid_rows
from cupel.plans.inputs import open_input
from cupel.plans.model import CARD_PAYMENTS, FACT
from cupel.sources.readers import Table
from cupel.sources.scratch import new_scratch_path
from cupel.sources.storage import Storage
from cupel.sources.versioned import VersionedTable
from cupel.specs import FlowSpec, Link
from cupel.warehouse import Run, Warehouse

# Jobs that replay stored batches use fixed run times so that their results are reproducible.
FIRST_RUN = Run(1, datetime(2025, 1, 1, 0, 0))
SECOND_RUN = Run(2, datetime(2025, 1, 1, 0, 20))

# The first run loads the full extract; the second loads the subsequent incremental batches.
FULL_EXTRACT_FILTER = "batch_no <= 1"
INCREMENTAL_FILTER = "batch_no > 1"
REPLAY_RUNS = ((FIRST_RUN, FULL_EXTRACT_FILTER), (SECOND_RUN, INCREMENTAL_FILTER))


class Workspace:
    """Access to a job's read-only input tables in ``data_dir`` and to its output tables.

    Output is written to ``out_dir``, which defaults to a new directory under the cluster's shared
    checkpoint directory. Rerunning a job with the same ``out_dir`` resumes from its saved state.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._out_dir = out_dir

    @cached_property
    def out_dir(self) -> str:
        return self._out_dir or new_scratch_path(self.spark, "job")

    def unused(self) -> Self:
        """Require an empty output directory, for jobs that replay all history and cannot resume."""
        if self._out_dir and Storage(self.spark, self._out_dir).names(
            f"{self._out_dir}/*"
        ):
            raise FileExistsError(
                f"this job needs an empty folder, and {self._out_dir} is not"
            )
        return self

    def source(self, name: str) -> Table:
        return open_input(self.spark, self.data_dir, name)

    def read(self, name: str) -> DataFrame:
        return self.source(name).read()

    def stream(self, name: str) -> DataFrame:
        return self.source(name).stream()

    def refined(self, flow: FlowSpec, batch_filter: str = "true") -> DataFrame:
        """Transform and validate the selected batches with a silver flow, without upserting."""
        return filter_valid_rows(
            flow.shape(self.read(flow.source).where(batch_filter)), flow.rules
        )

    def dimensions(self) -> dict[str, DataFrame]:
        return {link.dimension: self.read(link.dimension) for link in FACT.links}

    def versions(self) -> dict[Link, DataFrame]:
        """Return the dimension DataFrame referenced by each of the fact table's links."""
        return {link: self.read(link.dimension) for link in FACT.links}

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.out_dir}/{name}")

    def own_copy(self, name: str) -> VersionedTable:
        """Return an output table initialized from the input table of the same name."""
        return self.table(name).start_from(self.source(name))

    def progress(self, name: str) -> str:
        return f"{self.out_dir}/progress/{name}"

    def warehouse(self, **options) -> Warehouse:
        """Return a card payment warehouse in the job's output directory."""
        return Warehouse(self.spark, CARD_PAYMENTS, self.out_dir, **options)
