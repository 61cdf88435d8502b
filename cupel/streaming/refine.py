"""Bronze to silver: transform rows, apply data quality rules, then append or upsert."""

from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cupel.loads.merge import upsert
from cupel.operators.rules import filter_valid_rows, rule_count_aggregates
from cupel.sources.versioned import Step, VersionedTable
from cupel.specs import FlowSpec
from cupel.streaming.runner import (
    await_progress_reports,
    start_append_stream,
    start_foreach_batch,
)


@dataclass
class RunningFlow:
    query: StreamingQuery
    counted: Counter = field(default_factory=Counter)

    def finish(self) -> dict[str, int]:
        """Await termination and return the counts of rows read, dropped and failing each rule."""
        reports = await_progress_reports(self.query)
        metrics = Counter(rows_read=0, rows_dropped=0)
        metrics.update(self.counted)
        for report in reports:
            if rule_counts := report.observedMetrics.get("rules"):
                metrics.update(rule_counts.asDict())
        return dict(metrics)


def start_flow(
    flow: FlowSpec,
    source_df: DataFrame,
    path: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> RunningFlow:
    """Stream ``source_df`` into the silver table at ``path``, creating the table if needed."""
    transformed_df = flow.shape(source_df)
    count_exprs = rule_count_aggregates(flow.rules)
    if not flow.keys:
        valid_df = filter_valid_rows(
            transformed_df.observe("rules", *count_exprs), flow.rules
        )
        return RunningFlow(
            start_append_stream(valid_df, path, checkpoint_dir, interval)
        )

    table = VersionedTable(source_df.sparkSession, path).create(transformed_df.schema)
    metrics = Counter(inserted=0, replaced=0)

    def upsert_batch(batch_df: DataFrame, offset: Step) -> None:
        # Aggregate separately: metrics observed before a shuffle overcount when a task is retried.
        metrics.update(batch_df.agg(*count_exprs).first().asDict())
        snapshot = upsert(
            table,
            filter_valid_rows(batch_df, flow.rules),
            flow.keys,
            flow.stamp,
            offset,
        )
        metrics.update(
            {name: snapshot.figures[name] for name in ("inserted", "replaced")}
        )

    return RunningFlow(
        start_foreach_batch(transformed_df, upsert_batch, checkpoint_dir, interval),
        metrics,
    )
