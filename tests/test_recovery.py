"""Jobs that write tables can be stopped, restarted and repeated."""

from pathlib import Path

import pytest

from cupel.plans import (
    dimensions,
    drills,
    facts,
    refinement,
    releases,
    runs,
    scoring,
    streams,
    streams_sql,
)
from cupel.plans.catalog import JOBS, parameters
from cupel.sources.versioned import VersionedTable
from tests.awkward import generate_edge_case_rows
from tests.expectations import EXPECTED_SQL
from tests.support import (
    LARGE_TABLE_CONF,
    append_rows,
    assert_matches_sql,
    to_multiset,
    remove_last_checkpoint_commit,
    submit_checks,
    create_session,
)

# These replay history from its start, and so insist on an empty folder.
REPLAY_JOBS = (
    refinement.silver_refresh_all,
    refinement.silver_version_diff,
    dimensions.gold_dims_from_list,
    runs.warehouse_first_load,
    runs.warehouse_second_batch,
    runs.warehouse_records_processed,
    releases.gold_publish_catalog,
    drills.bronze_ingest_restart,
    drills.warehouse_resume_with_log,
)
IDEMPOTENT_JOBS = [
    job
    for job in JOBS.values()
    if "out_dir" in parameters(job)
    and job not in REPLAY_JOBS
    and job.__module__ != scoring.__name__
]

# Each streaming job with its input, whether deliveries must come in order, and the table that it
# writes second if it writes two.
STREAMING_JOBS = {
    refinement.silver_transactions: ("bronze_transactions", False, None),
    refinement.silver_cards: ("bronze_cards", False, None),
    refinement.silver_merchants: ("bronze_transactions", False, None),
    facts.daily_totals_upsert: ("bronze_transactions", False, None),
    streams.stream_dedup_transactions: ("bronze_transactions", True, None),
    streams.stream_scd2_customers: ("bronze_users", True, "dim_customers"),
    streams.stream_fact_link: ("bronze_transactions", True, None),
    streams.stream_daily_totals: ("bronze_transactions", False, None),
    streams.stream_card_bursts: ("bronze_transactions", False, "card_bursts"),
    streams.stream_failure_alerts: ("task_runs", False, "failure_alerts"),
}


def name_of(job) -> str:
    return job.__name__


def read_stored_tables(spark, out_dir: Path) -> dict:
    """The rows of every table below a folder, whether it is versioned or a stream appends to it."""
    versioned = [str(marker.parent) for marker in out_dir.rglob("versions")]
    appended = [str(marker.parent) for marker in out_dir.rglob("_spark_metadata")]
    tables = {
        path: to_multiset(VersionedTable(spark, path).read()) for path in versioned
    }
    return tables | {path: to_multiset(spark.read.parquet(path)) for path in appended}


@pytest.fixture(scope="module")
def repetitions(request, spark, awkward_data, tmp_path_factory):
    root = tmp_path_factory.mktemp("repeated")

    def run_twice(job) -> list[dict]:
        out_dir, states = root / job.__name__, []
        for _ in range(2):
            job(spark.newSession(), awkward_data, str(out_dir))
            states.append(read_stored_tables(spark, out_dir))
        return states

    yield from submit_checks(request, run_twice)


@pytest.mark.parametrize("job", IDEMPOTENT_JOBS, ids=name_of)
def test_running_a_job_again_changes_no_stored_row(request, repetitions, job):
    first, second = repetitions[request.node].result()
    assert any(first.values())
    assert second == first


def test_a_first_load_that_is_run_again_writes_nothing(
    spark, either_plan, awkward_data, tmp_path
):
    listings = []
    for _ in range(2):
        dimensions.gold_dim_first_load(spark, awkward_data, str(tmp_path))
        listings.append(set(tmp_path.rglob("*")))
    assert listings[0] == listings[1]


@pytest.mark.parametrize("job", REPLAY_JOBS, ids=name_of)
def test_a_replay_refuses_a_folder_that_is_in_use(spark, awkward_data, tmp_path, job):
    (tmp_path / "gold").mkdir()
    with pytest.raises(FileExistsError, match="needs an empty folder"):
        job(spark, awkward_data, str(tmp_path))


@pytest.fixture(scope="module")
def interruptions(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("interrupted")

    def feed_in_pieces(job, plan) -> int:
        session = create_session(spark, LARGE_TABLE_CONF if plan == "huge" else {})
        data_dir, out_dir = (
            root / job.__name__ / plan / name for name in ("data", "out")
        )
        (source, in_order, written_second), tables = (
            STREAMING_JOBS[job],
            generate_edge_case_rows(),
        )
        rows = tables.pop(source)
        for name, standing in tables.items():
            append_rows(data_dir, name, standing)
        pieces = [rows[:100], rows[100:-5], rows[-5:]]
        if in_order:
            pieces = [
                [row for row in rows if row["batch_no"] in ns]
                for ns in ([0], [1, 2], [5])
            ]

        for piece in pieces[:2]:
            append_rows(data_dir, source, piece)
            job(session, str(data_dir), str(out_dir))
        # As if the job had died during the second piece, just before its last write.
        for progress in (out_dir / "progress").iterdir():
            remove_last_checkpoint_commit(progress)
        if written_second:
            max((out_dir / written_second / "versions").glob("*.json")).unlink()
        append_rows(data_dir, source, pieces[2])
        result = job(session, str(data_dir), str(out_dir))
        return assert_matches_sql(result, data_dir, EXPECTED_SQL[job])

    yield from submit_checks(request, feed_in_pieces)


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=name_of)
@pytest.mark.parametrize("plan", ["small", "huge"])
def test_a_stream_that_is_fed_in_pieces_and_dies_once_ends_the_same(
    request, interruptions, job, plan
):
    assert interruptions[request.node].result() > 0


def test_standing_streams_look_for_files_once_a_minute_by_default():
    assert parameters(streams.stream_landing_to_silver)["interval"] == "1 minute"


@pytest.mark.parametrize("interval", ["1 minute", "100 milliseconds"])
def test_standing_streams_pass_on_every_record_once_across_a_restart(
    spark, tmp_path, interval
):
    data_dir = tmp_path / "data"
    out_dir = str(tmp_path / "out")
    files = generate_edge_case_rows()["landing_files"]
    for piece in (files[::2], files[1::2]):
        append_rows(data_dir, "landing_files", piece)
        silver = streams.stream_landing_to_silver(
            spark, str(data_dir), out_dir, interval
        )

    unstamped = silver.drop("modified_date")
    assert assert_matches_sql(unstamped, data_dir, streams_sql.LANDED_PAYMENTS) > 0
    stamps = silver.select("modified_date").distinct()
    batches = len(
        list(Path(out_dir, "silver/transactions_data/_spark_metadata").glob("[0-9]*"))
    )
    assert 2 <= stamps.count() <= batches
    assert stamps.where("modified_date IS NULL").isEmpty()
