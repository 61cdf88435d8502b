"""Streams whose deliveries come in pieces, or late. All rows are made up for the tests."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from cupel.plans import streams
from cupel.sources.versioned import VersionedTable
from tests.awkward import generate_edge_case_rows
from tests.expectations import EXPECTED_SQL
from tests.support import (
    append_rows,
    assert_matches_sql,
    assert_rows_equal,
    remove_last_checkpoint_commit,
)

NOON = datetime(2024, 5, 1, 12)


def make_row(batch_no: int, key: int, minute: int) -> dict:
    """Build a row that can be used as either a transaction or a customer record."""
    ids = {
        f"{entity}_id": key
        for entity in ("transaction", "customer", "client", "card", "merchant")
    }
    loaded_at = NOON + timedelta(minutes=minute)
    return {**ids, "batch_no": batch_no, "loaded_at": loaded_at, "credit_score": minute}


def test_fact_output_is_independent_of_batch_splits(spark, tmp_path):
    job = streams.stream_fact_link
    tables = generate_edge_case_rows()
    out_dir = tmp_path / "out"
    rows = sorted(tables.pop("bronze_transactions"), key=lambda row: row["batch_no"])
    for name, static_rows in tables.items():
        append_rows(tmp_path, name, static_rows)
    duplicate_row = make_row(5, 987_654, 0)
    for chunk in (rows[:30], [*rows[30:], duplicate_row], [duplicate_row]):
        append_rows(tmp_path, "bronze_transactions", chunk)
        result_df = job(spark, str(tmp_path), str(out_dir))
        remove_last_checkpoint_commit(out_dir / "progress/fact_transactions")
    assert_matches_sql(result_df, tmp_path, EXPECTED_SQL[job])
    assert result_df.where("transaction_id = 987654").count() == 2


@pytest.mark.parametrize(
    ("job", "source", "accepted"),
    [
        (streams.stream_dedup_transactions, "bronze_transactions", [1, 2, 3]),
        (streams.stream_scd2_customers, "bronze_users", [1, 1, 2, 2, 3]),
    ],
    ids=["dedup", "history"],
)
def test_late_rows_are_accepted_unless_they_conflict_with_committed_output(
    spark, tmp_path, job, source, accepted
):
    job_args = (spark, str(tmp_path), str(tmp_path / "out"))
    for chunk in (
        [make_row(1, 1, 5), make_row(2, 2, 5)],
        [make_row(2, 1, 6), make_row(2, 2, 5), make_row(2, 3, 5)],
    ):
        append_rows(tmp_path, source, chunk)
        assert_matches_sql(job(*job_args), tmp_path, EXPECTED_SQL[job])

    append_rows(tmp_path, source, [make_row(2, 2, 4), make_row(2, 2, 6)])
    with pytest.raises(
        StreamingQueryException, match="more rows came for delivery 2, and 1 keys"
    ):
        job(*job_args)
    result_df = job(*job_args, late_rows="accept")
    assert_rows_equal(result_df.select(result_df.columns[0]), zip(accepted))


def test_late_rows_rewrite_only_a_small_fraction_of_session_state(spark, tmp_path):
    def make_transaction(card_id: int, day: int, minute: int = 0) -> dict:
        event_time = NOON + timedelta(days=day, minutes=minute)
        return {
            "card_id": card_id,
            "transaction_date": event_time,
            "merchant_id": minute,
            "amount": 1.0,
        }

    history = [
        make_transaction(card_id, day, minute)
        for card_id in range(50)
        for day in range(100)
        for minute in (0, 50)
    ]
    late_rows = [make_transaction(day % 50, day, 25) for day in range(100)]
    job = streams.stream_card_bursts
    out_dir = tmp_path / "out"
    for chunk in (history, late_rows):
        append_rows(tmp_path, "bronze_transactions", chunk)
        bursts_df = job(spark, str(tmp_path), str(out_dir))
    assert assert_matches_sql(bursts_df, tmp_path, EXPECTED_SQL[job]) == len(late_rows)
    state_snapshot = VersionedTable(spark, str(out_dir / "card_visits")).snapshot()
    assert state_snapshot.figures["rows_written"] <= len(history) / 20


def test_bursts_remain_correct_across_midnight_and_state_compaction(spark, tmp_path):
    job = streams.stream_card_bursts
    out_dir = tmp_path / "out"
    for step in range(6):
        event_time = datetime(2024, 5, 31, 22, 30) + timedelta(minutes=25 * step)
        card_ids = [1, 2, 2, 2] if step in (0, 5) else [1]
        transactions = [
            {"card_id": card_id, "transaction_date": event_time} for card_id in card_ids
        ]
        append_rows(tmp_path, "bronze_transactions", transactions)
        bursts_df = job(spark, str(tmp_path), str(out_dir))
    assert assert_matches_sql(bursts_df, tmp_path, EXPECTED_SQL[job]) == 3
    assert (
        len(VersionedTable(spark, str(out_dir / "card_visits")).snapshot().folders) < 6
    )
