"""Tests for the CLI, run against a warehouse loaded through the CLI itself."""

from datetime import date
from pathlib import Path

import pytest

from cupel import Warehouse, WarehouseSpec
from cupel.cli import main
from cupel.plans.catalog import JOBS
from cupel.plans.model import CARD_PAYMENTS, USERS
from tests.deliveries import card, customer, write_landing_file, payment
from tests.support import assert_rows_equal, submit_checks

ONLY_USERS = WarehouseSpec("only_users", (USERS,))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    root_dir = tmp_path_factory.mktemp("warehouse")
    for day in (1, 2):
        write_landing_file(
            root_dir / "landing", "users", customer(1, credit_score=600 + day)
        )
        write_landing_file(root_dir / "landing", "cards", card(1))
        write_landing_file(root_dir / "landing", "transactions", payment(day))
        assert main(["run", str(root_dir), "--run-time", f"2025-01-0{day}"]) == 0
    return str(root_dir)


def test_sql_command_queries_tables_and_run_log_by_name(root, capsys):
    query = "SELECT sum(amount), (SELECT count(*) FROM run_log) FROM fact_transactions"
    assert main(["sql", root, query]) == 0
    assert "|25.0|24|" in capsys.readouterr().out.replace(" ", "")


def test_status_command_lists_all_tables(root, capsys):
    main(["status", root])
    output = capsys.readouterr().out
    assert all(name in output for name in CARD_PAYMENTS.names())
    assert "SUCCESS" in output


def test_unused_command_lists_folders_without_deleting_them(spark, root, capsys):
    main(["unused", root, "--keep", "1"])
    unused_folders = [
        Path(line.removeprefix("file:"))
        for line in capsys.readouterr().out.splitlines()
    ]
    active_files = (
        Warehouse(spark, CARD_PAYMENTS, root).read("dim_customers").inputFiles()
    )
    assert any("dim_customers" in folder.parts for folder in unused_folders)
    assert all(folder.exists() for folder in unused_folders)
    assert not any(
        str(folder) in path for folder in unused_folders for path in active_files
    )


def test_job_command_accepts_parameters_as_options(spark, root, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "job",
            "scd2_monthly_snapshots",
            root,
            "--save",
            output_path,
            "--dates",
            "2025-01-01",
        ]
    )
    snapshot_df = spark.read.parquet(output_path).select(
        "snapshot_date", "credit_score"
    )
    assert_rows_equal(snapshot_df, [(date(2025, 1, 1), 601)])


def test_job_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_failed_custom_model_run_exits_nonzero_and_can_be_resumed(
    spark, tmp_path, capsys
):
    write_landing_file(tmp_path / "inbox", "users", customer(1))
    args = [
        str(tmp_path),
        "--landing",
        f"{tmp_path}/inbox",
        "--model",
        f"{__name__}:ONLY_USERS",
    ]
    blocking_file = tmp_path / "bronze"
    blocking_file.touch()
    assert main(["run", *args]) == 1
    blocking_file.unlink()
    main(["sql", *args, "SELECT run_status FROM run_log"])
    assert "FAILED" in capsys.readouterr().out
    assert main(["resume", *args]) == 0
    assert (
        capsys.readouterr().out.split()
        == "bronze_users rows_read 1, rows_total 1".split()
    )


@pytest.fixture(scope="module")
def live_results(request, spark, root):
    yield from submit_checks(
        request, lambda name: JOBS[name](spark.newSession(), root).count()
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_live_warehouse(request, live_results, name):
    live_results[request.node].result()
