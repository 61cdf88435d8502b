"""Run, resume, watch and query a warehouse, or run a single job."""

import argparse
import logging
import signal
import threading
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from pkgutil import resolve_name

from pyspark.sql import DataFrame

from cupel.functions.times import utc_now
from cupel.operators import task_log
from cupel.plans.catalog import JOBS, parameters, get_job_description
from cupel.plans.model import CARD_PAYMENTS
from cupel.run_log import COUNT_COLUMNS, TaskRuns
from cupel.session import build_session
from cupel.warehouse import Metrics, LoadFailed, Warehouse

log = logging.getLogger(__name__)

_LAYERS = ("bronze", "silver", "gold")


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cupel").setLevel(logging.INFO)
    try:
        options.command(options)
    except LoadFailed as failure:
        log.exception(
            "%s; once its cause is removed, 'cupel resume' completes the run", failure
        )
        return 1
    return 0


def run(options: argparse.Namespace) -> None:
    """Load every table with what has arrived since the last run."""
    _print_metrics(
        _create_warehouse(options).run(options.run_time, _get_selected_tables(options))
    )


def resume(options: argparse.Namespace) -> None:
    """Complete the last run, skipping the loads that it finished."""
    _print_metrics(_create_warehouse(options).resume(_get_selected_tables(options)))


def stream(options: argparse.Namespace) -> None:
    """Keep the bronze and silver tables current as files arrive, until interrupted."""
    stop_requested = threading.Event()
    with _create_warehouse(options).start_streams(interval=options.interval) as streams:
        for number in (signal.SIGINT, signal.SIGTERM):
            signal.signal(number, lambda *_: stop_requested.set())
        streams.wait(stop_requested)
        log.info("stopping the streams")


def status(options: argparse.Namespace) -> None:
    """Show each table's latest outcome, and what the loads of the last days processed."""
    run_log = _create_warehouse(options).run_log
    _show(
        task_log.get_table_status(TaskRuns(run_log).read()).orderBy("target_table"),
        options,
    )
    recent = task_log.get_recent_attempts(
        run_log.read(), utc_now(), timedelta(days=options.days)
    )
    shown = (
        "run_no",
        "attempt",
        "target_table",
        "run_status",
        *COUNT_COLUMNS,
        "duration_seconds",
    )
    _show(recent.orderBy("period_start_time", ascending=False).select(*shown), options)


def sql(options: argparse.Namespace) -> None:
    """Run a query over the warehouse's tables and its run_log."""
    warehouse = _create_warehouse(options)
    warehouse.create_views()
    _show(warehouse.spark.sql(options.query), options)


def unused(options: argparse.Namespace) -> None:
    """List the folders of old versions and failed loads, which may be deleted."""
    for folder in _create_warehouse(options).unused_folders(options.keep):
        print(folder)


def job(options: argparse.Namespace) -> None:
    """Run one of the card-payment jobs on a warehouse or on a folder of Parquet tables."""
    further = {name: getattr(options, name) for name in parameters(options.job)}
    result = options.job(build_session(options.master), options.data_dir, **further)
    if options.save:
        result.write.parquet(options.save)
    else:
        _show(result, options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cupel", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to show"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable) -> argparse.ArgumentParser:
        about = command.__doc__
        added = commands.add_parser(command.__name__, help=about, description=about)
        added.set_defaults(command=command)
        return added

    def add_for_warehouse(command: Callable) -> argparse.ArgumentParser:
        added = add(command)
        added.add_argument("root", help="the warehouse's folder")
        added.add_argument(
            "--landing", help="where files arrive; by default <root>/landing"
        )
        about = "a WarehouseSpec as module:NAME; by default the card payments"
        added.add_argument(
            "--model", type=resolve_name, default=CARD_PAYMENTS, help=about
        )
        added.set_defaults(gold_schema=None)
        return added

    running = add_for_warehouse(run)
    resuming = add_for_warehouse(resume)
    running.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="when new versions start; by default now",
    )
    for loading in (running, resuming):
        loading.add_argument("--layers", nargs="+", choices=_LAYERS, default=_LAYERS)
        loading.add_argument(
            "--gold-schema", help="show the gold tables in this catalog schema"
        )
    add_for_warehouse(stream).add_argument("--interval", default="1 minute")
    add_for_warehouse(status).add_argument("--days", type=int, default=7)
    add_for_warehouse(sql).add_argument("query")
    add_for_warehouse(unused).add_argument(
        "--keep", type=int, default=10, help="versions to keep"
    )

    jobs = add(job).add_subparsers(required=True, metavar="name")
    for name, function in JOBS.items():
        added = jobs.add_parser(
            name, help=get_job_description(function), description=function.__doc__
        )
        _add_job_arguments(added, function)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Each parameter of the job becomes an option that takes values like its default."""
    parser.set_defaults(job=function)
    parser.add_argument(
        "data_dir", help="a warehouse's root, or a folder of <table>.parquet"
    )
    parser.add_argument("--save", help="write the result to this new Parquet folder")
    for name, default in parameters(function).items():
        several = isinstance(default, tuple)
        kind = str if default is None else type(default[0] if several else default)
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=getattr(kind, "fromisoformat", kind),
            nargs="+" if several else None,
            default=default,
        )


def _create_warehouse(options: argparse.Namespace) -> Warehouse:
    spark = build_session(options.master)
    return Warehouse(
        spark,
        options.model,
        options.root,
        landing=options.landing,
        gold_schema=options.gold_schema,
    )


def _get_selected_tables(options: argparse.Namespace) -> list[str]:
    return [name for layer in options.layers for name in options.model.names(layer)]


def _print_metrics(tables: Mapping[str, Metrics]) -> None:
    for name, figures in tables.items():
        print(
            f"{name:20}",
            ", ".join(f"{what} {count}" for what, count in figures.items()),
        )


def _show(rows: DataFrame, options: argparse.Namespace) -> None:
    rows.show(options.rows, truncate=60)
