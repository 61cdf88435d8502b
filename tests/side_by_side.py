"""Run independent tests in parallel, each with its own SparkSession and temporary directory.

Jobs on a few rows mostly wait for Spark, so running them sequentially leaves most cores idle. Tests
that need a fixture not listed below, such as one that patches code, run serially as usual.
"""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cupel.sources.versioned import VersionedTable
from tests.support import LARGE_TABLE_CONF, create_session

_ISOLATED_FIXTURES = {"spark", "tmp_path", "table", "configure", "either_plan"}
_DATA_FIXTURES = {"sample_data", "awkward_data", "empty_data", "odd_data", "any_data"}


class ParallelTestPlugin:
    def __init__(self):
        self._pool = ThreadPoolExecutor(min(os.cpu_count(), 8))
        self._started: dict[pytest.Item, Future] = {}

    def pytest_collection_modifyitems(self, items: list[pytest.Item]) -> None:
        items.sort(key=_shares_nothing)

    @pytest.hookimpl(tryfirst=True)
    def pytest_pyfunc_call(self, pyfuncitem: pytest.Function) -> bool | None:
        if not _shares_nothing(pyfuncitem):
            return None
        if not self._started:
            for item in filter(_shares_nothing, pyfuncitem.session.items):
                kwargs = _resolve_arguments(item, pyfuncitem.funcargs["request"])
                self._started[item] = self._pool.submit(item.function, **kwargs)
        self._started[pyfuncitem].result()
        return True

    def pytest_sessionfinish(self) -> None:
        self._pool.shutdown(cancel_futures=True)


def _get_argument_names(item: pytest.Function) -> set[str]:
    return set(inspect.signature(item.function).parameters)


def _get_parameters(item: pytest.Function) -> dict:
    return item.callspec.params if hasattr(item, "callspec") else {}


def _shares_nothing(item: pytest.Function) -> bool:
    in_tests_package = item.module.__name__.startswith("tests.")
    return in_tests_package and {"spark"} <= _get_argument_names(
        item
    ) <= _ISOLATED_FIXTURES | _DATA_FIXTURES | set(_get_parameters(item))


def _resolve_arguments(item: pytest.Function, request: pytest.FixtureRequest) -> dict:
    arguments = dict(_get_parameters(item))
    session_conf = LARGE_TABLE_CONF if arguments.get("either_plan") == "huge" else {}
    session = create_session(request.getfixturevalue("spark"), session_conf)
    tmp_dir = request.getfixturevalue("tmp_path_factory").mktemp("test")

    def configure(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            session.conf.set(name, str(value))

    table = VersionedTable(session, str(tmp_dir / "table"))
    arguments |= {
        "spark": session,
        "tmp_path": tmp_dir,
        "table": table,
        "configure": configure,
    }
    for name in _DATA_FIXTURES & _get_argument_names(item):
        arguments[name] = request.getfixturevalue(arguments.get(name, name))
    return {name: arguments[name] for name in _get_argument_names(item)}
