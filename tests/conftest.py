import os
from pathlib import Path

import pytest

from cupel import build_session
from cupel.sources.versioned import VersionedTable
from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.side_by_side import ParallelTestPlugin
from tests.support import LARGE_TABLE_CONF


def pytest_configure(config):
    config.pluginmanager.register(ParallelTestPlugin())


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    # Retry failed tasks, as a cluster would.
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
            # The suite runs thousands of tiny queries, so cache codegen and limit JIT optimisation.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the directory containing the mid-sized sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["awkward_data", "empty_data"])
def odd_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    """Return a versioned table that has not been created yet."""
    return VersionedTable(spark, str(tmp_path / "table"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config for the duration of the test."""
    original_conf = {}

    def set_conf(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["small", "huge"])
def either_plan(request, configure):
    """Run the test with both the small-table and the large-table query plans."""
    configure(LARGE_TABLE_CONF if request.param == "huge" else {})
