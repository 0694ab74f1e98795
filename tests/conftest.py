import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from flowtally.session import build_session
from tests.builders import ParquetLog
from tests.odd_tables import write_empty_tables, write_edge_case_tables

_OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem) -> bool | None:
    """Run the selected cases of a ``side_by_side`` test concurrently and report each separately.

    Threads help because small Spark jobs spend most of their time waiting. Marked tests may use
    only session-scoped fixtures.
    """
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    test_fn = pyfuncitem.function
    if _OUTCOME_KEY not in pyfuncitem.stash:
        kwargs = {
            name: pyfuncitem.funcargs[name]
            for name in inspect.signature(test_fn).parameters
        }
        with ThreadPoolExecutor(max_workers=5) as pool:
            for item in pyfuncitem.session.items:
                if item.function is test_fn:
                    item.stash[_OUTCOME_KEY] = pool.submit(
                        test_fn, **kwargs | item.callspec.params
                    )
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield the shared SparkSession. Tests must restore its config and stop their streams."""
    session = _shared_spark_session(tmp_path_factory.getbasetemp())
    initial_conf = session.conf.getAll
    yield session
    assert session.conf.getAll == initial_conf and not session.streams.active


@cache
def _shared_spark_session(folder: Path):
    """Build a session in a time zone with daylight saving time, which must not affect any result.

    Failed tasks are retried once, and ``viewfs://remote/shared`` is accessible only through the
    Hadoop file system API.
    """
    remote_dir = folder / "remote"
    remote_dir.mkdir()
    session = build_session(
        "flowtally-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.hadoop.fs.viewfs.mounttable.remote.link./shared": remote_dir.as_uri(),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample tables in the sizes sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def log(spark, tmp_path) -> ParquetLog:
    return ParquetLog(spark, tmp_path / "log")
