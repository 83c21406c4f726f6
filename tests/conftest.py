"""Shared fixtures and hooks for running tests concurrently on a single Spark session.

On small tables, test time is dominated by single-threaded query planning. Tests are therefore submitted
to a thread pool up front, and each is reported when pytest reaches it. Use ``--threads 1`` to run serially.
"""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from quayfacts.session import session_builder
from quayfacts.settings import HOT_KEY_MAX_ROWS, HOT_KEY_MIN_ROWS, LARGE_SHIPMENT_ROWS
from tests.support.exports import EdgeCaseGenerator, write_exports
from tests.support.stops import WriteFailureInjector

# A test can run concurrently if it needs only these fixtures, its parameters and ``tmp_path``.
SHARED_FIXTURES = {"spark", "sliced_spark", "odd_exports", "data_dir", "stops"}

_FUTURE_STASH_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark():
    """Provide a Spark session in a time zone with DST. Results must not depend on the time zone."""
    session = (
        session_builder("quayfacts tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.driver.memory", "8g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sliced_spark(spark):
    """Provide a Spark session that forces hot-key splitting and shuffle joins even on small tables."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_MIN_ROWS.name, "12")
    session.conf.set(HOT_KEY_MAX_ROWS.name, "12")
    session.conf.set(LARGE_SHIPMENT_ROWS.name, "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def odd_exports(tmp_path_factory) -> str:
    """Write exports with many edge cases and dirty records, and return their directory."""
    return write_exports(
        tmp_path_factory.mktemp("odd"), **EdgeCaseGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing sample exports at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def stops():
    """Provide a write failure injector that interrupts jobs at chosen points."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        yield WriteFailureInjector(monkeypatch)


def pytest_addoption(parser):
    parser.addoption(
        "--threads", type=int, default=6, help="how many tests to run at the same time"
    )


@pytest.fixture(scope="session", autouse=True)
def start_tests_ahead(request, tmp_path_factory):
    num_threads = request.config.getoption("--threads")
    pool = ThreadPoolExecutor(num_threads)
    for item in request.session.items if num_threads > 1 else ():
        kwargs = dict(item.callspec.params) if hasattr(item, "callspec") else {}
        fixture_names = inspect.signature(item.obj).parameters.keys() - kwargs.keys()
        if (
            "start_tests_ahead" in item.fixturenames
            and fixture_names <= SHARED_FIXTURES | {"tmp_path"}
        ):
            for name in fixture_names:
                is_shared = name in SHARED_FIXTURES
                kwargs[name] = (
                    request.getfixturevalue(name)
                    if is_shared
                    else tmp_path_factory.mktemp("t")
                )
            item.stash[_FUTURE_STASH_KEY] = pool.submit(item.obj, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    if _FUTURE_STASH_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_FUTURE_STASH_KEY].result()
    return True
