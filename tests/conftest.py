import inspect
import itertools
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from dosekin.session import create_session
from dosekin.sources.files import SharedPath
from tests.odd_tables import EDGE_CASE_TABLES
from tests.tables import write_tables

OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run a module's tests marked ``together`` concurrently, since jobs this small are latency-bound.

    Each test gets its own ``tmp_path``. All other fixtures are shared, so these tests must not change any setting.
    """
    if not pyfuncitem.get_closest_marker("together"):
        return None
    get_fixture = pyfuncitem.funcargs["fixture_by_name"]

    def resolve_arguments(test: pytest.Function) -> dict:
        overrides = {"tmp_path": get_fixture("tmp_path_factory").mktemp("together")}
        overrides |= test.callspec.params if hasattr(test, "callspec") else {}
        return {
            name: overrides[name] if name in overrides else get_fixture(name)
            for name in inspect.signature(test.obj).parameters
        }

    if OUTCOME_KEY not in pyfuncitem.stash:
        with ThreadPoolExecutor(max_workers=4) as pool:
            for test in pyfuncitem.session.items:
                if test.module is pyfuncitem.module and test.get_closest_marker(
                    "together"
                ):
                    test.stash[OUTCOME_KEY] = pool.submit(
                        test.obj, **resolve_arguments(test)
                    )
    pyfuncitem.stash[OUTCOME_KEY].result()
    return True


@pytest.fixture(autouse=True)
def fixture_by_name(request):
    return request.getfixturevalue


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-Xmn600m -XX:+UseParallelGC",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def generated() -> str:
    """Path to generated tables covering a few thousand packages."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Path to tables with a few hand-written rows each, nearly all of them edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to an empty version of every table."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and partition coalescing so small inputs behave like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def stop_after_commit(monkeypatch):
    """Make a job fail once, right after the given number of commits to its stored tables."""

    def inject_failure(n_commits: int) -> None:
        commit_counter = itertools.count(1)
        original_touch = SharedPath.touch

        def touch_then_fail(marker: SharedPath) -> None:
            original_touch(marker)
            if next(commit_counter) == n_commits:
                raise RuntimeError("stopped for the test")

        monkeypatch.setattr(SharedPath, "touch", touch_then_fail)

    return inject_failure
