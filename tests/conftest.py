import json
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

import hypothesis
import pytest
from pyspark.sql import Row, SparkSession

from coinshoal.plans import catalog
from coinshoal.plans.sql import build_statement
from coinshoal.session import build_session
from coinshoal.sources.filesystem import Folder
from coinshoal.sources.scratch import release_scratch
from tests import ledgers
from tests.comparing import run_sql

pytest.register_assert_rewrite("tests.laws")
hypothesis.settings.register_profile(
    "repeatable", deadline=None, database=None, derandomize=True
)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "coinshoal-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone far from UTC to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
            # Thousands of tiny jobs run faster without the optimizing JIT compiler and large memory pages.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    release_scratch(session)


@pytest.fixture(scope="module")
def plan_rows(request, spark) -> Iterator[Callable[[str, str], list[Row]]]:
    """Yield a function that runs a plan on a fixture's tables and returns its rows.

    On small tables Spark's scheduling overhead dominates, so the plans named in the module's ``plan``
    markers are submitted up front and run concurrently.
    """
    with ThreadPoolExecutor(max_workers=5) as pool:

        @cache
        def submit_plan(name: str, data_fixture: str) -> Future:
            data_dir = request.getfixturevalue(data_fixture)
            return pool.submit(lambda: catalog()[name](spark, data_dir).collect())

        for test in request.session.items:
            if test.module is request.module and (
                marker := test.get_closest_marker("plan")
            ):
                submit_plan(*marker.args)
        yield lambda name, data_fixture: submit_plan(name, data_fixture).result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, plan_rows) -> list[Row]:
    """Return the rows of the plan named in the test's ``plan`` marker."""
    return plan_rows(*request.node.get_closest_marker("plan").args)


@pytest.fixture
def stated(request) -> Callable[..., list[tuple]]:
    """Run a named SQL statement, and optionally a query over it, on the tables in the test's ``plan`` marker."""
    data_dir = request.getfixturevalue(request.node.get_closest_marker("plan").args[1])

    def run_statement(name: str, query: str = "SELECT * FROM stated") -> list[tuple]:
        return run_sql(data_dir, f"WITH stated AS ({build_statement(name)}) {query}")[1]

    return run_statement


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def power_cut(monkeypatch):
    """Return a context manager that fails just before the first commit to a store with the given path suffix."""

    @contextmanager
    def fail_before_commit(store_suffix: str):
        original_publish = Folder.publish_text

        def failing_publish(folder: Folder, name: str, text: str) -> None:
            commit = json.loads(text)
            is_empty_initial_commit = commit["number"] == 1 and not commit["folders"]
            if folder.location.endswith(store_suffix) and not is_empty_initial_commit:
                raise OSError("simulated power cut")
            original_publish(folder, name, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated power cut"
        ):
            patch.setattr(Folder, "publish_text", failing_publish)
            yield

    return fail_before_commit


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory) -> str:
    return ledgers.write_tables(
        tmp_path_factory.mktemp("worked"), ledgers.worked_example()
    )


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return ledgers.write_tables(
        tmp_path_factory.mktemp("messy"), ledgers.messy_ledger()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return ledgers.write_tables(tmp_path_factory.mktemp("empty"), {})
