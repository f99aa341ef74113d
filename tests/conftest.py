"""Shared fixtures for the Spark session and source tables."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from offerscore.plans.day import Settings
from offerscore.session import BROADCAST_LIMIT, MATRIX_LIMIT, build_session
from tests import example, odd_tables
from tests.support import EventLog, Tables, sample_folder, session_settings

# Test tables are tiny, so JVM startup time matters more than throughput.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def event_log(tmp_path_factory: pytest.TempPathFactory) -> EventLog:
    return EventLog(tmp_path_factory.mktemp("event-log"))


@pytest.fixture(scope="session")
def spark(
    tmp_path_factory: pytest.TempPathFactory, event_log: EventLog
) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            # An unusual session time zone verifies that dates and hours are always computed in UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            **event_log.settings,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def nothing_fits(spark: SparkSession) -> Iterator[None]:
    """Treat every table as too large to broadcast or load as an in-memory matrix."""
    limit_keys = [
        BROADCAST_LIMIT.setting,
        MATRIX_LIMIT.setting,
        "spark.sql.autoBroadcastJoinThreshold",
    ]
    with session_settings(spark, dict.fromkeys(limit_keys, "-1")):
        yield


@pytest.fixture(scope="session")
def all_at_once(request: pytest.FixtureRequest) -> Callable:
    """Run a test's Spark jobs concurrently for all of its selected ``name`` parameters.

    Spark is mostly idle on tiny tables, so this is several times faster than running sequentially.
    """

    def run_cases(
        test_func: Callable, run_case: Callable[[str], object]
    ) -> dict[str, Future]:
        cases = [item for item in request.session.items if item.function is test_func]
        names = [case.callspec.params["name"] for case in cases]
        with ThreadPoolExecutor(5) as pool:
            return {name: pool.submit(run_case, name) for name in names}

    return run_cases


@pytest.fixture(scope="session")
def small_sample() -> Tables:
    return Tables(sample_folder("sf0.001"))


@pytest.fixture(scope="session")
def sample() -> Tables:
    return Tables(sample_folder("sf0.01"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> Tables:
    return Tables.write(tmp_path_factory.mktemp("odd"), **odd_tables.build_tables())


@pytest.fixture(params=["odd", "sample"])
def tables(request: pytest.FixtureRequest) -> Tables:
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(tmp_path: Path) -> Settings:
    """Return settings for the example source tables and an empty warehouse."""
    sources = Tables.write(tmp_path / "sources", **example.TABLES)
    return Settings(sources.path, str(tmp_path / "warehouse"))
