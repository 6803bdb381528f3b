"""Shared Spark session and dataset fixtures."""

import os

import pytest
from pyspark.sql import SparkSession

from tests import odd_fleet
from wearwatch.session import session_builder
from wearwatch.sources.tables import FleetSources


@pytest.fixture(scope="session")
def spark():
    """Local Spark session in a daylight saving time zone. Results must not depend on the session time zone."""
    session = (
        session_builder("wearwatch-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def no_stream_left_running():
    yield
    if session := SparkSession.getActiveSession():
        for query in session.streams.active:
            query.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the generated fleet dataset of about 2,000 flight files."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Path to a small hand-written fleet dataset in which nearly every row is an edge case."""
    fleet_dir = tmp_path_factory.mktemp("odd-fleet")
    odd_fleet.write_tables(fleet_dir)
    return str(fleet_dir)


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the edge-case and sample datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def odd_sources(odd_dir) -> FleetSources:
    return FleetSources.in_folder(odd_dir)


@pytest.fixture
def out(tmp_path) -> str:
    """An output path that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def lose_executors(spark):
    """Return a function that simulates executor loss by discarding all shuffle outputs and cached blocks."""

    def simulate_executor_loss() -> None:
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        block_manager = spark_env.blockManager()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(block_manager.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            block_manager.master().removeRdd(rdd_id, True)

    return simulate_executor_loss
