"""Shared fixtures for the Spark session and test warehouses."""

import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from tests.warehouses import write_dirty_copy, write_warehouse

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    conf = SparkConf().setAll(
        [
            ("spark.driver.memory", "4g"),
            ("spark.python.sql.dataFrameDebugging.enabled", "false"),
            # Fail any test whose join degenerates into an implicit Cartesian product.
            ("spark.sql.crossJoin.enabled", "false"),
            ("spark.sql.shuffle.partitions", "8"),
            ("spark.sql.warehouse.dir", str(tmp_dir / "catalog")),
            ("spark.ui.enabled", "false"),
            ("spark.ui.showConsoleProgress", "false"),
        ]
    )
    session = SparkSession.builder.master("local[*]").config(conf=conf).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def run_side_by_side(request, spark):
    """Return a function that runs the ``job`` of each selected case of a test in a thread pool."""

    def run_jobs(test_func, data_dir: str) -> dict[object, Future]:
        cases = [item for item in request.session.items if item.function is test_func]
        jobs = [case.callspec.params["job"] for case in cases]
        with ThreadPoolExecutor(4) as pool:
            return {
                job: pool.submit(lambda fn: fn(spark, data_dir).toArrow(), job)
                for job in jobs
            }

    return run_jobs


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_values = {}

    def set_conf(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def small() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward(medium, tmp_path_factory) -> str:
    return write_dirty_copy(medium, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(tmp_path_factory):
    """Return a function that writes the given rows to a new warehouse. Omitted tables are empty."""
    return lambda **tables: write_warehouse(
        tmp_path_factory.mktemp("warehouse"), **tables
    )
