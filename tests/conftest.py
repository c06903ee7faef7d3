"""Shared test fixtures: a local Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from lendspark.session import build_session
from lendspark.sources.tables import SCHEMAS
from lendspark.workspace import configured
from tests.awkward import write_edge_case_tables
from tests.support import LARGE_DATA_CONF, deliver

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:InitialRAMPercentage=12",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_huge(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


def get_sample_dir(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        deliver(data_dir, name, [])
    return str(data_dir)
