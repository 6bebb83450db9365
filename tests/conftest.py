"""Shared fixtures for the local Spark session and the test warehouses."""

import os
from pathlib import Path

import pytest

from starsift.session import build_session
from tests.deliveries import write_input_files
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_warehouse


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "starsift-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_warehouse(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def delivery(tmp_path_factory):
    """Write the manually verified input text files and return their paths."""
    return write_input_files(tmp_path_factory.mktemp("delivery"))
