"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import made_up_tables

pytest.register_assert_rewrite("tests.compare", "tests.helpers")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides a Spark setting for the duration of the test."""
    original_settings = {}

    def override_setting(key: str, value: str | int) -> None:
        original_settings.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_setting
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of realistic test tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with edge-case rows."""
    return made_up_tables.write(
        tmp_path_factory.mktemp("odd"), made_up_tables.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory with saved models and scaling parameters, but no data rows."""
    return made_up_tables.write(
        tmp_path_factory.mktemp("empty"), made_up_tables.make_model_rows()
    )
