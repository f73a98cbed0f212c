"""Shared fixtures for the Spark session, input directories and an empty warehouse."""

import os
from pathlib import Path

import pytest

from tests.builders import INPUT_TABLES, write_tables
from tests.odd_shop import generate_edge_case_tables
from tillmart.session import CHECKPOINT_SETTING, build_session
from tillmart.storage.warehouse import Warehouse


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Use neither UTC nor the business time zone, to expose any reliance on the session zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_folder():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_folder):
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_folder):
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def large_tables(data_folder):
    return str(data_folder / "sf0.1")


@pytest.fixture(scope="session")
def odd_rows():
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_tables(odd_rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(INPUT_TABLES, ())
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
