import os

import pytest
from pyspark.sql import SparkSession

from barcast.session import build_session
from barcast.sources.tables import Warehouse
from tests.comparing import connect_duckdb
from tests.odd_rows import copy_with_edge_case_rows


def _get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "4",
        "spark.ui.showConsoleProgress": "false",
        # A UTC+5:45 offset exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Path to the smallest input dataset."""
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to an input dataset that includes a variety of saved models."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir, tmp_path_factory) -> str:
    """Path to a copy of the smallest dataset with edge-case names and values added."""
    output_dir = str(tmp_path_factory.mktemp("odd"))
    copy_with_edge_case_rows(data_dir, output_dir)
    return output_dir


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture(scope="session")
def medium_duck(medium_dir):
    return connect_duckdb(medium_dir)


@pytest.fixture(scope="session")
def odd_duck(odd_dir):
    return connect_duckdb(odd_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
