"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from quarterlake.ingest.landing import LandingArea
from quarterlake.operators.joins import BROADCAST_BYTES_CONFIG_KEY
from quarterlake.session import build_session
from quarterlake.sources.warehouse import Warehouse
from tests.deliveries import make_edge_case_tables, write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local SparkSession in a time zone far from UTC, to expose time zone dependencies."""
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def unbroadcast(spark):
    """SparkSession with size-based broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_BYTES_CONFIG_KEY, "0")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    """Sample dataset with extra nulls, duplicate rows and duplicate keys."""
    if not (data_root / "odd").is_dir():
        pytest.skip("the sample deliveries have no folder named odd")
    return str(data_root / "odd")


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingArea(spark, str(tmp_path / "landing"), shards=4)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Input directory, parametrized over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)
