"""Shared fixtures for the Spark session, test data directories and an empty warehouse."""

import os

import pytest
from pyspark.sql import SparkSession

from ebbtide.plans.lineage import Lineage
from ebbtide.warehouse import Warehouse
from tests import messy_data, samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Use a large UTC offset to expose any dependence on the time zone.
        .config("spark.sql.session.timeZone", "Pacific/Apia")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("messy"), **messy_data.generate_input_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def example(spark, tmp_path_factory):
    """Return a ``Lineage`` over the example tables in ``tests.samples``."""
    data_dir = samples.write_tables(
        tmp_path_factory.mktemp("example"), **samples.EXAMPLE_TABLES
    )
    return Lineage(spark, data_dir)


@pytest.fixture(scope="session")
def messy(spark, messy_dir):
    return Lineage(spark, messy_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
