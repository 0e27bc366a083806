import os
from pathlib import Path

import pytest

from jobweave.session import build_session
from jobweave.sources.rules import Rules
from jobweave.sources.warehouse import Warehouse
from tests.support import awkward
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in the Asia/Tokyo time zone, so every test also checks that days and months use UTC."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.stage.maxConsecutiveAttempts": "25",
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def tiny_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory containing the rule tables and empty data tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def rules(spark, empty_dir):
    return Rules(spark, empty_dir)


@pytest.fixture
def data_dir_with(tmp_path):
    """Return a factory for a data directory with the given tables and the rule tables; all other tables are empty."""
    return lambda **tables: write_tables(tmp_path / "data", **tables)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "output"))


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing and automatic broadcast joins, so small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
