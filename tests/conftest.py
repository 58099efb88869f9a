import os

import pytest

from tests.awkward import write_edge_case_tables, network_rows
from tests.support import create_data_dir
from trackloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    previous_values = []

    def set_conf(key: str, value: str) -> None:
        previous_values.append((key, spark.conf.get(key)))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(previous_values):
        spark.conf.set(key, value)


@pytest.fixture
def like_a_large_table(settings):
    """Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the test tables under sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return create_data_dir(
        tmp_path_factory.mktemp("empty"), network_layers=network_rows()
    )


@pytest.fixture(scope="session", params=["data_dir", "awkward_dir"])
def any_dir(request):
    """Parametrize a test over the standard and edge-case data directories."""
    return request.getfixturevalue(request.param)
