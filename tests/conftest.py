"""Fixtures shared by all tests."""

import os

import pytest

from chronopanel.session import build_session
from tests.awkward_network import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Use only the C1 JIT compiler: the suite's hundreds of queries are too short to benefit from C2.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session", params=["small_dir", "awkward_dir"])
def data_dir(request):
    """Parametrise a test over the generated dataset and the hand-written edge-case dataset."""
    return request.getfixturevalue(request.param)
