import os

import pytest

from reefer.session import builder


def pytest_configure(config):
    config.addinivalue_line("markers", "slow: runs a streaming or landing job")


@pytest.fixture(scope="session")
def spark():
    os.environ.setdefault("PYARROW_IGNORE_TIMEZONE", "1")
    s = (builder("reefer-tests", master="local[8]", shuffle_partitions=8)
         .config("spark.driver.memory", "8g").getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def small(data_root):
    return f"{data_root}/sf0.001"
