import os
import tempfile

import pytest

from cadenza.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="cadenza-test-")
    session = build_session(
        "cadenza-tests", master="local[4]", shuffle_partitions=4,
        extra={"spark.driver.memory": "4g", "spark.checkpoint.dir": checkpoint,
               "spark.sql.warehouse.dir": os.path.join(checkpoint, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
