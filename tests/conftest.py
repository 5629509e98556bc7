import os
import tempfile

import pytest

from gridledger.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="gridledger-tests")
    # Each run keeps its tables in fresh folders of its own.
    session.conf.set("gridledger.warehouse.dir", tempfile.mkdtemp(prefix="gridledger-test-tables-"))
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridledger-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def warehouse():
    return tempfile.mkdtemp(prefix="gridledger-test-wh-")
