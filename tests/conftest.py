import os
import tempfile

import pytest

from pawprint.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="pawprint-tests", shuffle_partitions=8, driver_memory="6g")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pawprint-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="pawprint-test-")
