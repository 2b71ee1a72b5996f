import os
import tempfile

import pytest

from sparkveil.session import build_session, ship_package


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    if not session.conf.get("spark.checkpoint.dir", None):
        path = tempfile.mkdtemp(prefix="sparkveil-test-")
        session.sparkContext.setCheckpointDir(path)
    ship_package(session)
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(data_root(), "sf0.001")
