import os

import pytest

from voltaic.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores="4", shuffle_partitions=8, app="voltaic-tests")


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")
