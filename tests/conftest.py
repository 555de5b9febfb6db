import os

import pytest

from starmart.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session(master="local[4]", shuffle_partitions=4)


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (no default on purpose)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
