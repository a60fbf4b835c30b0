import os

import pytest

from barsmith.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", partitions=8)
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")
