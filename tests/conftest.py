import os

import pytest

from menuflow.session import build_session


def data_dir(name: str) -> str:
    """A scale folder (sf0.001, sf0.01, sf0.1) or the odd-rows copy next to them."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", 8, "menuflow-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def small_root(request):
    path = data_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no test data at {path}")
    return path
