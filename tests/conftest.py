import os

import pytest

from weft.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="weft-tests", conf={
        "spark.ui.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["odd", "sf0.001"])
def tables(request, data_root):
    """Folders of input tables the jobs are checked on."""
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
