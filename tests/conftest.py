import os

import pytest

from civicstar.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("civicstar-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.sql.adaptive.enabled": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def tables():
    """The folder of one scale of the test tables by its name."""
    return lambda name: os.path.join(os.environ["TEST_DATA_DIR"], name)
