import os
import tempfile

import pytest

from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark():
    # A fresh folder stands in for the cluster's shared one, unless the installation names one.
    session = build_session("tillhouse-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")
