import os

import pytest

from tidemark.session import builder, checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = builder("local[4]", 4).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(session)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
