import os
import tempfile

import pytest

from touchline.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="touchline-tests-")
    session = build_session(
        "local[*]", "touchline-tests", 8,
        {"spark.sql.warehouse.dir": f"{scratch}/warehouse", "touchline.lake.root": f"{scratch}/lake"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
