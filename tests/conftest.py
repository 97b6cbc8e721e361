import os
import tempfile

import pytest

from carelens.session import local_session


def _data_dir() -> str:
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return path.rstrip("/")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="carelens-tests-", dir="/tmp")
    conf = {"spark.sql.warehouse.dir": f"{scratch}/warehouse"}
    session = local_session("carelens-tests", cores=4, checkpoint_fallback=f"{scratch}/checkpoints", **conf)
    yield session
    session.stop()
