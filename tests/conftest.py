import os
import tempfile

import pytest

from worklog.session import build_session


def _data_root() -> str:
    root = os.environ["TEST_DATA_DIR"]
    assert os.path.isdir(root), f"TEST_DATA_DIR={root!r} is not a folder"
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[4]",
        app_name="worklog-tests",
        **{
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("worklog.scratch", scratch)
    yield session


@pytest.fixture()
def scratch(spark) -> str:
    return tempfile.mkdtemp(prefix="case-", dir=spark.conf.get("worklog.scratch"))
