import os
import tempfile

import pytest

from fareline.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fareline-tests-")
    session = build_session(
        master="local[8]", app_name="fareline-tests", shuffle_partitions=8,
        conf={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
              "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="fareline-scratch-")
