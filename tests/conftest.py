import os
import shutil
import tempfile

import pytest

from meterline.session import build_session


def data_dir(name: str) -> str:
    """A table folder (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under
    the folder named by the TEST_DATA_DIR environment variable."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="meterline-tests-")
    session = build_session("local[8]", app_name="meterline-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": scratch,
                                   "spark.sql.streaming.stateStore.stateSchemaCheck": "false"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(scratch)
    yield session
    session.stop()
    shutil.rmtree(scratch, ignore_errors=True)


@pytest.fixture
def scratch(spark):
    """A fresh folder for one test."""
    return tempfile.mkdtemp(prefix="meterline-test-")
