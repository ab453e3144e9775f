import os
import tempfile

import pytest

from tallyfs.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark = build_session("local[*]", app_name="tallyfs-tests", shuffle_partitions=8,
                          extra={"spark.driver.memory": "8g"})
    if not spark.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
    spark.sparkContext.setLogLevel("ERROR")
    yield spark


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-")
