import os
import tempfile

import pytest

from ledgerline.session import build_session


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    if not os.environ.get("SPARK_CHECKPOINT_PRESET"):
        conf["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="ledgerline-test-ckpt-")
    session = build_session("ledgerline-tests", "local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
