import os
import tempfile

import pytest

from aloft.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "aloft-tests", shuffle_partitions=4, extra={"spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="aloft-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(autouse=True)
def _release_cached_tables(spark):
    """Jobs keep their numbered rows for the life of a plan; drop them between tests."""
    yield
    spark.catalog.clearCache()
