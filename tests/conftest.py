import os

import pytest

from keepsight.session import build_session
from tests.awkward_data import write_edge_case_dataset
from tests.support import LARGE_DATA_SPARK_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Test tables are too small to benefit from the optimising JIT compiler or large memory pages.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples():
    """Root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.01 and sf0.1."
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_folder(samples):
    """Path to the sample dataset with 1,000 accounts."""
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def large_sample_folder(samples):
    """Path to the sample dataset with 10,000 accounts."""
    return os.path.join(samples, "sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    """Path to a small edge-case dataset with skewed keys that each account for a third of a table's rows."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def configure(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_DATA_SPARK_CONF)
