import os

import pytest
from pyspark.sql import SparkSession

from cartsignal.operators.skew import ROWS_PER_SLICE_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Test inputs are tiny, so tune for startup time rather than peak throughput.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Use a half-hour offset to expose code that depends on the session time zone instead of UTC.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def work(tmp_path):
    return str(tmp_path)


@pytest.fixture
def configure(spark):
    """Set Spark options for the duration of one test."""
    overridden_keys = []

    def set_option(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_option
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure):
    """Force large-input code paths on small inputs: hot keys are split and range partitions are not coalesced."""

    def set_rows_per_slice(num_rows):
        configure(ROWS_PER_SLICE_CONF, num_rows)
        configure("spark.sql.adaptive.coalescePartitions.enabled", "false")

    return set_rows_per_slice
