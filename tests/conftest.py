import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cohortlake.session import STARTUP_SETTINGS, apply_defaults
from tests.odd_exports import generate_edge_case_exports
from tests.support import write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving time to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=STARTUP_SETTINGS)
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return apply_defaults(session)


@pytest.fixture
def settings(spark):
    """Override Spark configuration for one test and restore it afterward."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as they would at scale."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_exports(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"))
