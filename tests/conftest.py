"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cairnwatch.models.training import train_to_new_dir
from tests.roughen import write_dirty_tables
from tests.settings import NO_BROADCASTS, NO_COALESCING, changed_setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a shared SparkSession. Its non-UTC time zone must not affect any result."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def rough_dir(data_dir, tmp_path_factory):
    """Return a directory of sample tables with nulls, duplicates and skewed keys injected."""
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_tables(Path(data_dir), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def model_dir(spark, data_dir):
    """Train both models once and return their directory. Tests that save models use a copy."""
    return train_to_new_dir(spark, data_dir)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcasts so joins are planned as they would be for large tables."""
    with changed_setting(spark, *NO_BROADCASTS):
        yield


@pytest.fixture
def no_coalescing(spark):
    """Disable shuffle partition coalescing to expose how rows are distributed across tasks."""
    with changed_setting(spark, *NO_COALESCING):
        yield
