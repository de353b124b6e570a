"""Shared Spark session and folders for the tests."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ordermill-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def out_dir(spark, tmp_path):
    """A fresh output location for the jobs of one test."""
    spark.conf.set("spark.ordermill.output.dir", str(tmp_path / "out"))
    yield str(tmp_path / "out")
    spark.conf.unset("spark.ordermill.output.dir")


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR names no folder of test tables")
    return base


@pytest.fixture(scope="module")
def source_sql(data_dir):
    """The smallest folder of test tables, and an SQL connection that sees them by name."""
    folder, con = os.path.join(data_dir, "sf0.001"), duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-len('.parquet')]} AS SELECT * FROM read_parquet('{path}')")
    return folder, con
