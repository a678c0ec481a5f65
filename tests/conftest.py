"""Shared test fixtures."""

import os
from pathlib import Path

import duckdb
import pytest
from onefold.operators import joins
from onefold.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving, to expose unintended time zone conversions."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "2m",
        "spark.sql.session.timeZone": "America/New_York",
        # Hadoop does not count the bytes of vectored reads.
        "spark.hadoop.parquet.hadoop.vectored.io.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to the sample tables: the TEST_DATA_SET subfolder (default sf0.01) of TEST_DATA_DIR."""
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_DATA_SET", "sf0.01")
    )


@pytest.fixture(scope="session")
def duck(data_dir):
    """Return a DuckDB connection with each sample table registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)


@pytest.fixture
def few_rows(settings):
    """Tune Spark for many tiny jobs, where code generation and task startup would dominate the runtime."""
    settings(
        {
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.codegen.factoryMode": "NO_CODEGEN",
        }
    )
    settings({"spark.sql.shuffle.partitions": "2"})
