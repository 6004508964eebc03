"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import duckdb
import pytest

from jamcast.schemas import INPUT_TABLES
from jamcast.session import build_session
from jamcast.sources.store import Store
from tests import odd_tables
from tests.support import write_stream_input


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            # The jobs are too short to benefit from the JVM's optimising compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.sql.maxMetadataStringLength": "2000",
            # Lets the many short-lived streams share their generated code.
            "spark.sql.artifact.isolation.enabled": "false",
            # A time zone with DST and a half-hour offset, neither of which should affect results.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, f"{tmp_path}/store")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def duck(data_dir):
    return _connect_with_views(data_dir)


@pytest.fixture(scope="session")
def tiny_duck(tiny_dir):
    return _connect_with_views(tiny_dir)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("odd_tables")
    for name, rows in odd_tables.build_input_tables().items():
        for chunk in (rows[::2], rows[1::2]):
            write_stream_input(directory / f"{name}.parquet", INPUT_TABLES[name], chunk)
    return str(directory)


@pytest.fixture(scope="session")
def odd_duck(odd_dir):
    return _connect_with_views(odd_dir)


def _connect_with_views(directory):
    connection = duckdb.connect()
    for table in Path(directory).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.read_parquet(str(files)).create_view(table.stem)
    return connection
