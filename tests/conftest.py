"""Shared fixtures: one local Spark session and DuckDB views over the sources."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from strata.session import build_session
from strata.sources.tables import SOURCE_TABLES, table_path


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="strata-test-")
    session = build_session(
        "local[4]", app_name="strata-tests", shuffle_partitions=4,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "spark.driver.extraJavaOptions": f"-Dderby.system.home={scratch}"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_root():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


@pytest.fixture(scope="session")
def duck_small(small_root):
    return duck_for(small_root)


@pytest.fixture(scope="session")
def duck_medium(medium_root):
    return duck_for(medium_root)


@pytest.fixture(scope="session")
def duck_odd(odd_root):
    return duck_for(odd_root)
