"""Shared fixtures for the Spark session and input data directories."""

import os
from collections.abc import Iterator
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import SparkSession

from profitloom.session import session_builder, session_settings
from tests.support import odd_tables, tables
from tests.support.plans import LARGE_DATA_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        # Use a time zone with daylight saving to expose any time-zone-dependent behavior.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return tables.write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_raw_tables()
    )


@pytest.fixture(scope="session")
def bulky_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case tables, padding the ledger to 20 MB with synthetic transaction logs."""
    raw_tables = odd_tables.generate_raw_tables()
    rng = Random(0)
    raw_tables["order_ledger"] += [
        tables.make_order_line(
            row_id=10**9 + i, transaction_log=f"note={rng.randbytes(10_000).hex()}"
        )
        for i in range(1_000)
    ]
    return tables.write_tables(tmp_path_factory.mktemp("bulky"), **raw_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return tables.write_tables(tmp_path_factory.mktemp("empty"))
