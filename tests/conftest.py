"""Shared fixtures for the Spark session and the input feed directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from telemetry_marts import build_session
from telemetry_marts.settings import AS_OF_ENV_VAR
from telemetry_marts.sinks.marts import Marts
from tests.feeds import AS_OF, write_feeds
from tests.odd_feeds import generate_edge_case_rows
from tests.sessions import as_on_a_large_cluster


@pytest.fixture(scope="session", autouse=True)
def pinned_clock() -> Iterator[None]:
    """Pin the as-of time to that of the sample feeds for jobs run without explicit settings."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setenv(AS_OF_ENV_VAR, AS_OF.isoformat())
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*, 2]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.checkpoint.dir": str(spark_dir / "shared"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory of sample feeds at scale factors sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with the sample tables", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_feeds(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_feeds(tmp_path_factory: pytest.TempPathFactory) -> str:
    seed = int(os.environ.get("ODD_FEEDS_SEED", 1))
    return write_feeds(tmp_path_factory.mktemp("odd"), generate_edge_case_rows(seed))


@pytest.fixture(scope="session")
def empty_feeds(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def marts(spark: SparkSession) -> Marts:
    return Marts.scratch(spark)


@pytest.fixture
def large_cluster(spark: SparkSession) -> Iterator[None]:
    with as_on_a_large_cluster(spark):
        yield
