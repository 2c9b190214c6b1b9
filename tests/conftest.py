"""Shared fixtures: the Spark session, its cluster-like variant, and the test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from earshot.session import get_session, temporary_scratch
from tests.awkward import generate_edge_case_tables
from tests.support import settings, write_delivery


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = get_session(
        "earshot tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "2m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    with temporary_scratch(session):
        yield session


@pytest.fixture
def scattered(spark: SparkSession) -> Iterator[SparkSession]:
    """Configure the session to process small data the way a cluster processes large data.

    Automatic broadcast joins and partition coalescing are disabled. The session time zone has a
    30-minute DST gap on 2026-10-04, which exposes arithmetic that depends on the time zone.
    """
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
        },
    ):
        yield spark


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample deliveries sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_delivery(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_delivery(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store_dir(tmp_path: Path) -> str:
    return str(tmp_path / "store")
