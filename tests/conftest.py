"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyhouse.session import build_local_session
from tests.odd_rows import generate_edge_case_export
from tests.support import write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_local_session(
        settings={
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.ui.explainMode": "simple",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """A session with auto-broadcast disabled, so small tables get the same plans as large ones.

    Its time zone observes daylight saving time, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` exports."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_export(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def export(tmp_path_factory):
    """A factory that writes the given rows as an export in a new directory and returns its path."""
    return lambda **tables: write_export(tmp_path_factory.mktemp("export"), **tables)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def next_target(tmp_path) -> str:
    return str(tmp_path / "next_target")
