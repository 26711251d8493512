"""Shared fixtures for the SparkSession and test data directories."""

import os
from dataclasses import replace
from pathlib import Path

import pytest

from tests.odd_tables import write_edge_case_tables
from twofold.runtime.session import start_session


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # AQE would coalesce small tables into one partition, hiding cross-partition bugs.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("odd tables")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(params=["odd", pytest.param("medium", marks=pytest.mark.slow)])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "out")
