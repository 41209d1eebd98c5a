"""Shared Spark session and data folder fixtures."""

from __future__ import annotations

from pathlib import Path

import pytest

from logweir.plans.ingest import Outputs, warehouse_path
from logweir.session import build_session
from logweir.sinks.warehouse import Warehouse
from logweir.sources.data_folder import DataFolder
from tests.awkward import write_edge_case_folder
from tests.samples import get_test_data_dir, write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # The DST gap on 2025-03-30 exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Europe/Rome",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return get_test_data_dir()


@pytest.fixture(scope="session")
def typical_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a data folder with the sample config but no logs, ingest runs or loaded requests."""
    return write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample(spark, empty_dir) -> DataFolder:
    return DataFolder(spark, empty_dir)


@pytest.fixture
def outputs(spark, sample, tmp_path) -> Outputs:
    """Create empty load outputs for the "main" project."""
    Warehouse.create(spark, warehouse_path(str(tmp_path), "main"), sample.target_tables)
    return Outputs.of_project(spark, str(tmp_path), "main", f"{tmp_path}/export/")
