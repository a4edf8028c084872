"""Shared fixtures for the Spark session and test data."""

import pytest

from tests.odd_archive import write_edge_case_archive
from tests.support import get_sample_dir, start_session
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory)


@pytest.fixture(scope="session")
def sample_archive() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory) -> str:
    return write_edge_case_archive(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "shop")
