"""Fixtures shared by all tests."""

import pytest

from starloom.storage.warehouse import Warehouse
from tests.awkward_sources import generate_edge_case_tables, write_tables
from tests.support import NO_BROADCASTS, build_local_session, get_sample_dir, settings


@pytest.fixture(scope="session")
def spark():
    return build_local_session()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to simulate production-sized tables."""
    with settings(spark, NO_BROADCASTS):
        yield


@pytest.fixture
def sample():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward"])
def source_dir(request):
    """Run a test on the sample tables, then on skewed edge-case tables with broadcast joins disabled."""
    if request.param == "sample":
        return get_sample_dir("sf0.01")
    request.getfixturevalue("without_broadcasts")
    return request.getfixturevalue("awkward_dir")
