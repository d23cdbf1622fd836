"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import chdir

import pytest

from tests.fleets import write_dirty_fleet, write_empty_fleet
from tests.support import force_small_slices, force_large_table_paths
from wearwatch.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # This zone has a DST transition on the data's last day, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Start outside the repository so Python workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("home")):
        session = local_session(4, spark_conf)
    yield session
    session.stop()


def get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_fleet() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def fleet() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_fleet(tmp_path_factory) -> str:
    return write_dirty_fleet(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_fleet(tmp_path_factory) -> str:
    return write_empty_fleet(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["fleet", "awkward_fleet"])
def any_fleet(request) -> str:
    """Provide the sample fleet, then the dirty fleet with the large-table code paths forced."""
    if request.param == "awkward_fleet":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(request.param)


@pytest.fixture
def thin_slices(monkeypatch):
    force_small_slices(monkeypatch)


@pytest.fixture
def as_if_huge(monkeypatch):
    force_large_table_paths(monkeypatch)
