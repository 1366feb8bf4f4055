"""Shared fixtures for the Spark session and test archives."""

from __future__ import annotations

import pytest

from curbline.session import build_session
from tests.awkward import write_edge_case_archive
from tests.comparison import get_sample_archive_path
from tests.town import write_town_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST, to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("curbline tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def setting(spark):
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the sample archive at the smallest scale factor that can train a useful model."""
    return get_sample_archive_path("sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_edge_case_archive(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def town(spark, tmp_path_factory) -> str:
    return write_town_archive(tmp_path_factory.mktemp("town"))


@pytest.fixture(params=["sample", "town"])
def learnable(request) -> str:
    """Return an archive on which a model must outperform a constant baseline."""
    return request.getfixturevalue(request.param)
