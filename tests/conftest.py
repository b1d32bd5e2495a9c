"""Shared fixtures for the local Spark session and the test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import awkward_data
from tests.support import session_setting
from tillhouse.operators.joins import BROADCAST_LIMIT_SETTING, SKEW_THRESHOLD_SETTING
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """The folder that holds the sample tables at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_data.write(
        tmp_path_factory.mktemp("awkward"), awkward_data.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward_data.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house [1]"))


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcasting and lower the skew threshold to exercise shuffle and skew joins."""
    with (
        session_setting(spark, BROADCAST_LIMIT_SETTING, "-1"),
        session_setting(spark, SKEW_THRESHOLD_SETTING, "5"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    """Run the test once per join strategy."""
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")
