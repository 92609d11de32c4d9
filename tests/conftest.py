import os
from pathlib import Path

import pytest

from broadsheet.session import build_session
from broadsheet.sources.lake import Lake
from tests import awkward
from tests.helpers import write_snapshot

DEFAULT_SNAPSHOTS = ["sf0.01", "awkward", "empty"]


def pytest_addoption(parser):
    parser.addoption(
        "--snapshot",
        action="append",
        help="check the plans on 'awkward', 'empty' or a folder under TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "folder" in metafunc.fixturenames:
        snapshot_names = (
            metafunc.config.getoption("snapshot", None) or DEFAULT_SNAPSHOTS
        )
        metafunc.parametrize("folder", snapshot_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Use four threads and retry a failed task once.
        "local[4,2]",
        {
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folder(request, data_dir, tmp_path_factory) -> str:
    """Return the path of a snapshot under TEST_DATA_DIR, or of a generated edge-case or empty snapshot."""
    builders = {"awkward": awkward.tables, "empty": dict}
    if request.param in builders:
        return write_snapshot(
            tmp_path_factory.mktemp(request.param), **builders[request.param]()
        )
    return str(data_dir / request.param)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "the lake"))
