import os

import pytest

from pacewright.operators.skew import BROADCAST_BYTES_SETTING, SHARD_ROWS_SETTING
from pacewright.session import create_local_session
from pacewright.sources.folders import Folder
from tests.made_up import generate_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.brute_force", "tests.comparison")


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST transitions: results must not depend on the session time zone.
    session = create_local_session(
        "*", {"spark.sql.session.timeZone": "America/New_York"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def one_day_dir(tmp_path_factory):
    """Write the edge-case tables with a single plan day to keep histories short."""
    tables = generate_edge_case_tables(seed=2)
    tables["delivery_plan"] = [
        row for row in tables["delivery_plan"] if "20241031" in row
    ]
    return write_tables(tmp_path_factory.mktemp("one_day"), **tables)


@pytest.fixture
def folder(spark, tmp_path):
    """Return an empty state folder."""
    return Folder(spark, tmp_path / "state")


@pytest.fixture
def tiny_shards(spark):
    """Disable lookup broadcasts and treat any key with more than a few rows as a hot key."""
    settings = {BROADCAST_BYTES_SETTING: "-1", SHARD_ROWS_SETTING: "25"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
