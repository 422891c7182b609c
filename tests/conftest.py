import os

import pytest

from tests.maps import generate_dirty_map
from tests.support import write_map
from wayfold.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session on all cores that retries a failed task once, to mimic a cluster."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.sql.crossJoin.enabled": "false",
            # Use a zone with DST to check that no result depends on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def city_dir():
    """A realistic map of about 16,000 nodes."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """A small map consisting mostly of dirty and edge-case rows."""
    return write_map(tmp_path_factory.mktemp("messy"), **generate_dirty_map(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_map(tmp_path_factory.mktemp("empty"))
