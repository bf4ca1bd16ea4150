import os
from pathlib import Path

import pytest

from packhouse.plans.workspace import Workspace
from packhouse.runtime import create_local_session
from packhouse.sources.tables import Tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(cores=4, memory="4g", partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    # Use a DST time zone far from UTC: results must not depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def make_workspace(spark, tmp_path):
    """Return a factory that builds a workspace whose input tables contain only the given rows."""

    def factory(**rows_by_table):
        input_dir = write_tables(tmp_path / "inputs", **rows_by_table)
        return Workspace(Tables(spark, input_dir), str(tmp_path / "archive"))

    return factory
