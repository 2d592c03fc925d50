import os
from contextlib import ExitStack
from datetime import date

import pytest

from gaugebook import Warehouse, build_session
from gaugebook.schema import DIM_ASSET, DIM_DATE, DIM_FIELD
from gaugebook.session import changed_settings
from gaugebook.sources.dataset import table_path
from tests.awkward_data import generate_edge_case_tables
from tests.rows import asset, calendar_day, write_data_set


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session that retries a failed task once and uses a DST time zone to expose time zone dependencies."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Edmonton",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data sets.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_set(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_set(
        tmp_path_factory.mktemp("empty"),
        {table: [] for table in generate_edge_case_tables()},
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture(scope="session")
def dimensions_dir(tmp_path_factory):
    tables = {
        DIM_FIELD: [(1, "North", "Basin", "AB", "Acme")],
        DIM_ASSET: [
            asset(1),
            asset(2),
            asset(3, "C-3", "COMPRESSOR", status="INACTIVE"),
        ],
        DIM_DATE: [calendar_day(date(2026, 1, day)) for day in range(1, 6)],
    }
    return write_data_set(tmp_path_factory.mktemp("dimensions"), tables)


@pytest.fixture
def mart(warehouse, dimensions_dir):
    """Return a warehouse with wells W-1 and W-2, inactive compressor C-3, and dates from 1 to 5 January 2026."""
    with warehouse.transaction():
        for table in (DIM_FIELD, DIM_ASSET, DIM_DATE):
            warehouse.attach(table, table_path(dimensions_dir, table))
    return warehouse


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))
