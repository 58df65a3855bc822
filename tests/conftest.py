import os

import pytest

from gamekin.session import build_session, settings_applied
from tests.awkward import make_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, write_tables
from tests.worked_example import build_example_catalogue


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic catalogue of about a thousand games."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def larger_dir():
    """Return the path to a dataset ten times the sample size, for models that need more data."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    with settings_applied(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def catalogue(spark):
    return build_example_catalogue(spark)
