import os

import pytest
from pyspark.sql import SparkSession

from spindlecast.sources.workspace import configure_shared_folder
from tests.odd_fleet import write_edge_case_fleet


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure_shared_folder(session)
    return session


@pytest.fixture(scope="session")
def tables_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def fleet(tables_root):
    """A table folder with about two thousand drives."""
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture(scope="session")
def large_fleet(tables_root):
    """A table folder with enough data to trigger sketch compression and to train a model."""
    return os.path.join(tables_root, "sf0.1")


@pytest.fixture(scope="session")
def empty_fleet(tmp_path_factory):
    """A table folder whose tables have no rows."""
    folder = tmp_path_factory.mktemp("empty-fleet")
    write_edge_case_fleet(folder, empty=True)
    return str(folder)


@pytest.fixture(scope="session")
def odd_fleet(tmp_path_factory):
    """A small table folder of edge cases: nulls, ties, duplicates and malformed text."""
    folder = tmp_path_factory.mktemp("odd-fleet")
    write_edge_case_fleet(folder)
    return str(folder)
