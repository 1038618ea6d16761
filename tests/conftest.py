from collections.abc import Iterator
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from tabloom.session import build_session
from tests.awkward import write_edge_case_tables
from tests.support import sample_dir

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.driver.memory": "6g",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A SparkSession started in an empty directory so that, as on a cluster, workers cannot import the package."""
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to the smallest sample tables, with skew and edge cases added and rows shuffled across several files."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(sample_dir("sf0.001"), tables_dir)
    return str(tables_dir)


@pytest.fixture
def workspace(tmp_path) -> str:
    return str(tmp_path / "workspace")
