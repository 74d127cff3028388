import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfmark-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="shelfmark-test-")


def rows(df, *cols):
    """Collected rows as sorted tuples (optionally of some columns)."""
    if cols:
        df = df.select(*cols)
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="session")
def fixture_source(spark, tmp_path_factory):
    from tests.fixture import write_fixture

    return write_fixture(spark, str(tmp_path_factory.mktemp("raw")))


@pytest.fixture(scope="session")
def fixture_wh(spark, fixture_source, tmp_path_factory):
    from shelfmark.plans.warehouse import Warehouse

    return Warehouse.for_sources(spark, fixture_source, root=str(tmp_path_factory.mktemp("wh")))
