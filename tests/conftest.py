import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shoptrail.session import STARTUP
from tests.odd_shop import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(map=STARTUP)
        .config("spark.ui.showConsoleProgress", "false")
        # Some tests sum row metrics across stages, so Spark must retain every stage. Task details are not needed.
        .config("spark.ui.retainedStages", "1000000")
        .config("spark.ui.retainedTasks", "1")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        # Use a half-hour offset with daylight saving time to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_shop(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd-shop"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty-shop"))


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")
