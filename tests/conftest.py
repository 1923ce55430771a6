import os
from functools import cache

import pytest
from pyspark.sql import SparkSession
from placewright.storage import materialise
from tests.support.rows import collect_records, make_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def run(spark, data_dir):
    """Return a function that runs a query on the test tables and caches the collected rows."""
    return cache(lambda query: collect_records(query(spark, data_dir)))


@pytest.fixture
def stored_rows(monkeypatch):
    """Return a function that patches modules to record each materialised table's row count in a list."""

    def track_row_counts(*modules):
        def materialise_and_count(df):
            materialised_df = materialise(df)
            row_counts.append(materialised_df.count())
            return materialised_df

        row_counts = []
        for module in modules:
            monkeypatch.setattr(module, "materialise", materialise_and_count)
        return row_counts

    return track_row_counts
