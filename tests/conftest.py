import os

import pytest
from pyspark.sql import DataFrameWriter

from tests import edge_rows
from tests.builders import ALL_TABLES, build_arrow_table, write_tables
from tests.comparison import get_formatted_plan
from trackyard.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST to expose any step that treats a timezone-naive timestamp as local time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def edge_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("edge"), **edge_rows.TABLES)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in ALL_TABLES}
    )


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame with a table's schema from dicts of only the relevant columns."""
    return lambda table, rows: spark.createDataFrame(
        build_arrow_table(table, rows), table.ddl
    )


@pytest.fixture
def settings(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable shuffle partition coalescing and automatic broadcast joins to mimic execution on large data."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Return a list that captures the query plan of every DataFrame written during the test."""
    plans = []

    def with_plan_capture(write):
        def record_and_write(writer, *args):
            plans.append(get_formatted_plan(writer._df))
            write(writer, *args)

        return record_and_write

    for method in ("save", "parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    return plans


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")
