"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql.types import StructType

from bindery.schemas import FEED_SCHEMAS
from bindery.session import session_builder
from bindery.sinks.tables import Warehouse
from bindery.sources.literals import create_literal_df
from tests.awkward import generate_edge_case_tables, write_tables
from tests.raw_files import write_raw_feeds

# Each example runs a Spark job, so property-based tests use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": 8,
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": False,
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
    }
    # Retry failed tasks, as a cluster would.
    session = (
        session_builder("tests")
        .master("local[*,2]")
        .config(map=spark_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(data_root, tmp_path_factory):
    return {
        "sample": str(data_root / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="session")
def raw_dir(data_root, tmp_path_factory):
    """Write the smallest sample dataset as raw feed files."""
    return write_raw_feeds(data_root / "sf0.001", tmp_path_factory.mktemp("raw"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


@pytest.fixture
def frame(spark):
    """Build a DataFrame from a DDL schema and tuples."""
    return lambda schema, *rows: create_literal_df(
        spark, StructType.fromDDL(schema), rows
    )


@pytest.fixture
def feed(spark):
    """Build a feed DataFrame from dicts. Missing fields are null and missing IDs are numbered from 1."""

    def build_feed(name, *rows):
        columns = FEED_SCHEMAS[name].names
        default_ids = [
            {columns[0]: n} if columns[0].endswith("_id") else {}
            for n in range(1, len(rows) + 1)
        ]
        records = [
            tuple(map((defaults | row).get, columns))
            for defaults, row in zip(default_ids, rows)
        ]
        return create_literal_df(spark, FEED_SCHEMAS[name], records)

    return build_feed


@pytest.fixture
def feeds(feed):
    """Build all feeds from lists of dicts. Omitted feeds are empty."""
    return lambda **tables: lambda name: feed(name, *tables.get(name, ()))


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)
