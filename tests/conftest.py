"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from postgrove.plans import inputs
from postgrove.runtime import BROADCAST_LIMIT_SETTING
from postgrove.sources.tables import SCHEMAS, table_path
from tests.odd_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        # A half-hour UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.driver.memory": "3g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root():
    """Return the root folder of the sample tables at all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(sample_root, tmp_path_factory):
    """Return a folder containing the smallest sample tables with edge-case rows appended."""
    source_dir = sample_root / "sf0.001"
    output_dir = str(tmp_path_factory.mktemp("tables"))
    for name, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(table_path(source_dir, name))
        records = [dict(zip(sample.column_names, row)) for row in rows]
        edge_cases = pa.Table.from_pylist(records, sample.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), table_path(output_dir, name)
        )
    return output_dir


@pytest.fixture(scope="session")
def duck(data_dir):
    """Yield a DuckDB connection with a view for every table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    yield connection
    connection.close()


@pytest.fixture(scope="session")
def cleaner(spark, data_dir):
    return inputs.load_cleaner(spark, data_dir)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark setting for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable broadcasts and partition coalescing to exercise the large-table code paths."""
    configure(BROADCAST_LIMIT_SETTING, "1")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
