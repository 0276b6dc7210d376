"""Fixtures for the training-data operator tests."""

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@pytest.fixture(scope="session")
def table(spark):
    """Return a DataFrame factory whose default columns are ``doc_id`` and ``text``."""

    def create_df(rows, schema="doc_id bigint, text string"):
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))

    return create_df


@pytest.fixture(scope="session")
def sample_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def plan_of():
    """Return a function that renders a DataFrame's physical plan as a string."""
    return lambda df: df._jdf.queryExecution().executedPlan().toString()
