"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postgrove.llm.text import slices
from postgrove.operators.joins import broadcast_if_small
from postgrove.runtime import materialize


def sanitize_text(column: str) -> Column:
    """Cast to string, replacing null with an empty string and malformed UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def uniform_hash(*columns: Column | str) -> Column:
    """Hash columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def with_computed_columns(
    df: DataFrame,
    column: str,
    compute: Callable[..., Sequence],
    schema: str,
    *extra_columns: Column,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``compute(texts, *extra_columns)`` on small batches.

    There is no shuffle, and only the specified columns are sent to Python. Existing columns with
    the output names are replaced.
    """
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct))

    def annotate_batch(texts: pa.Array, *arrays: pa.Array) -> pa.Array:
        outputs, offset = [], 0
        for chunk in slices(texts):
            extra_args = (
                array.slice(offset, len(chunk)).to_numpy() for array in arrays
            )
            columns = [
                pa.array(v, f.type) for v, f in zip(compute(chunk, *extra_args), fields)
            ]
            outputs.append(pa.StructArray.from_arrays(columns, fields=fields))
            offset += len(chunk)
        return pa.concat_arrays(outputs)

    result = arrow_udf(annotate_batch, struct)(sanitize_text(column), *extra_columns)
    # Wrap the UDF in a generator so a downstream filter on its output can't evaluate it twice.
    return df.drop(*struct.names).select("*", inline(F.array(result)))


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as the lookup side of a join, which has few rows per key.

    It is broadcast if its measured size is within the limit. Otherwise both sides are shuffled, and
    since neither comes directly from an aggregation, adaptive query execution can split hot keys.
    """
    return broadcast_if_small(materialize(df))


def join_results(df: DataFrame, results: DataFrame, join_key: str) -> DataFrame:
    """Left-join ``results`` (one row per key), replacing existing columns with the same names."""
    result_columns = [name for name in results.columns if name != join_key]
    return df.drop(*result_columns).join(results, join_key, "left")
