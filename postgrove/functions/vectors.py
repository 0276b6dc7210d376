"""Sparse feature vectors as plain structs.

Feature tables store ``struct<dim, indices, weights>`` rather than MLlib's vector type, so that
SQL and other Parquet readers can query the fields. These expressions convert between the two.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    inline,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    unwrap_udt,
)

from postgrove.functions.arrays import array_sum, bind

VECTOR_TYPE = "struct<dim:int,indices:array<int>,weights:array<double>>"

# Type tag that marks a serialized MLlib vector as sparse.
_ML_SPARSE = 0


def vector(dim: Column, indices: Column, weights: Column) -> Column:
    """Build a vector from its dimension, ascending bucket indices and their weights."""
    return struct(dim, indices, weights).cast(VECTOR_TYPE)


def entries(features: Column) -> Column:
    """Explode a vector into one ``bucket, weight`` row per stored entry."""
    return inline(
        arrays_zip(
            features["indices"].alias("bucket"), features["weights"].alias("weight")
        )
    )


def l2_normalize(features: Column) -> Column:
    """Scale a nonzero vector to unit L2 norm."""
    weights = features["weights"]
    l2_norm = sqrt(array_sum(transform(weights, lambda weight: weight * weight)))
    scaled = bind(
        l2_norm, lambda norm: transform(weights, lambda weight: weight / norm)
    )
    return vector(features["dim"], features["indices"], scaled)


def from_ml(ml_vector: Column) -> Column:
    """Convert a sparse or dense MLlib vector to a vector struct."""
    ml_struct = unwrap_udt(ml_vector)
    values = ml_struct["values"]
    return vector(
        coalesce(ml_struct["size"], size(values)),
        coalesce(ml_struct["indices"], sequence(lit(0), size(values) - 1)),
        values,
    )


def to_ml(features: Column) -> Column:
    """Convert a vector struct to a sparse MLlib vector.

    Spark cannot cast to ``VectorUDT``, so the Arrow batch is rewrapped without copying values.
    """

    def as_ml_vector(vectors: pa.Array) -> pa.Array:
        type_tags = pa.repeat(pa.scalar(_ML_SPARSE, pa.int8()), len(vectors))
        fields = ["type", "size", "indices", "values"]
        return pa.StructArray.from_arrays([type_tags, *vectors.flatten()], fields)

    return arrow_udf(as_ml_vector, VectorUDT())(features)


def to_dense(features: Column) -> Column:
    """Convert a vector struct to a dense array with one value per bucket."""
    return vector_to_array(to_ml(features))
