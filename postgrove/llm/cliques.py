"""Detect cliques of mutually similar vectors without pairwise comparisons.

By the triangle inequality, two vectors within half the threshold angle of a centre are within the
threshold of each other. This optimization does not affect results; it replaces the quadratic
comparison of a large group of near-duplicates with a count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, desc, lit, size

from postgrove.llm.text import offsets_from_sizes
from postgrove.operators.array_sums import sum_arrays
from postgrove.runtime import materialize

NO_CLIQUE = -1
# Compute centres for at most this many of the largest hot buckets; the rest are compared pairwise.
MAX_CENTRES = 1024
ROUNDING_TOLERANCE = 1e-9


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by exact powers of two to prevent overflow."""
    matrix = pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def unit_vectors_by_dim(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and unit vectors."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        matrix = to_scaled_matrix(vectors.take(indices))
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def with_cliques(
    df: DataFrame, bucket: Column, size_threshold: int, min_cosine: float
) -> DataFrame:
    """Add a ``clique`` id per ``vector``; all pairs in a clique meet the ``min_cosine`` threshold.

    Clique centres are the mean directions of buckets with more than ``size_threshold`` rows.
    """
    if not (
        centres := _compute_hot_bucket_centres(
            df.select("vector", bucket.alias("bucket")), size_threshold
        )
    ):
        return df.withColumn("clique", lit(NO_CLIQUE))
    min_centre_cosine = math.cos(math.acos(min_cosine) / 2) + ROUNDING_TOLERANCE

    def assign_cliques(vectors: pa.Array) -> pa.Array:
        clique_ids = np.full(len(vectors), NO_CLIQUE, np.int32)
        for indices, unit_vectors in unit_vectors_by_dim(vectors):
            for clique_id, centre in reversed(list(enumerate(centres))):
                if len(centre) == unit_vectors.shape[1]:
                    clique_ids[
                        indices[
                            unit_vectors @ centre
                            > min_centre_cosine * np.linalg.norm(centre)
                        ]
                    ] = clique_id
        return pa.array(clique_ids)

    return materialize(
        df.withColumn("clique", arrow_udf(assign_cliques, "int")("vector"))
    )


def _compute_hot_bucket_centres(df: DataFrame, size_threshold: int) -> list[np.ndarray]:
    """Return the sum of the unit vectors in each hot bucket, largest bucket first."""
    bucket_stats = df.groupBy("bucket").agg(
        count("*").alias("n"), F.max(size("vector"))
    )
    hot_buckets = (
        bucket_stats.where(col("n") > size_threshold)
        .orderBy(desc("n"), "bucket")
        .take(MAX_CENTRES)
    )
    if not hot_buckets:
        return []
    buckets, _, dims = zip(*hot_buckets)
    offsets = offsets_from_sizes(dims)
    bucket_slices = dict(zip(buckets, map(slice, offsets, offsets[1:])))

    def accumulate_batch(batch: pa.RecordBatch, acc: np.ndarray) -> None:
        for indices, unit_vectors in unit_vectors_by_dim(batch["vector"]):
            row_buckets = batch["bucket"].to_numpy()[indices]
            for bucket in np.unique(row_buckets).tolist():
                acc[bucket_slices[bucket]] += unit_vectors[row_buckets == bucket].sum(
                    axis=0
                )

    sums = sum_arrays(
        df.where(col("bucket").isin(*buckets)), accumulate_batch, int(offsets[-1])
    )
    return np.split(sums, offsets[1:-1])
