"""Arithmetic on one Arrow batch of sparse vectors, for the step SQL lacks: vector times matrix."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Matrix cells gathered at a time: few enough to stay in the processor's cache.
GATHERED_CELLS = 2**16


class SparseRows:
    """A batch of vectors: every row's number of entries, then all buckets and weights in a row."""

    def __init__(
        self, lengths: np.ndarray, buckets: np.ndarray, weights: np.ndarray
    ) -> None:
        self.lengths = lengths
        self.buckets = buckets.astype(np.intp)
        self.weights = weights
        self.row_of_entry = np.repeat(np.arange(len(lengths)), lengths)

    @classmethod
    def from_arrow(cls, vectors: pa.StructArray) -> SparseRows:
        """View a batch of the ``features`` column."""
        indices = vectors.field("indices")
        weights = vectors.field("weights")
        parts = indices.value_lengths(), indices.flatten(), weights.flatten()
        return cls(*(part.to_numpy() for part in parts))

    @classmethod
    def from_columns(cls, matrix: np.ndarray) -> SparseRows:
        """The columns of a dense matrix, without their zeros."""
        columns, buckets = np.nonzero(matrix.T)
        lengths = np.bincount(columns, minlength=matrix.shape[1])
        return cls(lengths, buckets, matrix[buckets, columns])

    def __len__(self) -> int:
        return len(self.lengths)

    def to_arrow(self, dim: int) -> pa.StructArray:
        """The vectors as a batch of the ``features`` column."""
        offsets = np.concatenate([[0], np.cumsum(self.lengths)])
        lists = [
            pa.ListArray.from_arrays(offsets, part)
            for part in (self.buckets, self.weights)
        ]
        fields = ["dim", "indices", "weights"]
        return pa.StructArray.from_arrays([np.full(len(self), dim), *lists], fields)

    def as_columns(self, dim: int) -> np.ndarray:
        """The vectors as the columns of a dense matrix with ``dim`` buckets."""
        matrix = np.zeros((dim, len(self)))
        matrix[self.buckets, self.row_of_entry] = self.weights
        return matrix

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Add up one value per entry into one per row."""
        return np.bincount(self.row_of_entry, values, len(self)).astype(
            float, copy=False
        )

    @cached_property
    def sq_norms(self) -> np.ndarray:
        """Every row's squared length."""
        return self.row_sums(self.weights**2)

    @cached_property
    def by_length(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows of equal length with their buckets and weights as two-dimensional arrays."""
        rows = np.argsort(self.lengths, kind="stable")
        entries = slice(None)
        lengths = self.lengths[rows]
        ends = np.cumsum(lengths)
        if not np.array_equal(lengths, self.lengths):
            entries = np.repeat(
                np.cumsum(self.lengths)[rows] - ends, lengths
            ) + np.arange(ends[-1])
        parts = (self.buckets[entries], self.weights[entries])
        rectangles = []
        for first, end in pairwise(
            [*np.flatnonzero(np.diff(lengths, prepend=0)), len(rows)]
        ):
            own, shape = slice(ends[first] - lengths[first], ends[end - 1]), (
                end - first,
                -1,
            )
            rectangles.append(
                (rows[first:end], *(part[own].reshape(shape) for part in parts))
            )
        return rectangles

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """The dot product of every row with every column of a bucket-by-column matrix."""
        products = np.zeros((len(self), matrix.shape[1]))
        for rows, buckets, weights in self.by_length:
            step = max(1, GATHERED_CELLS // (buckets.shape[1] * matrix.shape[1]))
            for start in range(0, len(rows), step):
                part = slice(start, start + step)
                gathered = matrix.take(buckets[part], axis=0)
                products[rows[part]] = (weights[part, None, :] @ gathered)[:, 0]
        return products

    def times_own(self, matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """The dot product of every row with the one matrix column named for it."""
        return self.row_sums(
            self.weights * matrix[self.buckets, columns[self.row_of_entry]]
        )


def batch_udf(
    measure: Callable[..., dict[str, np.ndarray]], model: object, dim: int, fields: str
) -> Callable[..., Column]:
    """Turn ``measure(rows, model, *other_columns)`` into a function of a vector column.

    ``model`` is broadcast once. The arrays that ``measure`` returns become a struct with the
    given ``fields``, in which masked values are null.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    def run(vectors: pa.Array, *others: pa.Array) -> pa.Array:
        if np.any(vectors.field("dim").to_numpy() != dim):
            raise ValueError(f"the model was made for vectors of {dim} buckets")
        columns = (column.to_numpy() for column in others)
        result = measure(SparseRows.from_arrow(vectors), shared.value, *columns)
        return pa.StructArray.from_arrays(
            [pa.array(v) for v in result.values()], list(result)
        )

    run.__name__ = measure.__name__.lstrip("_")
    return arrow_udf(run, f"struct<{fields}>")
