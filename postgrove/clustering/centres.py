"""In-memory cluster centres and per-row distance computations."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from postgrove.functions.sparse import SparseRows, batch_udf
from postgrove.functions.vectors import VECTOR_TYPE

CENTRE_SCHEMA = f"prediction int, n_posts bigint, wss double, features {VECTOR_TYPE}"
ASSIGNMENT_FIELDS = "prediction:int, sq_distance:double"

# Distances within this tolerance are ties, resolved in favour of the lowest cluster ID.
TIE_TOLERANCE = 1e-9

# A squared distance below this fraction of the row's squared norm is floating-point noise.
NOISE_TOLERANCE = 1e-13

MAX_MODEL_BYTES = 2**30


def validate_model_size(dim: int, n_centres: int) -> None:
    """Raise ``ValueError`` if the model is too large to load in every task."""
    if 8 * dim * n_centres > MAX_MODEL_BYTES:
        raise ValueError(
            f"{n_centres} centres of {dim} buckets take more than {MAX_MODEL_BYTES} bytes;"
            " use fewer clusters or fewer features"
        )


def zero_below(value: Column, threshold: float = TIE_TOLERANCE) -> Column:
    """Replace values of magnitude below ``threshold`` with 0 to suppress floating-point noise."""
    return when(F.abs(value) < threshold, 0.0).otherwise(value)


def with_assignment(rows: DataFrame, assignment: Column) -> DataFrame:
    """Unpack an assignment struct into the ``prediction`` and ``sq_distance`` columns."""
    return rows.withColumns(
        {
            "prediction": assignment["prediction"],
            "sq_distance": zero_below(assignment["sq_distance"]),
        }
    )


def column_sq_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each column."""
    return np.einsum("ij,ij->j", matrix, matrix)


def scores_to_sq_distances(rows: SparseRows, scores: np.ndarray) -> np.ndarray:
    """Convert ``|c|^2 - 2 * dot(x, c)`` to the squared distance between row x and centre c."""
    distances = scores + rows.sq_norms
    return np.where(distances > NOISE_TOLERANCE * rows.sq_norms, distances, 0.0)


def _compute_centre_scores(rows: SparseRows, model: dict) -> np.ndarray:
    scores = rows.times(model["matrix"])
    scores *= -2
    scores += model["sq_norms"]
    return scores


def _argmin_with_tolerance(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    min_scores = scores.min(axis=1)
    return (
        np.argmax(scores <= (min_scores + TIE_TOLERANCE)[:, None], axis=1),
        min_scores,
    )


def nearest_column(rows: SparseRows, model: dict) -> np.ndarray:
    """Return the matrix column index of each row's nearest centre."""
    return _argmin_with_tolerance(_compute_centre_scores(rows, model))[0]


def _nearest_centre(rows: SparseRows, model: dict) -> dict:
    indices, min_scores = _argmin_with_tolerance(_compute_centre_scores(rows, model))
    return {
        "prediction": model["ids"][indices],
        "sq_distance": scores_to_sq_distances(rows, min_scores),
    }


def _lookup_cluster_indices(
    ids: np.ndarray, lookup_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(ids, lookup_ids).clip(max=len(ids) - 1)
    return indices, ids[indices] == lookup_ids


def _own_centre(rows: SparseRows, model: dict, own: np.ndarray) -> dict:
    indices, found = _lookup_cluster_indices(model["ids"], own)
    scores = model["sq_norms"][indices] - 2 * rows.times_own(model["matrix"], indices)
    return {
        "sq_distance": np.ma.array(scores_to_sq_distances(rows, scores), mask=~found)
    }


def _separation(rows: SparseRows, model: dict, own: np.ndarray) -> dict:
    # Mean squared distance to a cluster's rows = squared distance to their mean + their variance.
    scores = _compute_centre_scores(rows, model)
    scores += model["wss"] / model["sizes"]
    indices, found = _lookup_cluster_indices(model["ids"], own)
    size = model["sizes"][indices]
    within = scores_to_sq_distances(rows, scores[np.arange(len(rows)), indices])
    scores[found, indices[found]] = np.inf
    neighbour, min_scores = _argmin_with_tolerance(scores)
    return {
        "within": np.ma.array(
            within * size / np.maximum(size - 1, 1), mask=~found | (size == 1)
        ),
        "between": np.ma.array(
            scores_to_sq_distances(rows, min_scores), mask=np.isinf(min_scores)
        ),
        "neighbour": np.ma.array(model["ids"][neighbour], mask=np.isinf(min_scores)),
    }


@dataclass(frozen=True, eq=False)
class Centres:
    """A bucket-by-cluster centre ``matrix``, row counts and sums of squares, sorted by ``ids``."""

    ids: np.ndarray
    matrix: np.ndarray
    sizes: np.ndarray
    wss: np.ndarray

    @classmethod
    def at(cls, matrix: np.ndarray) -> Centres:
        """Create empty clusters centred on the columns of ``matrix``, with IDs starting at 0."""
        k = matrix.shape[1]
        return cls(np.arange(k), matrix, np.zeros(k), np.zeros(k))

    @classmethod
    def from_frame(cls, df: DataFrame) -> Centres:
        """Validate the model size, then collect centres from a DataFrame with ``CENTRE_SCHEMA``."""
        n_centres, dim = df.agg(count("*"), F.max("features.dim")).first()
        validate_model_size(dim or 0, n_centres)
        return cls.from_arrow(df.toArrow(), dim or 0)

    @classmethod
    def from_arrow(cls, table: pa.Table, dim: int) -> Centres:
        """Build centres from an Arrow table with ``CENTRE_SCHEMA``."""
        table = table.sort_by("prediction")
        matrix = SparseRows.from_arrow(table["features"].combine_chunks()).as_columns(
            dim
        )
        ids, sizes, wss = (
            table[name].to_numpy() for name in ("prediction", "n_posts", "wss")
        )
        return cls(ids, matrix, sizes, wss)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with ``CENTRE_SCHEMA`` and one row per centre."""
        columns = {
            "prediction": self.ids,
            "n_posts": self.sizes,
            "wss": self.wss,
            "features": SparseRows.from_columns(self.matrix).to_arrow(self.dim),
        }
        return spark.createDataFrame(pa.table(columns), CENTRE_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the centres as a Parquet table."""
        self.to_frame(spark).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Centres:
        """Read centres written by ``save``."""
        return cls.from_frame(spark.read.schema(CENTRE_SCHEMA).parquet(path))

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, columns: slice | np.ndarray | list[int]) -> Centres:
        return Centres(
            self.ids[columns],
            self.matrix[:, columns],
            self.sizes[columns],
            self.wss[columns],
        )

    @property
    def dim(self) -> int:
        """The feature dimension (number of hash buckets)."""
        return self.matrix.shape[0]

    def total_ss(self) -> float:
        """Return the sum of squared distances from all rows to the global mean."""
        global_mean = self.matrix @ (self.sizes / max(self.sizes.sum(), 1))
        return float(
            self.wss.sum()
            + self.sizes @ column_sq_norms(self.matrix - global_mean[:, None])
        )

    def arrays(self) -> dict[str, np.ndarray]:
        """Return the model arrays to broadcast to executors."""
        return {
            "ids": self.ids.astype(np.int32),
            "matrix": np.ascontiguousarray(self.matrix),
            "sq_norms": column_sq_norms(self.matrix),
            "sizes": self.sizes,
            "wss": self.wss,
        }

    @cached_property
    def predict(self) -> Callable[..., Column]:
        """``predict(features)``: the nearest centre's ``prediction`` and ``sq_distance``."""
        return batch_udf(_nearest_centre, self.arrays(), self.dim, ASSIGNMENT_FIELDS)

    @cached_property
    def own_centre(self) -> Callable[..., Column]:
        """``own_centre(features, prediction)``: the ``sq_distance`` to that centre, if present."""
        return batch_udf(_own_centre, self.arrays(), self.dim, "sq_distance:double")

    @cached_property
    def separation(self) -> Callable[..., Column]:
        """``separation(features, prediction)``: mean squared distances for silhouette scoring.

        ``within`` is measured to the other rows in the assigned cluster, and ``between`` to the
        rows in the nearest other cluster, ``neighbour``. Each is null if there are no such rows.
        The centres must be the means of non-empty clusters.
        """
        fields = "within:double, between:double, neighbour:int"
        return batch_udf(_separation, self.arrays(), self.dim, fields)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Assign each row to its nearest centre, adding ``prediction`` and ``sq_distance``."""
        return with_assignment(rows, self.predict("features"))
