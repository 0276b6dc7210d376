"""PCA on sparse vectors, for visualizing clusters in two dimensions.

MLlib's PCA builds the dense covariance matrix in every task, half a gigabyte at 8,192 buckets. Here
each pass only computes its product with a few directions, and centring is applied after
aggregation, so rows stay sparse. The directions are refined by restarted block Lanczos iterations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from postgrove import defaults
from postgrove.clustering.centres import validate_model_size
from postgrove.clustering.passes import VectorCache
from postgrove.functions.sparse import SparseRows, batch_udf

AXES = ("x", "y")
# Number of basis vectors added per pass, and number retained between passes.
NEW_DIRECTIONS, KEPT_DIRECTIONS = 8, 32
# An axis has converged once its eigenvector residual is within this fraction of its variance.
TOLERANCE = 1e-4
# A variance below this fraction of the rows' mean squared magnitude is floating-point noise.
NOISE_TOLERANCE = 1e-12


def _accumulate_products(
    rows: SparseRows, directions: np.ndarray, cells: np.ndarray
) -> None:
    """Accumulate ``X.T @ X @ directions``, the sum of the rows X, and the row count."""
    projections = np.column_stack([rows.times(directions), np.ones(len(rows))])
    for sums, factors in zip(
        cells[:-1].reshape(projections.shape[1], -1), projections.T
    ):
        np.add.at(sums, rows.buckets, rows.weights * factors[rows.row_of_entry])
    cells[-1] += len(rows)


def _coordinates(rows: SparseRows, model: dict) -> dict:
    return {
        name: rows.row_sums(rows.weights * axis[rows.buckets]) - origin
        for name, axis, origin in zip(AXES, model["axes"], model["origins"])
    }


@dataclass(frozen=True, eq=False)
class PcaProjection:
    """The feature ``mean`` and the top two principal ``axes``, stored as unit-norm rows."""

    mean: np.ndarray
    axes: np.ndarray

    def transform(self, rows: DataFrame) -> DataFrame:
        """Centre each row and add its projected coordinates ``x`` and ``y``."""
        model = {"axes": self.axes, "origins": self.axes @ self.mean}
        coords = batch_udf(_coordinates, model, len(self.mean), "x:double, y:double")(
            "features"
        )
        return rows.withColumns({name: coords[name] for name in AXES})


def fit_pca(rows: DataFrame, seed: int = defaults.SEED) -> PcaProjection:
    """Fit the first two principal components of ``features``, with centring but no scaling."""
    with VectorCache(rows) as cache:
        validate_model_size(cache.dim, NEW_DIRECTIONS + KEPT_DIRECTIONS)
        basis = cov_products = np.zeros((cache.dim, 0))
        residuals = np.random.default_rng(seed).standard_normal(
            (cache.dim, NEW_DIRECTIONS)
        )
        while True:
            new_basis = np.linalg.qr(np.hstack([basis, residuals]))[0][
                :, basis.shape[1] :
            ]
            mean, new_products = _multiply_covariance(
                cache, np.ascontiguousarray(new_basis)
            )
            basis, cov_products = np.hstack([basis, new_basis]), np.hstack(
                [cov_products, new_products]
            )
            variances, eigvecs = np.linalg.eigh(basis.T @ cov_products)
            variances, eigvecs = (
                variances[::-1][:KEPT_DIRECTIONS],
                eigvecs[:, ::-1][:, :KEPT_DIRECTIONS],
            )
            basis, cov_products = basis @ eigvecs, cov_products @ eigvecs
            residuals = (cov_products - basis * variances)[:, :NEW_DIRECTIONS]
            tolerances = TOLERANCE * variances[:2] + NOISE_TOLERANCE * (
                mean @ mean + variances[0]
            )
            converged = np.linalg.norm(residuals[:, :2], axis=0) <= tolerances
            if converged.all() or len(variances) == cache.dim:
                return PcaProjection(
                    mean, np.vstack([basis.T, np.zeros(cache.dim)])[:2]
                )


def _multiply_covariance(
    cache: VectorCache, directions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and ``covariance @ directions`` in one pass."""
    width = directions.shape[1] + 1
    sums = cache.total(_accumulate_products, directions, width * cache.dim + 1, width)
    *products, mean = sums[:-1].reshape(width, -1) / max(sums[-1], 1)
    return mean, np.column_stack(products) - np.outer(mean, mean @ directions)
