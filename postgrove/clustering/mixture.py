"""Soft clustering with a Gaussian mixture over the full feature space.

Posts are L2-normalized so that they cluster by topic rather than length. Covariances are diagonal,
which reduces a pass to two sparse matrix products. MLlib's estimator isn't used because it stores
full covariance matrices, which is infeasible for thousands of buckets, and has no variance floor,
so a component collapses onto the duplicates of one popular post.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from postgrove import defaults
from postgrove.clustering.centres import validate_model_size
from postgrove.clustering.kmeans import fit_unit_kmeans
from postgrove.clustering.passes import VectorCache
from postgrove.functions.sparse import SparseRows, batch_udf

# The fit has converged once the mean log-likelihood changes by less than this.
TOLERANCE = 1e-3


def variance_floor(dim: int) -> float:
    """Return the additive variance regularizer: the variance of isotropic unit vectors."""
    return 1 / dim


def _normalize_and_square(rows: SparseRows) -> tuple[SparseRows, SparseRows]:
    """Return the L2-normalized rows and their element-wise squares."""
    normalized = (
        rows.weights
        / np.sqrt(np.where(rows.sq_norms > 0, rows.sq_norms, 1))[rows.row_of_entry]
    )
    points, squares = (
        SparseRows(rows.lengths, rows.buckets, normalized**power) for power in (1, 2)
    )
    return points, squares


def _compute_responsibilities(
    rows: SparseRows, model: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's posterior component probabilities and log-likelihood."""
    points, squares = _normalize_and_square(rows)
    log_densities = points.times(model["linear"]) + squares.times(model["square"])
    log_densities += model["at_zero"]
    log_likelihoods = np.logaddexp.reduce(log_densities, axis=1)
    return np.exp(log_densities - log_likelihoods[:, None]), log_likelihoods


def _accumulate_moments(rows: SparseRows, model: dict, cells: np.ndarray) -> None:
    """Accumulate per-component weighted sums, sums of squares and sizes, and the log-likelihood."""
    responsibilities, log_likelihoods = _compute_responsibilities(rows, model)
    dim, k = model["linear"].shape
    flat_indices = (rows.buckets[:, None] * k + np.arange(k)).ravel()
    for sums, terms in zip(
        cells[: 2 * dim * k].reshape(2, -1), _normalize_and_square(rows)
    ):
        np.add.at(
            sums,
            flat_indices,
            (responsibilities[rows.row_of_entry] * terms.weights[:, None]).ravel(),
        )
    cells[-k - 1 : -1] += responsibilities.sum(axis=0)
    cells[-1] += log_likelihoods.sum()


def _likeliest_component(rows: SparseRows, model: dict) -> dict:
    responsibilities, _ = _compute_responsibilities(rows, model)
    return {
        "prediction": responsibilities.argmax(axis=1).astype(np.int32),
        "probability": responsibilities.max(axis=1),
        "memberships": list(responsibilities),
    }


@dataclass(frozen=True, eq=False)
class GaussianMixtureModel:
    """Mixture weights (``shares``) with bucket-by-component ``means`` and ``variances``."""

    shares: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def arrays(self) -> dict[str, np.ndarray]:
        """Return the log-densities as polynomial coefficients, so scoring skips absent buckets."""
        constant_terms = self.means**2 / self.variances + np.log(self.variances)
        return {
            "at_zero": np.log(self.shares) - constant_terms.sum(axis=0) / 2,
            "linear": self.means / self.variances,
            "square": -0.5 / self.variances,
        }

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the most likely component (``prediction``), ``probability`` and ``memberships``."""
        fields = {
            "prediction": "int",
            "probability": "double",
            "memberships": "array<double>",
        }
        schema = ", ".join(map(":".join, fields.items()))
        assignment = batch_udf(
            _likeliest_component, self.arrays(), len(self.means), schema
        )("features")
        return rows.withColumns({name: assignment[name] for name in fields})


def refine_mixture(
    rows: DataFrame, mixture: GaussianMixtureModel, max_iter: int = defaults.MAX_ITER
) -> GaussianMixtureModel:
    """Refine a mixture on the ``features`` column using expectation-maximization."""
    (dim, k), prev_log_likelihood = mixture.means.shape, -np.inf
    validate_model_size(dim, 2 * k)
    with VectorCache(rows) as cache:
        for _ in range(max_iter):
            sums = cache.total(
                _accumulate_moments, mixture.arrays(), (2 * dim + 1) * k + 1, 2 * k
            )
            sizes = np.maximum(sums[-k - 1 : -1], np.finfo(float).eps)
            means, mean_squares = sums[: 2 * dim * k].reshape(2, dim, k) / sizes
            mixture = GaussianMixtureModel(
                sizes / sizes.sum(),
                means,
                mean_squares - means**2 + variance_floor(dim),
            )
            log_likelihood = sums[-1] / max(sizes.sum(), 1)
            if abs(log_likelihood - prev_log_likelihood) < TOLERANCE:
                break
            prev_log_likelihood = log_likelihood
    return mixture


def fit_mixture(
    rows: DataFrame,
    k: int = defaults.K,
    max_iter: int = defaults.MAX_ITER,
    seed: int = defaults.SEED,
) -> GaussianMixtureModel:
    """Fit ``k`` components, at most one per distinct direction, seeded by spherical k-means."""
    means = fit_unit_kmeans(rows, k, max_iter, seed).matrix
    weights = np.full(means.shape[1], 1 / means.shape[1])
    initial_model = GaussianMixtureModel(
        weights, means, np.full(means.shape, variance_floor(len(means)))
    )
    return refine_mixture(rows, initial_model, max_iter)
