"""Euclidean and spherical k-means using Lloyd's algorithm.

MLlib can't accept initial centres, report every iteration, or fit several models in shared passes
over the data. Its initialization also depends on the file layout and is refined as dense vectors
on a single core, which takes minutes for high-dimensional vectors and a large k.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col

from postgrove import defaults
from postgrove.clustering.centres import (
    Centres,
    column_sq_norms,
    nearest_column,
    validate_model_size,
)
from postgrove.clustering.passes import VectorCache
from postgrove.clustering.starts import init_centres
from postgrove.functions import vectors
from postgrove.functions.sparse import SparseRows, batch_udf
from postgrove.runtime import chunk_for_broadcast

# A squared centre shift below this is floating-point noise and counts as converged.
CONVERGENCE_TOLERANCE = 1e-24


def fit_kmeans(
    rows: DataFrame,
    k: int = defaults.K,
    max_iter: int = defaults.MAX_ITER,
    seed: int = defaults.SEED,
) -> Centres:
    """Fit ``k`` centres, or one per distinct vector if there are fewer.

    ``max_iter=0`` returns the k-means|| initial centres. Row order and partitioning have no effect.
    """
    # Apply the final update here, since another pass would only compute cluster statistics.
    (state,) = fit_kmeans_for_each(rows, [k], max(max_iter - 1, 0), seed)
    needs_update = max_iter > 0 and state.shifts.max() > CONVERGENCE_TOLERANCE
    return Centres.at((state.moved() if needs_update else state.centres).matrix)


def _closest_direction(rows: SparseRows, directions: np.ndarray) -> dict:
    dot_products = rows.times(directions)
    norms = np.sqrt(rows.sq_norms)
    return {
        "prediction": dot_products.argmax(axis=1).astype(np.int32),
        "cosine": dot_products.max(axis=1) / np.where(norms > 0, norms, 1),
    }


@dataclass(frozen=True, eq=False)
class UnitCentres:
    """L2-normalized centres, stored as the columns of a bucket-by-cluster ``matrix``."""

    matrix: np.ndarray

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the most similar centre's ``prediction`` and ``cosine``; 0 for a zero vector."""
        fields = "prediction:int, cosine:double"
        assignment = batch_udf(
            _closest_direction, self.matrix, len(self.matrix), fields
        )("features")
        return rows.withColumns(
            {"prediction": assignment["prediction"], "cosine": assignment["cosine"]}
        )


def fit_unit_kmeans(
    rows: DataFrame,
    k: int = defaults.K,
    max_iter: int = defaults.MAX_ITER,
    seed: int = defaults.SEED,
) -> UnitCentres:
    """Fit spherical k-means, which clusters vectors by cosine similarity.

    On raw TF-IDF vectors, most short posts are assigned to the centre closest to the origin.
    L2-normalizing the vectors and centres groups posts by topic instead. Zero vectors are
    excluded from the fit. Row order and partitioning have no effect.
    """
    nonzero_df = rows.where(array_max("features.weights") > 0)
    normalized_df = nonzero_df.select(
        vectors.l2_normalize(col("features")).alias("features")
    )
    with VectorCache(normalized_df) as cache:
        if cache.is_empty:
            return UnitCentres(fit_kmeans(rows, k, 0, seed).matrix)
        # For unit-norm centres, minimizing distance maximizes cosine similarity.
        directions = _normalize_centres(init_centres(cache, [k], seed)[0])
        for _ in range(max_iter):
            (state,) = run_assignment_pass(cache, [Centres.at(directions)])
            prev_directions, directions = directions, _normalize_centres(state.moved())
            if (
                column_sq_norms(directions - prev_directions).max()
                <= CONVERGENCE_TOLERANCE
            ):
                break
    return UnitCentres(directions)


def _normalize_centres(centres: Centres) -> np.ndarray:
    norms = np.sqrt(column_sq_norms(centres.matrix))
    return centres.matrix / np.where(norms > 0, norms, 1)


@dataclass(frozen=True, eq=False)
class KMeansState:
    """The current ``centres`` and statistics of the rows assigned to each (``members``)."""

    centres: Centres
    members: Centres

    @cached_property
    def shifts(self) -> np.ndarray:
        """The squared distance from each centre to its cluster mean; 0 for empty clusters."""
        shifts = column_sq_norms(self.members.matrix - self.centres.matrix)
        return np.where(self.members.sizes > 0, shifts, 0.0)

    @property
    def wss(self) -> float:
        """The sum of squared distances from all rows to their nearest centres."""
        return float(self.members.wss.sum() + self.members.sizes @ self.shifts)

    @property
    def predict(self) -> Callable[..., Column]:
        """See ``Centres.predict``."""
        return self.centres.predict

    def transform(self, rows: DataFrame) -> DataFrame:
        """See ``Centres.transform``."""
        return self.centres.transform(rows)

    def moved(self) -> Centres:
        """Return the centres updated to their cluster means; empty clusters keep their centre."""
        matrix = np.where(
            self.members.sizes > 0, self.members.matrix, self.centres.matrix
        )
        return replace(self.members, matrix=matrix)


def run_assignment_pass(
    cache: VectorCache, models: Sequence[Centres]
) -> list[KMeansState]:
    """Assign rows to clusters for each model, in one pass if they can be broadcast together."""
    cluster_stats: list[Centres] = []
    for chunk in chunk_for_broadcast(
        cache.spark, models, lambda model: model.matrix.nbytes
    ):
        arrays = [m.arrays() for m in chunk]
        cluster_counts = [len(m) for m in chunk]
        cluster_stats += cache.group_means(nearest_column, arrays, cluster_counts)
    return [
        KMeansState(m, replace(stats, ids=m.ids))
        for m, stats in zip(models, cluster_stats)
    ]


def lloyd_iterations(
    rows: DataFrame,
    initial_centres: Sequence[Centres],
    max_iter: int = defaults.MAX_ITER,
) -> Iterator[list[KMeansState]]:
    """Yield all model states after 0, 1, 2, ... iterations, until convergence or ``max_iter``."""
    with VectorCache(rows) as cache:
        yield from _run_lloyd_iterations(cache, initial_centres, max_iter)


def _run_lloyd_iterations(
    cache: VectorCache, initial_centres: Sequence[Centres], max_iter: int
) -> Iterator[list[KMeansState]]:
    states = run_assignment_pass(cache, initial_centres)
    yield list(states)
    for _ in range(max_iter):
        unconverged = [
            i
            for i, state in enumerate(states)
            if state.shifts.max() > CONVERGENCE_TOLERANCE
        ]
        if not unconverged:
            return
        for i, state in zip(
            unconverged,
            run_assignment_pass(cache, [states[i].moved() for i in unconverged]),
        ):
            states[i] = state
        yield list(states)


def refine_kmeans(
    rows: DataFrame,
    initial_centres: Sequence[Centres],
    max_iter: int = defaults.MAX_ITER,
) -> list[KMeansState]:
    """Run k-means from each set of initial centres, preserving cluster IDs."""
    return deque(lloyd_iterations(rows, initial_centres, max_iter), maxlen=1)[0]


def fit_kmeans_for_each(
    rows: DataFrame,
    ks: Sequence[int],
    max_iter: int = defaults.MAX_ITER,
    seed: int = defaults.SEED,
) -> list[KMeansState]:
    """Fit a separately initialized model for each k in ``ks``, as ``fit_kmeans`` would.

    All models that can be broadcast together share each iteration's pass over the data.
    """
    with VectorCache(rows) as cache:
        return deque(
            _run_lloyd_iterations(cache, init_centres(cache, ks, seed), max_iter),
            maxlen=1,
        )[0]
