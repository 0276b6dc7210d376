"""Sparse, order-independent k-means|| initialization (Bahmani et al., 2012).

Each pass samples a few candidates from all rows, weighted by squared distance to the existing
candidates. Randomness comes from a hash of each vector, so file layout, executor count and task
retries don't affect the result. The candidates, weighted by their assigned row counts, are then
clustered in memory. Vectors are deduplicated for sampling, but all duplicates count in the weights.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa

from postgrove.clustering.centres import (
    TIE_TOLERANCE,
    Centres,
    scores_to_sq_distances,
    column_sq_norms,
    nearest_column,
    validate_model_size,
)
from postgrove.clustering.passes import VectorCache
from postgrove.functions.sparse import SparseRows

N_DRAWS, CANDIDATES_PER_CENTRE = 2, 2
LOCAL_ITERATIONS = 30
# The multipliers of SplitMix64's finalizer.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def init_centres(cache: VectorCache, ks: Sequence[int], seed: int) -> list[Centres]:
    """Initialize centres for every k in four shared passes, with the same results as separate runs.

    If there are fewer than k distinct vectors, each one becomes a centre.
    """
    validate_model_size(cache.dim, max(ks))
    if cache.is_empty:
        return [Centres.at(np.zeros((1, 1)))] * len(ks)
    empty_pool = SparseRows.from_columns(np.zeros((1, 0))).to_arrow(cache.dim)
    pools = _sample_candidates(cache, [(empty_pool, 1)], [1], [seed, 0]) * len(ks)
    for step in range(1, N_DRAWS + 1):
        sample_sizes = [CANDIDATES_PER_CENTRE * k for k in ks]
        samples = _sample_candidates(
            cache, list(zip(pools, ks)), sample_sizes, [seed, step]
        )
        pools = [pa.concat_arrays(parts) for parts in zip(pools, samples)]

    end_offsets = np.cumsum([len(pool) for pool in pools])

    def count_assignments(rows: SparseRows, model: list, acc: np.ndarray) -> None:
        for (pool, k), counts in zip(model, np.split(acc, end_offsets[:-1])):
            counts += np.bincount(
                _find_nearest_candidate(rows, pool, k)[0], minlength=len(counts)
            )

    weights = np.split(
        cache.total(count_assignments, list(zip(pools, ks)), int(end_offsets[-1])),
        end_offsets[:-1],
    )
    return [
        _cluster_candidates(*args, cache.dim, seed) for args in zip(pools, weights, ks)
    ]


def _sample_candidates(
    cache: VectorCache, pools: list[tuple], sample_sizes: list[int], seeds: list[int]
) -> list[pa.StructArray]:
    """Draw a weighted sample for each ``(pool, k)`` in one pass, using exponential clocks."""
    salt = np.random.default_rng(seeds).integers(2**63, dtype=np.uint64)
    dim = cache.dim

    def sample_batch(rows: SparseRows, model: list) -> list[pa.Table]:
        keys = _hash_vectors(rows)
        vectors = rows.to_arrow(dim)
        samples = []
        exp_variates = -np.log(
            ((_mix_hash_bits(keys + salt) >> np.uint64(12)) + 0.5) * 2.0**-52
        )
        for (pool, k), size in zip(model, sample_sizes):
            costs = (
                _find_nearest_candidate(rows, pool, k)[1]
                if len(pool)
                else np.ones(len(rows))
            )
            eligible = np.flatnonzero(costs > TIE_TOLERANCE)
            clocks = pa.table(
                {
                    "key": keys[eligible],
                    "clock": exp_variates[eligible] / costs[eligible],
                    "row": eligible,
                }
            )
            selected = _take_lowest_distinct(clocks, size)
            samples.append(
                selected.append_column("features", vectors.take(selected["row"]))
            )
        return samples

    def merge_samples(left: list[pa.Table], right: list[pa.Table]) -> list[pa.Table]:
        return list(
            map(
                _take_lowest_distinct,
                map(pa.concat_tables, zip(left, right)),
                sample_sizes,
            )
        )

    return [
        table["features"].combine_chunks()
        for table in cache.merged(sample_batch, pools, merge_samples)
    ]


def _take_lowest_distinct(clocks: pa.Table, size: int) -> pa.Table:
    keys = clocks["key"].to_numpy()
    order = np.lexsort((keys, clocks["clock"].to_numpy()))
    return clocks.take(
        order[np.sort(np.unique(keys[order], return_index=True)[1])[:size]]
    )


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        values = (values ^ (values >> np.uint64(shift))) * multiplier
    return values ^ (values >> np.uint64(31))


def _hash_vectors(rows: SparseRows) -> np.ndarray:
    """Hash each vector by value, ignoring explicitly stored zeros."""
    entry_hashes = _mix_hash_bits(
        _mix_hash_bits(rows.weights.view(np.uint64)) + rows.buckets.astype(np.uint64)
    )
    hashes = np.zeros(len(rows), np.uint64)
    np.add.at(hashes, rows.row_of_entry, entry_hashes * (rows.weights != 0))
    return hashes


def _find_nearest_candidate(
    rows: SparseRows, pool: pa.StructArray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest candidate and squared distance, densifying only ``k`` at a time."""
    nearest = np.zeros(len(rows), np.intp)
    min_scores = np.full(len(rows), np.inf)
    for start in range(0, len(pool), k):
        chunk = SparseRows.from_arrow(pool.slice(start, k))
        scores = chunk.sq_norms - 2 * rows.times(
            chunk.as_columns(pool[0]["dim"].as_py())
        )
        chunk_min = scores.min(axis=1)
        closer = np.flatnonzero(chunk_min < min_scores - TIE_TOLERANCE)
        nearest[closer] = start + np.argmax(
            scores[closer] <= chunk_min[closer, None] + TIE_TOLERANCE, axis=1
        )
        min_scores[closer] = chunk_min[closer]
    return nearest, scores_to_sq_distances(rows, min_scores)


def _cluster_candidates(
    pool: pa.StructArray, weights: np.ndarray, k: int, dim: int, seed: int
) -> Centres:
    """Run weighted k-means on the candidates, restricted to the buckets they use."""
    candidates = SparseRows.from_arrow(pool)
    if len(candidates) <= k:
        return Centres.at(candidates.as_columns(dim))
    active_buckets, buckets = np.unique(candidates.buckets, return_inverse=True)
    points = SparseRows(candidates.lengths, buckets, candidates.weights)
    matrix = _greedy_kmeans_plus_plus(points, weights, k, len(active_buckets), seed)
    labels = None
    weighted_values = points.weights * weights[points.row_of_entry]
    for _ in range(LOCAL_ITERATIONS):
        model = {"matrix": matrix, "sq_norms": column_sq_norms(matrix)}
        if np.array_equal(labels, labels := nearest_column(points, model)):
            break
        sums = np.bincount(
            buckets * k + labels[points.row_of_entry], weighted_values, matrix.size
        )
        sizes = np.bincount(labels, weights, k)
        np.divide(sums.reshape(matrix.shape), sizes, out=matrix, where=sizes > 0)
    full_matrix = np.zeros((dim, k))
    full_matrix[active_buckets] = matrix
    return Centres.at(full_matrix)


def _greedy_kmeans_plus_plus(
    points: SparseRows, weights: np.ndarray, k: int, dim: int, seed: int
) -> np.ndarray:
    """Run greedy k-means++: sample a few points per centre and keep the one that minimizes cost."""
    sample_indices = partial(
        np.random.default_rng(seed).choice, len(points), 2 + int(math.log(k))
    )
    centres, min_distances, sampling_weights = [], np.full(len(points), np.inf), weights

    def evaluate_candidate(index: int) -> tuple[np.ndarray, np.ndarray]:
        entry_mask = points.row_of_entry == index
        centre = np.zeros(dim)
        centre[points.buckets[entry_mask]] = points.weights[entry_mask]
        dot_products = points.row_sums(points.weights * centre[points.buckets])
        distances = scores_to_sq_distances(
            points, points.sq_norms[index] - 2 * dot_products
        )
        return centre, np.minimum(min_distances, distances)

    for _ in range(k):
        indices = sample_indices(
            p=(
                sampling_weights / sampling_weights.sum()
                if sampling_weights.any()
                else None
            )
        )
        centre, min_distances = min(
            map(evaluate_candidate, indices), key=lambda result: weights @ result[1]
        )
        centres.append(centre)
        sampling_weights = weights * min_distances
    return np.column_stack(centres)
