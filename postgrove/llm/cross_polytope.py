"""Multiprobe cross-polytope LSH for angular distance (Andoni et al., 2015).

Each vector is randomly rotated and hashed to the nearest vertex ``+/-e_i``. The rotation is
approximated by three random sign flips, each followed by a fast Hadamard transform. Hashes from
several polytopes are concatenated into a bucket id, and each vector also probes the nearest
alternative buckets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

N_FLIPS = 3
N_TRIAL_PAIRS = 4000
# Number of vector components rotated per batch, small enough to fit in the CPU cache.
HASH_BATCH_SIZE = 1 << 15


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Hadamard transform per column; column length must be a power of two."""
    width = len(columns)
    for level in range(width.bit_length() - 1):
        upper, lower = columns.reshape(1 << level, 2, -1).swapaxes(0, 1)
        columns = np.stack([upper + lower, upper - lower], axis=1)
    return columns.reshape(width, -1) / math.sqrt(width)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH with ``n_tables`` tables of ``2**bits`` buckets; pads vectors to a ``width`` of 2**n."""

    width: int
    bits: int
    n_probes: int
    n_tables: int = 1
    seed: int = 0

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids as ``[vector, table, probe]``: primary first, then by likelihood."""
        batch_size = max(HASH_BATCH_SIZE // self.width, 1)
        batch_probes = []
        for start in range(0, len(vectors), batch_size):
            padding = (0, self.width - vectors.shape[1]), (0, 0)
            columns = np.pad(vectors[start : start + batch_size].T, padding)
            batch_probes.append(
                np.stack(
                    [self._probe(columns, t) for t in range(self.n_tables)], axis=1
                )
            )
        return np.concatenate(batch_probes)

    def with_recall(self, cosine: float, recall: float) -> CrossPolytopeHash:
        """Return a copy with enough tables to reach ``recall`` for pairs at similarity ``cosine``.

        After rotation only a pair's angle matters, so random pairs estimate the per-table recall.
        """
        rng = np.random.default_rng(self.seed)
        anchors, orthogonal = rng.normal(size=(2, N_TRIAL_PAIRS, min(self.width, 64)))
        anchors /= np.linalg.norm(anchors, axis=1, keepdims=True)
        orthogonal -= anchors * (anchors * orthogonal).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        neighbours = cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
        x, y = (
            replace(self, n_tables=1).probes(vectors)[:, 0]
            for vectors in (anchors, neighbours)
        )
        is_collision = is_probed(x, y) | is_probed(y, x)
        miss_rate = ((~is_collision).sum() + 1) / (N_TRIAL_PAIRS + 2)
        return replace(
            self, n_tables=math.ceil(math.log(1 - recall) / math.log(miss_rate))
        )

    def _probe(self, columns: np.ndarray, table_index: int) -> np.ndarray:
        """Beam-search the lowest-cost bucket ids across polytopes; the last may be smaller."""
        rng = np.random.default_rng([self.seed, table_index])
        n = columns.shape[1]
        buckets, costs = np.full((n, 1), table_index), np.zeros((n, 1))
        for bits_used in range(0, self.bits, self.width.bit_length()):
            n_vertices = min(2 * self.width, 1 << (self.bits - bits_used))
            rotated = columns
            for signs in rng.choice([-1.0, 1.0], (N_FLIPS, self.width, 1)):
                rotated = hadamard_transform(rotated * signs)
            scores = np.vstack(
                [rotated[: n_vertices // 2], -rotated[: n_vertices // 2]]
            ).T
            vertices = np.argsort(-scores, axis=1, kind="stable")[:, : self.n_probes]
            top_scores = np.take_along_axis(scores, vertices, axis=1)
            buckets = (buckets[:, :, None] * n_vertices + vertices[:, None, :]).reshape(
                n, -1
            )
            costs = (
                costs[:, :, None] + (top_scores[:, :1] - top_scores)[:, None, :] ** 2
            ).reshape(n, -1)
            best_indices = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
            buckets, costs = (
                np.take_along_axis(a, best_indices, axis=1) for a in (buckets, costs)
            )
        return buckets


def is_probed(indexed_probes: np.ndarray, query_probes: np.ndarray) -> np.ndarray:
    """Return whether each query probes its paired indexed vector's primary bucket in one table."""
    return (query_probes == indexed_probes[:, :1]).any(axis=1)
