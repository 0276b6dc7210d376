"""Bisecting k-means that exposes the cluster hierarchy.

MLlib's estimator hides the hierarchy and counts a failed split of identical vectors towards k,
so heavily duplicated posts result in fewer leaves. This implementation counts only successful
splits, and a single tree yields the clustering for every smaller k.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit

from postgrove import defaults
from postgrove.clustering.centres import (
    ASSIGNMENT_FIELDS,
    Centres,
    scores_to_sq_distances,
    validate_model_size,
    with_assignment,
)
from postgrove.clustering.passes import VectorCache
from postgrove.functions.sparse import SparseRows, batch_udf

ROOT = "r"

# A split has converged once an iteration improves its gain by less than this fraction.
MIN_RELATIVE_GAIN = 1e-3

# Each pass tries the standard 2-means update and two extrapolated by these factors, and keeps the
# best. Means tend to drift slowly in one direction, so extrapolating saves many passes.
OVERSHOOTS = (0, 1, 4)

# Rows whose variance is below this fraction of their squared norms are treated as identical.
MIN_RELATIVE_SPREAD = 1e-12


@dataclass(frozen=True, eq=False)
class Node:
    """A cluster in the tree. ``path`` is ``r`` followed by the side (0 or 1) of each split."""

    path: str
    mean: np.ndarray
    size: float
    wss: float

    @property
    def is_divisible(self) -> bool:
        """Whether the cluster has enough variance to be split."""
        return self.wss > MIN_RELATIVE_SPREAD * self.size * (self.mean @ self.mean)


@dataclass(frozen=True, eq=False)
class SplitHyperplane:
    """Decision boundary at ``path``: a row goes to side 1 if ``dot(row, normal) > threshold``."""

    path: str
    normal: np.ndarray
    threshold: float

    @classmethod
    def between(cls, left: Node, right: Node) -> SplitHyperplane:
        """Return the hyperplane that routes each row to the sibling with the nearer mean."""
        normal = right.mean - left.mean
        return cls(left.path[:-1], normal, normal @ (left.mean + right.mean) / 2)


def _build_routing_arrays(
    dim: int, planes: Sequence[SplitHyperplane], target_paths: Sequence[str]
) -> dict[str, np.ndarray]:
    """Encode the tree as arrays that assign label i to rows ending at ``target_paths[i]``.

    A non-negative node id indexes ``planes``; a negative id is the bitwise complement of a leaf
    label. Rows that end at any other leaf get the label ``len(target_paths)``.
    """
    node_ids = {path: ~label for label, path in enumerate(target_paths)}
    node_ids |= {plane.path: index for index, plane in enumerate(planes)}
    child_ids = [
        node_ids.get(plane.path + side, ~len(target_paths))
        for plane in planes
        for side in "01"
    ]
    return {
        "first": np.intp(node_ids[ROOT]),
        "next": np.array(child_ids, np.intp).reshape(-1, 2),
        "normals": np.array([plane.normal for plane in planes]).reshape(-1, dim).T,
        "thresholds": np.array([plane.threshold for plane in planes]),
    }


def _traverse_tree(rows: SparseRows, routing: dict) -> np.ndarray:
    node_ids = np.full(len(rows), routing["first"])
    while np.any(node_ids >= 0):
        plane_ids = np.maximum(node_ids, 0)
        goes_right = (
            rows.times_own(routing["normals"], plane_ids)
            > routing["thresholds"][plane_ids]
        )
        node_ids = np.where(
            node_ids >= 0,
            routing["next"][plane_ids, goes_right.astype(np.intp)],
            node_ids,
        )
    return ~node_ids


def _find_leaf(rows: SparseRows, model: dict) -> dict:
    labels = _traverse_tree(rows, model)
    scores = model["sq_norms"][labels] - 2 * rows.times_own(model["matrix"], labels)
    return {
        "prediction": model["ids"][labels],
        "sq_distance": scores_to_sq_distances(rows, scores),
    }


@dataclass(frozen=True, eq=False)
class Split:
    """A hyperplane and the two child clusters it produces."""

    plane: SplitHyperplane
    left: Node
    right: Node

    @cached_property
    def gain(self) -> float:
        """The reduction in within-cluster sum of squares; 0 if either child is empty."""
        left, right = self.left, self.right
        mean_diff = right.mean - left.mean
        return (
            left.size
            * right.size
            / max(left.size + right.size, 1)
            * (mean_diff @ mean_diff)
        )

    def next_planes(self, previous: Split) -> list[SplitHyperplane]:
        """Return candidate hyperplanes by extrapolating each mean's shift since ``previous``."""

        def extrapolate(node: Node, previous_node: Node, factor: float) -> Node:
            return replace(
                node, mean=node.mean + factor * (node.mean - previous_node.mean)
            )

        return [
            SplitHyperplane.between(
                extrapolate(self.left, previous.left, factor),
                extrapolate(self.right, previous.right, factor),
            )
            for factor in OVERSHOOTS
        ]


@dataclass(frozen=True, eq=False)
class SplitTree:
    """A root cluster and its splits in creation order."""

    root: Node
    splits: tuple[Split, ...]

    def cut(self, k: int) -> SplitTree:
        """Return the tree pruned to at most ``k`` leaves, keeping the earliest splits."""
        return SplitTree(self.root, self.splits[: k - 1])

    @cached_property
    def leaves(self) -> list[Node]:
        """The leaf nodes, ordered by path; a leaf's index is its cluster id."""
        internal_paths = {split.plane.path for split in self.splits}
        nodes = [self.root, *(node for s in self.splits for node in (s.left, s.right))]
        return sorted(
            (n for n in nodes if n.path not in internal_paths),
            key=lambda node: node.path,
        )

    @cached_property
    def members(self) -> Centres:
        """The mean, size and within-cluster sum of squares of each leaf."""
        return Centres(
            np.arange(len(self.leaves)),
            np.column_stack([leaf.mean for leaf in self.leaves]),
            np.array([leaf.size for leaf in self.leaves]),
            np.array([leaf.wss for leaf in self.leaves]),
        )

    @property
    def wss(self) -> float:
        """The total within-cluster sum of squares over all leaves."""
        return float(self.members.wss.sum())

    @cached_property
    def predict(self) -> Callable[..., Column]:
        """A UDF that maps a features column to its leaf (``prediction``) and ``sq_distance``."""
        dim = self.members.dim
        planes = [s.plane for s in self.splits]
        paths = [leaf.path for leaf in self.leaves]
        model = _build_routing_arrays(dim, planes, paths) | self.members.arrays()
        return batch_udf(_find_leaf, model, dim, ASSIGNMENT_FIELDS)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add each row's leaf as ``prediction``, and its ``sq_distance`` to the leaf's mean."""
        return with_assignment(rows, self.predict("features"))

    def with_paths(self, rows: DataFrame) -> DataFrame:
        """Apply ``transform`` and add leaf ``path`` and ``depth``; prefixes are parent topics."""
        path = lit([leaf.path for leaf in self.leaves])[col("prediction")]
        return self.transform(rows).withColumns(
            {"path": path, "depth": length(path) - 1}
        )


def _compute_node_stats(
    cache: VectorCache, trees: Sequence[Sequence[SplitHyperplane]], paths: Sequence[str]
) -> list[list[Node]]:
    """Compute statistics for the nodes at ``paths`` in each candidate tree, in a single pass."""
    routings = [_build_routing_arrays(cache.dim, planes, paths) for planes in trees]
    return [
        list(map(Node, paths, map(np.copy, stats.matrix.T), stats.sizes, stats.wss))
        for stats in cache.group_means(
            _traverse_tree, routings, [len(paths) + 1] * len(trees)
        )
    ]


def _bisect_nodes(
    cache: VectorCache,
    existing_splits: Sequence[Split],
    nodes: Sequence[Node],
    max_iter: int,
    seed: int,
) -> list[Split]:
    """Bisect all ``nodes`` in shared passes over the data, skipping any that cannot be split."""
    candidates: dict[str, list[SplitHyperplane]] = {}
    for node in nodes:
        # A random hyperplane through the mean has rows on both sides unless all rows are identical.
        rng = np.random.default_rng([seed, *node.path.encode()])
        normals = rng.standard_normal((len(OVERSHOOTS), cache.dim))
        candidates[node.path] = [
            SplitHyperplane(node.path, normal, normal @ node.mean) for normal in normals
        ]

    best_splits: dict[str, Split] = {}
    for _ in range(max_iter):
        trees = [
            [*(split.plane for split in existing_splits), *planes]
            for planes in zip(*candidates.values())
        ]
        node_stats = _compute_node_stats(
            cache, trees, [path + side for path in candidates for side in "01"]
        )
        evaluated, candidates, children = candidates, {}, list(zip(*node_stats))
        for path, left_nodes, right_nodes in zip(
            evaluated, children[::2], children[1::2]
        ):
            split = max(
                map(Split, evaluated[path], left_nodes, right_nodes),
                key=lambda s: s.gain,
            )
            best_gain = best_splits[path].gain if path in best_splits else 0.0
            if split.gain > best_gain * (1 + MIN_RELATIVE_GAIN):
                candidates[path] = split.next_planes(best_splits.get(path, split))
            if split.gain > best_gain:
                best_splits[path] = split
        if not candidates:
            break
    return [best_splits[node.path] for node in nodes if node.path in best_splits]


def fit_bisecting(
    rows: DataFrame,
    k: int = defaults.K,
    max_iter: int = defaults.MAX_ITER,
    seed: int = defaults.SEED,
) -> SplitTree:
    """Fit up to ``k`` clusters by bisecting breadth-first, largest first within each level."""
    with VectorCache(rows) as cache:
        validate_model_size(cache.dim, k)
        ((root,),) = _compute_node_stats(cache, [[]], [ROOT])
        splits: list[Split] = []
        queue = [root] if root.is_divisible else []
        while queue and len(splits) < k - 1:
            queue.sort(key=lambda node: (len(node.path), -node.size, node.path))
            level = [node for node in queue if len(node.path) == len(queue[0].path)]
            to_split = level[: k - 1 - len(splits)]
            new_splits = _bisect_nodes(cache, splits, to_split, max_iter, seed)
            splits += new_splits
            children = [
                node for split in new_splits for node in (split.left, split.right)
            ]
            queue = queue[len(to_split) :] + [
                node for node in children if node.is_divisible
            ]
    return SplitTree(root, tuple(splits))


def fit_bisecting_for_each(
    rows: DataFrame,
    ks: Sequence[int],
    max_iter: int = defaults.MAX_ITER,
    seed: int = defaults.SEED,
) -> list[SplitTree]:
    """Fit one tree for the largest k in ``ks`` and prune it to each requested k."""
    tree = fit_bisecting(rows, max(ks), max_iter, seed)
    return [tree.cut(k) for k in ks]
