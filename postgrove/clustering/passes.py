"""Repeated aggregation over cached vectors, for iterative algorithms that MLlib doesn't provide.

Each pass broadcasts the current model, accumulates model-sized partial sums in every task, and
combines them. The rows themselves are never shuffled or collected during a pass.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postgrove.clustering.centres import Centres, column_sq_norms, validate_model_size
from postgrove.functions.sparse import SparseRows
from postgrove.operators.array_sums import sum_arrays
from postgrove.runtime import ensure_parallelism

# Coalesce small partitions to this size: every task loads the model and returns model-sized sums.
TASK_BYTES = 256 * 1024 * 1024
BYTES_PER_VALUE = 12
# Maximum number of partial results merged at one node of the tree reduction.
FAN_IN = 64

Summary = TypeVar("Summary")


def _pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Sort once so that later passes don't have to regroup rows by length.
        lengths = batch["features"].field("indices").value_lengths().to_numpy()
        vectors = batch["features"].take(np.argsort(lengths, kind="stable"))
        block = {
            "dim": int(vectors.field("dim").to_numpy().max()),
            "n_values": len(vectors.field("indices").flatten()) + 2 * len(vectors),
            "vectors": pickle.dumps(vectors),
        }
        yield pa.RecordBatch.from_pylist([block])


def _merge_each_partition(
    pickled_df: DataFrame, map_fn: Callable, merge_fn: Callable
) -> DataFrame:
    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = (
            map_fn(pickle.loads(payload.as_py()))
            for batch in batches
            for payload in batch[0]
        )
        if (first := next(values, None)) is not None:
            yield pa.record_batch(
                {"summary": [pickle.dumps(reduce(merge_fn, values, first))]}
            )

    return pickled_df.mapInArrow(merge_partition, "summary binary")


class VectorCache:
    """Context manager that caches a DataFrame's ``features`` column on the executors.

    Each Arrow batch is cached as a single row to avoid per-vector conversion in later passes.
    Lost partitions are recomputed from the source DataFrame.
    """

    def __init__(self, df: DataFrame) -> None:
        self.spark = df.sparkSession
        self._blocks = ensure_parallelism(df.select("features")).mapInArrow(
            _pack_blocks, "dim bigint, n_values bigint, vectors binary"
        )

    def __enter__(self) -> VectorCache:
        dim, n_values = (
            self._blocks.persist().agg(F.max("dim"), F.sum("n_values")).first()
        )
        self.dim, self._n_values, self.is_empty = dim or 1, n_values or 0, not n_values
        partitions_by_size = math.ceil(self._n_values * BYTES_PER_VALUE / TASK_BYTES)
        max_partitions = max(
            partitions_by_size, self.spark.sparkContext.defaultParallelism
        )
        self._vectors = self._blocks.select("vectors").coalesce(max_partitions)
        self._n_tasks = self._vectors.rdd.getNumPartitions()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()

    def total(
        self,
        accumulate_fn: Callable[[SparseRows, object, np.ndarray], None],
        model: object,
        n_cells: int,
        cells_per_value: int | None = None,
    ) -> np.ndarray:
        """Sum all batches into a flat array in one pass with ``accumulate_fn(rows, model, acc)``.

        Set ``cells_per_value`` if each stored weight updates at most that many array elements.
        """
        broadcast_model = self.spark.sparkContext.broadcast(model)

        def accumulate_blocks(batch: pa.RecordBatch, acc: np.ndarray) -> None:
            for vectors in batch["vectors"]:
                accumulate_fn(
                    SparseRows.from_arrow(pickle.loads(vectors.as_py())),
                    broadcast_model.value,
                    acc,
                )

        max_partial_sums = min(
            n_cells * self._n_tasks, self._n_values * (cells_per_value or n_cells)
        )
        try:
            return sum_arrays(
                self._vectors, accumulate_blocks, n_cells, max_partial_sums
            )
        finally:
            broadcast_model.destroy()

    def merged(
        self,
        summarize_fn: Callable[[SparseRows, object], Summary],
        model: object,
        merge_fn: Callable[[Summary, Summary], Summary],
    ) -> Summary:
        """Compute a bounded-size, non-additive aggregate in one pass. Requires at least one row.

        Applies ``summarize_fn(rows, model)`` to each batch, then tree-reduces with ``merge_fn``.
        """
        broadcast_model = self.spark.sparkContext.broadcast(model)
        n_tasks = self._n_tasks

        def summarize_block(vectors: pa.StructArray) -> Summary:
            return summarize_fn(SparseRows.from_arrow(vectors), broadcast_model.value)

        partials_df = _merge_each_partition(self._vectors, summarize_block, merge_fn)
        while n_tasks > FAN_IN:
            n_tasks = math.ceil(n_tasks / FAN_IN)
            partials_df = _merge_each_partition(
                partials_df.repartition(n_tasks), lambda x: x, merge_fn
            )
        try:
            return reduce(
                merge_fn,
                map(pickle.loads, partials_df.toArrow()["summary"].to_pylist()),
            )
        finally:
            broadcast_model.destroy()

    def group_means(
        self,
        label_fn: Callable[[SparseRows, dict], np.ndarray],
        models: Sequence[dict],
        cluster_counts: Sequence[int],
    ) -> list[Centres]:
        """Compute cluster means, sizes and sums of squares for all models in one pass.

        ``label_fn(rows, model)`` labels each row in ``[0, k)``, for a model with k clusters.
        """
        dim = self.dim
        validate_model_size(dim, sum(cluster_counts))
        # Each model has a matrix of per-bucket sums, plus two rows for counts and squared norms.
        end_offsets = np.cumsum([(dim + 2) * k for k in cluster_counts])

        def accumulate_cluster_sums(
            rows: SparseRows, models: Sequence[dict], acc: np.ndarray
        ) -> None:
            for model, k, sums in zip(
                models, cluster_counts, np.split(acc, end_offsets[:-1])
            ):
                labels = label_fn(rows, model)
                np.add.at(
                    sums, rows.buckets * k + labels[rows.row_of_entry], rows.weights
                )
                sums[-2 * k : -k] += np.bincount(labels, minlength=k)
                sums[-k:] += np.bincount(labels, rows.sq_norms, k)

        totals = self.total(
            accumulate_cluster_sums, models, int(end_offsets[-1]), len(models)
        )
        return [
            _centres_from_sums(sums.reshape(dim + 2, -1))
            for sums in np.split(totals, end_offsets[:-1])
        ]


def _centres_from_sums(sums: np.ndarray) -> Centres:
    means = sums[:-2]
    sizes = sums[-2]
    sq_norms = sums[-1]
    means /= np.maximum(sizes, 1)
    wss = np.maximum(sq_norms - sizes * column_sq_norms(means), 0)
    return Centres(np.arange(len(sizes)), means, sizes, wss)
