"""Iterative updates of a model with one row per term, too large to collect after each iteration.

Input rows are partitioned once into blocks, and terms into the same number of shards. In each
iteration, every block receives the model rows for only the terms it uses and sends back partial
counts, which the shards aggregate. Only these messages are shuffled: the input rows stay in their
partitions, and nothing is collected to the driver.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from postgrove.clustering.passes import BYTES_PER_VALUE
from postgrove.functions.sparse import SparseRows
from postgrove.runtime import cached, freeze_worker_gc, materialize, release_shuffles

MODEL_SCHEMA = "term_index int, counts array<double>"
PARCEL_SCHEMA = "block int, shard int, parcel binary"

# A task holds one block's input rows and model rows in memory.
BLOCK_BYTES = 64 * 1024 * 1024
# Iterations between checkpoints, which materialize the messages and release upstream shuffle files.
PASSES_PER_CHECKPOINT = 5


def _pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_index, batch in enumerate(batches):
        vectors = batch["features"]
        n_values = len(vectors.field("indices").flatten()) + 2 * len(vectors)
        row = {
            "number": batch_index,
            "n_values": n_values,
            "vectors": pickle.dumps(vectors),
        }
        yield pa.RecordBatch.from_pylist([row])


def _unpickle_column(column: pa.ChunkedArray) -> Iterator:
    return (pickle.loads(value.as_py()) for value in column)


def _build_messages(
    block_ids: Iterable[int], shard_ids: Iterable[int], payloads: Iterable
) -> pa.Table:
    block, shard = (pa.array(ids, pa.int32()) for ids in (block_ids, shard_ids))
    return pa.table(
        {"block": block, "shard": shard, "parcel": list(map(pickle.dumps, payloads))}
    )


@dataclass(frozen=True)
class TermUpdate:
    """The per-iteration update rule for a model of ``n_terms`` rows with ``k`` counts each.

    ``weigh(counts, totals)`` computes weights for a subset of model rows, given the full model's
    column sums. ``add(rows, weights, cells)`` accumulates a batch, reindexed to that subset, into
    a flat array of the subset's size. The new model is the sum over all input rows plus ``prior``.
    """

    n_terms: int
    k: int
    prior: float
    weigh: Callable[[np.ndarray, np.ndarray], np.ndarray]
    add: Callable[[SparseRows, np.ndarray, np.ndarray], None]


@dataclass(frozen=True)
class _BlockShardSteps:
    """Steps run by ``n`` blocks and ``n`` shards; term t is row ``t // n`` of shard ``t % n``.

    A block sends ``terms, counts`` to every shard and receives ``terms, lines, totals``, where
    ``lines`` holds the model rows for those terms. Messages are processed in sender order, so a
    retried task produces identical sums.
    """

    update: TermUpdate
    n: int

    def ask(self, block: pa.Table) -> pa.Table:
        """Build a block's initial requests, which list its terms without counts."""
        indices = [
            vectors.field("indices").flatten()
            for vectors in _unpickle_column(block["vectors"])
        ]
        terms = pa.chunked_array(indices).unique().to_numpy()
        return self._to_shards(block, terms, np.zeros((len(terms), 0)))

    def start(self, messages: pa.Table, model: pa.Table) -> pa.Table:
        """Build a shard's responses from its rows of the initial model."""
        counts = model.sort_by("term_index")["counts"].combine_chunks()
        return self._to_blocks(
            messages, counts.flatten().to_numpy().reshape(-1, self.update.k)
        )

    def count(self, block: pa.Table, messages: pa.Table) -> pa.Table:
        """Compute a block's partial counts from the model rows it received."""
        terms, lines, totals = zip(
            *_unpickle_column(messages.sort_by("shard")["parcel"])
        )
        terms, order = np.unique(np.concatenate(terms), return_index=True)
        weights = self.update.weigh(np.concatenate(lines)[order], sum(totals))
        counts = np.zeros(weights.shape)
        for rows in map(SparseRows.from_arrow, _unpickle_column(block["vectors"])):
            reindexed = SparseRows(
                rows.lengths, terms.searchsorted(rows.buckets), rows.weights
            )
            self.update.add(reindexed, weights, counts.ravel())
        return self._to_shards(block, terms, counts)

    def answer(self, messages: pa.Table) -> pa.Table:
        """Build a shard's responses from the aggregated counts of all blocks."""
        return self._to_blocks(messages, self._summed(messages)[1])

    def finish(self, messages: pa.Table) -> pa.Table:
        """Return a shard's rows of the final model."""
        terms, lines = self._summed(messages)
        counts = pa.ListArray.from_arrays(
            np.arange(len(terms) + 1) * self.update.k, lines.ravel()
        )
        return pa.table({"term_index": terms, "counts": counts})

    def _summed(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shard_terms = np.arange(
            messages["shard"][0].as_py(), self.update.n_terms, self.n, dtype=np.int32
        )
        sums = np.zeros((len(shard_terms), self.update.k))
        for terms, counts in _unpickle_column(messages.sort_by("block")["parcel"]):
            sums[terms // self.n] += counts
        return shard_terms, sums + self.update.prior

    def _to_shards(
        self, block: pa.Table, terms: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        shard_ids = terms % self.n
        ends = np.cumsum(np.bincount(shard_ids, minlength=self.n))
        indices_by_shard = np.split(np.argsort(shard_ids, kind="stable"), ends[:-1])
        payloads = ((terms[indices], counts[indices]) for indices in indices_by_shard)
        return _build_messages(
            [block["block"][0].as_py()] * self.n, range(self.n), payloads
        )

    def _to_blocks(self, messages: pa.Table, lines: np.ndarray) -> pa.Table:
        totals = lines.sum(axis=0)
        requests = _unpickle_column(messages["parcel"])
        payloads = ((terms, lines[terms // self.n], totals) for terms, _ in requests)
        return _build_messages(
            messages["block"].to_numpy(), messages["shard"].to_numpy(), payloads
        )


def iterate_term_model(
    df: DataFrame, model: DataFrame, update: TermUpdate, n_iterations: int
) -> DataFrame:
    """Return ``model`` (in ``MODEL_SCHEMA``) after ``n_iterations`` passes over ``features``."""
    if n_iterations < 1:
        return model
    schema = "number bigint, n_values bigint, vectors binary"
    batches_df = materialize(df.select("features").mapInArrow(_pack_batches, schema))
    n_values = batches_df.agg(F.sum("n_values")).first()[0] or 0
    n_bytes = BYTES_PER_VALUE * n_values + 8 * update.k * update.n_terms
    n_partitions = max(
        math.ceil(n_bytes / BLOCK_BYTES),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    steps = _BlockShardSteps(update, n_partitions)

    def group_by(key: str, input_df: DataFrame) -> GroupedData:
        return input_df.repartitionById(n_partitions, key).groupBy(key)

    round_robin_index = spark_partition_id() + col("number")
    blocks_df = batches_df.select(
        (round_robin_index % n_partitions).cast("int").alias("block"), "vectors"
    )
    with cached(
        blocks_df.repartitionById(n_partitions, "block").sortWithinPartitions("block")
    ) as cached_df:
        # Spark only knows a cached DataFrame's partitioning once the cache is materialized.
        cached_df.count()
        blocks = cached_df.groupBy("block")
        shards = group_by(
            "shard", model.withColumn("shard", col("term_index") % n_partitions)
        )
        responses_df = _apply_to_cogroups(
            group_by("shard", _apply_to_groups(blocks, steps.ask)), shards, steps.start
        )
        for iteration in range(1, n_iterations + 1):
            counts = group_by(
                "shard",
                _apply_to_cogroups(
                    blocks, group_by("block", responses_df), steps.count
                ),
            )
            responses_df = _apply_to_groups(counts, steps.answer)
            if iteration % PASSES_PER_CHECKPOINT == 0 and iteration < n_iterations:
                responses_df = _materialize(responses_df)
        return _materialize(_apply_to_groups(counts, steps.finish, MODEL_SCHEMA))


def _apply_to_groups(
    groups: GroupedData, step: Callable, schema: str = PARCEL_SCHEMA
) -> DataFrame:
    def run_step(group: pa.Table) -> pa.Table:
        freeze_worker_gc()
        return step(group)

    return groups.applyInArrow(run_step, schema)


def _apply_to_cogroups(
    left: GroupedData, right: GroupedData, step: Callable
) -> DataFrame:
    def run_step(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        freeze_worker_gc()
        return step(left_group, right_group)

    return left.cogroup(right).applyInArrow(run_step, PARCEL_SCHEMA)


def _materialize(df: DataFrame) -> DataFrame:
    materialized_df = materialize(df)
    release_shuffles(df)
    return materialized_df
