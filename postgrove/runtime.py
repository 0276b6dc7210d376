"""Spark runtime helpers for broadcasting, checkpointing, caching and parallelism."""

from __future__ import annotations

import gc
import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from posixpath import normpath
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_SETTING = "spark.postgrove.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
CONCURRENT_JOBS = 4

Item = TypeVar("Item")
Result = TypeVar("Result")


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of table data that an operator may broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the JSON-serialized size of ``df`` is within the broadcast limit."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= broadcast_limit(df.sparkSession)


class _PickleByValue:
    """Wrapper that serializes an object along with its class definitions using cloudpickle."""

    def __init__(self, model: object) -> None:
        self.model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size postgrove object without requiring the package on executors."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def chunk_for_broadcast(
    spark: SparkSession, items: Iterable[Item], size_in_bytes: Callable[[Item], int]
) -> list[list[Item]]:
    """Group consecutive items into chunks that fit the broadcast limit.

    An item that exceeds the limit gets its own chunk.
    """
    limit, chunks = broadcast_limit(spark), []
    for item in items:
        if not chunks or sum(map(size_in_bytes, [*chunks[-1], item])) > limit:
            chunks.append([])
        chunks[-1].append(item)
    return chunks


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it if needed.

    ``spark.checkpoint.dir`` is required on a cluster. Local sessions fall back to a temporary
    directory when it is unset.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and f"{normpath(urlparse(configured_dir).path)}/" not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="postgrove-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def release_shuffles(rows: DataFrame) -> None:
    """Clean up the shuffle files in the lineage of ``rows``, stopping at cached DataFrames.

    Otherwise the files remain until the driver happens to run garbage collection.
    """
    rdd = rows.rdd
    # Resolve the dependencies first: Spark only traverses those it has already resolved.
    rdd.getNumPartitions()
    rdd.cleanShuffleDependencies()


def freeze_worker_gc() -> None:
    """Exclude the Python worker's loaded objects from garbage collection. Call inside a task.

    Workers run GC after every task, which can otherwise take longer than a short task itself.
    """
    if not gc.get_freeze_count():
        gc.freeze()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to memory and disk for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a stored table if its scan would leave at least half of the cores idle.

    Intended for CPU-bound steps. A table with enough partitions is returned unchanged.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores)
        if 2 * rows.rdd.getNumPartitions() <= n_cores
        else rows
    )


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
