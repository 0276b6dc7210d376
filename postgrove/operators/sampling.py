"""Deterministic random ordering and nested random samples.

Randomness comes from hashing each row's key with a seed, so samples are independent of row order
and partitioning, and a retried task samples the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    xxhash64,
)

from postgrove import defaults
from postgrove.operators.joins import broadcast_if_small
from postgrove.runtime import materialize, materialize_with_metrics

# Hash ranges per shuffle partition when numbering rows. Using several balances load across tasks.
STRETCHES_PER_PARTITION = 16

# Duplicates of a single row are numbered in chunks of this size, distributed across tasks.
COPIES_PER_PIECE = 100_000


class DuplicateCounts(NamedTuple):
    """Occurrences (``count``) per row fingerprint (``_print``), with their sum and maximum."""

    counts: DataFrame
    n_rows: int
    most: int


def shuffle(
    df: DataFrame, key: Sequence[str], seed: int = defaults.SEED, share: float = 1.0
) -> DataFrame:
    """Add each row's 1-based ``position`` in a random order. ``key`` must be unique per row.

    Hashes are uniform, so equal-width hash ranges contain roughly the same number of rows. Each
    range is numbered independently and offset by the row count of the preceding ranges. If
    ``share`` is below 1, only a prefix with approximately that fraction of the rows is returned.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(lit(seed), *key)
    scaled_hash = (key_hash / 2.0**64 + 0.5) / share
    bucketed = df.where(scaled_hash <= 1).withColumn(
        "_stretch", floor(scaled_hash * STRETCHES_PER_PARTITION * n_partitions)
    )
    # This unpartitioned window processes only one row per hash range, regardless of input size.
    offset = F.sum("count").over(Window.orderBy("_stretch")) - col("count")
    offsets = (
        bucketed.groupBy("_stretch").count().select("_stretch", offset.alias("_before"))
    )
    local_rank = row_number().over(
        Window.partitionBy("_stretch").orderBy(key_hash, *key)
    )
    return bucketed.join(broadcast(offsets), "_stretch").select(
        *df.columns, (col("_before") + local_rank).alias("position")
    )


def sample_rows(
    df: DataFrame, key: Sequence[str], size: int, n_rows: int, seed: int = defaults.SEED
) -> DataFrame:
    """Materialize the first ``size`` rows of ``shuffle`` without sorting all ``n_rows`` rows.

    Oversamples by six standard deviations, and doubles the sampling fraction if that still
    yields too few rows.
    """
    fraction = (size + 6 * math.sqrt(size) + 20) / max(n_rows, 1)
    while True:
        shuffled = shuffle(df, key, seed, min(fraction, 1.0))
        prefix = shuffled.where(col("position") <= size)
        sampled, metrics = materialize_with_metrics(prefix, n_rows=count("*"))
        if fraction >= 1 or metrics["n_rows"] == size:
            return sampled
        fraction *= 2


def count_duplicates(df: DataFrame) -> DuplicateCounts:
    """Count the occurrences of each distinct row by fingerprint in a single scan."""
    counts, metrics = materialize_with_metrics(
        _with_fingerprint(df).groupBy("_print").count(),
        n_rows=F.sum("count"),
        most=F.max("count"),
    )
    return DuplicateCounts(counts, metrics["n_rows"] or 0, metrics["most"] or 0)


def sample_rows_without_key(
    df: DataFrame,
    size: int,
    n_rows: int,
    seed: int = defaults.SEED,
    duplicates: DuplicateCounts | None = None,
) -> DataFrame:
    """Sample like ``sample_rows`` from a table with duplicates, treating each as a separate row.

    Sampling runs on fingerprints and duplicate indices, so full rows are shuffled only after
    being selected. Pass ``duplicates`` to reuse an existing ``count_duplicates`` result.
    """
    row_keys = _explode_duplicates(duplicates or count_duplicates(df))
    sampled_keys = broadcast_if_small(
        sample_rows(row_keys, ["_print", "_copy"], size, n_rows, seed).drop("_copy")
    )
    deduped = (
        _with_fingerprint(df)
        .join(sampled_keys, "_print", "left_semi")
        .dropDuplicates(["_print"])
    )
    return materialize(deduped.join(sampled_keys, "_print").drop("_print"))


def _with_fingerprint(df: DataFrame) -> DataFrame:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return df.withColumn("_print", xxhash64(*df.columns, *map(isnull, df.columns)))


def _explode_duplicates(duplicates: DuplicateCounts) -> DataFrame:
    """Explode ``_print, count`` into one ``_print, _copy`` row per occurrence."""
    counts = duplicates.counts
    last_index = col("count") - 1
    chunk_size = lit(COPIES_PER_PIECE).cast("bigint")
    chunks = counts.withColumn("_start", lit(0).cast("bigint"))
    if duplicates.most > COPIES_PER_PIECE:
        chunks = chunks.unionByName(
            counts.where(last_index >= chunk_size)
            .withColumn("_start", explode(sequence(chunk_size, last_index, chunk_size)))
            .repartition(
                counts.sparkSession.sparkContext.defaultParallelism, "_print", "_start"
            )
        )
    indices = sequence("_start", least(col("_start") + chunk_size - 1, last_index))
    return chunks.select("_print", explode(indices).alias("_copy"))


def sample_nested_slices(
    df: DataFrame,
    key: Sequence[str] | None = None,
    sizes: Sequence[int] = defaults.SLICE_SIZES,
    seed: int = defaults.SEED,
) -> dict[int, DataFrame]:
    """Return uniform random samples keyed by size, each a subset of every larger one.

    Sizes above the row count are skipped. Pass ``key`` if the table has a unique key.
    """
    duplicates = None if key else count_duplicates(df)
    n_rows = df.count() if key else duplicates.n_rows
    sizes = sorted(size for size in sizes if size <= n_rows)
    if not sizes:
        return {}
    if key:
        largest = sample_rows(df, key, sizes[-1], n_rows, seed)
    else:
        largest = sample_rows_without_key(df, sizes[-1], n_rows, seed, duplicates)
    return {
        size: largest.where(col("position") <= size).drop("position") for size in sizes
    }
