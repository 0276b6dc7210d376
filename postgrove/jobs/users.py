"""User-level jobs: look up a user's top clusters and maintain post counts per user and cluster."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from postgrove import defaults
from postgrove.operators import profiles
from postgrove.sources.incremental import BatchLog, MergedTable, id_range_partition


def parse_user_id(user_id: int | str) -> int:
    """A user id as an integer; anything but a 64-bit integer is refused."""
    if (
        not re.fullmatch(r"-?[0-9]+", str(user_id))
        or not -(2**63) <= int(user_id) < 2**63
    ):
        raise ValueError(f"a user id must be a 64-bit integer, not {user_id!r}")
    return int(user_id)


def classify_user(
    spark: SparkSession,
    predictions_path: str,
    user_id: int | str,
    top_n: int = defaults.TOP_N,
    user_column: str = "user_id",
) -> DataFrame:
    """Return a user's top clusters by post count from the Parquet table at ``predictions_path``."""
    user_id = parse_user_id(user_id)
    predictions = spark.read.parquet(predictions_path).select(user_column, "prediction")
    return profiles.get_top_clusters_for_user(
        predictions.toDF("user_id", "prediction"), user_id, top_n
    )


class StoredCounts:
    """Persistent post counts per user and cluster, updated incrementally by batch id."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergedTable(
            spark,
            path,
            profiles.COUNTS_SCHEMA,
            id_range_partition("user_id"),
            profiles.sum_counts,
        )
        self._batches = BatchLog(spark, f"{path}/batches", profiles.COUNTS_SCHEMA)

    def initialize(self, clustered: DataFrame) -> None:
        """Initialize the counts from a predictions table, unless already initialized."""
        self._table.initialize(profiles.user_cluster_counts(clustered))

    def add(self, batch_id: int, clustered: DataFrame) -> None:
        """Merge in the counts of a batch of newly clustered posts. Idempotent per ``batch_id``."""
        self._batches.append(batch_id, profiles.user_cluster_counts(clustered))
        self._table.apply(batch_id, self._batches.read([batch_id]))

    def read(self) -> DataFrame:
        """Return the current ``user_id, prediction, n_posts`` rows."""
        return self._table.read()

    def read_with_batch(self, batch_id: int) -> DataFrame:
        """Return the current rows with ``n_new``, the number of posts added by the given batch."""
        batch_counts = self._batches.read([batch_id]).withColumnRenamed(
            "n_posts", "n_new"
        )
        return (
            self.read()
            .join(batch_counts, ["user_id", "prediction"], "left")
            .fillna(0, ["n_new"])
        )
