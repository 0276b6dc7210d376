"""Incrementally track each user's most frequent cluster from a stream of clustered posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, count, inline, sort_array, struct

from postgrove.operators import profiles
from postgrove.sources.incremental import MergedTable, id_range_partition
from postgrove.streaming.batches import merge_batches

PROFILE_SCHEMA = (
    "user_id bigint, n_posts bigint, n_clusters int, prediction int, n_leading bigint,"
    " counts array<struct<prediction:int,n_posts:bigint>>"
)


def _merge_profiles(rows: DataFrame) -> DataFrame:
    """Sum each user's ``counts`` per cluster and recompute the derived columns."""
    return (
        profiles.sum_counts(rows.select("user_id", inline("counts")))
        .groupBy("user_id")
        .agg(
            F.sum("n_posts").alias("n_posts"),
            count("*").cast("int").alias("n_clusters"),
            profiles.leading_cluster().alias("prediction"),
            F.max("n_posts").alias("n_leading"),
            sort_array(collect_list(struct("prediction", "n_posts"))).alias("counts"),
        )
    )


def profile_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the output table of ``track_profiles``, readable while the stream runs."""
    return MergedTable(
        spark, path, PROFILE_SCHEMA, id_range_partition("user_id"), _merge_profiles
    )


def track_profiles(
    clustered: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain and return one profile per user from a stream of ``user_id, prediction`` rows."""

    def count_by_cluster(batch: DataFrame) -> DataFrame:
        counts_col = array(struct("prediction", "n_posts")).alias("counts")
        return profiles.user_cluster_counts(batch).select("user_id", counts_col)

    table = profile_table(clustered.sparkSession, output)
    return merge_batches(
        clustered.select("user_id", "prediction"), table, count_by_cluster, interval
    )
