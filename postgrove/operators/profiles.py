"""User profiles based on the cluster assignments of their posts. Null users are excluded.

Profiles are built from counts per user and cluster. These are partially aggregated before the
shuffle, so a user never has more rows than there are clusters, regardless of post volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    max_by,
    posexplode,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
)

from postgrove import defaults
from postgrove.functions import vectors
from postgrove.operators.joins import broadcast_if_small
from postgrove.operators.ranking import top_n
from postgrove.runtime import materialize

COUNTS_SCHEMA = "user_id bigint, prediction int, n_posts bigint"


def _drop_null_users(clustered: DataFrame) -> DataFrame:
    return clustered.where(col("user_id").isNotNull())


def user_cluster_counts(clustered: DataFrame) -> DataFrame:
    """Count posts (``n_posts``) per ``user_id`` and cluster (``prediction``)."""
    return (
        _drop_null_users(clustered)
        .groupBy("user_id", "prediction")
        .agg(count("*").alias("n_posts"))
    )


def sum_counts(counts: DataFrame) -> DataFrame:
    """Sum ``user_cluster_counts`` results across batches."""
    return counts.groupBy("user_id", "prediction").agg(
        F.sum("n_posts").alias("n_posts")
    )


def leading_cluster(count_col: str = "n_posts") -> Column:
    """Aggregate a user's counts to the cluster with the most posts, breaking ties by lowest ID."""
    return max_by("prediction", struct(count_col, -col("prediction")))


def top_clusters(clustered: DataFrame, n: int = defaults.TOP_N) -> DataFrame:
    """Return each user's top ``n`` clusters by posts, with their ``share`` of ``user_posts``."""
    counts = user_cluster_counts(clustered).withColumn(
        "user_posts", F.sum("n_posts").over(Window.partitionBy("user_id"))
    )
    ranked = top_n(counts, ["user_id"], [desc("n_posts"), "prediction"], n)
    return ranked.withColumn("share", col("n_posts") / col("user_posts"))


def get_top_clusters_for_user(
    clustered: DataFrame, user_id: int, n: int = defaults.TOP_N
) -> DataFrame:
    """Return the given user's top ``n`` clusters by post count."""
    counts = user_cluster_counts(clustered.where(col("user_id") == user_id)).drop(
        "user_id"
    )
    return top_n(counts, [], [desc("n_posts"), "prediction"], n)


def top_words(clustered: DataFrame, n: int = defaults.TOP_N) -> DataFrame:
    """Return each user's ``n`` most frequent tokens."""
    tokens = _drop_null_users(clustered).select(
        "user_id", explode("tokens").alias("token")
    )
    counts = tokens.groupBy("user_id", "token").agg(count("*").alias("n"))
    return top_n(counts, ["user_id"], [desc("n"), "token"], n)


def top_users(clustered: DataFrame, n: int = defaults.TOP_N) -> DataFrame:
    """Return each cluster's ``n`` most active users, with their ``share`` of its authored posts."""
    order_by = [desc("n_posts"), "user_id"]
    cluster_totals = _drop_null_users(clustered).groupBy("prediction").count()
    share = (col("n_posts") / col("count")).alias("share")
    return (
        top_n(user_cluster_counts(clustered), ["prediction"], order_by, n)
        .join(cluster_totals, "prediction")
        .select("prediction", "user_id", "n_posts", share, "rank")
    )


def communities(clustered: DataFrame) -> DataFrame:
    """Group users by their top cluster; ``mean_focus`` is their mean share of posts in it."""
    users = (
        user_cluster_counts(clustered)
        .groupBy("user_id")
        .agg(
            leading_cluster().alias("community"),
            F.sum("n_posts").alias("n_posts"),
            (F.max("n_posts") / F.sum("n_posts")).alias("focus"),
        )
    )
    return users.groupBy("community").agg(
        count("*").alias("n_users"),
        F.sum("n_posts").alias("n_posts"),
        avg("focus").alias("mean_focus"),
    )


def find_similar_users(clustered: DataFrame, user_id: int, n: int = 100) -> DataFrame:
    """Return the ``n`` other users nearest ``user_id`` by cosine similarity of cluster counts."""
    is_target = col("user_id") == user_id
    target = user_cluster_counts(clustered.where(is_target))
    squared_norm = F.sum(F.pow("n_posts", 2))
    unit = col("n_posts") / sqrt(squared_norm.over(Window.partitionBy("user_id")))
    target_vector = broadcast_if_small(
        materialize(target.select("prediction", unit.alias("unit")))
    )
    cosine = F.sum(col("n_posts") * col("unit")) / sqrt(squared_norm)
    scored = (
        user_cluster_counts(clustered.where(~is_target))
        .join(target_vector, "prediction", "left")
        .groupBy("user_id")
        .agg(F.sum("n_posts").alias("n_posts"), cosine.alias("cosine"))
        .where(col("cosine") > 0)
    )
    return top_n(scored, [], [F.round("cosine", 9).desc(), "user_id"], n)


def compute_interest_drift(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Measure interest drift between two periods for users who posted in both.

    Returns each user's post count and top cluster per period, and the ``cosine`` similarity of
    their two profiles: 1 for unchanged interests and 0 for no clusters in common.
    """
    periods = [
        _drop_null_users(df).select(
            "user_id", "prediction", lit(is_later).alias("is_later")
        )
        for df, is_later in ((before_df, False), (after_df, True))
    ]
    before = col("n_before").cast("double")
    after = col("n_after").cast("double")
    norm_product = sqrt(F.sum(before * before) * F.sum(after * after))
    return (
        DataFrame.unionByName(*periods)
        .groupBy("user_id", "prediction")
        .agg(
            count_if(~col("is_later")).alias("n_before"),
            count_if("is_later").alias("n_after"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("n_before").alias("n_before"),
            F.sum("n_after").alias("n_after"),
            leading_cluster("n_before").alias("leading_before"),
            leading_cluster("n_after").alias("leading_after"),
            try_divide(F.sum(before * after), norm_product).alias("cosine"),
        )
        .where(isnotnull("cosine"))
    )


def audience_overlap(clustered: DataFrame) -> DataFrame:
    """Compute ``n_shared`` and the ``jaccard`` index for each cluster pair with users in common.

    Users with the same set of clusters are aggregated before pairs are generated, so the cost
    scales with the number of distinct sets rather than the number of users.
    """
    cluster_sets = (
        _drop_null_users(clustered)
        .select("user_id", "prediction")
        .distinct()
        .groupBy("user_id")
        .agg(sort_array(collect_list("prediction")).alias("clusters"))
        .groupBy("clusters")
        .count()
    )
    # Pair each cluster with all later ones and with itself; the self-pair gives its user count.
    paired_clusters = F.slice("clusters", col("position") + 1, size("clusters"))
    pairs = (
        cluster_sets.select("*", posexplode("clusters").alias("position", "cluster_a"))
        .withColumn("cluster_b", explode(paired_clusters))
        .groupBy("cluster_a", "cluster_b")
        .agg(F.sum("count").alias("n_shared"))
    )
    size_a, size_b = (
        F.max("n_shared").over(Window.partitionBy(c))
        for c in ("cluster_a", "cluster_b")
    )
    jaccard = col("n_shared") / (size_a + size_b - col("n_shared"))
    return pairs.withColumn("jaccard", jaccard).where(
        col("cluster_a") < col("cluster_b")
    )


def build_profile_vectors(clustered: DataFrame) -> DataFrame:
    """Return one row per user with ``n_posts`` and a ``features`` vector of shares per cluster.

    The vector has one dimension for each non-empty cluster, ordered by cluster ID.
    """
    global_window = Window.partitionBy()
    cluster_indices = (
        clustered.select("prediction")
        .distinct()
        .withColumn(
            "position", row_number().over(global_window.orderBy("prediction")) - 1
        )
        .withColumn("dim", count("*").over(global_window))
    )
    shares = transform("counts.n_posts", lambda n: n / col("n_posts"))
    features = vectors.vector(col("dim"), col("counts.position"), shares)
    return (
        user_cluster_counts(clustered)
        .join(broadcast_if_small(materialize(cluster_indices)), "prediction")
        .groupBy("user_id", "dim")
        .agg(
            F.sum("n_posts").alias("n_posts"),
            sort_array(collect_list(struct("position", "n_posts"))).alias("counts"),
        )
        .select("user_id", "n_posts", features.alias("features"))
    )
