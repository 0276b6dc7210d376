"""Clustering evaluation metrics: sums of squares, silhouette scores and adjusted Rand index."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from fractions import Fraction
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    grouping_id,
    lit,
    percentile_approx,
    stddev_pop,
    try_divide,
    when,
)

from postgrove import defaults
from postgrove.clustering.centre_table import CentreTable, compute_centres
from postgrove.clustering.centres import Centres, zero_below
from postgrove.clustering.kmeans import fit_kmeans, lloyd_iterations
from postgrove.operators.joins import broadcast_if_small
from postgrove.operators.ranking import top_n
from postgrove.runtime import chunk_for_broadcast, materialize
from postgrove.sources.tables import create_local_table

# A sum of squares below this is floating-point noise.
NEGLIGIBLE_WSS = 1e-6

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY per cluster.
QUANTILE_ACCURACY = 10_000

K_SCORES_SCHEMA = (
    "k int, n_posts bigint, n_clusters int, silhouette double, wss double, total_ss double,"
    " is_best boolean"
)
ITERATION_COSTS_SCHEMA = (
    "max_iter int, n_posts bigint, n_clusters int, wss double, total_ss double"
)


class FittedModel(Protocol):
    """A fitted model that exposes cluster statistics for its training data."""

    members: Centres
    wss: float
    predict: Callable[..., Column]


def within_cluster_ss(clustered: DataFrame) -> DataFrame:
    """Return the within-cluster sum of squares per cluster, with their sum as ``total_wss``."""
    return (
        compute_centres(clustered)
        .select(
            "prediction", "n_posts", zero_below(col("wss"), NEGLIGIBLE_WSS).alias("wss")
        )
        .withColumn("total_wss", F.sum("wss").over(Window.partitionBy()))
    )


def _silhouette(within: Column, between: Column) -> Column:
    """Return the silhouette: null if no other cluster, 0 for singletons or two zero distances."""
    score = try_divide(between - within, greatest(within, between))
    return when(between.isNotNull(), zero_below(coalesce(score, lit(0.0))))


def with_silhouettes(clustered: DataFrame) -> DataFrame:
    """Add each row's ``silhouette`` score and nearest other cluster (``neighbour``).

    Mean squared distances are derived from each cluster's mean and variance, which avoids
    pairwise row comparisons.
    """
    return (
        CentreTable(clustered)
        .separations(clustered)
        .withColumn("silhouette", _silhouette(col("within"), col("between")))
        .drop("within", "between")
    )


def mean_silhouette(clustered: DataFrame) -> DataFrame:
    """Return a single row with ``n_posts``, ``n_clusters`` and the mean ``silhouette``."""
    by_cluster = with_silhouettes(clustered).groupBy("prediction")
    return by_cluster.agg(
        count("*").alias("n"), F.sum("silhouette").alias("total")
    ).agg(
        coalesce(F.sum("n"), lit(0)).alias("n_posts"),
        count("*").cast("int").alias("n_clusters"),
        (F.sum("total") / F.sum("n")).alias("silhouette"),
    )


def get_representative_rows(
    clustered: DataFrame, n: int = 5, tie_breaker: str = "row_id"
) -> DataFrame:
    """Return the ``n`` rows of each cluster nearest to its centre, without ``features``."""
    distances_df = CentreTable(clustered).own_distances(clustered).drop("features")
    return top_n(
        distances_df, ["prediction"], [F.round("sq_distance", 6), tie_breaker], n
    )


def distance_quantiles(
    clustered: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate per-cluster quantiles (``p50``, ...) of the squared distance to the centre."""
    estimates = percentile_approx(
        "sq_distance", [p / 100 for p in percents], QUANTILE_ACCURACY
    )
    quantiles = [
        estimates[i].alias(f"p{percent}") for i, percent in enumerate(percents)
    ]
    distances_df = CentreTable(clustered).own_distances(clustered)
    return distances_df.groupBy("prediction").agg(
        count("*").alias("n_posts"), *quantiles
    )


def outliers(clustered: DataFrame, min_z_score: float = 3.0) -> DataFrame:
    """Return rows unusually far from their assigned centre, such as spam or off-topic posts.

    ``z_score`` is the number of standard deviations by which a row's ``sq_distance`` exceeds the
    mean of its cluster.
    """
    distances_df = materialize(
        CentreTable(clustered).own_distances(clustered).drop("features")
    )
    cluster_stats_df = distances_df.groupBy("prediction").agg(
        avg("sq_distance").alias("_mean"), stddev_pop("sq_distance").alias("_deviation")
    )
    z_score = try_divide(
        col("sq_distance") - col("_mean"), zero_below(col("_deviation"))
    )
    return (
        distances_df.join(
            broadcast_if_small(materialize(cluster_stats_df)), "prediction"
        )
        .select(*distances_df.columns, z_score.alias("z_score"))
        .where(F.round("z_score", 9) > min_z_score)
    )


def reassignments(clustered: DataFrame) -> DataFrame:
    """Count each cluster's rows by the ``nearest`` centre they would be reassigned to.

    A cluster that retains only a small ``share`` of its rows is poorly separated or needs a refit.
    """
    reassigned_df = CentreTable(clustered).assign(
        clustered.withColumnRenamed("prediction", "stored")
    )
    cluster_size = F.sum("n_posts").over(Window.partitionBy("prediction"))
    return (
        reassigned_df.groupBy("stored", "prediction")
        .count()
        .toDF("prediction", "nearest", "n_posts")
        .withColumn("share", col("n_posts") / cluster_size)
    )


def _zero_if_negligible(sum_of_squares: float) -> float:
    return sum_of_squares if sum_of_squares >= NEGLIGIBLE_WSS else 0.0


def _get_non_empty_clusters(model: FittedModel) -> Centres:
    return model.members[model.members.sizes > 0]


def choose_k(df: DataFrame, models: Mapping[int, FittedModel]) -> tuple[int, DataFrame]:
    """Score models fitted on ``df`` in shared passes, and return the best k and the scores.

    Selects the highest mean silhouette, breaking ties in favour of the larger k.
    """
    clusters = {k: _get_non_empty_clusters(model) for k, model in models.items()}

    def build_silhouette_col(k: int) -> Column:
        if len(clusters[k]) < 2:
            return lit(None).cast("double")
        distances = clusters[k].separation(
            "features", models[k].predict("features")["prediction"]
        )
        return _silhouette(distances["within"], distances["between"])

    silhouettes = {}
    for ks in chunk_for_broadcast(
        df.sparkSession, models, lambda k: clusters[k].matrix.nbytes
    ):
        silhouettes.update(
            zip(ks, df.agg(*[avg(build_silhouette_col(k)) for k in ks]).first())
        )
    best_k = max(
        models, key=lambda k: (silhouettes[k] is not None, silhouettes[k] or 0.0, k)
    )
    n_posts = int(clusters[best_k].sizes.sum())
    total_ss = _zero_if_negligible(clusters[best_k].total_ss())
    scores = [
        (
            k,
            n_posts,
            len(clusters[k]),
            silhouettes[k],
            _zero_if_negligible(model.wss),
            total_ss,
            k == best_k,
        )
        for k, model in models.items()
    ]
    return best_k, create_local_table(df.sparkSession, scores, K_SCORES_SCHEMA)


def cost_by_iterations(
    df: DataFrame,
    limits: Sequence[int] = (1, 2, 5, 10, 20),
    k: int = defaults.K,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Return the k-means cost at each iteration limit, computed from a single run."""
    initial_centres = fit_kmeans(df, k, 0, seed)
    history = []
    with closing(lloyd_iterations(df, [initial_centres], max(limits))) as iterations:
        for (state,) in iterations:
            history.append(
                (len(_get_non_empty_clusters(state)), _zero_if_negligible(state.wss))
            )
    n_posts = int(state.members.sizes.sum())
    total_ss = _zero_if_negligible(state.members.total_ss())
    costs = [(limit, n_posts, *history[: limit + 1][-1], total_ss) for limit in limits]
    return create_local_table(df.sparkSession, costs, ITERATION_COSTS_SCHEMA)


def adjusted_rand_index(df: DataFrame, first_col: str, second_col: str) -> float:
    """Return the adjusted Rand index of two label columns: 1 if equivalent, about 0 if random."""
    n = col("n").cast("decimal(18,0)")
    pair_counts_df = (
        df.groupBy(first_col, second_col)
        .count()
        .cube(first_col, second_col)
        .agg(F.sum("count").alias("n"), grouping_id().alias("grouping"))
        .groupBy("grouping")
        .agg(F.sum(n * (n - 1)))
    )
    pair_counts = {grouping: int(total) for grouping, total in pair_counts_df.collect()}
    joint_pairs, first_pairs, second_pairs, total_pairs = (
        pair_counts.get(grouping, 0) for grouping in range(4)
    )
    expected_index = Fraction(first_pairs * second_pairs, total_pairs or 1)
    denominator = Fraction(first_pairs + second_pairs, 2) - expected_index
    return float((joint_pairs - expected_index) / denominator) if denominator else 1.0
