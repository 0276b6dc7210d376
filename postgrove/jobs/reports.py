"""Registry of named reports that can be run on any predictions table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, concat_ws

from postgrove import defaults
from postgrove.clustering import scoring
from postgrove.clustering.centre_table import CentreTable, compute_centre_entries
from postgrove.clustering.centres import zero_below
from postgrove.clustering.projection import fit_pca
from postgrove.operators import cluster_reports, profiles
from postgrove.operators.lookalikes import find_lookalikes
from postgrove.sources.tables import ColumnNames, read_features


def centre_terms(clustered: DataFrame) -> DataFrame:
    """Return the highest-weighted hash buckets of each cluster centre, with their terms."""
    first_row = clustered.select("features.dim").first()
    num_features = first_row.dim if first_row else defaults.NUM_FEATURES
    return cluster_reports.label_top_buckets(
        compute_centre_entries(clustered), clustered, num_features
    )


def summary(clustered: DataFrame) -> DataFrame:
    """Return each cluster's post and user counts, top words, sum of squares and mean silhouette."""
    mean_silhouette = zero_below(avg("silhouette")).alias("silhouette")
    silhouettes = (
        scoring.with_silhouettes(clustered).groupBy("prediction").agg(mean_silhouette)
    )
    return (
        cluster_reports.sizes(clustered)
        .join(cluster_reports.collect_top_words(clustered), "prediction", "left")
        .join(
            scoring.within_cluster_ss(clustered).select("prediction", "wss"),
            "prediction",
        )
        .join(silhouettes, "prediction")
        .withColumn("top_words", concat_ws(" ", "top_words"))
        .drop("share")
    )


def post_map(clustered: DataFrame) -> DataFrame:
    """Replace each row's vector with ``x`` and ``y`` on the first two principal components."""
    return fit_pca(clustered).transform(clustered).drop("features")


REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "summary": summary,
    "map": post_map,
    "coherence": cluster_reports.word_coherence,
    "sizes": cluster_reports.sizes,
    "frequent-words": cluster_reports.estimate_frequent_words,
    "distinctive-words": cluster_reports.distinctive_words,
    "centre-terms": centre_terms,
    "centre-distances": lambda clustered: CentreTable(clustered).pair_distances(),
    "typical-posts": lambda clustered: scoring.get_representative_rows(
        clustered, tie_breaker="tokens"
    ),
    "outliers": scoring.outliers,
    "wss": scoring.within_cluster_ss,
    "silhouette": scoring.mean_silhouette,
    "distance-quantiles": scoring.distance_quantiles,
    "reassignments": scoring.reassignments,
    "user-profiles": profiles.top_clusters,
    "user-words": profiles.top_words,
    "top-users": profiles.top_users,
    "communities": profiles.communities,
    "audience-overlap": profiles.audience_overlap,
    "lookalikes": lambda clustered: find_lookalikes(
        profiles.build_profile_vectors(clustered)
    ),
}


def run_report(
    spark: SparkSession,
    name: str,
    predictions_path: str,
    column_names: ColumnNames = ColumnNames(),
) -> DataFrame:
    """Run the named report on the Parquet table at ``predictions_path``."""
    if name not in REPORTS:
        raise ValueError(f"unknown report {name!r}; use {', '.join(REPORTS)}")
    return REPORTS[name](read_features(spark, predictions_path, column_names))
