"""Reporting and evaluation queries for clustering results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postgrove.clustering import scoring
from postgrove.clustering.centre_table import CentreTable, compute_centre_entries
from postgrove.clustering.classifier import Classifier
from postgrove.jobs.clustering import write_word_report
from postgrove.jobs.reports import post_map
from postgrove.operators import cluster_reports
from postgrove.plans import inputs
from postgrove.runtime import new_scratch_path, ensure_parallelism


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts and distinct users in each cluster."""
    return cluster_reports.sizes(inputs.load_clustered_posts(spark, data_dir))


def cluster_audience_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and word counts, per cluster and overall."""
    return cluster_reports.estimate_audiences(
        inputs.load_clustered_posts(spark, data_dir)
    )


def cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's centre as its mean weight per hash bucket."""
    return compute_centre_entries(inputs.load_clustered_posts(spark, data_dir))


def cluster_centre_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare centre pairs by squared distance and cosine similarity to find duplicate topics."""
    return CentreTable(inputs.load_clustered_posts(spark, data_dir)).pair_distances()


def nearest_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign unclustered posts to the nearest existing centre without refitting."""
    features_df = inputs.load_feature_table(spark, data_dir)
    assigned_df = CentreTable(inputs.load_clustered_posts(spark, data_dir)).assign(
        features_df
    )
    return assigned_df.select("row_id", "user_id", "prediction", "sq_distance")


def cluster_wss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the within-cluster sum of squares, per cluster and in total."""
    return scoring.within_cluster_ss(inputs.load_clustered_posts(spark, data_dir))


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score of the clustering."""
    return scoring.mean_silhouette(inputs.load_clustered_posts(spark, data_dir))


def post_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's silhouette score and nearest neighbouring cluster."""
    scored_df = scoring.with_silhouettes(inputs.load_clustered_posts(spark, data_dir))
    return scored_df.select("row_id", "prediction", "silhouette", "neighbour")


def cluster_typical_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five posts nearest to each centre as representative examples."""
    examples_df = inputs.tokens_as_text(
        scoring.get_representative_rows(inputs.load_clustered_posts(spark, data_dir))
    )
    return examples_df.select("prediction", "rank", "row_id", "tokens", "sq_distance")


def centre_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance-to-centre quantiles to show cluster compactness and outlier thresholds."""
    return scoring.distance_quantiles(inputs.load_clustered_posts(spark, data_dir))


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts whose squared distance to their centre has a within-cluster z-score above 3."""
    return scoring.outliers(inputs.load_clustered_posts(spark, data_dir).drop("tokens"))


def cluster_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by assigned cluster and nearest centre to show whether a refit is needed."""
    return scoring.reassignments(inputs.load_clustered_posts(spark, data_dir))


def cluster_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's daily share of captured posts to track topic trends."""
    captured_df = ensure_parallelism(
        inputs.captured_posts(spark, data_dir).select("created_at", "text")
    )
    classifier = Classifier.from_clustered(inputs.load_clustered_posts(spark, data_dir))
    cleaned_df = inputs.load_cleaner(spark, data_dir).clean(captured_df)
    return cluster_reports.compute_daily_shares(classifier.transform(cleaned_df))


def cluster_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all word counts for each cluster, ranked by descending frequency."""
    return write_word_report(
        inputs.load_clustered_posts(spark, data_dir), new_scratch_path(spark, "report")
    )


def cluster_frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a frequency sketch to find words that make up about 1% or more of a cluster."""
    return cluster_reports.estimate_frequent_words(
        inputs.load_clustered_posts(spark, data_dir)
    )


def cluster_distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's top ten words by lift, for use as its label."""
    return cluster_reports.distinctive_words(
        inputs.load_clustered_posts(spark, data_dir)
    )


def cluster_centre_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each centre's ten highest-weighted hash buckets back to terms."""
    clustered_df = inputs.load_clustered_posts(spark, data_dir)
    return cluster_reports.label_top_buckets(
        compute_centre_entries(clustered_df), clustered_df
    )


def cluster_word_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cluster's topic coherence from the co-occurrence of its top words."""
    return cluster_reports.word_coherence(inputs.load_clustered_posts(spark, data_dir))


def cluster_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each post onto the first two principal components for plotting."""
    return post_map(inputs.load_clustered_posts(spark, data_dir)).select(
        "row_id", "prediction", "x", "y"
    )
