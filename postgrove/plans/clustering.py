"""Queries that fit clustering models on the feature table or on raw dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from postgrove.clustering.bisecting import fit_bisecting
from postgrove.clustering.centre_table import CentreTable
from postgrove.clustering.centres import Centres
from postgrove.clustering.kmeans import fit_kmeans, refine_kmeans
from postgrove.clustering.scoring import adjusted_rand_index, cost_by_iterations
from postgrove.clustering.topics import fit_topics
from postgrove.functions.arrays import array_sum
from postgrove.jobs.clustering import (
    cluster_slices,
    fit_on_slice,
    run_clustering,
    run_k_search,
    write_word_report,
)
from postgrove.jobs.end_to_end import cluster_dumps
from postgrove.operators.cluster_reports import with_token_totals
from postgrove.operators.joins import broadcast_if_small
from postgrove.plans import inputs
from postgrove.runtime import map_concurrently, materialize, new_scratch_path
from postgrove.sources.tables import create_local_table, read_table, table_path

_DUMP_CLUSTERS_SCHEMA = (
    "record_id bigint, dump_name string, user_id bigint, weight_sum double, prediction int,"
    " sq_distance double"
)


def _predict_clusters(spark: SparkSession, data_dir: str, algorithm: str) -> DataFrame:
    features_path = table_path(data_dir, "post_features")
    return run_clustering(
        spark, algorithm, features_path, new_scratch_path(spark, "clusters")
    )


def _compute_scores_by_k(
    spark: SparkSession, data_dir: str, algorithm: str
) -> DataFrame:
    features_path = table_path(data_dir, "post_features")
    return run_k_search(
        spark, algorithm, features_path, new_scratch_path(spark, "clusters")
    )


def cluster_job_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's k-means cluster and squared distance to the cluster centre."""
    predictions = _predict_clusters(spark, data_dir, "kmeans")
    return predictions.select("row_id", "user_id", "prediction", "sq_distance")


def cluster_job_bisecting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's bisecting k-means leaf cluster and squared distance to its centre."""
    predictions = _predict_clusters(spark, data_dir, "b-kmeans")
    return predictions.select("row_id", "user_id", "prediction", "sq_distance")


def cluster_job_unit_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's unit-vector k-means cluster and cosine similarity to its centre."""
    predictions = _predict_clusters(spark, data_dir, "unit-kmeans")
    return predictions.select("row_id", "user_id", "prediction", "cosine")


def cluster_lda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's dominant LDA topic and that topic's share of the post."""
    return _predict_clusters(spark, data_dir, "lda").select(
        "row_id", "user_id", "prediction", "share"
    )


def cluster_gmm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's most likely Gaussian mixture component and its probability."""
    predictions = _predict_clusters(spark, data_dir, "gmm")
    return predictions.select("row_id", "user_id", "prediction", "probability")


def cluster_job_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means, then write and return the word counts for each cluster."""
    words = write_word_report(
        _predict_clusters(spark, data_dir, "kmeans"), new_scratch_path(spark, "report")
    )
    return with_token_totals(words).select("prediction", "token", "n", "n_all", "rank")


def cluster_job_find_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score k-means for k = 10, 20, ..., 100 and keep the clustering with the best silhouette."""
    return _compute_scores_by_k(spark, data_dir, "kmeans")


def cluster_job_find_k_bisecting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bisecting k-means for k = 10, 20, ..., 100 and keep the best clustering."""
    return _compute_scores_by_k(spark, data_dir, "b-kmeans")


def kmeans_by_slice(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Run k-means on the full feature table and on each slice to show the effect of sample size."""
    features = inputs.load_feature_table(spark, data_dir)
    results = cluster_slices(
        features, new_scratch_path(spark, "slices"), k, key=["row_id"]
    )
    predictions = inputs.union_with_labels(results, "slice_name")
    return predictions.select("slice_name", "row_id", "prediction", "sq_distance")


def kmeans_by_iterations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means cost at different iteration limits to help tune the limit."""
    return cost_by_iterations(inputs.load_feature_table(spark, data_dir))


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start k-means on new posts from a previous run's centres to keep cluster IDs stable."""
    initial_centres = CentreTable(inputs.load_clustered_posts(spark, data_dir)).load()
    features = inputs.load_feature_table(spark, data_dir)
    (model,) = refine_kmeans(features, [initial_centres])
    return model.transform(features).select("row_id", "prediction", "sq_distance")


def kmeans_slice_model_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on the largest slice, save the model, then reload it to predict on all rows."""
    features = inputs.load_feature_table(spark, data_dir).select("row_id", "features")
    model_path = new_scratch_path(spark, "model")
    sampled = fit_on_slice(features, model_path, key=["row_id"]).select(
        "row_id", lit(True).alias("drawn")
    )
    return (
        Centres.load(spark, model_path)
        .transform(features)
        .join(broadcast_if_small(sampled), "row_id", "left")
        .select(
            "row_id", isnotnull("drawn").alias("in_slice"), "prediction", "sq_distance"
        )
    )


def bisecting_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's root-to-leaf path in the bisecting k-means tree."""
    features = inputs.load_feature_table(spark, data_dir)
    return (
        fit_bisecting(features).with_paths(features).select("row_id", "path", "depth")
    )


def compare_clusterings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's k-means and bisecting clusters, with the overall adjusted Rand index."""
    features = inputs.load_feature_table(spark, data_dir)
    kmeans, bisecting = map_concurrently(
        spark, lambda fit: fit(features), [fit_kmeans, fit_bisecting]
    )
    labels = materialize(
        features.select(
            "row_id",
            kmeans.predict("features")["prediction"].alias("kmeans_cluster"),
            bisecting.predict("features")["prediction"].alias("bisecting_cluster"),
        )
    )
    agreement = adjusted_rand_index(labels, "kmeans_cluster", "bisecting_cluster")
    return labels.withColumn("agreement", lit(agreement))


def lda_topic_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an LDA model on the feature table and return each topic's ten most likely words."""
    return fit_topics(inputs.load_feature_table(spark, data_dir)).top_words()


def clean_and_cluster_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full cleaning and clustering pipeline per raw dump and return each post's cluster."""
    records = read_table(spark, data_dir, "dump_records")
    results = cluster_dumps(
        records, new_scratch_path(spark, "dumps"), inputs.load_cleaner(spark, data_dir)
    )
    if not results:
        return create_local_table(spark, [], _DUMP_CLUSTERS_SCHEMA)
    return (
        inputs.union_with_labels(results, "dump_name")
        .withColumn("weight_sum", array_sum(col("features.weights")))
        .select(
            "record_id",
            "dump_name",
            "user_id",
            "weight_sum",
            "prediction",
            "sq_distance",
        )
    )
