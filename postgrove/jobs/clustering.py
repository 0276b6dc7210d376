"""Clustering job that reads a feature table and writes predictions and word reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from postgrove import defaults
from postgrove.clustering.bisecting import fit_bisecting, fit_bisecting_for_each
from postgrove.clustering.centres import Centres
from postgrove.clustering.kmeans import fit_kmeans, fit_kmeans_for_each, fit_unit_kmeans
from postgrove.clustering.mixture import fit_mixture
from postgrove.clustering.scoring import choose_k
from postgrove.clustering.topics import fit_topics
from postgrove.jobs.features import COMPLETE, slice_name
from postgrove.operators.cluster_reports import count_words_by_cluster
from postgrove.operators.ranking import SortedGroups
from postgrove.operators.sampling import sample_nested_slices
from postgrove.runtime import map_concurrently
from postgrove.sources.csv_posts import DIALECT
from postgrove.sources.folders import require_path_absent
from postgrove.sources.tables import ColumnNames, read_features, write_table

PREDICTIONS = "predictions"
WORDS = "words"

ALGORITHMS = {
    "kmeans": fit_kmeans,
    "b-kmeans": fit_bisecting,
    "unit-kmeans": fit_unit_kmeans,
    "lda": fit_topics,
    "gmm": fit_mixture,
}

# Centroid-based algorithms, for which k can be selected by silhouette score.
K_SEARCHES = {"kmeans": fit_kmeans_for_each, "b-kmeans": fit_bisecting_for_each}


class Model(Protocol):
    """Common interface for fitted clustering models."""

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` and an algorithm-specific goodness-of-fit score to each row."""


def _resolve_algorithm(algorithm: str, choices: Mapping[str, Callable]) -> Callable:
    try:
        return choices[algorithm.lower()]
    except KeyError:
        raise ValueError(
            f"unknown algorithm {algorithm!r}; use {', '.join(choices)}"
        ) from None


def _validate_settings(k_values: Sequence[int], max_iter: int) -> None:
    if not k_values or min(k_values) < 2 or max_iter < 1:
        raise ValueError("k must be at least 2 and the iteration limit at least 1")


def write_predictions(
    model: Model,
    features_df: DataFrame,
    output: str,
    names: ColumnNames = ColumnNames(),
) -> DataFrame:
    """Write the rows with their cluster assignments to ``predictions`` and return that table."""
    return write_table(
        names.restore(model.transform(features_df)), f"{output}/{PREDICTIONS}"
    )


def run_clustering(
    spark: SparkSession,
    algorithm: str,
    features: str,
    output: str,
    k: int = defaults.K,
    max_iter: int = defaults.MAX_ITER,
    names: ColumnNames = ColumnNames(),
) -> DataFrame:
    """Cluster the Parquet table at ``features``, and return the written predictions."""
    fit = _resolve_algorithm(algorithm, ALGORITHMS)
    _validate_settings([k], max_iter)
    require_path_absent(spark, f"{output}/{PREDICTIONS}")
    features_df = read_features(spark, features, names)
    return write_predictions(fit(features_df, k, max_iter), features_df, output, names)


def run_k_search(
    spark: SparkSession,
    algorithm: str,
    features: str,
    output: str,
    k_values: Sequence[int] = defaults.K_CANDIDATES,
    max_iter: int = defaults.MAX_ITER,
    names: ColumnNames = ColumnNames(),
) -> DataFrame:
    """Select k by silhouette score, write the best model's predictions and return all scores."""
    fit_for_each = _resolve_algorithm(algorithm, K_SEARCHES)
    _validate_settings(k_values, max_iter)
    require_path_absent(spark, f"{output}/{PREDICTIONS}")
    features_df = read_features(spark, features, names)
    models = dict(zip(k_values, fit_for_each(features_df, k_values, max_iter)))
    best_k, scores_df = choose_k(features_df, models)
    write_predictions(models[best_k], features_df, output, names)
    return scores_df


def cluster_slices(
    features_df: DataFrame,
    output: str,
    k: int,
    key: Sequence[str] | None = None,
    sizes: Sequence[int] = defaults.SLICE_SIZES,
) -> dict[str, DataFrame]:
    """Run k-means on a feature table and each of its slices; return predictions by dataset name."""
    _validate_settings([k], defaults.MAX_ITER)
    require_path_absent(features_df.sparkSession, output)
    slices = sample_nested_slices(features_df, key, sizes)
    datasets = {COMPLETE: features_df} | {
        slice_name(size): df for size, df in slices.items()
    }

    def cluster_dataset(name: str) -> DataFrame:
        df = datasets[name]
        return write_predictions(fit_kmeans(df, k), df, f"{output}/{name}")

    return dict(
        zip(
            datasets,
            map_concurrently(features_df.sparkSession, cluster_dataset, datasets),
        )
    )


def fit_on_slice(
    features_df: DataFrame,
    model_path: str,
    k: int = defaults.K,
    key: Sequence[str] | None = None,
    sizes: Sequence[int] = defaults.SLICE_SIZES,
) -> DataFrame:
    """Fit k-means on the largest available slice and save the model to ``model_path``.

    Falls back to the full table if it is smaller than every slice size. Returns the training rows.
    """
    _validate_settings([k], defaults.MAX_ITER)
    require_path_absent(features_df.sparkSession, model_path)
    slices = sample_nested_slices(features_df, key, sizes)
    training_df = slices[max(slices)] if slices else features_df
    fit_kmeans(training_df, k).save(features_df.sparkSession, model_path)
    return training_df


def run_assignment(
    spark: SparkSession,
    model_path: str,
    features: str,
    output: str,
    names: ColumnNames = ColumnNames(),
) -> DataFrame:
    """Write and return the predictions of a saved model for the table at ``features``."""
    features_df = read_features(spark, features, names)
    return write_predictions(
        Centres.load(spark, model_path), features_df, output, names
    )


def write_word_report(predictions_df: DataFrame, output: str) -> DataFrame:
    """Write all word counts for each cluster and return them with each token's ``rank``.

    Each cluster is written to the partition ``words/prediction=N`` as headerless CSV with token
    and count columns. Large partitions span several files; reading them in filename order gives
    tokens by descending frequency.
    """
    path = f"{output}/{WORDS}"
    require_path_absent(predictions_df.sparkSession, path)
    word_counts = SortedGroups(
        count_words_by_cluster(predictions_df), ["prediction"], [desc("n"), "token"]
    )
    word_counts.rows().write.partitionBy("prediction").options(**DIALECT).csv(path)
    return word_counts.ranked().withColumn("rank", col("rank").cast("int"))
