"""Vocabulary statistics and feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_remove,
    col,
    size,
    struct,
)

from postgrove import defaults
from postgrove.functions import vectors
from postgrove.functions.arrays import array_sum, evaluate_once
from postgrove.operators import vocabulary
from postgrove.operators.joins import broadcast_if_small
from postgrove.operators.sampling import shuffle
from postgrove.operators.tfidf import densify, fit_tfidf, compute_hashed_counts
from postgrove.plans import inputs
from postgrove.runtime import materialize, ensure_parallelism


def _read_token_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_feature_table(spark, data_dir).select("row_id", "tokens")


def features_for_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the captured posts using a model fitted only on the corpus."""
    cleaner = inputs.load_cleaner(spark, data_dir)
    model = fit_tfidf(cleaner.clean(inputs.posts(spark, data_dir)))
    new_posts = ensure_parallelism(
        inputs.captured_posts(spark, data_dir).select("post_id", "text")
    )
    features = model.transform(cleaner.clean(new_posts))
    return features.select("post_id", vectors.entries(col("features")))


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact vocabulary size of the cleaned corpus to help choose a feature count."""
    return vocabulary.compute_vocabulary_size(
        inputs.load_cleaned_posts(spark, data_dir)
    )


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-cost estimate of the cleaned corpus's vocabulary size."""
    return vocabulary.estimate_vocabulary_size(
        inputs.load_cleaned_posts(spark, data_dir)
    )


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term in the cleaned corpus with its counts and inverse document frequency."""
    return vocabulary.compute_term_idf(inputs.load_cleaned_posts(spark, data_dir))


def bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hash collisions among the corpus's terms for each standard feature count."""
    terms = materialize(
        vocabulary.term_counts(inputs.load_cleaned_posts(spark, data_dir))
    )
    sizes = {
        "sample": defaults.SAMPLE_FEATURES,
        "default": defaults.NUM_FEATURES,
        "large": defaults.LARGE_FEATURES,
        "auto": max(terms.count(), 1),
    }
    return vocabulary.bucket_collisions(terms, sizes)


def tfidf_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF weight of each unhashed term in each row of the feature table."""
    weights = vocabulary.compute_term_weights(_read_token_lists(spark, data_dir))
    return weights.select("row_id", "term", "tf", "weight")


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each row's tokens per hash bucket, using the full pipeline's feature count."""
    counts = compute_hashed_counts(
        _read_token_lists(spark, data_dir), defaults.LARGE_FEATURES
    )
    entries = counts.select("row_id", vectors.entries(col("features")))
    return entries.select("row_id", "bucket", col("weight").cast("int").alias("n"))


def vocabulary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's counts of the most frequent terms, free of hash collisions."""
    docs = _read_token_lists(spark, data_dir)
    vocab = vocabulary.Vocabulary(docs)
    return (
        vocab.count_vectors(docs)
        .select("row_id", vectors.entries(col("features")).alias("term_index", "n"))
        .join(broadcast_if_small(vocab.terms), "term_index")
        .select("row_id", "term_index", "term", col("n").cast("int"))
    )


def densify_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each sparse vector to a dense array and return its summary statistics."""
    dense = densify(ensure_parallelism(inputs.load_feature_table(spark, data_dir)))
    # Use only codegen expressions on the full array; the interpreted sum reads just the nonzeros.
    summary = struct(
        size("values").alias("size"),
        array_remove("values", 0.0).alias("filled"),
        array_position("values", array_max("values")).alias("top"),
    )
    return dense.withColumn("summary", evaluate_once(summary)).select(
        "row_id",
        "user_id",
        col("summary.size").alias("n_values"),
        (col("summary.size") - size("summary.filled")).alias("n_zeros"),
        array_sum(col("summary.filled")).alias("total"),
        (col("summary.top") - 1).cast("int").alias("top_index"),
    )


def shuffle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign feature rows a deterministic random order where every prefix is a uniform sample."""
    return shuffle(
        inputs.load_feature_table(spark, data_dir).select("row_id", "user_id"),
        ["row_id"],
    )
