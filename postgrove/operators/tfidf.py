"""Hashed term counts and TF-IDF vectors for tables with a ``tokens`` column."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.ml.feature import IDF, HashingTF, IDFModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, lit, log, when, zip_with

from postgrove import defaults
from postgrove.functions import vectors
from postgrove.functions.arrays import evaluate_once
from postgrove.operators.joins import lookup_elements
from postgrove.runtime import broadcast_limit, materialize

# MLlib's IDF model stores an 8-byte weight and an 8-byte count per bucket.
MODEL_BYTES_PER_BUCKET = 16


def idf_weight(n_docs: Column | int, doc_freq: Column, min_doc_freq: int) -> Column:
    """Return the smoothed IDF, or 0 for a term in fewer than ``min_doc_freq`` posts."""
    weight = log((n_docs + 1) / (doc_freq + 1))
    return when(doc_freq >= min_doc_freq, weight).otherwise(0.0)


def _apply_hashing_tf(
    df: DataFrame, num_features: int, input_col: str = "tokens"
) -> DataFrame:
    """Add ``_counts``, an MLlib vector of token counts per MurmurHash3 bucket."""
    hashing_tf = HashingTF(
        inputCol=input_col, outputCol="_counts", numFeatures=num_features
    )
    return hashing_tf.transform(df)


def compute_hashed_counts(df: DataFrame, num_features: int) -> DataFrame:
    """Set ``features`` to each row's token counts per hash bucket."""
    counts = vectors.from_ml(col("_counts"))
    return (
        _apply_hashing_tf(df, num_features)
        .withColumn("features", counts)
        .drop("_counts")
    )


def with_bucket(
    terms: DataFrame, num_features: int, output_col: str = "bucket"
) -> DataFrame:
    """Add the hash bucket index of each ``term``."""
    hashed = _apply_hashing_tf(
        terms.withColumn("_term", array("term")), num_features, "_term"
    )
    bucket = vectors.from_ml(col("_counts"))["indices"][0]
    return hashed.withColumn(output_col, evaluate_once(bucket)).drop("_term", "_counts")


def densify(df: DataFrame) -> DataFrame:
    """Replace ``features`` with a dense ``values`` array (one per bucket) for external tools."""
    return df.withColumn("values", vectors.to_dense(col("features"))).drop("features")


class TfIdf(Protocol):
    """Per-bucket IDF weights fitted on a corpus."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Set ``features`` to the TF-IDF vector of each row's ``tokens``."""


def fit_tfidf(
    corpus: DataFrame,
    num_features: int = defaults.NUM_FEATURES,
    min_doc_freq: int = defaults.MIN_DOC_FREQ,
) -> TfIdf:
    """Fit IDF weights from each hash bucket's document frequency in ``corpus``.

    The weights are shipped with the tasks if they fit within the broadcast limit. Otherwise, as
    can happen with vocabulary-sized vectors, they are kept in a DataFrame and joined.
    """
    corpus = corpus.select("tokens")
    if num_features * MODEL_BYTES_PER_BUCKET <= broadcast_limit(corpus.sparkSession):
        estimator = IDF(
            inputCol="_counts", outputCol="_weighted", minDocFreq=min_doc_freq
        )
        try:
            return _ModelTfIdf(
                num_features, estimator.fit(_apply_hashing_tf(corpus, num_features))
            )
        except Py4JJavaError:
            # MLlib fails on an empty corpus, so fall back to the join-based implementation.
            # Checking for empty input up front would add a task per partition to every fit.
            if not corpus.isEmpty():
                raise

    weights = (
        compute_hashed_counts(corpus, num_features)
        .select(vectors.entries(col("features")))
        .groupBy("bucket")
        .agg(idf_weight(corpus.count(), count("*"), min_doc_freq).alias("idf"))
        .where(col("idf") > 0)
    )
    return _TableTfIdf(num_features, materialize(weights))


@dataclass(frozen=True)
class _ModelTfIdf:
    num_features: int
    model: IDFModel

    def transform(self, df: DataFrame) -> DataFrame:
        return (
            self.model.transform(_apply_hashing_tf(df, self.num_features))
            .withColumn("features", vectors.from_ml(col("_weighted")))
            .drop("_counts", "_weighted")
        )


@dataclass(frozen=True)
class _TableTfIdf:
    num_features: int
    weights: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        counts = compute_hashed_counts(df, self.num_features)
        tfidf_weights = zip_with(
            "features.weights", "_idf", lambda tf, idf: tf * coalesce(idf, lit(0.0))
        )
        return (
            lookup_elements(counts, col("features.indices"), self.weights, "_idf")
            .withColumn("features", col("features").withField("weights", tfidf_weights))
            .drop("_idf")
        )
