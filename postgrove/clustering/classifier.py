"""Assign newly cleaned posts to the clusters from a previous run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from postgrove import defaults
from postgrove.clustering.centre_table import CentreTable
from postgrove.operators.tfidf import TfIdf, fit_tfidf


@dataclass(frozen=True)
class Classifier:
    """Nearest-centre classifier with TF-IDF weights and centres in the same feature space."""

    weights: TfIdf
    centres: CentreTable

    @classmethod
    def from_clustered(
        cls, clustered: DataFrame, num_features: int = defaults.NUM_FEATURES
    ) -> Classifier:
        """Refit from ``tokens, prediction`` rows, as the original weights may be unavailable."""
        tfidf = fit_tfidf(clustered, num_features)
        return cls(tfidf, CentreTable(tfidf.transform(clustered)))

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``sq_distance`` to a DataFrame with a ``tokens`` column."""
        return self.centres.assign(self.weights.transform(rows)).drop("features")
