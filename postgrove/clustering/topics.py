"""Latent Dirichlet allocation (LDA) on post token counts, using batch variational Bayes.

Every iteration uses each row exactly once, and each distinct token has its own weights. MLlib has
no equivalent: its online optimizer uses random samples, and its EM optimizer always shuffles all
tokens. Here the model stays on the executors during training. For prediction, it is broadcast if
small enough and otherwise joined to the rows; both strategies give the same result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, desc, lit, posexplode

from postgrove import defaults
from postgrove.clustering.term_blocks import TermUpdate, iterate_term_model
from postgrove.functions.sparse import SparseRows, batch_udf
from postgrove.operators.joins import lookup_elements
from postgrove.operators.ranking import top_n
from postgrove.operators.vocabulary import Vocabulary
from postgrove.runtime import broadcast_limit, ensure_parallelism

ASSIGNMENT_FIELDS = "prediction:int, share:double"

# A post's topic proportions have converged when none changes by more than this in one step.
SHARE_TOLERANCE = 1e-3


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` using the asymptotic series at ``x + 3``.

    The result is accurate to about four digits and is never 0.
    """
    shifted = x + 2.5
    return (shifted + 1 / (24 * shifted)) * np.exp(
        -1 / x - 1 / (x + 1) - 1 / (x + 2)
    ) + 1e-100


def _compute_term_weights(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the geometric mean of each term's probability in each topic."""
    return exp_digamma(counts) / exp_digamma(totals)


def _allocate_tokens_to_topics(
    weights: np.ndarray,
    term_freqs: np.ndarray,
    lengths: np.ndarray,
    topic_counts: np.ndarray,
) -> np.ndarray:
    """Allocate each entry's token count across topics in proportion to their likelihoods."""
    likelihoods = weights * np.repeat(exp_digamma(topic_counts), lengths, axis=0)
    return likelihoods * (term_freqs / np.einsum("et->e", likelihoods))[:, None]


def _infer_topic_counts(rows: SparseRows, weights: np.ndarray) -> np.ndarray:
    """Return the expected token count per row and topic, including the prior.

    ``weights`` holds the term weights of each entry. Convergence is checked per row, so a row's
    result doesn't depend on the rest of the batch.
    """
    k = weights.shape[1]
    counts = np.full((len(rows), k), 1 / k)
    active = np.flatnonzero(rows.lengths)
    term_freqs = rows.weights
    tolerances = SHARE_TOLERANCE * (rows.row_sums(term_freqs) + 1)
    while len(active):
        lengths = rows.lengths[active]
        previous = counts[active]
        allocated = _allocate_tokens_to_topics(weights, term_freqs, lengths, previous)
        counts[active] = updated = (
            np.add.reduceat(allocated, np.cumsum(lengths) - lengths) + 1 / k
        )
        unconverged = np.abs(updated - previous).max(axis=1) > tolerances[active]
        entry_mask = np.repeat(unconverged, lengths)
        active = active[unconverged]
        term_freqs = term_freqs[entry_mask]
        weights = weights.compress(entry_mask, axis=0)
    return counts


def _accumulate_term_counts(
    rows: SparseRows, term_weights: np.ndarray, cells: np.ndarray
) -> None:
    weights = term_weights[rows.buckets]
    allocated = _allocate_tokens_to_topics(
        weights, rows.weights, rows.lengths, _infer_topic_counts(rows, weights)
    )
    k = term_weights.shape[1]
    np.add.at(
        cells, (rows.buckets[:, None] * k + np.arange(k)).ravel(), allocated.ravel()
    )


def _leading_topic(rows: SparseRows, term_weights: np.ndarray) -> dict:
    counts = _infer_topic_counts(rows, term_weights[rows.buckets])
    return {
        "prediction": counts.argmax(axis=1).astype(np.int32),
        "share": 1 / (counts / counts.max(axis=1, keepdims=True)).sum(axis=1),
    }


def _build_batch_model(
    vectors: pa.StructArray, joined_counts: pa.ListArray, totals: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Reindex a batch to local term indices and compute term weights from the joined counts."""
    rows = SparseRows.from_arrow(vectors)
    _, first_indices, local_indices = np.unique(
        rows.buckets, return_index=True, return_inverse=True
    )
    counts = (
        joined_counts.flatten()
        .flatten()
        .to_numpy()
        .reshape(-1, len(totals))[first_indices]
    )
    return SparseRows(rows.lengths, local_indices, rows.weights), _compute_term_weights(
        counts, totals
    )


@dataclass(frozen=True, eq=False)
class TopicModel:
    """A vocabulary and a ``table`` of expected counts per term and topic, including the prior."""

    vocabulary: Vocabulary
    k: int
    table: DataFrame

    @property
    def fits_broadcast(self) -> bool:
        return 8 * self.k * self.vocabulary.size <= broadcast_limit(
            self.table.sparkSession
        )

    def term_counts(self) -> np.ndarray:
        """Collect the model as a term-topic matrix; only for models small enough to broadcast."""
        counts = self.table.toArrow().sort_by("term_index")["counts"].combine_chunks()
        return counts.flatten().to_numpy().reshape(-1, self.k)

    def totals(self) -> np.ndarray:
        """Return the total count for each topic."""
        sums = (F.sum(col("counts")[topic]) for topic in range(self.k))
        return np.array(self.table.agg(*sums).first(), float)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add each row's dominant topic as ``prediction`` and its proportion as ``share``."""
        vectorized_df = self.vocabulary.count_vectors(rows, "_terms")
        if self.fits_broadcast:
            counts = self.term_counts()
            weights = _compute_term_weights(
                counts, counts.sum(axis=0).clip(min=1 / self.k)
            )
            assignment = batch_udf(
                _leading_topic, weights, len(weights), ASSIGNMENT_FIELDS
            )("_terms")
        else:
            totals = self.totals()

            def predict_topic(vectors: pa.Array, joined_counts: pa.Array) -> pa.Array:
                batch, batch_weights = _build_batch_model(
                    vectors, joined_counts, totals
                )
                return pa.record_batch(
                    _leading_topic(batch, batch_weights)
                ).to_struct_array()

            vectorized_df = lookup_elements(
                vectorized_df, col("_terms.indices"), self.table, "_joined"
            )
            assignment = arrow_udf(predict_topic, f"struct<{ASSIGNMENT_FIELDS}>")(
                "_terms", "_joined"
            )
        columns = {"prediction": assignment["prediction"], "share": assignment["share"]}
        return vectorized_df.withColumns(columns).drop("_terms", "_joined")

    def top_words(self, n: int = defaults.TOP_N) -> DataFrame:
        """Return the ``n`` most likely terms per ``topic``, with their ``probability``."""
        terms_df = self.table.join(self.vocabulary.terms, "term_index")
        counts_df = terms_df.select("term", posexplode("counts").alias("topic", "n"))
        probability = (col("n") / lit(self.totals())[col("topic")]).alias("probability")
        top_terms_df = top_n(counts_df, ["topic"], [desc("n"), "term"], n)
        return top_terms_df.select("topic", "rank", "term", probability)


def fit_topics(
    rows: DataFrame,
    k: int = defaults.K,
    max_iter: int = defaults.MAX_ITER,
    seed: int = defaults.SEED,
) -> TopicModel:
    """Fit ``k`` topics to the ``tokens`` of all rows, with both priors set to 1/k."""
    vocabulary = Vocabulary(rows, size=None)
    # Initialize counts near 1; the noise breaks symmetry so topics diverge with each iteration.
    initial_counts = (
        1 + F.hash(lit(seed), lit(topic), "term") / 2**33 for topic in range(k)
    )
    model_df = vocabulary.terms.select(
        "term_index", array(*initial_counts).alias("counts")
    )
    if vocabulary.size:
        vectorized_df = vocabulary.count_vectors(
            ensure_parallelism(rows.select("tokens"))
        )
        update = TermUpdate(
            vocabulary.size, k, 1 / k, _compute_term_weights, _accumulate_term_counts
        )
        model_df = iterate_term_model(vectorized_df, model_df, update, max_iter)
    return TopicModel(vocabulary, k, model_df)
