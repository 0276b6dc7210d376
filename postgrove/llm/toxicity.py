"""Toxicity scores from a bag of subword embeddings (Joulin et al., "Bag of Tricks", 2017).

Each text is represented by the mean of its character n-gram embeddings and scored by a linear
softmax layer. Both layers are trained jointly. An out-of-vocabulary word, such as a misspelt
insult, still shares most of its n-grams, and therefore their embeddings, with known words.

The signal from a few insults among hundreds of harmless words is easily lost in noise. Only the
n-grams most associated with toxic texts therefore get an embedding, with a smaller penalty for
stronger associations. All others are treated as zero vectors and only dilute the mean.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from postgrove.llm.frames import with_computed_columns, sanitize_text
from postgrove.llm.text import CsrMatrix, count_hashed_ngrams, slices
from postgrove.llm.text_classifier import softmax
from postgrove.llm.training_sample import Sample, SampleLimits, draw_training_sample
from postgrove.runtime import broadcast_model

THRESHOLD = 0.3

SUBWORD_ORDERS = range(3, 7)
SUBWORD_BITS = 22
# Pseudo-count added to each mean's denominator, so one unusual word can't flag a short text.
NEUTRAL_SUBWORDS = 500
# Smooth each subword's toxicity rate with this many pseudo-observations at the base rate.
TOXICITY_PRIOR_COUNT = 16

STEPS, STEP_SIZE, WEIGHT_DECAY = 150, 0.05, 1e-5
# Adam's decay rates for the first and second moments of the gradients.
MEAN_DECAY, VARIANCE_DECAY = 0.9, 0.99


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Fitted ``embeddings`` for the hash buckets in ``subwords``, and a softmax output layer."""

    subwords: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: list[str], subword_index: np.ndarray) -> np.ndarray:
        """Return each text's toxicity probability, given ``_build_subword_index(subwords)``."""
        weights = _compute_subword_weights(texts, subword_index)
        vectors = weights.row_sums(
            self.embeddings[weights.columns] * weights.values[:, None]
        )
        return softmax(vectors @ self.output + self.bias)[:, 1]


def fit_toxicity(
    labelled: DataFrame,
    label_column: str = "toxic",
    text_column: str = "text",
    limits: SampleLimits = SampleLimits(),
    n_embeddings: int = 8192,
    dim: int = 16,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a sample, capped by ``limits``, of the rows labelled 0 (clean) or 1 (toxic).

    Rows with null or other labels are ignored, and texts are deduplicated. If there are no toxic
    examples, the model scores every text near 0.
    """
    label = col(label_column).cast("int")
    examples = labelled.where(label.isin(0, 1)).select(
        sanitize_text(text_column).alias("text"), label.cast("string").alias("label")
    )
    sample = draw_training_sample(examples, limits)
    is_toxic = np.array([sample.classes[i] == "1" for i in sample.labels], bool)
    subwords, excess_rates = _select_toxic_subwords(sample, is_toxic, n_embeddings)
    subword_index = _build_subword_index(subwords)
    # Add the empty string as a clean example.
    weights = CsrMatrix.stack(
        _compute_subword_weights(batch, subword_index)
        for batch in [*slices(sample.texts), [""]]
    )
    params = _train(weights, np.append(is_toxic, False), excess_rates**2, dim, seed)
    return ToxicityModel(subwords, *params)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add a full-text ``toxicity`` score in [0, 1] and ``is_toxic`` (``toxicity >= threshold``).

    Scoring needs no shuffle and depends only on the text, so duplicate rows get the same score and
    nulls in other columns have no effect. Null, empty and wordless texts get the model's baseline
    score. Existing columns with the output names are replaced. Empty input returns an empty
    DataFrame.
    """
    broadcast = broadcast_model(
        docs.sparkSession, (model, _build_subword_index(model.subwords))
    )

    def score_batch(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        fitted_model, subword_index = broadcast.value
        scores = fitted_model.scores(texts, subword_index)
        return scores, scores >= threshold

    return with_computed_columns(
        docs, text_column, score_batch, "toxicity double, is_toxic boolean"
    )


def _build_subword_index(subwords: np.ndarray) -> np.ndarray:
    """Map each hash bucket to its index in ``subwords``, or -1 if absent."""
    subword_index = np.full(
        1 << SUBWORD_BITS, -1, np.min_scalar_type(-len(subwords) - 1)
    )
    subword_index[subwords] = np.arange(len(subwords))
    return subword_index


def _compute_subword_weights(texts: list[str], subword_index: np.ndarray) -> CsrMatrix:
    """Compute the mean-pooling weight of each embedding for each text."""
    counts = count_hashed_ngrams(texts, SUBWORD_ORDERS, SUBWORD_BITS)
    totals = counts.row_sums(counts.values) + NEUTRAL_SUBWORDS
    embedding_ids = subword_index[counts.columns]
    vocab_counts = counts._replace(columns=embedding_ids).where(embedding_ids >= 0)
    return vocab_counts._replace(
        values=vocab_counts.values / vocab_counts.per_entry(totals)
    )


def _select_toxic_subwords(
    sample: Sample, is_toxic: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets whose smoothed toxicity rate most exceeds the base rate, and by how much."""
    toxic_counts, clean_counts = np.zeros((2, 1 << SUBWORD_BITS), np.int32)
    for doc_counts, mask in ((toxic_counts, is_toxic), (clean_counts, ~is_toxic)):
        for batch in slices(sample.texts.filter(mask)):
            buckets = count_hashed_ngrams(batch, SUBWORD_ORDERS, SUBWORD_BITS).columns
            np.add.at(doc_counts, buckets, np.int32(1))
    base_rate = (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean_counts.sum() + 2)
    candidates = np.flatnonzero(toxic_counts)
    doc_counts = toxic_counts[candidates] + clean_counts[candidates]
    excess_rates = (toxic_counts[candidates] - base_rate * doc_counts) / (
        doc_counts + TOXICITY_PRIOR_COUNT
    )
    top_idx = np.sort(
        np.argsort(-excess_rates, kind="stable")[: min(limit, (excess_rates > 0).sum())]
    )
    return candidates[top_idx], excess_rates[top_idx]


def _train(
    weights: CsrMatrix, is_toxic: np.ndarray, scales: np.ndarray, dim: int, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the embeddings, output weights and bias with full-batch Adam on cross-entropy loss.

    Embeddings are multiplied by ``scales``, so weight decay shrinks weakly associated ones more.
    """
    inputs = weights.values * scales[weights.columns]
    input_norm = np.sqrt((inputs**2).sum() / max(is_toxic.sum(), 1)) or 1.0
    inputs /= input_norm
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.01, (len(scales), dim))
    output = rng.normal(0, 0.3, (dim, 2))
    bias = np.zeros(2)
    params = embeddings, output, bias
    means, variances = ([np.zeros_like(param) for param in params] for _ in range(2))
    targets = np.column_stack([~is_toxic, is_toxic])
    for step in range(1, STEPS + 1):
        logits = (
            weights.row_sums((embeddings @ output)[weights.columns] * inputs[:, None])
            + bias
        )
        errors = (softmax(logits) - targets) / len(targets)
        entry_grads = weights.per_entry(errors).T * inputs
        subword_grads = np.array(
            [np.bincount(weights.columns, g, len(scales)) for g in entry_grads]
        ).T
        gradients = (
            subword_grads @ output.T + WEIGHT_DECAY * embeddings,
            embeddings.T @ subword_grads + WEIGHT_DECAY * output,
            errors.sum(axis=0),
        )
        for param, gradient, mean, variance in zip(params, gradients, means, variances):
            mean += (1 - MEAN_DECAY) * (gradient - mean)
            variance += (1 - VARIANCE_DECAY) * (gradient**2 - variance)
            grad_rms = np.sqrt(variance / (1 - VARIANCE_DECAY**step)) + 1e-8
            param -= STEP_SIZE * mean / (1 - MEAN_DECAY**step) / grad_rms
    return embeddings * (scales / input_norm)[:, None], output, bias
