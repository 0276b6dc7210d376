"""Sparse multinomial logistic regression on TF-IDF features, with calibrated probabilities.

Training uses follow-the-regularised-leader (FTRL) with L1 and L2 penalties (McMahan et al., 2013),
and calibration uses temperature scaling (Guo et al., 2017).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from postgrove.llm.frames import sanitize_text
from postgrove.llm.text import (
    CsrMatrix,
    count_hashed_ngrams,
    slices,
    count_hashed_words,
)
from postgrove.llm.training_sample import SampleLimits, draw_training_sample
from postgrove.operators.array_sums import sum_arrays

# Every Nth sampled text of each class is held out from training to fit the temperature.
CALIBRATION_SHARE = 5
TEMPERATURES = np.geomspace(1 / 16, 16, 161)


@dataclass(frozen=True)
class Features:
    """Settings for hashing text features into ``2**bits`` buckets.

    Features are character n-grams of the given ``orders``, or words if ``orders`` is None. If
    ``digits`` is false, digits are excluded from n-grams.
    """

    orders: range | None = None
    bits: int = 18
    digits: bool = True

    def counts(self, texts: list[str]) -> CsrMatrix:
        if self.orders is None:
            return count_hashed_words(texts, self.bits)
        return count_hashed_ngrams(texts, self.orders, self.bits, self.digits)


@dataclass(frozen=True)
class Ftrl:
    """FTRL hyperparameters. The learning rate is ``alpha / (beta + sqrt(sum(gradient**2)))``."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.005
    l2: float = 0.01
    epochs: int = 2


@dataclass(frozen=True, eq=False)
class TextClassifier:
    """A fitted model. Bucket ``b`` maps to ``weights[places[b]]``; weight row 0 is all zeros."""

    features: Features
    idf: np.ndarray
    classes: list[str]
    places: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vectors(self, counts: CsrMatrix) -> CsrMatrix:
        """Convert ``features.counts`` output to L2-normalized TF-IDF vectors with sublinear TF."""
        values = (1 + np.log(counts.values, dtype=np.float32)) * self.idf[
            counts.columns
        ]
        norms = np.sqrt(counts.row_sums(values**2), dtype=np.float32)
        return counts._replace(values=values / counts.per_entry(norms))

    def logits(self, counts: CsrMatrix) -> np.ndarray:
        """Return the uncalibrated class scores for each text."""
        vectors = self.vectors(counts)
        weights = self.weights.take(self.places[vectors.columns], axis=0)
        spans = zip(vectors.offsets, vectors.offsets[1:])
        return np.array(
            [vectors.values[start:end] @ weights[start:end] for start, end in spans],
            float,
        )

    def posteriors(self, counts: CsrMatrix) -> np.ndarray:
        """Return the class probabilities for each text; uniform for a text without words."""
        return softmax(self.logits(counts) / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_text_classifier(
    labelled: DataFrame,
    label_column: str,
    text_column: str,
    features: Features,
    limits: SampleLimits = SampleLimits(),
    ftrl: Ftrl = Ftrl(),
) -> TextClassifier:
    """Compute IDF over all labelled rows, then train on a sample capped by ``limits``.

    Rows with a null label are ignored. If no rows are labelled, the model has no classes.
    """
    examples = labelled.where(col(label_column).isNotNull()).select(
        sanitize_text(text_column).alias("text"),
        col(label_column).cast("string").alias("label"),
    )
    idf = _compute_idf(examples, features)
    sample = draw_training_sample(examples, limits)
    weight_index = np.zeros(len(idf), np.int32)
    zero_weights = np.zeros((1, len(sample.classes)))
    model = TextClassifier(features, idf, sample.classes, weight_index, zero_weights)

    is_holdout = np.zeros(len(sample.labels), bool)
    for label in range(len(sample.classes)):
        class_rows = np.flatnonzero(sample.labels == label)
        is_holdout[class_rows[CALIBRATION_SHARE - 1 :: CALIBRATION_SHARE]] = True
    model = _train(
        model, sample.texts.filter(~is_holdout), sample.labels[~is_holdout], ftrl
    )
    if not is_holdout.any():
        return model
    holdout_counts = map(features.counts, slices(sample.texts.filter(is_holdout)))
    logits = np.vstack([model.logits(counts) for counts in holdout_counts])
    return replace(
        model, temperature=fit_temperature(logits, sample.labels[is_holdout])
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy on held-out texts.

    Label smoothing with one pseudo-count keeps a model with no holdout errors from becoming
    overconfident.
    """
    n_texts, n_classes = logits.shape
    targets = (np.eye(n_classes)[labels] * n_texts + 1 / n_classes) / (n_texts + 1)
    losses = [
        -(targets * np.log(softmax(logits / t) + 1e-300)).sum() for t in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])


def _compute_idf(examples: DataFrame, features: Features) -> np.ndarray:
    def update_doc_counts(batch: pa.RecordBatch, doc_counts: np.ndarray) -> None:
        doc_counts[-1] += len(batch)
        for texts in slices(batch["text"]):
            np.add.at(doc_counts, features.counts(texts).columns, 1.0)

    totals = sum_arrays(
        examples.select("text"), update_doc_counts, (1 << features.bits) + 1
    )
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _train(
    model: TextClassifier, texts: pa.ChunkedArray, labels: np.ndarray, ftrl: Ftrl
) -> TextClassifier:
    """Run FTRL-Proximal one example at a time, then prune buckets zeroed by the L1 penalty."""
    linear_sums, squared_sums = np.zeros(
        (2, len(model.idf), len(model.classes)), np.float32
    )

    def compute_weights(linear: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = linear - np.clip(linear, -ftrl.l1, ftrl.l1)
        return -soft_thresholded / ((ftrl.beta + grad_norm) / ftrl.alpha + ftrl.l2)

    for _ in range(ftrl.epochs):
        batches = map(model.vectors, map(model.features.counts, slices(texts)))
        rows = (batch.row(i) for batch in batches for i in range(batch.n_rows))
        for (buckets, values), label in zip(rows, labels):
            linear, squared = linear_sums.take(buckets, axis=0), squared_sums.take(
                buckets, axis=0
            )
            weights = compute_weights(linear, grad_norm := np.sqrt(squared))
            errors = softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            squared_sums[buckets] = squared = squared + gradient**2
            linear_sums[buckets] = (
                linear
                + gradient
                - (np.sqrt(squared) - grad_norm) / ftrl.alpha * weights
            )

    weights = compute_weights(linear_sums, np.sqrt(squared_sums))
    is_nonzero = weights.any(axis=1)
    weight_index = (np.cumsum(is_nonzero) * is_nonzero).astype(np.int32)
    return replace(
        model,
        places=weight_index,
        weights=np.pad(weights[is_nonzero], ((1, 0), (0, 0))),
    )
