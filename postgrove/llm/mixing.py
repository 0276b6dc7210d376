"""Resample a corpus to target mixture weights using soft domain assignments.

A classifier, trained on a labelled table, gives every document a posterior over domains. Sampled at
rate ``r``, a document of ``n`` tokens is expected to add ``r * n * posterior`` tokens to the
domains, and ``r * n`` to its source. The rates are fitted by least squares of those totals against
their targets, using projected gradient descent to keep each rate between 0 and a maximum.

A document's gradient is the dot product of its memberships and a shared vector with one entry per
domain and source. Per-document rates are therefore never stored or collected: any task can
recompute them from the list of those vectors, and each step costs one aggregation pass. Sources are
disjoint, which keeps time and memory linear in the number of sources.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    make_valid_utf8,
    sequence,
    xxhash64,
)

from postgrove.llm.frames import with_computed_columns, uniform_hash
from postgrove.llm.text_classifier import Features, TextClassifier, fit_text_classifier
from postgrove.llm.training_sample import SampleLimits
from postgrove.operators.array_sums import sum_arrays
from postgrove.runtime import broadcast_model, materialize
from postgrove.sources.tables import create_local_table

# Line search step sizes, all evaluated in one pass; 1 is exact as long as no rate is clipped.
STEP_SIZES = np.array([1.0, 1.2, 1.5, 2.0, 3.0, 5.0, 10.0, 30.0])
# Regularization that keeps the least-squares weights finite when groups are collinear.
RIDGE = 1e-3
# The fit has converged when a step reduces the squared error by less than this fraction.
MIN_RELATIVE_GAIN = 1e-3
# Each step stores eight bytes per source and is sent to every task, so more sources raise an error.
MAX_SOURCES = 200_000


@dataclass(frozen=True)
class MixtureTargets:
    """Target composition of the mixture: relative weights of ``domains`` and ``sources``, by name.

    Unlisted groups get weight 0, and names missing from the corpus are ignored. Without a mapping,
    a group's weight is its current size to the power ``smoothing``, which flattens the distribution.
    ``total_tokens`` defaults to the corpus size, and ``tolerance`` is the allowed error in each
    group's total as a fraction of it. Every source is a group, and so is null. If ``n_sources`` is
    set, sources outside the ``n_sources`` most frequent are merged into the null group.
    """

    domains: Mapping[str, float] | None = None
    sources: Mapping[str, float] | None = None
    total_tokens: float | None = None
    smoothing: float = 0.5
    max_rate: float = 4.0
    n_sources: int | None = None
    tolerance: float = 1e-4


class SourceIndexer:
    """Maps source hashes to indices; unknown sources get the index after the last known one."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._numbers = np.append(np.argsort(hashes), len(hashes))
        self._hashes = np.sort(hashes)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        start, end = (
            np.searchsorted(self._hashes, hashes, side) for side in ("left", "right")
        )
        return self._numbers[np.where(start < end, start, -1)]


@dataclass(frozen=True, eq=False)
class Memberships:
    """Per-document domain ``posteriors`` and source indices. Groups are domains, then sources."""

    posteriors: np.ndarray
    sources: np.ndarray

    def times(self, group_values: np.ndarray) -> np.ndarray:
        """Return the membership-weighted sum of ``group_values`` for each document."""
        domain_values, source_values = np.split(
            group_values, [self.posteriors.shape[1]]
        )
        return self.posteriors @ domain_values + source_values[self.sources]

    def add_to(self, group_totals: np.ndarray, amounts: np.ndarray) -> None:
        """Add each document's ``amounts`` to ``group_totals`` in place, weighted by membership."""
        domain_totals, source_totals = np.split(
            group_totals, [self.posteriors.shape[1]]
        )
        domain_totals += self.posteriors.T @ amounts
        np.add.at(source_totals, self.sources, amounts)


@dataclass(frozen=True, eq=False)
class SamplingRates:
    """Sampling rates for all documents, stored as a shared ``start`` rate and gradient steps."""

    start: float
    limit: float
    steps: tuple[np.ndarray, ...] = ()

    def of(self, memberships: Memberships) -> np.ndarray:
        """Compute the rates of the given documents by replaying the projected gradient steps."""
        rates = np.full(len(memberships.sources), self.start)
        for step in self.steps:
            rates = np.clip(rates + memberships.times(step), 0, self.limit)
        return rates


@dataclass(frozen=True, eq=False)
class DataMixture:
    """Fitted rates, with the token totals of the domains, the ``sources`` and all other sources.

    Where ``expected`` differs from ``target``, it is the closest fit within the rate bounds.
    """

    classifier: TextClassifier
    sources: list[str]
    source_numbers: SourceIndexer
    rates: SamplingRates
    available: np.ndarray
    target: np.ndarray
    expected: np.ndarray


def fit_domain_classifier(
    labelled: DataFrame,
    domain_column: str,
    text_column: str = "text",
    limits: SampleLimits = SampleLimits(),
) -> TextClassifier:
    """Fit a calibrated domain classifier on word features, sampling the rows that have a domain."""
    return fit_text_classifier(labelled, domain_column, text_column, Features(), limits)


def fit_mixture(
    docs: DataFrame,
    classifier: TextClassifier,
    targets: MixtureTargets = MixtureTargets(),
    text_column: str = "text",
    source_column: str = "source",
) -> DataMixture:
    """Fit a sampling rate for every row of ``docs``, counting words as tokens.

    Null, empty and wordless texts have no tokens and don't affect the fit. Duplicate rows count
    once per occurrence. If the classifier has no domains, only sources are reweighted. If the corpus
    has no tokens, every rate is 1. More than ``MAX_SOURCES`` source groups raise an error.
    """
    sources, indexer = _index_sources(
        docs.select(col(source_column).cast("string")), targets
    )
    model_broadcast = broadcast_model(docs.sparkSession, (classifier, indexer))

    def featurize(
        texts: list[str], hashes: np.ndarray
    ) -> tuple[np.ndarray, list, np.ndarray]:
        domain_classifier, source_indexer = model_broadcast.value
        n_tokens, posteriors = _classify(domain_classifier, texts)
        return n_tokens, list(posteriors), source_indexer.of(hashes)

    inputs = docs.select(text_column, _source_hash(source_column)).toDF("text", "hash")
    schema = "n_tokens bigint, posterior array<double>, source bigint"
    featurized = with_computed_columns(inputs, "text", featurize, schema, col("hash"))
    features = materialize(featurized.drop("text", "hash"))

    n_domains = len(classifier.classes)
    available, overlaps = _compute_tokens_and_overlaps(
        features, n_domains, len(sources)
    )
    if not (n_tokens := available[n_domains:].sum()):
        return DataMixture(
            classifier, sources, indexer, SamplingRates(1.0, 1.0), *[available] * 3
        )
    total = n_tokens if targets.total_tokens is None else targets.total_tokens
    domain_shares = _compute_target_shares(
        classifier.classes, available[:n_domains], targets.domains, targets
    )
    source_shares = _compute_target_shares(
        [*sources, None], available[n_domains:], targets.sources, targets
    )
    target = total * np.append(domain_shares, source_shares)
    rates = SamplingRates(min(total / n_tokens, targets.max_rate), targets.max_rate)
    initial = DataMixture(
        classifier, sources, indexer, rates, available, target, rates.start * available
    )
    return _run_gradient_descent(initial, features, overlaps, targets.tolerance * total)


def with_sampling_rates(
    docs: DataFrame,
    mixture: DataMixture,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add ``n_tokens``, the ``domains`` posterior map, the sampling ``rate`` and ``copies``.

    ``copies`` is the rate rounded stochastically using a hash of id, text and ``seed``, so it is
    the same across runs and for duplicate rows. No shuffle is needed, any input column may be null,
    and existing columns with the output names are overwritten. Long texts are not truncated, and an
    empty input gives an empty result.
    """
    model = mixture.classifier, mixture.source_numbers, mixture.rates
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def compute_rates(
        texts: list[str], hashes: np.ndarray
    ) -> tuple[np.ndarray, list, np.ndarray]:
        classifier, source_indexer, rates = model_broadcast.value
        n_tokens, posteriors = _classify(classifier, texts)
        domains = [list(zip(classifier.classes, row)) for row in posteriors.tolist()]
        return (
            n_tokens,
            domains,
            rates.of(Memberships(posteriors, source_indexer.of(hashes))),
        )

    schema = "n_tokens bigint, domains map<string,double>, rate double"
    docs_with_rates = with_computed_columns(
        docs, text_column, compute_rates, schema, _source_hash(source_column)
    )
    uniform_draw = uniform_hash(id_column, text_column, lit(seed))
    return docs_with_rates.withColumn("copies", floor(col("rate") + uniform_draw))


def resample(docs_with_rates: DataFrame) -> DataFrame:
    """Repeat each ``with_sampling_rates`` row ``copies`` times, numbered from 1 in ``copy``."""
    sampled = docs_with_rates.where(col("copies") > 0)
    return sampled.withColumn("copy", explode(sequence(lit(1), "copies")))


def _classify(
    classifier: TextClassifier, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    counts = classifier.features.counts(texts)
    return counts.row_sums(counts.values).astype(np.int64), classifier.posteriors(
        counts
    )


def _source_hash(column: str) -> Column:
    return xxhash64(col(column).cast("string"))


def _index_sources(
    sources: DataFrame, targets: MixtureTargets
) -> tuple[list[str], SourceIndexer]:
    """Return the sorted names of the sources that get their own group, and an indexer for them."""
    if targets.sources is not None:
        names = [(name,) for name in targets.sources]
        selected = create_local_table(sources.sparkSession, names, "source string")
    else:
        selected = sources.toDF("source").dropna().groupBy("source").count()
        if targets.n_sources is not None:
            selected = selected.orderBy(desc("count"), "source").limit(
                targets.n_sources
            )
    hashed = selected.select(make_valid_utf8("source"), _source_hash("source"))
    source_rows = sorted(hashed.take(MAX_SOURCES + 1))
    if len(source_rows) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; name some, or set n_sources"
        )
    hashes = np.array([source_hash for _, source_hash in source_rows], np.int64)
    return [name for name, _ in source_rows], SourceIndexer(hashes)


def _unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, Memberships]:
    """Return the token counts (as a column vector) and memberships of a featurized batch."""
    flat = batch["posterior"].flatten().to_numpy()
    posteriors = flat.reshape(len(batch), len(flat) // len(batch))
    memberships = Memberships(posteriors, batch["source"].to_numpy())
    return batch["n_tokens"].to_numpy()[:, None], memberships


def _compute_tokens_and_overlaps(
    features: DataFrame, n_domains: int, n_sources: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's expected token count and its token overlap with each domain."""
    n_groups = n_domains + n_sources + 1

    def accumulate(batch: pa.RecordBatch, acc: np.ndarray) -> None:
        n_tokens, memberships = _unpack_batch(batch)
        amounts = np.hstack([n_tokens, n_tokens * memberships.posteriors])
        memberships.add_to(acc.reshape(n_groups, -1), amounts)

    sums = sum_arrays(features, accumulate, n_groups * (1 + n_domains)).reshape(
        n_groups, -1
    )
    return sums[:, 0], sums[:, 1:]


def _compute_target_shares(
    names: list,
    available: np.ndarray,
    weight_map: Mapping[str, float] | None,
    targets: MixtureTargets,
) -> np.ndarray:
    raw_weights = (
        available**targets.smoothing
        if weight_map is None
        else [weight_map.get(n, 0) for n in names]
    )
    weights = np.where(available > 0, raw_weights, 0.0)
    if names and (weights.min() < 0 or not weights.sum()):
        raise ValueError(
            f"no weight may be negative, and one of {names} needs tokens and weight"
        )
    return weights / (weights.sum() or 1)


def _weighted(
    residuals: np.ndarray, available: np.ndarray, overlaps: np.ndarray
) -> np.ndarray:
    """Multiply the residuals by the inverse of the group overlap matrix.

    The source block of that matrix is diagonal, so only its Schur complement, which has one row per
    domain, has to be inverted.
    """
    n = overlaps.shape[1]
    diagonal = (1 + RIDGE) * available[n:]
    inverse = np.divide(1, diagonal, out=np.zeros(len(diagonal)), where=diagonal > 0)
    scaled = overlaps[n:].T * inverse
    complement = overlaps[:n] + RIDGE * np.diag(available[:n]) - scaled @ overlaps[n:]
    domain_solution = np.linalg.pinv(complement, hermitian=True) @ (
        residuals[:n] - scaled @ residuals[n:]
    )
    return np.append(
        domain_solution, inverse * residuals[n:] - domain_solution @ scaled
    )


def _run_gradient_descent(
    mixture: DataMixture, features: DataFrame, overlaps: np.ndarray, tolerance: float
) -> DataMixture:
    """Iterate until every total is within ``tolerance`` of its target or the loss stops improving.

    Residuals are preconditioned with the inverse of the group overlap matrix. This equalizes the
    curvature in all directions, so the fit converges in a few passes.
    """

    def loss(totals: np.ndarray) -> float:
        errors = mixture.target - totals
        return errors @ _weighted(errors, mixture.available, overlaps)

    while np.abs(residuals := mixture.target - mixture.expected).max() > tolerance:
        direction = _weighted(residuals, mixture.available, overlaps)
        trials = _evaluate_step_sizes(mixture.rates, direction, features)
        step_size, totals = min(
            zip(STEP_SIZES, trials), key=lambda trial: loss(trial[1])
        )
        if loss(totals) >= (1 - MIN_RELATIVE_GAIN) * loss(mixture.expected):
            break
        rates = replace(
            mixture.rates, steps=(*mixture.rates.steps, step_size * direction)
        )
        mixture = replace(mixture, rates=rates, expected=totals)
    return mixture


def _evaluate_step_sizes(
    rates: SamplingRates, direction: np.ndarray, features: DataFrame
) -> np.ndarray:
    """Compute each group's expected tokens after a projected step of each size, in one pass."""

    def accumulate(batch: pa.RecordBatch, acc: np.ndarray) -> None:
        n_tokens, memberships = _unpack_batch(batch)
        deltas = np.outer(memberships.times(direction), STEP_SIZES)
        trial_rates = np.clip(rates.of(memberships)[:, None] + deltas, 0, rates.limit)
        memberships.add_to(acc.reshape(len(direction), -1), n_tokens * trial_rates)

    return (
        sum_arrays(features, accumulate, len(direction) * len(STEP_SIZES))
        .reshape(len(direction), -1)
        .T
    )
