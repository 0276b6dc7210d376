"""Probability Jaccard similarity of weighted sets: ProbMinHash signatures and exact computation.

The similarity of weights ``x`` and ``y`` is the sum, over the elements ``i`` in both, of
``1 / sum_j max(x_j / x_i, y_j / y_i)`` (Moulton and Jiang, 2018). For uniform weights it reduces to
the ordinary Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from postgrove.llm.text import GOLDEN_64, CsrMatrix, mix64

# Allowance for floating-point error when comparing a similarity against a threshold.
ROUNDING_TOLERANCE = 1e-9
_NO_ARRIVAL = np.iinfo(np.uint64).max


def compute_signatures(weights: CsrMatrix, size: int) -> np.ndarray:
    """Return ``size`` hashes per row, each with a collision probability equal to the similarity.

    Every element is a Poisson process, seeded by the element and with its weight as the rate, whose
    arrivals are assigned to random signature slots. Each slot keeps the element with the earliest
    arrival. An element stops once its arrival time exceeds the largest time stored for its row,
    so a row of ``n`` elements costs about ``n + size * log(size)`` arrivals (Ertl, 2020).
    """
    # Each slot packs the arrival time above the element's low 32 bits, so one minimum tracks both.
    earliest = np.full((weights.n_rows, size), _NO_ARRIVAL, np.uint64)
    rows = weights.per_entry(np.arange(weights.n_rows))
    elements = weights.columns.astype(np.uint64)
    rates = weights.values
    elapsed = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        draws = np.arange(n_drawn, n_drawn + 1 + n_drawn // 4, dtype=np.uint64)[:, None]
        random_bits = mix64(elements + (draws + 1) * GOLDEN_64)
        intervals = (
            -np.log(((random_bits >> 16).view(np.int64) + 0.5) * 2.0**-48) / rates
        )
        times = elapsed + (
            intervals if len(draws) == 1 else np.cumsum(intervals, axis=0)
        )
        time_bits = times.astype(np.float32).view(np.uint32).astype(np.uint64)
        arrivals = (time_bits << 32) | (elements & 0xFFFFFFFF)
        slots = rows * size + ((random_bits.view(np.int64) & 0xFFFF) * size >> 16)
        np.minimum.at(earliest.ravel(), slots.ravel(), arrivals.ravel())
        active = np.flatnonzero(arrivals[-1] < earliest.max(axis=1)[rows])
        rows = rows[active]
        elements = elements[active]
        rates = rates[active]
        elapsed = times[-1, active]
        n_drawn += len(draws)
    return earliest & 0xFFFFFFFF


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and hash each band to a 64-bit key."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64) << 32
    for slot in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, slot])
    return keys.view(np.int64)


def similarity(normalized: CsrMatrix, i: int, j: int) -> float:
    """Return the exact similarity of rows ``i`` and ``j``, each of which must sum to 1."""
    (x_elements, x), (y_elements, y) = normalized.row(i), normalized.row(j)
    _, x_idx, y_idx = np.intersect1d(
        x_elements, y_elements, assume_unique=True, return_indices=True
    )
    # In descending order of x / y, the maximum comes from x up to an element and from y after it.
    order = np.argsort(y[y_idx] / x[x_idx])
    x, y = x[x_idx[order]], y[y_idx[order]]
    return float((1 / ((1 - x.sum() + x.cumsum()) / x + (1 - y.cumsum()) / y)).sum())


def merge_similar(
    weights: CsrMatrix, groups: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge ``groups`` connected by any pair of rows with similarity of at least ``threshold``.

    Groups are numbered from 0, and a merged group keeps its smallest label. One probe row at a time
    is compared with all others until the remaining rows belong to one group. The result matches an
    all-pairs comparison, but a cluster of near duplicates needs only one probe.
    """
    groups = groups.copy()
    cutoff = threshold - ROUNDING_TOLERANCE
    normalized = weights._replace(
        values=weights.values / weights.per_entry(weights.row_sums(weights.values))
    )
    _, elements, doc_freqs = np.unique(
        weights.columns, return_inverse=True, return_counts=True
    )
    shared = normalized._replace(columns=elements).where(doc_freqs[elements] > 1)
    pending = shared.row_sums(shared.values) >= cutoff
    shared = shared.where(shared.per_entry(pending))
    probe_weights = np.zeros(len(doc_freqs))
    while np.count_nonzero(sizes := np.bincount(groups[pending])) > 1:
        probe = np.flatnonzero(pending & (groups != sizes.argmax()))[0]
        pending[probe] = False
        probe_elements, probe_weights[probe_elements] = shared.row(probe)
        matched_weights = probe_weights[shared.columns]
        probe_weights[probe_elements] = 0
        # If the shared elements total a and b in two rows, similarity is at most ab / (a + b - ab).
        a = shared.row_sums(matched_weights)
        b = shared.row_sums(shared.values * (matched_weights > 0))
        for candidate in np.flatnonzero(pending & (a * b > cutoff * (a + b - a * b))):
            if (
                groups[candidate] != groups[probe]
                and similarity(normalized, probe, candidate) >= cutoff
            ):
                low, high = sorted(groups[[probe, candidate]])
                groups[groups == high] = low
    return groups
