"""Int8 scalar quantization of vector directions, with a proven bound on the quantization error.

By the triangle inequality, the distance between two unit vectors differs from the distance between
their normalized codes by at most the sum of their quantization errors. The codes are therefore
enough to classify any pair whose distance is further than that from a threshold.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

MAX_CODE = 127
# Allows for floating-point error in the distance computation.
ROUNDING_TOLERANCE = 1e-6


def encode(vectors: np.ndarray) -> list[bytes]:
    """Quantize each row to an int8 code. Rows must be non-zero vectors."""
    scaled = vectors * (MAX_CODE / np.abs(vectors).max(axis=1, keepdims=True))
    return [row.tobytes() for row in np.rint(scaled).astype(np.int8)]


class QuantizedVectors:
    """A batch of equal-length int8 codes.

    Their dot products are exact, so every task gets the same result for a given pair.
    """

    def __init__(self, codes: pa.Array | pa.ChunkedArray) -> None:
        flat = np.frombuffer(b"".join(codes.to_numpy(zero_copy_only=False)), np.int8)
        matrix = flat.reshape(len(codes), -1)
        # float32 represents every integer below 2**24 exactly.
        fits_float32 = matrix.shape[1] * MAX_CODE**2 < 2**24
        self._matrix = matrix.astype(np.float32 if fits_float32 else float)
        self._lengths = np.sqrt(
            np.einsum("ij,ij->i", self._matrix, self._matrix), dtype=float
        )
        # Rounding changes each component by at most 0.5, and the unit vectors of x and y are at
        # most 2 |x - y| / (|x| + |y|) apart (Dunkl and Williams, 1964).
        max_error = math.sqrt(self._matrix.shape[1]) / 2
        self._errors = (
            2 * max_error / np.maximum(2 * self._lengths - max_error, max_error)
            + ROUNDING_TOLERANCE
        )

    def possible_pairs(
        self, left: np.ndarray, right: np.ndarray, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the pairs of ``left`` and ``right`` rows whose similarity may reach ``min_cosine``.

        Returns the left indices, the right indices and a mask of the guaranteed matches.
        """
        max_distance = math.sqrt(2 - 2 * min_cosine)
        radius = max_distance + 2 * self._errors.max()
        cutoffs = (
            (1 - radius**2 / 2 - ROUNDING_TOLERANCE) * self._lengths[left, None]
        ).astype(np.float32)
        products = self._matrix[left] @ self._matrix[right].T
        candidates = np.flatnonzero(
            products >= cutoffs * self._lengths[right].astype(np.float32)
        )
        i, j = np.divmod(candidates, max(len(right), 1))
        cosines = products[i, j] / (self._lengths[left[i]] * self._lengths[right[j]])
        excess_distance = np.sqrt(np.maximum(2 - 2 * cosines, 0)) - max_distance
        error_bound = self._errors[left[i]] + self._errors[right[j]]
        may_match = excess_distance <= error_bound
        return (
            left[i[may_match]],
            right[j[may_match]],
            (excess_distance < -error_bound)[may_match],
        )
