"""Hashed words, shingles and character n-grams of a few texts at a time, for use inside tasks.

A word is a run of letters, digits and combining marks, taken in lower case.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
_WHITE_SPACE = re.compile(r"\s")
# Slices of this size keep the arrays derived from them in the CPU's cache.
SLICE_BYTES = 1 << 17
# A text's number takes ten bits of a sort key, leaving 22 for a bucket or 54 for a shingle.
SLICE_ROWS = 1 << 10
_SHINGLE_BITS = 54
# Odd multipliers from the golden ratio, and the finalizer constants of SplitMix64.
GOLDEN_64 = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_32 = np.uint32(0x9E3779B1)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    """One run of ``values`` per text; run ``i`` lies between ``offsets[i]`` and the next offset."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def run(self, i: int) -> np.ndarray:
        return self.values[self.offsets[i] : self.offsets[i + 1]]


class CsrMatrix(NamedTuple):
    """A sparse matrix with a row per text, stored by rows with rising columns."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def stack(cls, parts: Iterable[CsrMatrix]) -> CsrMatrix:
        """The rows of one or more matrices, one below the other."""
        columns, values, offsets = zip(*parts)
        sizes = np.concatenate([np.diff(part) for part in offsets])
        return cls(
            np.concatenate(columns), np.concatenate(values), offsets_from_sizes(sizes)
        )

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    def row(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The columns and values of one row."""
        entries = slice(self.offsets[i], self.offsets[i + 1])
        return self.columns[entries], self.values[entries]

    def where(self, keep: np.ndarray) -> CsrMatrix:
        """The same rows with only the marked entries."""
        kept = np.flatnonzero(keep)
        return CsrMatrix(
            self.columns[kept], self.values[kept], np.searchsorted(kept, self.offsets)
        )

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        """Add up, row by row, something that is given for every stored entry."""
        filled = np.flatnonzero(np.diff(self.offsets))
        sums = np.zeros((self.n_rows, *entries.shape[1:]))
        sums[filled] = np.add.reduceat(entries, self.offsets[filled])
        return sums

    def per_entry(self, rows: np.ndarray) -> np.ndarray:
        """Repeat something that is given for every row, once per stored entry of that row."""
        return np.repeat(rows, np.diff(self.offsets), axis=0)


class _LazyLookupTables:
    """Lookup tables that are filled on demand and travel to the executors empty."""

    def __getstate__(self) -> dict:
        return {}

    @cached_property
    def _folded(self) -> np.ndarray:
        return np.zeros(sys.maxunicode + 1, np.uint32)

    @cached_property
    def _usual_powers(self) -> np.ndarray:
        return self.powers(2 * SLICE_BYTES)

    def fold(self, codes: np.ndarray) -> np.ndarray:
        """Code points in lower case where they belong in a word, and spaces for all others."""
        if (folded := self._folded.take(codes)).all():
            return folded
        for character in map(chr, np.unique(codes[folded == 0])):
            in_word = unicodedata.category(character)[0] in "LMN"
            self._folded[ord(character)] = (
                ord(character.lower()[0]) if in_word else SPACE
            )
        return self._folded.take(codes)

    def powers(self, n: int) -> np.ndarray:
        """At least ``n`` powers of the hash multiplier and of its inverse, modulo ``2**64``."""
        if n < 2 * SLICE_BYTES:
            return self._usual_powers
        bases = np.array([[GOLDEN_64], [pow(int(GOLDEN_64), -1, 1 << 64)]], np.uint64)
        return np.cumprod(np.broadcast_to(bases, (2, n)), axis=1)


_LOOKUP_TABLES = _LazyLookupTables()


def offsets_from_sizes(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where runs of the given sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for ``size`` steps, for each pair, laid end to end."""
    offsets = offsets_from_sizes(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that every bit of a result depends on every bit of its input."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def slices(
    texts: pa.Array | pa.ChunkedArray, max_rows: int = SLICE_ROWS
) -> Iterator[list[str]]:
    """Consecutive texts, none of them null, in small lists. A long text is alone in its list."""
    offsets = offsets_from_sizes(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        fitting = (
            np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right") - 1 - start
        )
        n_rows = int(np.clip(fitting, 1, max_rows))
        yield texts.slice(start, n_rows).to_pylist()
        start += n_rows


def to_code_points(text: str) -> np.ndarray:
    """A text as an array with one number per character."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hash_spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``codes[start:end]`` for every span, from one running sum."""
    rising, falling = _LOOKUP_TABLES.powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + 1) * rising[: len(codes)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * falling[starts])


def hash_words(texts: list[str]) -> RaggedArray:
    """The hash of every word of a slice, in text order."""
    hashes, offsets = [], 0
    for codes, bounds in _folded(texts):
        in_word = codes != SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        hashes.append(hash_spans(codes, edges[0::2], edges[1::2]))
        offsets = offsets + np.searchsorted(edges[0::2], bounds)
    return RaggedArray(np.concatenate(hashes), offsets)


def hash_shingles(
    texts: list[str], width: int, keep_short: bool = False
) -> RaggedArray:
    """The hash of every ``width`` consecutive words of each text, in text order.

    A text of fewer words has no shingle, or with ``keep_short`` one made of all its words.
    """
    words = hash_words(texts)
    n_words, gap = words.sizes, width - 1
    starts = words.offsets[:-1] + gap * np.arange(len(texts))
    spaced = np.zeros(len(words.values) + gap * len(texts), np.uint64)
    spaced[concat_ranges(starts, n_words)] = words.values
    n_places = len(spaced) - gap
    rolled = spaced[:n_places]
    for step in range(1, width):
        rolled = rolled * GOLDEN_64 + spaced[step : n_places + step]
    sizes = np.maximum(n_words - gap, (n_words > 0) & keep_short)
    return RaggedArray(
        mix64(rolled[concat_ranges(starts, sizes)]), offsets_from_sizes(sizes)
    )


def count_shingles(texts: list[str], width: int) -> CsrMatrix:
    """How often each text holds each of its shingles; a shorter text is its own only shingle."""
    shingles = hash_shingles(texts, width, keep_short=True)
    owners = np.repeat(
        np.arange(len(texts), dtype=np.uint64) << _SHINGLE_BITS, shingles.sizes
    )
    keys = owners | (shingles.values >> (64 - _SHINGLE_BITS))
    return _count_keys(keys, len(texts), _SHINGLE_BITS)


def count_hashed_words(texts: list[str], bits: int) -> CsrMatrix:
    """How many words of each text hash into each of ``2**bits`` buckets."""
    words = hash_words(texts)
    owners = np.repeat(np.arange(len(texts), dtype=np.uint32) << bits, words.sizes)
    return _count_keys(
        owners | (words.values >> (64 - bits)).astype(np.uint32), len(texts), bits
    )


def count_hashed_ngrams(
    texts: list[str], orders: range, bits: int, digits: bool = True
) -> CsrMatrix:
    """How many character n-grams of each text hash into each of ``2**bits`` buckets.

    N-grams stay within one word, which is framed by a mark on either side. Without ``digits``,
    0 to 9 count as spaces.
    """
    folded = _folded(texts)
    if not digits:
        folded = (
            (np.where(codes - ord("0") < 10, SPACE, codes), at) for codes, at in folded
        )
    parts = (
        _count_keys(_build_ngram_keys(codes, bounds, orders, bits), len(texts), bits)
        for codes, bounds in folded
    )
    if len(texts[0]) <= SLICE_BYTES:
        return next(parts)
    counts = np.zeros(1 << bits, np.int64)
    for part in parts:
        counts[part.columns] += part.values
    columns = np.flatnonzero(counts)
    return CsrMatrix(columns, counts[columns], np.array([0, len(columns)]))


def _build_ngram_keys(
    codes: np.ndarray, bounds: np.ndarray, orders: range, bits: int
) -> np.ndarray:
    """For every n-gram, its text's number in the high bits and its bucket in the low ones."""
    n = bounds[-1]
    codes = np.pad(codes, (0, orders[-1]), constant_values=SPACE)
    owners = np.repeat(
        np.arange(len(bounds) - 1, dtype=np.uint32) << bits, np.diff(bounds)
    )
    in_word = codes != SPACE
    hashes, keys = np.zeros(n, np.uint32), []
    for order in range(1, orders[-1] + 1):
        hashes = (
            hashes ^ (hashes >> 15) ^ codes[order - 1 : n + order - 1]
        ) * _GOLDEN_32
        if order <= 2:
            within_word = in_word[:n] | in_word[order - 1 : n + order - 1]
        else:
            within_word = within_word & in_word[order - 2 : n + order - 2]
        if order in orders:
            keys.append(np.compress(within_word, owners | (hashes >> (32 - bits))))
    return np.concatenate(keys)


def _count_keys(keys: np.ndarray, n_texts: int, bits: int) -> CsrMatrix:
    keys.sort()
    is_new = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_new[1:])
    firsts = np.flatnonzero(is_new)
    distinct = keys[firsts]
    starts = np.searchsorted(distinct, np.arange(n_texts, dtype=keys.dtype) << bits)
    columns = (distinct & ((1 << bits) - 1)).astype(np.intp)
    return CsrMatrix(
        columns, np.diff(firsts, append=len(keys)), np.append(starts, len(distinct))
    )


def _folded(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A slice's code points with all but words blanked, and the position of each text in them.

    Every text follows a space of its own. A long text comes in several parts, cut between words.
    """
    for part in (
        [texts] if len(texts) > 1 else ([piece] for piece in _chunk_at_spaces(texts[0]))
    ):
        codes = _LOOKUP_TABLES.fold(to_code_points(f" {' '.join(part)} "))
        yield codes, offsets_from_sizes([len(text) + 1 for text in part])


def _chunk_at_spaces(text: str) -> Iterator[str]:
    start = 0
    while space := _WHITE_SPACE.search(text, start + SLICE_BYTES):
        yield text[start : space.start()]
        start = space.start()
    yield text[start:]
