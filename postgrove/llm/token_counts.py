"""Exact token counts without running the tokenizer on most of the text.

Common tokenizers never merge tokens across the space between two words. A text's token count is
therefore the sum of the counts of its pre-tokens, the spans between those spaces. Each pre-token
is looked up in a broadcast table of frequent pre-tokens, then in a per-worker cache, and is encoded
only if both lookups miss. Counting runs within each partition and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from postgrove.llm.frames import with_computed_columns, sanitize_text, uniform_hash
from postgrove.llm.text import (
    SLICE_BYTES,
    SPACE,
    to_code_points,
    offsets_from_sizes,
    slices,
    hash_spans,
)
from postgrove.runtime import broadcast_model

# SentencePiece's whitespace marker, which also acts as a space in input text.
SPACE_MARK = "▁"
# For a supported tokenizer, each text's token count equals the sum over its pre-tokens.
_PROBE_TEXTS = ["The  cat's   42 hats,\n and \t more ", "  a ▁ b▁ c  ", "of the x é 語"]


class TokenCountCache:
    """Direct-mapped cache of token counts by 64-bit pre-token hash; new entries evict old ones."""

    def __init__(self, bits: int) -> None:
        self.keys = np.zeros(1 << bits, np.uint64)
        self.lengths = np.zeros(1 << bits, np.uint8)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the cached count for each key, or 0 on a cache miss."""
        slots = keys.view(np.int64) & (len(self.keys) - 1)
        return self.lengths[slots] * (self.keys[slots] == keys)

    def put(self, keys: np.ndarray, lengths: np.ndarray) -> None:
        """Cache the counts that fit in a byte. If several keys map to a slot, keep the first."""
        keys = keys[lengths < 256]
        lengths = lengths[lengths < 256]
        slots, first_idx = np.unique(
            keys.view(np.int64) & (len(self.keys) - 1), return_index=True
        )
        self.keys[slots], self.lengths[slots] = keys[first_idx], lengths[first_idx]


@dataclass(frozen=True, eq=False)
class _PreTokens:
    """A batch's pre-tokens as spans of ``joined``; text ``i`` starts at span ``offsets[i]``."""

    joined: str
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[str], implied_space: bool) -> _PreTokens:
        """Split before every space that follows a word, unless that space ends the text."""
        joined = "".join(texts)
        codes = to_code_points(joined)
        offsets = offsets_from_sizes([len(text) for text in texts])
        is_text_boundary = np.zeros(len(codes) + 1, bool)
        is_text_boundary[offsets] = True
        spaces = np.flatnonzero((codes == SPACE) & ~is_text_boundary[1:])
        prev_codes = codes[spaces - 1]
        is_split = is_text_boundary.copy()
        is_split[
            spaces[
                ~np.strings.isspace(prev_codes.view("U1"))
                & (prev_codes != ord(SPACE_MARK))
            ]
        ] = True
        splits = np.flatnonzero(is_split)
        starts = splits[:-1] + (implied_space & ~is_text_boundary[splits[:-1]])
        ends = splits[1:]
        keys = hash_spans(codes, starts, ends)
        return cls(joined, starts, ends, keys, np.searchsorted(splits, offsets))

    def strings(self, indices: np.ndarray | slice) -> list[str]:
        spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [self.joined[start:end] for start, end in spans]

    def totals(self, lengths: np.ndarray) -> np.ndarray:
        return np.diff(offsets_from_sizes(lengths)[self.offsets])


class TokenCounter:
    """A tokenizer with a lookup table of frequent pre-tokens and a per-process cache."""

    def __init__(
        self, model: bytes, is_json: bool, table_bits: int, cache_bits: int
    ) -> None:
        self.model = model
        self.is_json = is_json
        self.cache_bits = cache_bits
        self.frequent = TokenCountCache(table_bits)
        self.implied_space = self._find_implied_space()

    def __getstate__(self) -> dict:
        return {k: v for k, v in vars(self).items() if k not in ("_encode", "_cache")}

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the token count of each text in a batch."""
        if len(texts) > 1:
            return self._count(texts)
        return sum(self._count([chunk]) for chunk in self._parts(texts[0]))

    def learn(self, batches: list[list[str]]) -> None:
        """Populate the lookup table with pre-tokens seen more than once, most frequent first."""
        keys = [_PreTokens.of(batch, self.implied_space).keys for batch in batches]
        offsets = offsets_from_sizes([len(batch_keys) for batch_keys in keys])
        unique_keys, first_idx, counts = np.unique(
            np.concatenate(keys), True, return_counts=True
        )
        ranked = np.argsort(-counts, kind="stable")[: (counts > 1).sum()]
        positions = first_idx[ranked]
        lengths = np.zeros(len(ranked), np.int64)
        for batch, start, end in zip(batches, offsets, offsets[1:]):
            in_batch = np.flatnonzero((positions >= start) & (positions < end))
            strings = _PreTokens.of(batch, self.implied_space).strings(
                positions[in_batch] - start
            )
            lengths[in_batch] = self._lengths(strings)
        self.frequent.put(unique_keys[ranked], lengths)

    def _count(self, texts: list[str]) -> np.ndarray:
        pre_tokens = _PreTokens.of(texts, self.implied_space)
        lengths = self.frequent.get(pre_tokens.keys).astype(np.int64)
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = self._cache.get(pre_tokens.keys[misses])
        misses = misses[lengths[misses] == 0]
        keys, first_idx, inverse = np.unique(pre_tokens.keys[misses], True, True)
        encoded_lengths = self._lengths(pre_tokens.strings(misses[first_idx]))
        self._cache.put(keys, encoded_lengths)
        lengths[misses] = encoded_lengths[inverse]
        return pre_tokens.totals(lengths)

    def _parts(self, text: str) -> list[str]:
        """Split a long text at pre-token boundaries into chunks of roughly ``SLICE_BYTES``."""
        chunks, start, split_at = [], 0, SLICE_BYTES
        while (split_at := text.find(" ", split_at + 1, len(text) - 1)) >= 0:
            if not text[split_at - 1].isspace() and text[split_at - 1] != SPACE_MARK:
                chunks.append(text[start:split_at])
                start = split_at + self.implied_space
                split_at = split_at + SLICE_BYTES
        return [*chunks, text[start:]]

    def _lengths(self, strings: list[str]) -> np.ndarray:
        return np.fromiter(map(len, self._encode(strings) if strings else []), np.int64)

    def _find_implied_space(self) -> bool:
        """Detect whether the tokenizer adds a prefix space, in which case pre-tokens omit it."""
        for implied_space in (False, True):
            pre_tokens = _PreTokens.of(_PROBE_TEXTS, implied_space)
            totals = pre_tokens.totals(self._lengths(pre_tokens.strings(slice(None))))
            if np.array_equal(totals, self._lengths(_PROBE_TEXTS)):
                return implied_space
        raise ValueError(
            "this tokenizer doesn't encode words independently of each other"
        )

    @cached_property
    def _cache(self) -> TokenCountCache:
        return TokenCountCache(self.cache_bits)

    @cached_property
    def _encode(self) -> Callable[[list[str]], list]:
        return (
            _json_encoder(self.model)
            if self.is_json
            else _sentencepiece_encoder(self.model)
        )


def _sentencepiece_encoder(model: bytes) -> Callable[[list[str]], list]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces):
        raise ValueError("this tokenizer has pieces that span several words")
    return lambda strings: processor.encode(strings, num_threads=1)


def _json_encoder(model: bytes) -> Callable[[list[str]], list]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda strings: [
        tokenizer.encode(s, add_special_tokens=False) for s in strings
    ]


def load_token_counter(
    path: str, table_bits: int = 19, cache_bits: int = 22
) -> TokenCounter:
    """Load a SentencePiece ``.model`` or tokenizers ``.json`` file, needed only on the driver.

    The broadcast table has ``2**table_bits`` slots and each worker's cache has ``2**cache_bits``,
    at nine bytes per slot. Raises ``ValueError`` if the tokenizer's tokens span multiple words.
    """
    return TokenCounter(
        Path(path).read_bytes(), path.endswith(".json"), table_bits, cache_bits
    )


def learn_frequent_pre_tokens(
    counter: TokenCounter,
    docs: DataFrame,
    n_texts: int = 2000,
    text_column: str = "text",
) -> None:
    """Populate the counter's lookup table from at most ``n_texts`` texts of up to 16 KiB each.

    Texts are sampled from the whole DataFrame. The sample affects only speed, never the counts.
    """
    texts = docs.select(sanitize_text(text_column).alias("text"))
    is_sampled = uniform_hash("text") < n_texts / max(docs.count(), 1)
    sample = (
        texts.where(is_sampled & (octet_length("text") <= 16 * 1024))
        .distinct()
        .limit(n_texts)
    )
    counter.learn([[""], *slices(sample.toArrow()["text"])])


def count_tokens(
    docs: DataFrame, counter: TokenCounter, text_column: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column equal to the tokenizer library's count for the full text.

    No BOS or EOS token is added, and nothing is truncated. Null and empty texts have 0 tokens.
    Counts depend only on the text, so duplicate rows get the same count and nulls in other columns
    have no effect. An existing ``n_tokens`` column is replaced. Empty input returns an empty
    DataFrame.
    """
    # Workers reuse broadcast values across tasks, which also preserves the counter's cache.
    broadcast = broadcast_model(docs.sparkSession, counter)
    return with_computed_columns(
        docs,
        text_column,
        lambda texts: [broadcast.value.count(texts)],
        "n_tokens bigint",
    )
