"""Tests that hashed words, shingles and n-grams match pure-Python reference implementations."""

import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from postgrove.llm import text
from tests.llm.prose import make_prose

TEXTS = st.lists(
    st.text("abAB é\u0301\n.-1語\x00", max_size=40), min_size=1, max_size=5
)


def reference_tokenize(content):
    normalized_chars = (
        c.lower() if unicodedata.category(c)[0] in "LMN" else " " for c in content
    )
    return "".join(normalized_chars).split()


def assert_one_to_one(token_lists, hashed):
    assert [len(tokens) for tokens in token_lists] == hashed.sizes.tolist()
    all_tokens = [token for tokens in token_lists for token in tokens]
    assert (
        len(set(all_tokens))
        == len(set(hashed.values))
        == len(set(zip(all_tokens, hashed.values)))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_and_shingle_hashes_are_one_to_one(texts):
    word_lists = [reference_tokenize(content) for content in texts]
    assert_one_to_one(word_lists, text.hash_words(texts))
    assert_one_to_one(
        [list(zip(words, words[1:])) for words in word_lists],
        text.hash_shingles(texts, 2),
    )


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_ngram_counts_match_reference_on_padded_words(texts):
    counts = text.count_hashed_ngrams(texts, range(1, 5), 22)
    for i, content in enumerate(texts):
        padded_words = [f" {word} " for word in reference_tokenize(content)]
        ngrams = (
            w[start : start + n]
            for w in padded_words
            for n in range(1, 5)
            for start in range(len(w) - n + 1)
        )
        expected = Counter(ngram for ngram in ngrams if ngram != " ")
        assert sorted(counts.row(i)[1]) == sorted(expected.values())


def test_text_exceeding_slice_size_is_fully_counted():
    passage = make_prose(500, 1) + " "
    n_repeats = 3 * text.SLICE_BYTES // len(passage)
    base_counts, repeated_counts = (
        text.count_hashed_ngrams([t], range(3, 7), 22)
        for t in (passage, passage * n_repeats)
    )
    assert np.array_equal(repeated_counts.columns, base_counts.columns)
    assert np.array_equal(repeated_counts.values, base_counts.values * n_repeats)
    assert (
        text.count_shingles([passage * n_repeats], 5).values.sum()
        == 500 * n_repeats - 4
    )


def test_slices_preserve_order_and_isolate_oversized_texts():
    texts = (
        [""] * 3000
        + ["x" * (text.SLICE_BYTES + 1)]
        + [make_prose(300, i) for i in range(200)]
    )
    batches = list(text.slices(pa.array(texts)))
    assert [content for batch in batches for content in batch] == texts
    assert all(
        len(batch) == 1 or sum(map(len, batch)) <= text.SLICE_BYTES for batch in batches
    )
    assert max(map(len, batches)) == text.SLICE_ROWS
