"""Tests that lookup-table token counts match the tokenizer libraries run on the full texts."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from postgrove.llm import queries
from postgrove.llm.token_counts import (
    count_tokens,
    learn_frequent_pre_tokens,
    load_token_counter,
)
from tests.llm.prose import EDGE_CASE_TEXTS, make_prose

TEXT_FRAGMENTS = [
    *"   ab.'\n\t▁é語1\u00a0",
    "the",
    "'s",
    "<s>",
    "</s>",
    "<|endoftext|>",
    " " * 20,
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(path, texts):
    texts = [text or "" for text in texts]
    if path.endswith(".json"):
        return list(
            map(len, Tokenizer.from_file(path).encode_batch(texts, False, False))
        )
    return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    fuzzed_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(3000)
    ]
    long_texts = [
        make_prose(60_000, 1),
        "".join(rng.choices(TEXT_FRAGMENTS, k=150_000)),
        "xy" * 100_000,
    ]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        *(make_prose(50, i) for i in range(50)),
        *long_texts,
    ]


@pytest.mark.parametrize(
    "name, bits",
    [
        ("piece_bpe_32k.model", 16),
        ("piece_bpe_32k.model", 2),
        ("byte_bpe_50k.json", 16),
        ("word_bpe_49k.json", 16),
    ],
)
def test_counts_are_exact_regardless_of_lookup_table_size(table, texts, name, bits):
    docs_df = table(enumerate(texts))
    counter = load_token_counter(tokenizer_path(name), bits, bits)
    learn_frequent_pre_tokens(counter, docs_df)
    assert counter.frequent.lengths.any()
    counts = [row.n_tokens for row in count_tokens(docs_df, counter).collect()]
    assert counts == reference_token_counts(tokenizer_path(name), texts)


def test_empty_table_column_collision_and_no_shuffle(table, plan_of):
    counter = load_token_counter(tokenizer_path(queries.TOKENIZER_FILE))
    learn_frequent_pre_tokens(counter, table([]))
    assert count_tokens(table([]), counter).collect() == []
    docs_df = table(
        [(None, "stale", "the end")], "doc_id int, n_tokens string, text string"
    )
    assert tuple(count_tokens(docs_df, counter).first()) == (None, "the end", 2)
    assert "Exchange" not in plan_of(count_tokens(docs_df, counter))


def test_sample_documents(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    rows = (
        queries.document_token_counts(spark, sample_dir)
        .join(docs_df, "doc_id")
        .collect()
    )
    counts = reference_token_counts(
        tokenizer_path(queries.TOKENIZER_FILE), [row.text for row in rows]
    )
    expected = [(len(row.text.encode()), n, n > 4096) for row, n in zip(rows, counts)]
    assert [(row.n_bytes, row.n_tokens, row.over_limit) for row in rows] == expected
    assert len(rows) == docs_df.count()
