"""Tests that near-duplicate classes match a brute-force probability Jaccard comparison."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postgrove.llm import queries
from postgrove.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from postgrove.llm.probminhash import merge_similar, compute_signatures, similarity
from postgrove.llm.text import CsrMatrix, mix64, offsets_from_sizes
from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    components,
    brute_force_duplicate_classes,
    replace_random_words,
    probability_jaccard,
    make_prose,
    shingles,
)

WEIGHTED_SETS = st.dictionaries(st.integers(0, 7), st.integers(1, 4), min_size=1).map(
    Counter
)


def make_bags(counters, normalized=False):
    entries = [
        (k, c[k] / c.total() if normalized else c[k])
        for c in counters
        for k in sorted(c)
    ]
    return CsrMatrix(
        *map(np.array, zip(*entries)), offsets_from_sizes(list(map(len, counters)))
    )


@pytest.fixture(scope="module")
def texts():
    """Build duplicates, a near-threshold cluster, an edit chain, and overlapping or repetitive texts."""
    base = make_prose(120, "base")
    passage = make_prose(100, "passage")
    chain = [make_prose(100, "chain")]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 1, step))
    corpus = (
        [make_prose(60, i) for i in range(20)]
        + [make_prose(60, 0)] * 40
        + chain
        + EDGE_CASE_TEXTS * 2
    )
    corpus += [replace_random_words(base, 1 + i % 4, 100 + i) for i in range(60)]
    corpus += [f"{passage} {make_prose(5 + i, i)}" for i in range(50)]
    corpus += [
        "Two words",
        "two, WORDS!",
        "la " * 100 + make_prose(10, 1),
        "la " * 120 + make_prose(10, 2),
    ]
    random.Random(0).shuffle(corpus)
    return dict(enumerate(corpus))


def test_matches_brute_force(table, texts):
    rows = find_near_duplicates(table(texts.items())).collect()
    assert {row.doc_id: row.class_id for row in rows} == brute_force_duplicate_classes(
        texts
    )
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)


def test_matches_brute_force_with_small_blocks_and_no_broadcast(
    table, texts, as_if_large
):
    result_df = find_near_duplicates(
        table(texts.items()), NearDuplicateSettings(block_shingles=2000)
    )
    assert {
        row.doc_id: row.class_id for row in result_df.collect()
    } == brute_force_duplicate_classes(texts)


def test_threshold_long_texts_duplicate_rows_and_column_collisions(table):
    short_text = make_prose(12, 1)
    long_text = make_prose(40_000, 2)
    # Document 1 shares 8 of 10 shingles with document 2, and 8 of 11 with document 3.
    retained_rows = [
        (1, short_text),
        (3, f"{short_text} c d e"),
        (4, long_text),
        (6, f"{long_text} {make_prose(20_000, 3)}"),
    ]
    retained_rows += [(7, None), (None, short_text), (None, short_text)]
    duplicate_rows = [
        (1, short_text),
        (2, f"{short_text} a b"),
        (5, replace_random_words(long_text, 50, 1)),
        (7, None),
        (8, ""),
    ]
    schema = "doc_id bigint, text string, kept string, class_id string, id string"
    docs_df = table(
        [(*row, "k", "c", None) for row in retained_rows + duplicate_rows], schema
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema.simpleString() == docs_df.schema.simpleString()
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        (*row, "k", "c", None) for row in retained_rows
    )


def test_empty_table(table):
    assert find_near_duplicates(table([])).collect() == []


def test_sample_documents(spark, sample_dir):
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")["doc_id", "text"].collect()
    )
    bags = {i: shingles(text, True) for i, text in texts.items()}
    inverted_index = {}
    overlap_counts = Counter()
    for i, bag in bags.items():
        for shingle in bag:
            overlap_counts.update(
                (j, i) for j in inverted_index.setdefault(shingle, [])
            )
            inverted_index[shingle].append(i)
    candidate_pairs = (
        pair for pair, n in overlap_counts.items() if 4 * n > len(bags[pair[0]])
    )
    edges = [
        (i, j)
        for i, j in candidate_pairs
        if probability_jaccard(bags[i], bags[j]) >= 0.8 - 1e-9
    ]
    rows = queries.near_duplicate_classes(spark, sample_dir).collect()
    assert {row.doc_id: row.class_id for row in rows} == components(texts, edges)


@settings(deadline=None, database=None)
@given(
    st.lists(WEIGHTED_SETS, min_size=2, max_size=8), st.sampled_from([0.3, 0.5, 0.8])
)
def test_exact_similarity_and_merging_match_reference(weighted_sets, threshold):
    normalized_bags = make_bags(weighted_sets, normalized=True)
    assert similarity(normalized_bags, 0, 1) == pytest.approx(
        probability_jaccard(weighted_sets[0], weighted_sets[1])
    )
    similarities = np.array(
        [[probability_jaccard(x, y) for x in weighted_sets] for y in weighted_sets]
    )
    pairs = np.argwhere(similarities >= threshold - 1e-9)
    class_ids = merge_similar(
        make_bags(weighted_sets), np.arange(len(weighted_sets)), threshold
    )
    assert dict(enumerate(class_ids)) == components(range(len(weighted_sets)), pairs)


@pytest.mark.parametrize("n_elements", [3, 40, 5000])
def test_signatures_estimate_weighted_similarity(n_elements):
    elements = (mix64(np.arange(1, n_elements + 1, dtype=np.uint64)) >> 10).tolist()
    x = Counter({element: 1 + 9 * (i % 2) for i, element in enumerate(elements)})
    y = Counter(elements)
    x_signature, y_signature, doubled_y_signature = compute_signatures(
        make_bags([x, y, y + y]), 4096
    )
    assert (x_signature == y_signature).mean() == pytest.approx(
        probability_jaccard(x, y), abs=0.03
    )
    assert (y_signature == doubled_y_signature).all() and (
        y_signature == compute_signatures(make_bags([y]), 4096)
    ).all()
