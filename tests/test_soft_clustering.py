"""Tests that topic models and Gaussian mixtures recover known topics from synthetic posts."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_repeat, explode, lit

from postgrove.clustering import term_blocks
from postgrove.clustering.mixture import (
    GaussianMixtureModel,
    fit_mixture,
    refine_mixture,
    variance_floor,
)
from postgrove.clustering.topics import SHARE_TOLERANCE, exp_digamma, fit_topics
from postgrove.operators import joins
from postgrove.operators.tfidf import compute_hashed_counts
from postgrove.plans import clustering as queries
from postgrove.runtime import BROADCAST_LIMIT_SETTING, materialize
from postgrove.sources.tables import create_local_table
from tests.support import (
    assert_same_rows,
    collect_rows,
    read_stored_rows,
    create_vector_table,
)

TOPICS = "abc"


def make_topic_posts(spark, n_posts, seed):
    """Generate posts whose tokens are all prefixed with their ground-truth topic label."""
    rng = np.random.default_rng(seed)
    rows = [
        (topic, [f"{topic}{word_id}" for word_id in rng.integers(12, size=8)])
        for topic in TOPICS * (n_posts // len(TOPICS))
    ]
    return compute_hashed_counts(
        create_local_table(spark, rows, "subject string, tokens array<string>"), 1024
    )


def compute_cluster_purity(rows):
    """Return the fraction of rows whose true topic is the most frequent in their cluster."""
    counts = Counter((row.prediction, row.subject) for row in rows)
    clusters = {row.prediction for row in rows}
    return sum(
        max(counts[cluster, topic] for topic in TOPICS) for cluster in clusters
    ) / len(rows)


@pytest.mark.parametrize("fit", [fit_topics, fit_mixture])
def test_held_out_posts_are_clustered_by_topic(spark, fit):
    model = fit(make_topic_posts(spark, 300, seed=1), k=5, max_iter=10)
    assert (
        compute_cluster_purity(
            model.transform(make_topic_posts(spark, 90, seed=2)).collect()
        )
        >= 0.95
    )


@pytest.mark.parametrize("fit", [fit_topics, fit_mixture])
def test_empty_input(spark, fit):
    posts_df = make_topic_posts(spark, 0, seed=1)
    assert fit(posts_df, max_iter=2).transform(posts_df).collect() == []


def test_duplicate_posts_do_not_cause_component_collapse(spark):
    posts_df = make_topic_posts(spark, 90, seed=1)
    duplicates_df = (
        posts_df.limit(1)
        .withColumn("copy", explode(array_repeat(lit(0), 45)))
        .drop("copy")
    )
    mixture = fit_mixture(posts_df.union(duplicates_df), k=5)
    assert mixture.variances.min() >= variance_floor(1024) - 1e-12
    for row in mixture.transform(posts_df).collect():
        assert sum(row.memberships) == pytest.approx(1)
        assert (
            row.probability == row.memberships[row.prediction] == max(row.memberships)
        )


def test_exp_digamma_matches_finite_difference_approximation():
    points = np.array([0.01, 0.1, 1, 7.5, 1000])
    step = 1e-7
    derivatives = [
        (math.lgamma(x + step) - math.lgamma(x - step)) / (2 * step) for x in points
    ]
    np.testing.assert_allclose(exp_digamma(points), np.exp(derivatives), rtol=2e-4)


def test_topic_model_counts_every_token_once(spark):
    model = fit_topics(make_topic_posts(spark, 30, seed=1), k=4, max_iter=2)
    assert (model.term_counts() - 1 / 4).sum() == pytest.approx(30 * 8)


def test_recovers_rare_term_topic_in_large_vocabulary(spark):
    # Ten words occur 3 times each, and 42,000 others 4 times.
    common_terms = [f"common{i}" for i in range(42_000)]
    rare_terms = [f"rare{i}" for i in range(10)]
    posts_df = create_local_table(
        spark, [(common_terms,)] * 4 + [(rare_terms,)] * 3, "tokens array<string>"
    )
    model = fit_topics(materialize(posts_df), k=2)
    assert model.vocabulary.size == 42_010
    rare_counts_by_topic = Counter(
        row.topic for row in model.top_words().collect() if row.term in rare_terms
    )
    assert list(rare_counts_by_topic.values()) == [10]


def test_joined_topic_model_matches_broadcast_model(spark, configure):
    def fit_and_collect():
        posts_df = make_topic_posts(spark, 60, seed=1)
        model = fit_topics(posts_df, k=3, max_iter=2)
        assigned_df = model.transform(posts_df).select(
            array_join("tokens", " "), "prediction", "share"
        )
        return collect_rows(assigned_df), collect_rows(model.top_words())

    broadcast_results = fit_and_collect()
    configure(BROADCAST_LIMIT_SETTING, "800")
    for rows, expected in zip(fit_and_collect(), broadcast_results):
        assert_same_rows(rows, expected)


@pytest.fixture
def collected(spark, monkeypatch):
    """Record the size in bytes of every Arrow table collected during the test."""
    sizes, df_class = [], type(spark.range(0))
    original_to_arrow = df_class.toArrow

    def spy_to_arrow(df):
        sizes.append((result := original_to_arrow(df)).nbytes)
        return result

    monkeypatch.setattr(df_class, "toArrow", spy_to_arrow)
    return sizes


def test_topics_are_collected_once_regardless_of_iteration_count(spark, collected):
    posts_df = make_topic_posts(spark, 60, seed=1)
    model = fit_topics(posts_df, k=10, max_iter=4)
    assert len(model.transform(posts_df).collect()) == 60
    assert sum(collected) < 2 * 8 * model.k * model.vocabulary.size


def test_top_words_are_computed_without_collecting_topics(spark, collected):
    words_df = fit_topics(
        make_topic_posts(spark, 60, seed=1), k=3, max_iter=2
    ).top_words(4)
    ranks = [(topic, rank) for topic in range(3) for rank in range(1, 5)]
    assert sorted(collect_rows(words_df.select("topic", "rank"))) == ranks
    assert collected == []


def test_large_vocabulary_is_neither_collected_nor_broadcast(spark, monkeypatch):
    posts_df = make_topic_posts(spark, 60, seed=1)
    df_class = type(spark.range(0))
    expected = collect_rows(fit_topics(posts_df, k=3, max_iter=2).top_words())
    row_counts = []
    broadcasts = []
    original_collect = df_class.collect

    def spy_collect(df):
        row_counts.append(len(result := original_collect(df)))
        return result

    with monkeypatch.context() as patch:
        patch.setattr(joins, "INLINE_WORDS", 20)
        patch.setattr(df_class, "collect", spy_collect)
        patch.setattr(F, "broadcast", lambda df: broadcasts.append(df) or df)
        words_df = fit_topics(posts_df, k=3, max_iter=2).top_words()
    assert (max(row_counts), broadcasts) == (1, [])
    assert_same_rows(collect_rows(words_df), expected)


def test_multi_block_topics_match_reference_variational_bayes(
    spark, configure, monkeypatch
):
    posts_df = make_topic_posts(spark, 30, seed=1)
    k = 3
    n_passes = term_blocks.PASSES_PER_CHECKPOINT + 1
    initial_model = fit_topics(posts_df, k, max_iter=0)
    counts = initial_model.term_counts()
    term_to_index = dict(collect_rows(initial_model.vocabulary.terms))
    documents = [
        [term_to_index[token] for token in row.tokens] for row in posts_df.collect()
    ]

    def compute_responsibilities(weights, topic_counts):
        likelihoods = weights * exp_digamma(topic_counts)
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    for _ in range(n_passes):
        weights = exp_digamma(counts) / exp_digamma(counts.sum(axis=0))
        counts = np.full(counts.shape, 1 / k)
        for terms in documents:
            prev_gamma, gamma = np.inf, np.full(k, 1 / k)
            while np.abs(gamma - prev_gamma).max() > SHARE_TOLERANCE * (len(terms) + 1):
                prev_gamma = gamma
                gamma = (
                    compute_responsibilities(weights[terms], gamma).sum(axis=0) + 1 / k
                )
            np.add.at(counts, terms, compute_responsibilities(weights[terms], gamma))

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    monkeypatch.setattr(term_blocks, "BLOCK_BYTES", 500)
    np.testing.assert_allclose(
        fit_topics(posts_df, k, n_passes).term_counts(), counts, rtol=1e-9
    )


def test_mixture_matches_reference_expectation_maximization(spark):
    rng = np.random.default_rng(0)
    raw_points = rng.uniform(size=(80, 12)) * (rng.uniform(size=(80, 12)) < 0.3)
    points = raw_points / np.linalg.norm(raw_points, axis=1, keepdims=True).clip(
        min=1e-99
    )
    mixing_weights = np.full(3, 1 / 3)
    means = rng.uniform(size=(12, 3))
    variances = np.ones((12, 3))
    model = refine_mixture(
        create_vector_table(spark, raw_points),
        GaussianMixtureModel(mixing_weights, means, variances),
        3,
    )
    for _ in range(3):
        densities = np.exp(
            -((points[:, :, None] - means) ** 2) / (2 * variances)
        ) / np.sqrt(variances)
        memberships = mixing_weights * densities.prod(axis=1)
        memberships /= memberships.sum(axis=1, keepdims=True)
        mixing_weights = memberships.mean(axis=0)
        weights = memberships / memberships.sum(axis=0)
        means = points.T @ weights
        variances = (
            np.einsum("rbc,rc->bc", (points[:, :, None] - means) ** 2, weights) + 1 / 12
        )
    np.testing.assert_allclose(model.shares, mixing_weights)
    np.testing.assert_allclose([model.means, model.variances], [means, variances])


@pytest.mark.parametrize("query", [queries.cluster_lda, queries.cluster_gmm])
def test_posts_in_same_cluster_share_words_more_often(spark, data_dir, query):
    tokens = {
        row["row_id"]: row["tokens"]
        for row in read_stored_rows(data_dir, "post_features")
    }
    rows = query(spark, data_dir).collect()
    assert sorted(row.row_id for row in rows) == sorted(tokens)
    assert all(
        0 <= prediction < 10 and 0.1 <= weight <= 1 for _, _, prediction, weight in rows
    )
    labelled_posts = {
        (tuple(sorted(tokens[row.row_id])), row.prediction) for row in rows
    }
    assert len(labelled_posts) == len(dict(labelled_posts))
    pairs = [
        (x == y, not set(a).isdisjoint(b))
        for (a, x), (b, y) in combinations(labelled_posts, 2)
    ]
    same_cluster, has_shared_word = np.array(pairs).T
    assert has_shared_word[same_cluster].mean() > has_shared_word.mean()


def test_topic_words_cooccur_more_often_than_chance(spark, data_dir):
    posts = [set(row["tokens"]) for row in read_stored_rows(data_dir, "post_features")]
    doc_freq = Counter(token for post in posts for token in post)
    rows = sorted(queries.lda_topic_words(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (t, rank) for t in range(10) for rank in range(1, 11)
    ]
    cooccurrences = expected_by_chance = 0
    for topic in range(10):
        _, _, terms, weights = zip(*(row for row in rows if row.topic == topic))
        assert len(set(terms) & set(doc_freq)) == 10
        assert list(weights) == sorted(weights, reverse=True)
        assert 0 < weights[-1] < sum(weights) <= 1
        for a, b in combinations(terms, 2):
            cooccurrences += sum(a in post and b in post for post in posts)
            expected_by_chance += doc_freq[a] * doc_freq[b] / len(posts)
    assert cooccurrences > expected_by_chance
