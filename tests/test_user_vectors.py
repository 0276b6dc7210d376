"""Tests for lookalike search and user clustering against brute-force references."""

from collections import defaultdict

import numpy as np
import pytest

from postgrove.operators import lookalikes, profiles
from postgrove.operators.lookalikes import find_lookalikes
from postgrove.plans import users
from postgrove.sources.tables import create_local_table
from tests.support import assert_valid_clustering, collect_rows, read_stored_rows

SCHEMA = "user_id bigint, prediction int"


def count_clusters_by_user(posts):
    clusters = sorted({cluster for _, cluster in posts})
    counts = defaultdict(lambda: np.zeros(len(clusters)))
    for user, cluster in posts:
        if user is not None:
            counts[user][clusters.index(cluster)] += 1
    return counts


@pytest.fixture(scope="module")
def stored_counts(data_dir):
    posts = read_stored_rows(data_dir, "clustered_posts")
    return count_clusters_by_user(
        [(post["user_id"], post["prediction"]) for post in posts]
    )


def assert_similar_user_accuracy(matches, counts):
    user_index = {user: i for i, user in enumerate(counts)}
    unit_vectors = np.array([row / np.linalg.norm(row) for row in counts.values()])
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -1)
    ranked_similarities = -np.sort(-similarities, axis=1)
    ranks = range(1, min(5, len(user_index) - 1) + 1)
    assert sorted(match[:2] for match in matches) == [
        (u, r) for u in sorted(user_index) for r in ranks
    ]
    assert len({(user, neighbour) for user, _, neighbour, _ in matches}) == len(matches)
    assert sorted(matches) == sorted(matches, key=lambda m: (m[0], -m[3], m[1]))
    n_within_tolerance = 0
    for user, rank, neighbour, similarity in matches:
        assert (
            abs(similarity - similarities[user_index[user], user_index[neighbour]])
            < 1e-9
        )
        n_within_tolerance += (
            similarity >= ranked_similarities[user_index[user], rank - 1] - 0.05
        )
    assert n_within_tolerance >= 0.9 * len(matches)


def test_lookalike_accuracy_on_sample_data(spark, data_dir, stored_counts):
    assert_similar_user_accuracy(
        collect_rows(users.lookalike_users_approx(spark, data_dir)), stored_counts
    )


def test_lookalike_accuracy_when_a_third_of_profiles_are_identical(spark):
    rng = np.random.default_rng(0)
    posts = [(user, 0) for user in range(-800, 0)]
    for user in range(1600):
        cluster_probs = rng.dirichlet(np.full(20, 0.15))
        posts += [
            (user, int(cluster)) for cluster in rng.choice(20, 8, p=cluster_probs)
        ]
    vectors = profiles.build_profile_vectors(create_local_table(spark, posts, SCHEMA))
    matches = collect_rows(find_lookalikes(vectors, first_stretch=48))
    assert_similar_user_accuracy(matches, count_clusters_by_user(posts))


@pytest.mark.parametrize("posts", [[(1, 0), (None, 0)], [(1, 0), (2, 0), (3, 7)]])
def test_lookalikes_with_fewer_users_than_top_k(spark, posts):
    vectors = profiles.build_profile_vectors(create_local_table(spark, posts, SCHEMA))
    assert_similar_user_accuracy(
        collect_rows(find_lookalikes(vectors)), count_clusters_by_user(posts)
    )


def test_users_are_clustered_by_normalized_cluster_counts(
    spark, data_dir, stored_counts
):
    user_ids, n_posts, communities, distances = zip(
        *collect_rows(users.cluster_users(spark, data_dir))
    )
    counts = np.array([stored_counts[user] for user in user_ids])
    assert sorted(user_ids) == sorted(stored_counts)
    assert list(n_posts) == list(counts.sum(axis=1))
    assert_valid_clustering(
        counts / counts.sum(axis=1, keepdims=True), communities, distances
    )


@pytest.mark.parametrize("query", [users.classify_user, users.similar_users])
def test_unknown_user_returns_no_rows(spark, data_dir, query):
    assert collect_rows(query(spark, data_dir, user_id=-12345)) == []


def test_lookalike_search_raises_when_tolerance_is_not_met(spark, monkeypatch):
    monkeypatch.setattr(lookalikes, "MAX_ATTEMPTS", 1)
    clusters = np.random.default_rng(0).integers(20, size=(300, 12))
    posts = [
        (user, int(cluster))
        for user, user_clusters in enumerate(clusters)
        for cluster in user_clusters
    ]
    vectors = profiles.build_profile_vectors(create_local_table(spark, posts, SCHEMA))
    with pytest.raises(ValueError, match="widen the tolerance"):
        find_lookalikes(vectors, tolerance=0, first_stretch=6)
