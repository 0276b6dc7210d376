"""Tests that embedding similarity edges and connected components match a brute-force search."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from postgrove.llm import embedding_duplicates
from postgrove.llm.cross_polytope import (
    CrossPolytopeHash,
    hadamard_transform,
    is_probed,
)
from postgrove.llm.embedding_duplicates import (
    EmbeddingSettings,
    find_embedding_duplicates,
)
from postgrove.llm.vector_codes import QuantizedVectors, encode
from tests.llm.prose import components

SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.fixture(scope="module")
def vectors():
    """Build singletons, pairs around the threshold, chains, a loose cluster and exact duplicates."""
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(400, 48)))
    neighbors = make_vectors_at_cosine(
        base_vectors[:150], rng.uniform(0.86, 0.96, (150, 1)), rng
    )
    cluster = make_vectors_at_cosine(
        np.tile(base_vectors[-1], (250, 1)), rng.uniform(0.94, 1, (250, 1)), rng
    )
    parts = [
        base_vectors,
        neighbors,
        make_vectors_at_cosine(neighbors[:50], 0.93, rng),
        cluster,
        cluster[[0] * 60],
    ]
    return rng.permutation(
        np.vstack([*parts, 3 * base_vectors[:5], base_vectors[200:203]])
    )


def test_matches_brute_force_regardless_of_tile_size(table, vectors, as_if_large):
    is_similar = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    degrees = is_similar.sum(axis=1) - 1
    component_ids = components(range(len(is_similar)), np.argwhere(is_similar))
    embeddings_df = table(enumerate(vectors.tolist()), SCHEMA)
    untiled, tiled = (
        sorted(
            find_embedding_duplicates(
                embeddings_df, EmbeddingSettings(tile_size=size)
            ).collect()
        )
        for size in (4096, 40)
    )
    assert untiled == tiled
    n_links = np.array([row.n_links for row in untiled])
    assert (n_links <= degrees).all() and n_links.sum() >= 0.999 * degrees.sum()
    assert (
        np.mean([row.component_id == component_ids[row.vec_id] for row in untiled])
        >= 0.995
    )
    assert all(
        component_ids[row.component_id] == component_ids[row.vec_id] for row in untiled
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in untiled)


def test_dense_cluster_is_counted_without_all_pairs_comparison(table, monkeypatch):
    rng = np.random.default_rng(1)
    tile_row_counts = []
    original_verify = embedding_duplicates._verify
    base_vectors = l2_normalize(rng.normal(size=(100, 64)))
    cluster = make_vectors_at_cosine(np.tile(base_vectors[0], (3000, 1)), 0.995, rng)

    def verify_spy(tiles, settings):
        tile_row_counts.append(tiles.where("first >= 100").count())
        return original_verify(tiles, settings)

    monkeypatch.setattr(embedding_duplicates, "_verify", verify_spy)
    embeddings_df = table(
        enumerate(np.vstack([base_vectors, cluster]).tolist()), SCHEMA
    )
    result_df = find_embedding_duplicates(
        embeddings_df, EmbeddingSettings(tile_size=100)
    )
    outcomes = Counter(map(tuple, result_df.select("n_links", "kept").collect()))
    assert outcomes == {(3000, True): 1, (3000, False): 3000, (0, True): 99}
    # A full tile grid would replicate every cluster member 30 times for each of its dozen probes.
    assert tile_row_counts[0] < 25 * len(cluster)


def test_pairs_within_quantization_error_of_threshold_are_verified_exactly(table):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(200, 64)))
    is_similar = np.arange(200) % 2
    neighbors = make_vectors_at_cosine(
        base_vectors, 0.9 + 1e-10 * (2 * is_similar[:, None] - 1), rng
    )
    embeddings_df = table(
        enumerate(np.vstack([base_vectors, neighbors]).tolist()), SCHEMA
    )
    n_links = np.array(
        [
            row.n_links
            for row in sorted(find_embedding_duplicates(embeddings_df).collect())
        ]
    )
    assert (n_links <= np.tile(is_similar, 2)).all() and n_links.sum() >= 198


@pytest.mark.parametrize("length", [1, 2, 64, 1000])
def test_quantized_vectors_never_misclassify_a_pair(length):
    rng = np.random.default_rng(length)
    embeddings = rng.standard_cauchy(length) + rng.standard_cauchy((300, length)) / 20
    embeddings = l2_normalize(np.vstack([embeddings, rng.normal(3, 1, (300, length))]))
    quantized = QuantizedVectors(pa.array(encode(embeddings)))
    indices = np.arange(len(embeddings))
    left, right, is_definite_match = quantized.possible_pairs(indices, indices, 0.9)
    is_similar = embeddings @ embeddings.T >= 0.9
    assert (
        is_similar[left, right].sum() == is_similar.sum()
        and is_similar[left, right][is_definite_match].all()
    )
    assert is_definite_match.any()


def test_edge_case_rows(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1.0, 2.0, 0.0]),
    ]
    rows = [
        (*row, "stale", "own")
        for row in [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 2.0])]
    ]
    result_df = find_embedding_duplicates(
        table(rows, f"{SCHEMA}, n_links string, first string")
    )
    expected = [(i, 0, i, True) for i in range(12)] + [(20, 1, 20, True)] * 2
    expected += [(21, 1, 20, False), (22, 0, 22, True), (None, 0, None, True)]
    assert list(map(tuple, result_df.drop("embedding", "first").collect())) == expected
    assert find_embedding_duplicates(table([], SCHEMA)).collect() == []


def test_hadamard_transform_matches_sylvester_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    assert np.allclose(hadamard_transform(np.eye(16)), matrix / 4)


@pytest.mark.parametrize("bits", [7, 12, 21])
def test_recall_holds_for_any_number_of_buckets(bits):
    rng = np.random.default_rng(bits)
    hash_family = CrossPolytopeHash(64, bits, n_probes=3).with_recall(0.9, 0.99)
    base_vectors = l2_normalize(rng.normal(size=(2000, 64)))
    x, y = (
        hash_family.probes(v).swapaxes(0, 1)
        for v in (base_vectors, make_vectors_at_cosine(base_vectors, 0.9, rng))
    )
    has_collision = np.any(
        [is_probed(a, b) | is_probed(b, a) for a, b in zip(x, y)], axis=0
    )
    assert has_collision.mean() >= 0.98
    assert is_probed(x[0], np.roll(x[0], 1, axis=0)).mean() <= 6 / 2**bits + 0.001
