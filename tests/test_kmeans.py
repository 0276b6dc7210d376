"""Tests for k-means and bisecting k-means against brute-force reference results."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from postgrove.clustering import passes
from postgrove.clustering.bisecting import fit_bisecting
from postgrove.clustering.centres import Centres
from postgrove.clustering.kmeans import (
    run_assignment_pass,
    fit_kmeans,
    fit_kmeans_for_each,
    fit_unit_kmeans,
    lloyd_iterations,
    refine_kmeans,
)
from postgrove.jobs import clustering as jobs
from postgrove.plans import clustering as queries
from postgrove.runtime import BROADCAST_LIMIT_SETTING
from tests.support import (
    assert_valid_clustering,
    make_blobs,
    to_dense_matrix,
    distances_to_centroids,
    run_reference_kmeans,
    collect_rows,
    sq_distances,
    read_stored_rows,
    create_vector_table,
)


@pytest.fixture(scope="module")
def posts(data_dir):
    return sorted(
        read_stored_rows(data_dir, "post_features"), key=lambda row: row["row_id"]
    )


def collect_result_columns(df, posts):
    """Assert that the result has exactly one row per post and return its columns as lists."""
    rows = sorted(df.collect(), key=lambda row: row.row_id)
    assert [row.row_id for row in rows] == [post["row_id"] for post in posts]
    return {name: [row[name] for row in rows] for name in df.columns}


def predict_labels(model, df):
    return [row.prediction for row in sorted(model.transform(df).collect())]


def group_indices_by_label(labels):
    return {frozenset(np.flatnonzero(np.array(labels) == label)) for label in labels}


def test_kmeans_job_converges_and_is_deterministic(spark, data_dir, posts):
    result = collect_result_columns(queries.cluster_job_kmeans(spark, data_dir), posts)
    assert result["user_id"] == [post["user_id"] for post in posts]
    assert_valid_clustering(
        to_dense_matrix(posts), result["prediction"], result["sq_distance"]
    )
    rerun = collect_result_columns(queries.cluster_job_kmeans(spark, data_dir), posts)
    assert rerun["prediction"] == result["prediction"]


def test_bisecting_job_uses_all_leaf_clusters(spark, data_dir, posts):
    result = collect_result_columns(
        queries.cluster_job_bisecting(spark, data_dir), posts
    )
    assert set(result["prediction"]) == set(range(10))
    assert_valid_clustering(
        to_dense_matrix(posts), result["prediction"], result["sq_distance"], settled=0.8
    )


def test_unit_kmeans_job_assigns_posts_by_max_cosine_similarity(spark, data_dir, posts):
    def normalize(points):
        return points / np.maximum(
            np.linalg.norm(points, axis=1, keepdims=True), 1e-300
        )

    result = collect_result_columns(
        queries.cluster_job_unit_kmeans(spark, data_dir), posts
    )
    points = normalize(to_dense_matrix(posts))
    labels = np.array(result["prediction"])
    cosines = (
        points
        @ normalize(np.array([points[labels == i].sum(axis=0) for i in range(10)])).T
    )
    assert result["cosine"] == pytest.approx(cosines[range(len(posts)), labels])
    assert result["cosine"] == pytest.approx(cosines.max(axis=1))


def test_unit_kmeans_ignores_vector_magnitude(spark):
    df = create_vector_table(spark, [[1, 0], [900, 0], [0, 1], [0, 2]])
    assert group_indices_by_label(
        predict_labels(fit_unit_kmeans(df, 2), df)
    ) == group_indices_by_label([0, 0, 1, 1])


def test_unit_kmeans_handles_zero_vectors(spark):
    df = create_vector_table(spark, [[0, 0]] * 2)
    assigned_df = fit_unit_kmeans(df).transform(df)
    assert collect_rows(assigned_df.select("prediction", "cosine")) == [(0, 0)] * 2


def test_every_tree_split_is_a_converged_two_means(spark, data_dir, posts):
    result = collect_result_columns(queries.bisecting_tree(spark, data_dir), posts)
    paths = result["path"]
    assert result["depth"] == [len(path) - 1 for path in paths]
    internal_nodes = {path[:end] for path in paths for end in range(1, len(path))}
    assert len(set(paths)) == 10 and not internal_nodes & set(paths)
    for node in internal_nodes:
        members = [i for i, path in enumerate(paths) if path.startswith(node)]
        child_labels = [int(paths[i][len(node)]) for i in members]
        assert_valid_clustering(to_dense_matrix(posts)[members], child_labels, k=2)


@pytest.mark.parametrize("fit", [fit_kmeans, fit_bisecting])
def test_fewer_distinct_vectors_than_clusters(spark, fit):
    points = [[0.1, 0.7]] * 30 + [[0, 0]] * 3 + [[5, 0]]
    df = create_vector_table(spark, np.pad(points, [(0, 0), (0, 500)]))
    assert group_indices_by_label(
        predict_labels(fit(df), df)
    ) == group_indices_by_label([0] * 30 + [1] * 3 + [2])


@pytest.mark.parametrize("fit", [fit_kmeans, fit_bisecting])
def test_empty_input(spark, fit):
    df = create_vector_table(spark, [[1, 2]]).where("row_id < 0")
    assert predict_labels(fit(df), df) == []


def test_pruned_tree_matches_fit_with_smaller_k(spark):
    df = create_vector_table(spark, make_blobs()[0])
    pruned = fit_bisecting(df, 4).cut(3)
    expected = fit_bisecting(df, 3)
    assert pruned.members.matrix == pytest.approx(expected.members.matrix)


def test_warm_start_preserves_cluster_ids(spark, data_dir, posts):
    previous_posts = read_stored_rows(data_dir, "clustered_posts")
    points, previous_points = np.split(
        to_dense_matrix(posts + previous_posts), [len(posts)]
    )
    cluster_ids, previous_labels = np.unique(
        [row["prediction"] for row in previous_posts], return_inverse=True
    )
    initial_centres = [
        previous_points[previous_labels == i].mean(axis=0)
        for i in range(len(cluster_ids))
    ]
    labels, distances = run_reference_kmeans(points, initial_centres, 20)
    result = collect_result_columns(queries.kmeans_warm_start(spark, data_dir), posts)
    assert result["prediction"] == list(cluster_ids[labels])
    assert result["sq_distance"] == pytest.approx(distances, abs=1e-8)


@pytest.mark.usefixtures("as_if_large")
def test_large_models_are_refined_in_separate_passes(spark):
    points = np.random.default_rng(3).uniform(size=(60, 5))
    initial_centres = [points[:2], np.vstack([points[:3], np.full(5, 99.0)])]
    states = refine_kmeans(
        create_vector_table(spark, points),
        [Centres.at(centres.T) for centres in initial_centres],
        2,
    )
    for centres, state in zip(initial_centres, states):
        assert state.wss == pytest.approx(
            run_reference_kmeans(points, centres, 2)[1].sum()
        )
    assert list(states[1].centres.matrix[:, -1]) == [99.0] * 5


@pytest.mark.parametrize("limit", ["1", "100000"], ids=["shuffled", "collected"])
def test_partial_sums_are_merged_across_tasks(spark, configure, limit):
    configure(BROADCAST_LIMIT_SETTING, limit)
    points, true_labels = make_blobs()
    with passes.VectorCache(create_vector_table(spark, points)) as cache:
        (state,) = run_assignment_pass(cache, [Centres.at(20 * np.eye(4))])
    means = [points[true_labels == blob].mean(axis=0) for blob in range(4)]
    np.testing.assert_allclose(state.members.matrix.T, means)


def test_fit_takes_one_pass_per_iteration(spark, monkeypatch):
    df = create_vector_table(spark, np.random.default_rng(4).uniform(size=(200, 5)))
    (expected,) = refine_kmeans(df, [fit_kmeans(df, 4, max_iter=0)], 2)
    calls = []
    original_group_means = passes.VectorCache.group_means

    def spy_group_means(*args):
        calls.append(args)
        return original_group_means(*args)

    monkeypatch.setattr(passes.VectorCache, "group_means", spy_group_means)
    np.testing.assert_allclose(
        fit_kmeans(df, 4, max_iter=2).matrix, expected.centres.matrix
    )
    assert len(calls) == 2


def test_fit_recovers_from_cache_eviction(spark):
    points = np.random.default_rng(4).uniform(size=(60, 5))
    for (state,) in lloyd_iterations(
        create_vector_table(spark, points), [Centres.at(points[:3].T)], 2
    ):
        spark.catalog.clearCache()
    assert state.wss == pytest.approx(
        run_reference_kmeans(points, points[:3], 2)[1].sum()
    )


def test_cost_never_increases_with_more_iterations(spark, data_dir, posts):
    rows = sorted(queries.kmeans_by_iterations(spark, data_dir).collect())
    total_ss = distances_to_centroids(to_dense_matrix(posts), [0] * len(posts))[0].sum()
    assert [row.max_iter for row in rows] == [1, 2, 5, 10, 20]
    assert [row.wss for row in rows] == sorted((row.wss for row in rows), reverse=True)
    for row in rows:
        assert (row.n_posts, row.total_ss) == (len(posts), pytest.approx(total_ss))
        assert 2 <= row.n_clusters <= 10 and row.wss < total_ss


def test_agreement_is_the_adjusted_rand_index(spark, data_dir, posts):
    result = collect_result_columns(queries.compare_clusterings(spark, data_dir), posts)
    kmeans_labels = result["kmeans_cluster"]
    bisecting_labels = result["bisecting_cluster"]
    assert_valid_clustering(to_dense_matrix(posts), kmeans_labels)
    assert_valid_clustering(to_dense_matrix(posts), bisecting_labels, settled=0.8)
    same_cluster = np.array(
        [
            (a == b, c == d)
            for (a, c), (b, d) in combinations(zip(kmeans_labels, bisecting_labels), 2)
        ]
    )
    chance_rate = same_cluster.mean(axis=0).prod()
    expected_ari = (same_cluster.all(axis=1).mean() - chance_rate) / (
        same_cluster.mean() - chance_rate
    )
    assert result["agreement"] == pytest.approx([expected_ari] * len(posts))


def test_small_table_is_clustered_without_sampling(spark, data_dir, posts):
    by_slice = collect_result_columns(queries.kmeans_by_slice(spark, data_dir), posts)
    assert set(by_slice["slice_name"]) == {"complete"}
    assert_valid_clustering(
        to_dense_matrix(posts), by_slice["prediction"], by_slice["sq_distance"], k=100
    )
    reused = collect_result_columns(
        queries.kmeans_slice_model_reuse(spark, data_dir), posts
    )
    assert all(reused["in_slice"])
    assert_valid_clustering(
        to_dense_matrix(posts), reused["prediction"], reused["sq_distance"]
    )


def test_slice_queries_train_on_the_same_sample(spark, sample_root):
    sample_dir = str(sample_root / "sf0.01")
    posts = {
        post["row_id"]: post for post in read_stored_rows(sample_dir, "post_features")
    }
    by_slice = queries.kmeans_by_slice(spark, sample_dir, k=10).collect()
    reused = queries.kmeans_slice_model_reuse(spark, sample_dir).collect()
    sizes = Counter(row.slice_name for row in by_slice)
    assert sizes == {"complete": len(posts), "slice_1000": 1000}
    assert sorted(row.row_id for row in reused) == sorted(posts) and len(posts) > 1000
    sampled_rows = [row for row in by_slice if row.slice_name == "slice_1000"]
    training_rows = [row for row in reused if row.in_slice]
    assert {row.row_id for row in sampled_rows} == {row.row_id for row in training_rows}
    for rows in (sampled_rows, training_rows):
        labels, distances = zip(*((row.prediction, row.sq_distance) for row in rows))
        assert_valid_clustering(
            to_dense_matrix([posts[row.row_id] for row in rows]), labels, distances
        )


@pytest.mark.parametrize("fit", [fit_kmeans, fit_unit_kmeans])
def test_clusters_do_not_depend_on_row_order_or_partitioning(spark, monkeypatch, fit):
    points = np.random.default_rng(6).uniform(size=(120, 6))
    df = create_vector_table(spark, np.vstack([points, points[[0] * 60]]))
    model = fit(df, 7, max_iter=3)
    monkeypatch.setattr(passes, "FAN_IN", 2)
    for repartitioned_df in (
        df.repartition(5),
        df.orderBy("row_id", ascending=False).coalesce(2),
    ):
        assert fit(repartitioned_df, 7, max_iter=3).matrix == pytest.approx(
            model.matrix
        )
    assert fit(df, 7, max_iter=3, seed=2).matrix != pytest.approx(model.matrix)


def test_k_search_matches_individual_fits(spark):
    df = create_vector_table(spark, np.random.default_rng(5).uniform(size=(150, 6)))
    for k, search_model in zip([3, 8], fit_kmeans_for_each(df, [3, 8], max_iter=5)):
        single_model = fit_kmeans(df, k, max_iter=5)
        assert predict_labels(search_model, df) == predict_labels(single_model, df)
        distances = [row.sq_distance for row in single_model.transform(df).collect()]
        assert search_model.wss == pytest.approx(sum(distances))


@pytest.mark.parametrize(
    "query",
    [
        queries.cluster_job_kmeans,
        queries.cluster_job_bisecting,
        queries.cluster_job_unit_kmeans,
    ],
)
def test_small_tables_are_fitted_with_default_parallelism(
    spark, data_dir, monkeypatch, query
):
    partition_counts = set()
    original_sum_arrays = passes.sum_arrays

    def spy_sum_arrays(df, *args):
        partition_counts.add(df.rdd.getNumPartitions())
        return original_sum_arrays(df, *args)

    monkeypatch.setattr(passes, "sum_arrays", spy_sum_arrays)
    query(spark, data_dir)
    assert partition_counts == {spark.sparkContext.defaultParallelism}


def test_slices_are_clustered_independently(spark, tmp_path):
    points = make_blobs()[0]
    output_path = str(tmp_path / "out")
    slice_dfs = jobs.cluster_slices(
        create_vector_table(spark, points), output_path, 4, ["row_id"], [20, 500]
    )
    assert list(slice_dfs) == ["complete", "slice_20"]
    for df, size in zip(slice_dfs.values(), [len(points), 20]):
        ids, labels, distances = zip(
            *collect_rows(df.select("row_id", "prediction", "sq_distance"))
        )
        assert len(set(ids)) == len(ids) == size
        assert_valid_clustering(points[list(ids)], labels, distances, k=4)


def test_model_fitted_on_slice_is_saved_and_predicts_full_table(spark, tmp_path):
    points, true_labels = make_blobs()
    df = create_vector_table(spark, points)
    path = str(tmp_path / "model")
    training_df = jobs.fit_on_slice(df, path, 4, ["row_id"], [10, 40])
    sampled_ids = [row.row_id for row in training_df.collect()]
    means = [
        points[sampled_ids][true_labels[sampled_ids] == blob].mean(axis=0)
        for blob in range(4)
    ]
    assigned_rows = sorted(Centres.load(spark, path).transform(df).collect())
    assert len(sampled_ids) == 40
    assert group_indices_by_label(
        [row.prediction for row in assigned_rows]
    ) == group_indices_by_label(true_labels)
    min_distances = sq_distances(points, means).min(axis=1)
    assert [row.sq_distance for row in assigned_rows] == pytest.approx(min_distances)


def test_model_rejects_vector_size_mismatch(spark):
    with pytest.raises(Exception, match="vectors of 3 buckets"):
        Centres.at(np.eye(3)).transform(create_vector_table(spark, [[1, 2]])).collect()


def test_fit_rejects_model_too_large_for_a_task(spark):
    with pytest.raises(ValueError, match="fewer clusters"):
        fit_kmeans(create_vector_table(spark, np.eye(1, 2000)), k=100_000)


def test_word_report_counts_every_token(spark, data_dir, posts):
    rows = queries.cluster_job_word_report(spark, data_dir).collect()
    labels = collect_result_columns(queries.cluster_job_kmeans(spark, data_dir), posts)[
        "prediction"
    ]
    counts = Counter(
        (label, t) for label, post in zip(labels, posts) for t in post["tokens"]
    )
    totals = Counter(token for post in posts for token in post["tokens"])
    assert {(row.prediction, row.token): row.n for row in rows} == counts
    rank_by_cluster = Counter()
    for row in sorted(rows, key=lambda row: (-row.n, row.token)):
        rank_by_cluster[row.prediction] += 1
        assert (row.rank, row.n_all) == (
            rank_by_cluster[row.prediction],
            totals[row.token],
        )
