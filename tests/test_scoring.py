"""Tests for silhouette scores and sums of squares against brute-force pairwise distances."""

import numpy as np
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql.functions import col

from postgrove.clustering import scoring
from postgrove.clustering.centre_table import CentreTable
from postgrove.functions import vectors
from postgrove.functions.sparse import SparseRows
from postgrove.sources.tables import create_local_table
from tests.support import collect_rows, compute_silhouette_scores, create_vector_table


def test_sparse_products_match_dense_products():
    rng = np.random.default_rng(0)
    points = rng.uniform(size=(300, 400)) * (rng.uniform(size=(300, 400)) < 0.02)
    points[0], points[1] = 0, 1
    matrix = rng.normal(size=(400, 200))
    labels = rng.integers(200, size=295)
    rows = SparseRows.from_arrow(SparseRows.from_columns(points.T).to_arrow(400)[:295])
    expected = points[:295] @ matrix
    np.testing.assert_allclose(rows.times(matrix), expected, atol=1e-12)
    np.testing.assert_allclose(
        rows.times_own(matrix, labels), expected[range(295), labels], atol=1e-12
    )
    np.testing.assert_allclose(rows.sq_norms, (points[:295] ** 2).sum(axis=1))


def test_silhouettes_match_brute_force_and_mllib(spark):
    rng = np.random.default_rng(1)
    points = np.vstack(
        [rng.integers(3, size=(60, 4)) * 0.7, np.zeros((2, 4)), [[9, 9, 9, 9]]]
    )
    labels = [*rng.choice([0, 3, 8], 62), 20]
    df = create_vector_table(spark, points, labels)
    expected = compute_silhouette_scores(points, labels)
    rows = sorted(scoring.with_silhouettes(df).collect())
    assert [row.silhouette for row in rows] == pytest.approx(expected)
    ml_df = df.withColumn("features", vectors.to_ml(col("features")))
    assert ClusteringEvaluator().evaluate(ml_df) == pytest.approx(expected.mean())


def test_identical_rows_in_two_clusters_have_zero_silhouette(spark):
    df = create_vector_table(spark, [[0.1, 123.7]] * 10, [1] * 3 + [2] * 7)
    assert collect_rows(scoring.mean_silhouette(df)) == [(10, 2, 0)]


def test_single_cluster_has_no_silhouette_or_pair_distances(spark):
    df = create_vector_table(spark, [[1, 0], [0, 1]], [4, 4])
    assert collect_rows(scoring.mean_silhouette(df)) == [(2, 1, None)]
    assert collect_rows(CentreTable(df).pair_distances()) == []


def test_empty_input(spark):
    df = create_vector_table(spark, [[1, 0]], [0]).where("row_id < 0")
    assert collect_rows(scoring.mean_silhouette(df)) == [(0, 0, None)]


def test_identical_large_magnitude_vectors_have_zero_wss(spark):
    df = create_vector_table(spark, [[98765.4321, 0.1]] * 3000, [0] * 3000)
    assert collect_rows(scoring.within_cluster_ss(df)) == [(0, 3000, 0, 0)]


def test_assignment_breaks_ties_by_lowest_cluster_id(spark):
    centres = CentreTable(create_vector_table(spark, [[1, 0], [0, 1 + 1e-11]], [9, 2]))
    assigned_df = centres.assign(create_vector_table(spark, [[0, 0], [1, 0]]))
    assert collect_rows(assigned_df.select("prediction", "sq_distance")) == [
        (2, 1),
        (9, 0),
    ]


@pytest.mark.parametrize(
    ("labels", "index"),
    [
        ([(0, 5), (0, 5), (1, 2)], 1),
        ([(0, 0), (0, 1), (1, 0), (1, 1)], -0.5),
        ([(3, 3)], 1),
    ],
)
def test_adjusted_rand_index(spark, labels, index):
    df = create_local_table(spark, labels, "a int, b int")
    assert scoring.adjusted_rand_index(df, "a", "b") == index
