"""Tests for the two-component PCA projection against a full singular value decomposition."""

import numpy as np
import pytest

from postgrove.jobs.reports import post_map
from postgrove.plans.reports import cluster_map
from tests.support import (
    to_dense_matrix,
    collect_rows,
    read_stored_rows,
    create_vector_table,
)


def assert_matches_pca(points, projected_df):
    coordinates = np.array(
        sorted(collect_rows(projected_df.select("row_id", "x", "y")))
    )[:, 1:]
    singular_values = np.linalg.svd(points - points.mean(axis=0), compute_uv=False)
    variances = np.append(singular_values, 0)[:2] ** 2 / len(points)
    np.testing.assert_allclose(coordinates.mean(axis=0), 0, atol=1e-9)
    covariances = coordinates.T @ coordinates / len(points)
    np.testing.assert_allclose(covariances, np.diag(variances), rtol=1e-4, atol=1e-9)
    projections = {
        (point.tobytes(), tuple(xy)) for point, xy in zip(points, coordinates)
    }
    assert len(projections) == len(dict(projections))


def test_sample_posts_projection_matches_pca(spark, data_dir):
    posts = sorted(
        read_stored_rows(data_dir, "clustered_posts"), key=lambda post: post["row_id"]
    )
    assert_matches_pca(to_dense_matrix(posts), cluster_map(spark, data_dir))


@pytest.mark.parametrize(
    "points",
    [
        np.random.default_rng(0).uniform(size=(300, 100)),
        np.outer(range(5), np.ones(60)),
        np.ones((3, 60)),
        np.array([[1.0], [4.0]]),
    ],
    ids=["no clear direction", "on a line", "all equal", "one bucket"],
)
def test_degenerate_inputs(spark, points):
    assert_matches_pca(points, post_map(create_vector_table(spark, points)))


def test_empty_input(spark):
    assert post_map(create_vector_table(spark, [[1, 2]]).limit(0)).collect() == []
