"""Check approximate queries against exact results."""

import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql.functions import array, col, floor, lit, log2

from postgrove.operators import cluster_reports, vocabulary
from postgrove.plans import features, reports
from postgrove.plans.features_sql import VOCABULARY_SIZE
from tests.support import to_dense_matrix, distances_to_centroids, read_stored_rows


def assert_within_tolerance(estimate, exact):
    assert abs(estimate - exact) <= max(0.05 * exact, 2)


def assert_frequent_words(report_rows, posts):
    counts = Counter(
        (post["prediction"], token) for post in posts for token in post["tokens"]
    )
    totals = Counter(cluster for cluster, _ in counts.elements())
    frequent_keys = {key for key, n in counts.items() if n >= 0.01 * totals[key[0]]}
    assert frequent_keys <= {(row.prediction, row.token) for row in report_rows}
    for cluster, token, estimate, n_tokens in report_rows:
        assert n_tokens == totals[cluster]
        assert (
            abs(estimate - counts[cluster, token])
            <= 0.005 * n_tokens
            <= counts[cluster, token]
        )


def test_vocabulary_estimate(spark, data_dir, duck):
    ((n_posts, n_tokens, n_terms, _),) = duck.execute(VOCABULARY_SIZE).fetchall()
    estimate = features.vocabulary_size_approx(spark, data_dir).first()
    assert (estimate.n_posts, estimate.n_tokens) == (n_posts, n_tokens)
    assert_within_tolerance(estimate.approx_terms, n_terms)


def test_audience_estimates(spark, data_dir):
    posts_by_cluster = defaultdict(list)
    for post in read_stored_rows(data_dir, "clustered_posts"):
        posts_by_cluster[post["prediction"]].append(post)
        posts_by_cluster[None].append(post)
    rows = reports.cluster_audience_approx(spark, data_dir).collect()
    assert Counter(row.prediction for row in rows) == Counter(list(posts_by_cluster))
    for row in rows:
        posts = posts_by_cluster[row.prediction]
        assert row.n_posts == len(posts)
        assert_within_tolerance(
            row.approx_users, len({post["user_id"] for post in posts} - {None})
        )
        assert_within_tolerance(
            row.approx_terms, len({token for post in posts for token in post["tokens"]})
        )


def test_frequent_words(spark, data_dir):
    report_rows = reports.cluster_frequent_words_approx(spark, data_dir).collect()
    assert_frequent_words(report_rows, read_stored_rows(data_dir, "clustered_posts"))


def test_sketches_stay_within_tolerance_at_high_cardinality(spark):
    common = floor(log2(col("id") + 1))
    rare = col("id") + 100
    posts = spark.range(60_000, numPartitions=5).select(
        lit(0).alias("prediction"),
        array(common, rare).cast("array<string>").alias("tokens"),
    )
    assert_frequent_words(
        cluster_reports.estimate_frequent_words(posts).collect(), posts.collect()
    )
    assert_within_tolerance(
        vocabulary.estimate_vocabulary_size(posts).first().approx_terms, 60_016
    )


def test_distance_quantiles(spark, data_dir):
    posts = read_stored_rows(data_dir, "clustered_posts")
    labels = np.array([post["prediction"] for post in posts])
    distances, _ = distances_to_centroids(to_dense_matrix(posts), labels)
    rows = reports.centre_distance_quantiles(spark, data_dir).collect()
    assert {row.prediction: row.n_posts for row in rows} == Counter(labels)
    for cluster, n, *estimates in rows:
        sorted_distances = np.sort(distances[labels == cluster])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_bound = sorted_distances[
                max(math.floor((quantile - 0.005) * n), 1) - 1
            ]
            upper_bound = sorted_distances[
                min(math.ceil((quantile + 0.005) * n), n) - 1
            ]
            assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9
