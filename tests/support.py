"""Test helpers: DataFrame builders, assertions and brute-force reference implementations."""

import re
from datetime import UTC, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from postgrove.sources.tables import SCHEMAS, create_local_table, table_path

VECTOR_FIELDS = ("dim", "indices", "weights")


def collect_rows(df):
    """Collect a DataFrame as tuples, converting timestamps to naive UTC."""

    def normalize(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [tuple(map(normalize, row)) for row in df.collect()]


def assert_same_rows(actual, expected):
    """Assert that two lists of tuples match in any order, with a tolerance for floats."""

    def sort_key(row):
        return [(v is None, round(v, 6) if type(v) is float else v) for v in row]

    def approx_row(row):
        return [
            pytest.approx(v, rel=1e-9, abs=1e-9) if type(v) is float else v for v in row
        ]

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(row) == approx_row(expected_row), f"{row} instead of {expected_row}"


def assert_matches_sql(df, duck, sql):
    """Assert that a DataFrame matches the result of a DuckDB query, which must be non-empty."""
    result = duck.execute(sql)
    columns = [column[0] for column in result.description]
    expected = result.fetchall()
    assert df.columns == columns, f"{df.columns} instead of {columns}"
    assert expected, "the statement returns nothing to compare with"
    assert_same_rows(collect_rows(df), expected)


def read_stored_rows(data_dir, name):
    """Read a Parquet table from the data directory as a list of dictionaries."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def read_csv_line_by_line(content):
    """Parse CSV content sequentially, yielding ``(post_id, user_id, text, rejected_line)``."""
    record_pattern = re.compile(
        r"""("?)(-?[0-9]+)\1,("?)(-?[0-9]+)?\3,(?:"((?:[^"]|"")*+)"|([^",\r\n]*))\r?\n"""
    )
    offset = 0
    while offset < len(content):
        match = record_pattern.match(content, offset)
        ids = [text and int(text) for text in match.group(2, 4)] if match else []
        if match and all(-(2**63) <= (value or 0) < 2**63 for value in ids):
            yield *ids, (match[5] or match[6] or "").replace('""', '"') or None, None
            offset = match.end()
        else:
            line_end = content.index("\n", offset)
            yield None, None, None, content[offset:line_end].removesuffix("\r")
            offset = line_end + 1


def create_vector_table(spark, points, labels=None):
    """Build a DataFrame of sparse vectors from dense points, using each index as ``row_id``.

    The ``prediction`` column is included only if ``labels`` is given.
    """
    rows = []
    for i, point in enumerate(np.asarray(points, dtype=float)):
        buckets = np.flatnonzero(point)
        features = dict(zip(VECTOR_FIELDS, (len(point), buckets, point[buckets])))
        rows.append((i, i, ["word"], features, 0 if labels is None else labels[i]))
    df = create_local_table(spark, rows, SCHEMAS["clustered_posts"])
    return df.drop("prediction") if labels is None else df


def make_blobs(n_blobs=4, blob_size=30, seed=0):
    """Generate points around well-separated centres and return them with their cluster labels."""
    labels = np.repeat(np.arange(n_blobs), blob_size)
    noise = np.random.default_rng(seed).uniform(size=(len(labels), n_blobs))
    return 20 * np.eye(n_blobs)[labels] + noise, labels


def to_dense_matrix(rows):
    """Convert sparse ``features`` to a dense matrix with one column per bucket in use."""
    buckets = sorted({bucket for row in rows for bucket in row["features"]["indices"]})
    matrix = np.zeros((len(rows), len(buckets)))
    for vector, row in zip(matrix, rows):
        vector[np.searchsorted(buckets, row["features"]["indices"])] = row["features"][
            "weights"
        ]
    return matrix


def sq_distances(points, centroids):
    """Return the squared Euclidean distance from every point to every centroid."""
    return np.column_stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )


def distances_to_centroids(points, labels):
    """Return each point's squared distance to its assigned centroid and to the nearest one."""
    ids, inverse = np.unique(labels, return_inverse=True)
    distances = sq_distances(
        points, [points[inverse == i].mean(axis=0) for i in range(len(ids))]
    )
    return distances[np.arange(len(points)), inverse], distances.min(axis=1)


def assert_valid_clustering(points, labels, distances=None, k=10, settled=0.95):
    """Assert that the clustering has converged and that ``distances``, if given, sum to its WSS.

    ``settled`` is the minimum fraction of points assigned to their nearest centroid.
    """
    assert 2 <= len(set(labels)) and set(labels) <= set(range(k)), set(labels)
    assignments = {(point.tobytes(), label) for point, label in zip(points, labels)}
    assert len(assignments) == len(
        dict(assignments)
    ), "equal vectors are in different clusters"
    assigned, nearest = distances_to_centroids(points, labels)
    assert np.mean(assigned <= nearest + 1e-9) >= settled, np.mean(
        assigned <= nearest + 1e-9
    )
    if distances is not None:
        assert sum(distances) == pytest.approx(assigned.sum(), rel=0.01), (
            sum(distances),
            assigned.sum(),
        )


def run_reference_kmeans(points, centroids, n_iterations):
    """Run Lloyd's k-means from the given centroids and return labels and squared distances."""

    def assign_clusters():
        distances = sq_distances(points, centroids)
        min_distances = distances.min(axis=1)
        return (
            np.argmax(distances <= min_distances[:, None] + 1e-9, axis=1),
            min_distances,
        )

    centroids = np.array(centroids, dtype=float)
    for _ in range(n_iterations):
        labels, _ = assign_clusters()
        for label in set(labels):
            centroids[label] = points[labels == label].mean(axis=0)
    return assign_clusters()


def compute_silhouette_scores(points, labels):
    """Compute each point's silhouette score from pairwise squared distances."""
    labels, scores = np.asarray(labels), []
    for distances, label in zip(sq_distances(points, points), labels):
        n_peers = np.sum(labels == label) - 1
        within = distances[labels == label].sum() / max(n_peers, 1)
        between = min(
            distances[labels == other].mean() for other in set(labels) - {label}
        )
        is_zero = n_peers == 0 or within == between
        scores.append(0.0 if is_zero else (between - within) / max(within, between))
    return np.array(scores)
