"""Tests for clustering job outputs, input validation and end-to-end pipelines."""

import csv
from collections import Counter

import pytest

from postgrove.jobs import clustering, users
from postgrove.jobs.corpus import REJECTED_LINES
from postgrove.jobs.end_to_end import cluster_dumps, profile_users
from postgrove.plans import clustering as queries
from postgrove.plans.corpus_sql import READ_DUMP_RECORDS
from postgrove.plans.shared_sql import bucket_counts_sql, cleaning_ctes, idf
from postgrove.sources.csv_posts import write_posts
from postgrove.sources.tables import SCHEMAS, create_local_table, read_table
from tests.support import (
    assert_matches_sql,
    assert_valid_clustering,
    make_blobs,
    to_dense_matrix,
    distances_to_centroids,
    collect_rows,
    compute_silhouette_scores,
    read_stored_rows,
    create_vector_table,
)

POINTS, _ = make_blobs()


@pytest.fixture(scope="module")
def features(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("blobs") / "features")
    create_vector_table(spark, POINTS).write.parquet(path)
    return path


def test_predictions_keep_all_columns_and_are_never_overwritten(
    spark, features, tmp_path
):
    clustering.run_clustering(
        spark, "B-kmeans", features, str(tmp_path), k=2, max_iter=3
    )
    predictions = spark.read.parquet(str(tmp_path / "predictions"))
    assert predictions.columns[:5] == [
        "row_id",
        "user_id",
        "tokens",
        "features",
        "prediction",
    ]
    assert predictions.count() == len(POINTS)
    with pytest.raises(FileExistsError):
        clustering.run_clustering(spark, "kmeans", features, str(tmp_path))


@pytest.mark.parametrize(
    "settings",
    [{"algorithm": "dbscan"}, {"k": 1}, {"max_iter": 0}],
    ids=lambda s: next(iter(s)),
)
def test_invalid_settings_are_rejected(spark, features, tmp_path, settings):
    kwargs = {
        "algorithm": "kmeans",
        "features": features,
        "output": str(tmp_path),
    } | settings
    with pytest.raises(ValueError):
        clustering.run_clustering(spark, **kwargs)


@pytest.mark.parametrize("algorithm", ["kmeans", "b-kmeans"])
def test_k_search_selects_true_k_and_writes_predictions(
    spark, features, tmp_path, algorithm
):
    scores = clustering.run_k_search(
        spark, algorithm, features, str(tmp_path), [2, 4, 12]
    )
    rows = scores.collect()
    (best,) = [row for row in rows if row.is_best]
    predictions = sorted(spark.read.parquet(str(tmp_path / "predictions")).collect())
    labels = [row.prediction for row in predictions]
    assert (best.k, best.n_posts, best.n_clusters) == (4, len(POINTS), len(set(labels)))
    assert best.silhouette == max(row.silhouette for row in rows)
    assert best.silhouette == pytest.approx(
        compute_silhouette_scores(POINTS, labels).mean()
    )
    assert best.wss == pytest.approx(sum(row.sq_distance for row in predictions))
    assert best.total_ss == pytest.approx(((POINTS - POINTS.mean(axis=0)) ** 2).sum())


@pytest.mark.parametrize("algorithm", ["kmeans", "b-kmeans"])
def test_k_search_selects_largest_k_for_identical_vectors(spark, tmp_path, algorithm):
    path = str(tmp_path / "features")
    create_vector_table(spark, [[0.1, 0.3]] * 7).write.parquet(path)
    scores = clustering.run_k_search(spark, algorithm, path, str(tmp_path), [2, 3])
    assert collect_rows(scores) == [
        (2, 7, 1, None, 0, 0, False),
        (3, 7, 1, None, 0, 0, True),
    ]


@pytest.mark.parametrize(
    "query", [queries.cluster_job_find_k, queries.cluster_job_find_k_bisecting]
)
def test_full_search_scores_every_k(spark, data_dir, query):
    rows = sorted(query(spark, data_dir).collect())
    points = to_dense_matrix(read_stored_rows(data_dir, "post_features"))
    total_ss = distances_to_centroids(points, [0] * len(points))[0].sum()
    assert [row.k for row in rows] == list(range(10, 101, 10))
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda r: (r.silhouette, r.k))
    ]
    assert rows[-1].wss < rows[0].wss
    for row in rows:
        assert (row.n_posts, row.total_ss) == (len(points), pytest.approx(total_ss))
        assert (
            row.n_clusters <= row.k
            and row.wss <= total_ss
            and -1 <= row.silhouette <= 1
        )


@pytest.mark.usefixtures("as_if_large")
def test_word_report_writes_partitioned_csv_sorted_by_count_desc(spark, tmp_path):
    counts = {f'w,"{n}': n for n in range(40, 0, -1)}
    rows = [(3, [word] * n) for word, n in counts.items()] + [(7, ["only"])]
    predictions = create_local_table(
        spark, rows, "prediction int, tokens array<string>"
    )
    clustering.write_word_report(predictions, str(tmp_path))

    def read_word_counts(cluster):
        files = sorted((tmp_path / "words" / f"prediction={cluster}").glob("*.csv"))
        lines = [line for file in files for line in file.read_text().splitlines()]
        return [(word, int(n)) for word, n in csv.reader(lines)]

    assert read_word_counts(3) == list(counts.items())
    assert read_word_counts(7) == [("only", 1)]


def test_profiles_match_saved_predictions(spark, data_dir, cleaner, tmp_path):
    corpus = str(tmp_path / "corpus")
    output = tmp_path / "run"
    write_posts(read_table(spark, data_dir, "posts"), corpus)
    profiles = profile_users(spark, corpus, str(output), cleaner).collect()
    predictions = spark.read.parquet(str(output / "predictions")).collect()
    assert spark.read.parquet(str(output / "features")).count() == len(predictions)
    assert_valid_clustering(
        to_dense_matrix(predictions), [row.prediction for row in predictions]
    )
    counts = Counter(
        (r.user_id, r.prediction) for r in predictions if r.user_id is not None
    )
    assert {(row.user_id, row.prediction): row.n_posts for row in profiles} == counts
    totals = Counter(row.user_id for row in predictions)
    ranks = Counter()
    for row in sorted(profiles, key=lambda row: (-row.n_posts, row.prediction)):
        ranks[row.user_id] += 1
        assert (row.rank, row.user_posts) == (ranks[row.user_id], totals[row.user_id])


def test_idf_is_computed_per_dump(spark, data_dir, duck):
    idf_expr = idf("n_docs", "count(*) OVER (PARTITION BY dump_name, bucket)")
    sql = f"""
        WITH parsed AS ({READ_DUMP_RECORDS}), {cleaning_ctes("parsed")},
            counts AS {bucket_counts_sql("parsed_tokens", 131072, "record_id, dump_name, user_id")},
            sizes AS (SELECT dump_name, count(DISTINCT record_id) AS n_docs FROM counts GROUP BY 1)
        SELECT record_id, dump_name, user_id, sum(weight) AS weight_sum
        FROM (SELECT *, n * {idf_expr} AS weight FROM counts JOIN sizes USING (dump_name))
        GROUP BY ALL"""
    result = queries.clean_and_cluster_dumps(spark, data_dir)
    assert_matches_sql(result.drop("prediction", "sq_distance"), duck, sql)


def test_cluster_dumps_writes_separate_tables_per_dump(spark, cleaner, tmp_path):
    records = [(i, "a/b", f"{i},1,subject{i % 3} manner{i % 2}") for i in range(36)]
    df = create_local_table(
        spark, [*records, (99, "unusable", "1,2")], SCHEMAS["dump_records"]
    )
    predictions_by_dump = cluster_dumps(
        df, str(tmp_path / "out"), cleaner, num_features=512, k=3
    )
    rows = predictions_by_dump["a/b"].collect()
    assert (len(rows), predictions_by_dump["unusable"].count()) == (len(records), 0)
    labels = [row.prediction for row in rows]
    distances = [row.sq_distance for row in rows]
    assert_valid_clustering(to_dense_matrix(rows), labels, distances, k=3)
    dir_names = sorted(path.name for path in (tmp_path / "out").glob("dump=*/*"))
    assert dir_names == ["features", "features", "predictions", "predictions"]
    rejected = spark.read.parquet(str(tmp_path / "out" / REJECTED_LINES))
    assert collect_rows(rejected) == [(99, "unusable", "1,2", "fields")]


@pytest.mark.parametrize(
    "user_id", ["7 or 1=1", "1.0", "", " 7", "٧", 2**63, None, True]
)
def test_user_id_must_be_an_integer(spark, features, user_id):
    with pytest.raises(ValueError, match="64-bit integer"):
        users.classify_user(spark, features, user_id)


def test_batch_replay_is_idempotent(spark, tmp_path):
    def create_posts(*rows):
        return create_local_table(spark, rows, "user_id bigint, prediction int")

    counts = users.StoredCounts(spark, str(tmp_path))
    counts.initialize(create_posts((1, 0), (1, 0), (2, 0)))
    for _ in range(2):
        counts.add(0, create_posts((1, 0), (1, 5), (None, 5)))
    assert sorted(collect_rows(counts.read_with_batch(0))) == [
        (1, 0, 3, 1),
        (1, 5, 1, 1),
        (2, 0, 1, 0),
    ]
