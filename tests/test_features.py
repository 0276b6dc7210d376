"""Tests for TF-IDF vectors and the feature job."""

import math
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.ml.feature import HashingTF

from postgrove.jobs import features
from postgrove.jobs.corpus import append_new_captures, validate_dumps
from postgrove.operators.tfidf import densify, fit_tfidf
from postgrove.operators.vocabulary import (
    estimate_vocabulary_size,
    compute_vocabulary_size,
)
from postgrove.plans.corpus_sql import READ_DUMP_RECORDS
from postgrove.plans.text_sql import CLEAN_POSTS
from postgrove.sources.csv_files import read_posts
from postgrove.sources.csv_posts import write_posts
from postgrove.sources.tables import SCHEMAS, create_local_table, read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    create_vector_table,
)


@pytest.fixture(scope="module")
def corpus(spark, data_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("csv") / "corpus")
    write_posts(read_table(spark, data_dir, "posts"), path)
    return path


def assert_tfidf(token_lists, vectors, num_features, min_doc_freq):
    hasher = HashingTF(numFeatures=num_features)
    bucket_by_token = {
        token: hasher.indexOf(token) for token in set().union(*token_lists)
    }
    term_freqs = [Counter(map(bucket_by_token.get, tokens)) for tokens in token_lists]
    doc_freq = Counter(index for tf in term_freqs for index in tf)
    idf = {
        index: math.log((len(term_freqs) + 1) / (n + 1)) if n >= min_doc_freq else 0
        for index, n in doc_freq.items()
    }
    for tf, vector in zip(term_freqs, vectors, strict=True):
        assert (vector.dim, vector.indices) == (num_features, sorted(tf))
        assert vector.weights == pytest.approx([tf[i] * idf[i] for i in sorted(tf)])


def test_feature_job_writes_all_cleaned_posts(spark, corpus, cleaner, duck, tmp_path):
    output = str(tmp_path / "features")
    features.run_feature_job(spark, corpus, f"file://{output}", cleaner)
    df = spark.read.parquet(output)
    assert df.columns == ["post_id", "user_id", "tokens", "features"]
    rows = df.collect()
    actual = [(r.post_id, r.user_id, " ".join(r.tokens), len(r.tokens)) for r in rows]
    assert_same_rows(actual, duck.execute(CLEAN_POSTS).fetchall())
    assert {row.features.dim for row in rows} == {8192}
    with pytest.raises(FileExistsError):
        features.run_feature_job(spark, corpus, output, cleaner)


@pytest.mark.parametrize(("auto_size", "size"), [(False, 64), (True, 13)])
def test_feature_job_weights(spark, cleaner, tmp_path, auto_size, size):
    posts = [
        (i, 1, f"common pairs{i % 2} pairs{i % 2} single{i}") for i in range(10)
    ] * 2
    df = create_local_table(spark, [*posts, (11, 1, "gone")], SCHEMAS["posts"])
    rows = features.write_features(
        df, str(tmp_path / "out"), cleaner, 64, auto_size
    ).collect()
    assert len(rows) == len(posts)
    assert_tfidf([row.tokens for row in rows], [row.features for row in rows], size, 5)


@pytest.mark.usefixtures("as_if_large")
def test_tfidf_falls_back_to_join_above_broadcast_limit(spark):
    documents = [
        (["all", f"half{i % 2}", f"half{i % 2}", f"own{i}"],) for i in range(8)
    ]
    df = create_local_table(spark, documents, "tokens array<string>")
    rows = fit_tfidf(df, 32, 2).transform(df).collect()
    assert_tfidf([row.tokens for row in rows], [row.features for row in rows], 32, 2)


def test_weights_are_fitted_in_one_pass(spark):
    token_lists = [["all", "all", "one"], ["all"], ["all"], []]
    df = create_local_table(
        spark, [(tokens,) for tokens in token_lists], "tokens array<string>"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    # The sort forces a full partition scan even when only the first row is requested.
    counted_df = df.mapInArrow(count_rows, df.schema).sortWithinPartitions("tokens")
    rows = fit_tfidf(counted_df, 32, 2).transform(df).collect()
    assert_tfidf(token_lists, [row.features for row in rows], 32, 2)
    assert rows_read.value == len(token_lists)


@pytest.mark.parametrize("no_row", ["false", "rand() < 0 * size(tokens)"])
def test_empty_corpus_produces_zero_weights(spark, no_row):
    df = create_local_table(spark, [(["word", "word"],)], "tokens array<string>")
    model = fit_tfidf(df.repartition(2).where(no_row), 32, 0)
    vector = model.transform(df).first().features
    assert vector == (32, [HashingTF(numFeatures=32).indexOf("word")], [0])


def test_fit_error_is_not_treated_as_empty_corpus(spark):
    with pytest.raises(Py4JJavaError, match=r"calling o\d+\.fit"):
        fit_tfidf(
            create_local_table(spark, [(["word"],), (None,)], "tokens array<string>")
        )


def test_feature_job_keeps_duplicates_and_null_user_ids(spark, cleaner, tmp_path):
    (tmp_path / "posts.csv").write_text(
        "1,,partita\n" * 5 + '1,7,calcio\n2,7,\n3,,""\n4,7,a b\n'
    )
    df = features.run_feature_job(
        spark, f"{tmp_path}/posts.csv", f"{tmp_path}/out", cleaner
    )
    rows = df.collect()
    assert Counter(row[:2] for row in rows) == {(1, None): 5, (1, 7): 1}
    assert_tfidf([row.tokens for row in rows], [row.features for row in rows], 8192, 5)


def test_slices_are_nested_subsets_of_complete_table(spark, corpus, cleaner, tmp_path):
    output = tmp_path / "features"
    posts = read_posts(spark, corpus)
    features.write_sliced_features(posts, str(output), cleaner, sizes=[10, 200, 10**6])
    names = ["slice_10", "slice_200", "complete"]
    assert sorted(path.name for path in output.iterdir()) == sorted(names)
    small, large, complete = (
        Counter(map(str, spark.read.parquet(str(output / name)).collect()))
        for name in names
    )
    assert (small.total(), large.total()) == (10, 200)
    assert small <= large <= complete


def test_quick_features_count_empty_tokens_and_blank_posts(spark, tmp_path):
    corpus = tmp_path / "posts.csv"
    output = str(tmp_path / "out")
    corpus.write_bytes(b'id,user,text\n1,1," A  b, a "\n2,1," "\n3,1,\r\n4,,a\r\n')
    rows = sorted(
        features.quick_features(spark, str(corpus), output, header=True).collect()
    )
    assert [row.post_id for row in rows] == ["1", "2", "4"]
    assert_tfidf(
        [["", "a", "", "b,", "a"], [], ["a"]], [row.features for row in rows], 20, 0
    )


def test_vocabulary_is_empty_when_all_posts_are_filtered_out(spark, cleaner, tmp_path):
    posts = create_local_table(spark, [(1, 1, "a b"), (2, 1, None)], SCHEMAS["posts"])
    df = features.write_features(posts, str(tmp_path / "out"), cleaner, auto_size=True)
    assert collect_rows(compute_vocabulary_size(df)) == [(0, 0, 0, 0)]
    assert collect_rows(estimate_vocabulary_size(df)) == [(0, 0, 0)]


def test_densify_preserves_other_columns(spark):
    df = densify(create_vector_table(spark, [[0, 3, 0, 4], [0, 0, 0, 0]]))
    assert collect_rows(df) == [
        (0, 0, ["word"], [0, 3, 0, 4]),
        (1, 1, ["word"], [0, 0, 0, 0]),
    ]


def test_validate_dumps_writes_valid_records_as_posts(spark, data_dir, duck, tmp_path):
    result = validate_dumps(
        read_table(spark, data_dir, "dump_records"), str(tmp_path / "vetted")
    )
    assert_matches_sql(
        result.posts, duck, f"FROM ({READ_DUMP_RECORDS}) WHERE text IS NOT NULL"
    )


def test_append_new_captures_deduplicates_and_is_idempotent(spark, tmp_path, caplog):
    # The last two lines are intentionally malformed.
    (tmp_path / "old.csv").write_text("1,5,old\n1,5,old\n2,x,bad user\n2,9\n")
    duplicates = [(2, None, "a"), (2, 9, "c"), (2, 9, "b,\n")]
    skipped = [(1, 5, "known"), (3, 1, ""), (4, 1, None)]
    captured = create_local_table(spark, duplicates + skipped, SCHEMAS["posts"])
    assert collect_rows(append_new_captures(captured, str(tmp_path))) == [
        (2, 9, "b,\n")
    ]
    assert collect_rows(append_new_captures(captured, str(tmp_path))) == []
    assert "ignored 2 malformed lines" in caplog.text
    corpus_rows = sorted(collect_rows(read_posts(spark, str(tmp_path))))
    assert corpus_rows == [(1, 5, "old"), (1, 5, "old"), (2, 9, "b,\n")]
