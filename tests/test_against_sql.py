"""Check every query expressible in SQL against its reference statement in DuckDB."""

import pytest

from postgrove.plans import (
    capture_sql,
    corpus_sql,
    features_sql,
    reports_sql,
    streams_sql,
    text_sql,
    users_sql,
)
from postgrove.plans.catalog import discover_queries
from postgrove.runtime import BROADCAST_LIMIT_SETTING
from tests.support import assert_matches_sql

QUERIES = discover_queries()
SQL_MODULES = (
    capture_sql,
    corpus_sql,
    text_sql,
    features_sql,
    reports_sql,
    users_sql,
    streams_sql,
)
STATEMENTS = {
    name: getattr(module, name.upper())
    for module in SQL_MODULES
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(spark, data_dir, duck, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), duck, STATEMENTS[name])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "clean_posts",
        "stream_clean_posts",
        "filter_captured_posts",
        "tfidf_terms",
        "cluster_word_counts",
        "similar_users",
    ],
)
def test_query_matches_sql_without_broadcast(spark, data_dir, duck, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), duck, STATEMENTS[name])


@pytest.mark.parametrize(
    "name",
    [
        "nearest_centre",
        "post_silhouettes",
        "cluster_typical_posts",
        "cluster_centre_distances",
    ],
)
def test_query_matches_sql_with_chunked_centroid_broadcast(
    spark, data_dir, duck, configure, name
):
    configure(BROADCAST_LIMIT_SETTING, str(12 * 8192 * 8))
    assert_matches_sql(QUERIES[name](spark, data_dir), duck, STATEMENTS[name])
