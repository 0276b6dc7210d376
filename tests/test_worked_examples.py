"""Tests for queries on small synthetic tables against hand-calculated results."""

import json
from datetime import UTC, date, datetime
from math import log, sqrt

import pytest

from postgrove.plans.catalog import discover_queries
from postgrove.plans.users import FEATURED_USER as STAR
from postgrove.sources.tables import SCHEMAS, create_local_table, table_path
from tests.support import assert_same_rows, collect_rows

# Hash bucket indices of "gatto" and "piano" with 8,192 buckets.
GATTO, PIANO = 5724, 4863
LATE_MONDAY = datetime(2024, 3, 4, 23, 59, tzinfo=UTC)
MIDNIGHT = datetime(2024, 3, 5, tzinfo=UTC)


def at(gatto_weight, piano_weight):
    indices, weights = zip(
        *sorted([(GATTO, float(gatto_weight)), (PIANO, float(piano_weight))])
    )
    return {"dim": 8192, "indices": indices, "weights": weights}


def make_message(message_id, text):
    return message_id, MIDNIGHT, json.dumps({"id": 10 * message_id, "text": text})


# Rows are (user, tokens, vector, cluster). The centres are (2, 0), (0, 5), (2, 0) again and (0, 0).
CLUSTERED_POSTS = [
    *((user, ["gatto"], at(1, 0), 0) for user in range(1, 12)),
    (None, ["gatto", "extra"], at(13, 0), 0),
    *((user, ["piano", "tasto"], at(0, 4), 3) for user in [STAR] * 4 + [1]),
    *((user, ["piano", "corda"], at(0, 4), 3) for user in [2, 2, 2, None]),
    (None, ["piano"], at(0, 14), 3),
    (STAR, ["piano"], at(0, 0), 5),
    (3, ["zzzzz"], at(4, 0), 5),
    (99, list("kjihgfedcbak"), at(0, 0), 7),
]
UNCLUSTERED_POSTS = [
    (1, ["gatto", "gatto", "piano"], at(0, 5)),
    (1, ["gatto", "piano"], at(2, 0)),
    (4, ["gatto", "piano"], at(0, 5)),
    (STAR, ["gatto", "piano"], at(0, 5)),
    (None, ["gatto"], at(0, 0)),
    (50, ["other", "again"], at(2, 0)),
]
INCOMING_TEXTS = ["gatti gatti", "piano tasto", "unseen", "di", None]
AUTHOR = {"id": 1, "name": "Vrel", "screen_name": "vrel"}
TABLES = {
    "stop_words": [
        ("About", "en"),
        ("never", "en"),
        ("della", "it"),
        ("di", "it"),
        ("e", "pt"),
    ],
    "lemma_lexicon": [
        *[
            ("gatti", "gattino"),
            ("gatti", "gatto"),
            ("cases", "caseb"),
            ("cases", "casea"),
        ],
        *[("delle", "della"), ("mices", "mouse"), ("mouse", "rat")],
    ],
    "posts": [
        (1, 10, "Gatti, GATTO e cases!"),
        *[(2, 10, "gatto delle mices")] * 2,
        (3, None, "about gatto mouse"),
        (4, 11, "gatto 2020s"),
        (5, 11, "about di di"),
        (6, 11, "tiny"),
        (7, 11, None),
        (8, 11, "!!"),
        (9, 12, "casea"),
    ],
    "captured_posts": [
        (1, LATE_MONDAY, "it", "gatto di casa", AUTHOR),
        (2, LATE_MONDAY, "it", "gatti gatti", AUTHOR),
        (3, LATE_MONDAY, "en", "piano DI", AUTHOR),
        (4, MIDNIGHT, None, "piano", AUTHOR),
        (5, MIDNIGHT, "it", None, None),
    ],
    "stream_messages": [make_message(i, text) for i, text in enumerate(INCOMING_TEXTS)],
    "clustered_posts": [(i, *row) for i, row in enumerate(CLUSTERED_POSTS)],
    "post_features": [(i, *row) for i, row in enumerate(UNCLUSTERED_POSTS)],
}

# "gatto" appears in five of six rows, the minimum document frequency for a non-zero IDF.
IDF = log(7 / 6)

EXPECTED = {
    "lemmatize_tokens": [
        (1, "gatto gatto e casea", 4, 2),
        *[(2, "gatto della mouse", 3, 2)] * 2,
        (3, "about gatto rat", 3, 1),
        (4, "gatto 2020s", 2, 0),
        (5, "about di di", 3, 0),
        (6, "tiny", 1, 0),
        (9, "casea", 1, 0),
    ],
    "stop_word_hits": [("about", 2, 2), ("della", 2, 2), ("di", 2, 1), ("never", 0, 0)],
    "cleaning_funnel": [
        ("split", 10, 8, 20, 12),
        ("lemmas", 10, 8, 20, 10),
        ("stop_words", 10, 7, 14, 7),
        ("length", 10, 6, 10, 3),
    ],
    "track_coverage_by_language": [
        ("it", 3, 1, 1 / 3),
        ("en", 1, 1, 1.0),
        (None, 1, 0, 0.0),
    ],
    "inverse_document_frequency": [
        ("gatto", 6, 5, IDF),
        ("casea", 2, 2, 0.0),
        ("mouse", 2, 2, 0.0),
    ],
    "tfidf_terms": [
        (0, "gatto", 2, 2 * IDF),
        *((row, "gatto", 1, IDF) for row in (1, 2, 3, 4)),
        *((row, "piano", 1, 0.0) for row in (0, 1, 2, 3)),
        *[(5, "other", 1, 0.0), (5, "again", 1, 0.0)],
    ],
    "bucket_collisions": [
        ("sample", 20, 3, 0, 1),
        ("default", 8192, 3, 0, 1),
        ("large", 131072, 3, 0, 1),
        ("auto", 3, 2, 2, 2),
    ],
    "vocabulary_features": [
        (0, 0, "gatto", 2),
        *((row, 0, "gatto", 1) for row in (1, 2, 3, 4)),
        *((row, 1, "piano", 1) for row in (0, 1, 2, 3)),
        *[(5, 2, "again", 1), (5, 3, "other", 1)],
    ],
    "features_for_new_posts": [
        *[(1, GATTO, IDF), (2, GATTO, 2 * IDF)],
        *[(3, PIANO, 0.0), (4, PIANO, 0.0)],
    ],
    "cluster_centre_distances": [
        *[(0, 3, 29.0, 0.0), (0, 5, 0.0, 1.0), (3, 5, 29.0, 0.0)],
        *[(0, 7, 4.0, None), (3, 7, 25.0, None), (5, 7, 4.0, None)],
    ],
    "cluster_typical_posts": [
        *((0, rank, rank - 1, "gatto", 1.0) for rank in range(1, 6)),
        *((3, rank, rank + 11, "piano tasto", 1.0) for rank in range(1, 6)),
        *[(5, 1, 22, "piano", 4.0), (5, 2, 23, "zzzzz", 4.0)],
        (7, 1, 24, "k j i h g f e d c b a k", 0.0),
    ],
    # "corda" is excluded because it appears in only four posts.
    "cluster_distinctive_words": [
        (0, "gatto", 12, 12, 25 / 12, 1),
        (3, "tasto", 5, 5, 25 / 10, 1),
        (3, "piano", 10, 11, 25 / 11, 2),
    ],
    "cluster_centre_terms": [
        (0, GATTO, 2.0, 1, "gatto"),
        (3, PIANO, 5.0, 1, "piano"),
        (5, GATTO, 2.0, 1, None),
    ],
    # Row 21 has a z-score of exactly 3, which does not exceed the outlier threshold.
    "cluster_outliers": [(11, None, 0, 121.0, sqrt(11))],
    "cluster_reassignments": [
        *[(0, 0, 12, 1.0), (3, 3, 10, 1.0), (7, 7, 1, 1.0)],
        *[(5, 0, 1, 0.5), (5, 7, 1, 0.5)],
    ],
    "cluster_daily_trends": [
        (date(2024, 3, 4), 0, 2, 2 / 3, 4 / 3),
        (date(2024, 3, 4), 5, 1, 1 / 3, 2 / 3),
        (date(2024, 3, 5), 5, 1, 1.0, 2.0),
    ],
    "cluster_word_coherence": [
        (0, 1, 1, log(25 / 12) / log(25)),
        (3, 3, 2, (log(25 / 11) / log(25 / 5) + log(25 / 11) / log(25 / 4) - 1) / 3),
        (5, 1, 0, -1.0),
        (7, 45, 45, 1.0),
    ],
    "stream_assign_clusters": [
        (0, 0, 0, log(26 / 13) ** 2),
        (1, 10, 3, (log(26 / 6) / 2) ** 2),
        (2, 20, 7, 0.0),
    ],
    "user_top_words": [
        *((user, "gatto", 1, 1) for user in (1, *range(3, 12))),
        *[(1, "piano", 1, 2), (1, "tasto", 1, 3), (3, "zzzzz", 1, 2)],
        *[(2, "corda", 3, 1), (2, "piano", 3, 2), (2, "gatto", 1, 3)],
        *[(STAR, "piano", 5, 1), (STAR, "tasto", 4, 2), (99, "k", 2, 1)],
        *((99, letter, 1, rank) for rank, letter in enumerate("abcdefghi", 2)),
    ],
    "user_communities": [(0, 10, 12, 0.9), (3, 2, 9, 0.775), (7, 1, 1, 1.0)],
    "cluster_top_users": [
        *((0, user, 1, 1 / 11, user) for user in range(1, 11)),
        *[(3, STAR, 4, 4 / 8, 1), (3, 2, 3, 3 / 8, 2), (3, 1, 1, 1 / 8, 3)],
        *[(5, 3, 1, 0.5, 1), (5, STAR, 1, 0.5, 2), (7, 99, 1, 1.0, 1)],
    ],
    "cluster_audience_overlap": [
        (0, 3, 2, 2 / 12),
        (0, 5, 1, 1 / 12),
        (3, 5, 1, 1 / 4),
    ],
    "similar_users": [
        (2, 4, 12 / sqrt(170), 1),
        (1, 2, 4 / sqrt(34), 2),
        (3, 2, 1 / sqrt(34), 3),
    ],
    "user_interest_drift": [
        (1, 2, 2, 0, 0, 1.0),
        (4, 1, 1, 0, 3, 0.0),
        (STAR, 5, 1, 3, 3, 4 / sqrt(17)),
    ],
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("examples"))
    for name, rows in TABLES.items():
        create_local_table(spark, rows, SCHEMAS[name]).write.parquet(
            table_path(output_dir, name)
        )
    return output_dir


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_result(spark, example_dir, name):
    assert_same_rows(
        collect_rows(discover_queries()[name](spark, example_dir)), EXPECTED[name]
    )


def test_plurals_lemmatize_to_shortest_singular_in_corpus(spark, tmp_path):
    texts = [
        "Stories story wolves",
        "wolf wolve glasses",
        "glass glas oranges",
        "abouts about",
    ]
    posts = [(i, None, text) for i, text in enumerate(texts)]
    for name, rows in {"posts": posts, "stop_words": TABLES["stop_words"]}.items():
        create_local_table(spark, rows, SCHEMAS[name]).write.parquet(
            table_path(tmp_path, name)
        )
    cleaned_df = discover_queries()["clean_with_corpus_lexicon"](spark, str(tmp_path))
    expected = [
        (0, None, "story story", 1),
        (1, None, "wolve glass", 1),
        (2, None, "oranges", 0),
    ]
    assert_same_rows(collect_rows(cleaned_df), expected)
