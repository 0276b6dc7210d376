"""Tests for text functions and cleaning. All input text is synthetic."""

from collections import Counter

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql.functions import col

from postgrove.functions import text
from postgrove.functions.arrays import value_counts
from postgrove.operators.cleaning import Cleaner
from postgrove.operators.keywords import Keywords, filter_posts
from postgrove.operators.lemmas import lemmatize_by_suffix, with_plurals
from postgrove.sources.tables import (
    SCHEMAS,
    load_builtin_stop_words,
    create_local_table,
)
from tests.odd_rows import TEXTS
from tests.support import collect_rows


def create_single_column_df(spark, values, schema="text string"):
    return create_local_table(spark, [(value,) for value in values], schema)


def apply_column_function(spark, column_fn, values, value_type="string"):
    df = create_single_column_df(spark, values, f"value {value_type}")
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def test_normalize(spark):
    expected = {
        "hi @bob see https://t.example/aB1/def x": "hi see def x",
        "@start mention": "start mention",
        "http://foo.example no path": "httpfooexample no path",
        "HTTP://A.B/C upper": "httpabc upper",
        "a\u00a0@città c": "a c",
        "x @a-b_c, y": "x y",
        "a http://b.example/c@d": "a",
        "don't l'altro “kept” 😀": "dont laltro “kept” 😀",
        "ΑΣ İstanbul": "ας i\u0307stanbul",
        "?!": "",
        None: None,
    }
    assert apply_column_function(spark, text.normalize, expected) == list(
        expected.values()
    )


def test_raw_tokens_match_mllib_tokenizer(spark):
    texts_df = create_single_column_df(spark, [*TEXTS, "  a  b ", " "]).dropna()
    tokenized_df = Tokenizer(inputCol="text", outputCol="expected").transform(texts_df)
    for tokens, expected in tokenized_df.select(
        text.raw_tokens(col("text")), "expected"
    ).collect():
        assert tokens == expected


def test_content_tokens_require_min_length_and_no_leading_digit(spark):
    valid_tokens = ["house", "covid19", "città", "😀😀😀😀😀", "²abcde"]
    invalid_tokens = ["four", "", "2020vision", "٣abcde", "😀😀😀"]
    actual = apply_column_function(
        spark, text.is_content_token, valid_tokens + invalid_tokens
    )
    assert actual == [True] * len(valid_tokens) + [False] * len(invalid_tokens)


def test_bracketed(spark):
    arrays = [["a", "b", "a"], [], None]
    assert apply_column_function(spark, text.bracketed, arrays, "array<string>") == [
        "[a,b,a]",
        None,
        None,
    ]


def test_value_counts(spark):
    arrays = [[], [4], [3, 1, 2], [2, 1, 2, 2, 1], [7] * 50]
    actual = apply_column_function(spark, value_counts, arrays, "array<int>")
    assert actual == [sorted(Counter(values).items()) for values in arrays]


def test_lemmatization_runs_once_before_stop_word_and_length_filters(spark, cleaner):
    posts_df = create_single_column_df(
        spark, ["mice geese wolves chained stopping LONELY finally", "lonely", None]
    )
    assert collect_rows(cleaner.clean(posts_df)) == [
        (["mouse", "goose", "wolfa", "middle", "finally"],)
    ]


def test_cleaning_with_builtin_stop_words_and_empty_lexicon(spark):
    lexicon_df = create_local_table(spark, [], SCHEMAS["lemma_lexicon"])
    cleaner = Cleaner(load_builtin_stop_words(spark, ["en", "it"]), lexicon_df)
    posts_df = create_single_column_df(spark, ["Because questa houses"])
    assert collect_rows(cleaner.clean(posts_df)) == [(["houses"],)]


def test_builtin_stop_words_reject_unknown_language(spark):
    with pytest.raises(ValueError, match="xx"):
        load_builtin_stop_words(spark, ["en", "xx"])


def test_funnel_counts_are_zero_for_empty_input(spark, cleaner):
    stages = ["split", "lemmas", "stop_words", "length"]
    assert collect_rows(cleaner.funnel(create_single_column_df(spark, []))) == [
        (s, 0, 0, 0, 0) for s in stages
    ]


def test_plural_suffix_rules_are_applied_once(spark):
    forms = ["story", "wolf", "box", "church", "fireman", "bus", "buse"]
    lexicon_df = create_local_table(
        spark, [(form, form) for form in forms], SCHEMAS["lemma_lexicon"]
    )
    expected = {
        ("stories", "story", True),
        ("wolves", "wolf", True),
        ("boxes", "box", True),
        ("churches", "church", True),
        ("firemen", "fireman", True),
        ("buses", "bus", True),
        ("boxess", "boxess", False),
        ("s", "s", False),
    }
    tokens_df = create_single_column_df(
        spark, [token for token, _, _ in expected], "token string"
    )
    assert set(collect_rows(lemmatize_by_suffix(tokens_df, lexicon_df))) == expected


def test_cleaner_resolves_plurals_from_a_lexicon_of_base_forms(spark):
    lexicon_df = create_local_table(
        spark, [("story", "story"), ("mice", "mouse")], SCHEMAS["lemma_lexicon"]
    )
    cleaner = Cleaner(load_builtin_stop_words(spark, ["en"]), with_plurals(lexicon_df))
    posts_df = create_single_column_df(spark, ["stories mice unknowns"])
    assert collect_rows(cleaner.clean(posts_df)) == [(["story", "mouse", "unknowns"],)]


def test_keywords_match_whole_words_case_insensitively(spark):
    keywords = Keywords(
        create_single_column_df(
            spark, ["Caffè", "caffè", "bar", "#tag", "a b", "", None]
        )
    )
    rows = [
        ("it", "CAFFÈ al #bar, caffè"),
        ("it", "barca a b #tag"),
        ("IT", "bar"),
        ("it", None),
    ]
    filtered_df = filter_posts(
        create_local_table(spark, rows, "lang string, text string"), ["it"], keywords
    )
    assert collect_rows(filtered_df) == [(*rows[0], 2)]


@pytest.mark.parametrize("form", ["x", "😀è", "mice"])
def test_short_word_with_a_long_lemma_is_kept(spark, form):
    stop_words_df = create_local_table(
        spark, [("about", "en")], "word string, lang string"
    )
    lexicon_df = create_local_table(
        spark, [(form, "mouse"), ("", "empty")], "form string, lemma string"
    )
    posts_df = create_local_table(
        spark, [(f"a  {form} of four\tabout house",)], "text string"
    )
    assert Cleaner(stop_words_df, lexicon_df).clean(posts_df).first().tokens == [
        "mouse",
        "house",
    ]
