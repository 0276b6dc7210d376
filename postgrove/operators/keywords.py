"""Filter posts by language and by whole-word keyword matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    size,
    when,
)

from postgrove.functions import text
from postgrove.functions.arrays import evaluate_once
from postgrove.operators.joins import WordLookup


class Keywords:
    """Matches keywords from a one-column table against the words in ``text``, ignoring case.

    Keywords are neither trimmed nor tokenized, so only single-word keywords can match.
    """

    def __init__(self, keywords: DataFrame) -> None:
        words = (
            keywords.toDF("word")
            .select(lower("word").alias("word"))
            .dropna()
            .distinct()
        )
        self._table = WordLookup(words.withColumn("tracked", lit(True)))

    @classmethod
    def from_stop_words(
        cls, stop_words: DataFrame, languages: Sequence[str]
    ) -> Keywords:
        """Use the stop words of ``languages`` to match nearly every post in those languages."""
        return cls(stop_words.where(col("lang").isin(list(languages))).select("word"))

    def count_matches(self, posts: DataFrame) -> DataFrame:
        """Add ``n_keywords``, the number of distinct keywords in each text."""
        tokenized = posts.withColumn("_words", text.words(coalesce("text", lit(""))))
        matched = self._table.rewrite(
            tokenized, "_words", lambda word, tracked: when(tracked, word)
        )
        n_keywords = size(array_distinct(array_compact("_words")))
        return matched.withColumn("n_keywords", evaluate_once(n_keywords)).drop(
            "_words"
        )


def filter_posts(
    posts: DataFrame,
    languages: Sequence[str] | None = None,
    keywords: Keywords | None = None,
) -> DataFrame:
    """Keep posts in one of ``languages`` that contain a keyword; None disables either filter."""
    if languages is not None:
        posts = posts.where(col("lang").isin(list(languages)))
    if keywords is not None:
        posts = keywords.count_matches(posts).where(col("n_keywords") > 0)
    return posts


def coverage_by_language(posts: DataFrame, keywords: Keywords) -> DataFrame:
    """Compute the number and share of posts that match ``keywords`` for each ``lang``."""
    return (
        keywords.count_matches(posts.select("lang", "text"))
        .groupBy("lang")
        .agg(
            count("*").alias("n_posts"),
            count_if(col("n_keywords") > 0).alias("n_matched"),
        )
        .withColumn("share", col("n_matched") / col("n_posts"))
    )
