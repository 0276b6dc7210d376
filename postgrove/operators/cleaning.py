"""Text preprocessing for posts: tokenization, lemmatization and stop word removal."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    inline,
    isnotnull,
    least,
    length,
    lit,
    lower,
    min_by,
    posexplode_outer,
    size,
    struct,
    when,
)

from postgrove import defaults
from postgrove.functions import text
from postgrove.functions.arrays import evaluate_once
from postgrove.operators.joins import WordLookup
from postgrove.operators.lemmas import (
    build_lemma_table,
    build_lexicon_from_vocabulary,
    lemma_sort_key,
)
from postgrove.operators.vocabulary import compute_term_statistics
from postgrove.runtime import materialize


def _replaced(token: Column, replacement: Column) -> Column:
    return coalesce(replacement, token)


def tokenize_and_normalize(posts: DataFrame, min_length: int = 1) -> DataFrame:
    """Replace ``text`` with its normalized ``tokens``; null text gives an empty array."""
    tokens = text.split_tokens(text.normalize(coalesce("text", lit(""))), min_length)
    return posts.withColumn("tokens", evaluate_once(tokens)).drop("text")


def drop_empty(posts: DataFrame) -> DataFrame:
    """Drop rows that have no ``tokens``."""
    return posts.where(size("tokens") > 0)


def _filter_content_tokens(posts: DataFrame) -> DataFrame:
    content_tokens = evaluate_once(F.filter("tokens", text.is_content_token))
    return drop_empty(posts.withColumn("tokens", content_tokens))


def lemmatize(
    posts: DataFrame, lexicon: DataFrame, column: str = "tokens"
) -> DataFrame:
    """Replace each token found in the lexicon with its preferred lemma, non-recursively."""
    return WordLookup(build_lemma_table(lexicon)).rewrite(posts, column, _replaced)


def build_corpus_lexicon(posts: DataFrame) -> DataFrame:
    """Build a ``form, lemma`` table mapping plurals to singulars where both occur in the posts."""
    words = (
        tokenize_and_normalize(posts.select("text"))
        .select(explode("tokens"))
        .distinct()
    )
    return build_lexicon_from_vocabulary(materialize(words))


class Cleaner:
    """Normalizes, tokenizes and lemmatizes text, then drops stop words, short words and numbers.

    ``stop_words`` has the columns ``word, lang`` and ``lexicon`` has ``form, lemma``. Both are
    read once, so a cleaner can be reused across tables or streaming micro-batches. Without a
    lexicon, lemmatization is skipped; use ``for_corpus`` to derive one.
    """

    def __init__(
        self,
        stop_words: DataFrame,
        lexicon: DataFrame | None = None,
        languages: Sequence[str] = defaults.STOP_LANGUAGES,
    ) -> None:
        self._stop_words = stop_words
        self._languages = languages
        self._has_lexicon = lexicon is not None
        if lexicon is None:
            lexicon = stop_words.select("word", "word").toDF("form", "lemma").limit(0)
        self._lexicon = lexicon.select("form", "lemma")
        selected_stop_words = stop_words.where(col("lang").isin(list(languages)))
        self._stop_list = selected_stop_words.select(lower("word").alias("word"))

    def for_corpus(self, posts: DataFrame) -> Cleaner:
        """Return this cleaner if it has a lexicon, or a new one using ``build_corpus_lexicon``."""
        if self._has_lexicon:
            return self
        return Cleaner(self._stop_words, build_corpus_lexicon(posts), self._languages)

    def clean(self, posts: DataFrame) -> DataFrame:
        """Replace ``text`` with its cleaned ``tokens`` and drop rows that have none left."""
        tokenized = tokenize_and_normalize(posts, self._shortest_kept)
        return _filter_content_tokens(
            self._rewrites.rewrite(tokenized, "tokens", _replaced)
        )

    def clean_counting_lemmas(self, posts: DataFrame) -> DataFrame:
        """Clean posts and add ``n_changed``, the count of output tokens changed to a lemma."""
        tokenized = tokenize_and_normalize(posts).withColumn("_forms", col("tokens"))
        changed = F.filter(
            "tokens",
            lambda token, i: (token != col("_forms")[i]) & text.is_content_token(token),
        )
        rewritten = self._rewrites.rewrite(tokenized, "tokens", _replaced)
        return _filter_content_tokens(
            rewritten.withColumn("n_changed", size(changed)).drop("_forms")
        )

    def stop_word_hits(self, posts: DataFrame) -> DataFrame:
        """Count the tokens removed and the posts affected by each stop ``word``."""
        stop_lookup = WordLookup(self._forms.where("is_stop").select("form", "lemma"))
        matched = stop_lookup.rewrite(
            tokenize_and_normalize(posts), "tokens", lambda token, word: word
        )
        hits = compute_term_statistics(
            matched.select(array_compact("tokens").alias("tokens"))
        ).select(
            col("term").alias("word"),
            col("n").alias("n_tokens"),
            col("df").alias("n_posts"),
        )
        return self._stop_list.distinct().join(hits, "word", "left").fillna(0)

    def funnel(self, posts: DataFrame) -> DataFrame:
        """Count the posts, tokens and distinct tokens left after each ``stage``, in one scan."""
        lemma = coalesce("lemma", "form").alias("lemma")
        count_cols = ["n", "n_input", "n_split", "n_unstopped", "n_content"]
        per_lemma = (
            self._form_counts(posts)
            .join(self._forms, "form", "left")
            .groupBy(lemma, coalesce("is_stop", lit(False)).alias("is_stop"))
            .agg(
                count("form").alias("n_forms"),
                *(F.sum(name).alias(name) for name in count_cols),
            )
        )

        def summarize_stage(
            name: str, n_posts_col: str, is_retained: Column, n_terms: Column
        ) -> Column:
            return struct(
                lit(name).alias("stage"),
                F.sum("n_input").alias("n_input"),
                F.sum(n_posts_col).alias("n_posts"),
                F.sum(when(is_retained, col("n"))).alias("n_tokens"),
                F.sum(when(is_retained, n_terms)).alias("n_terms"),
            )

        is_token = col("lemma").isNotNull()
        is_non_stop_word = is_token & ~col("is_stop")
        is_content = is_non_stop_word & text.is_content_token(col("lemma"))
        stages = array(
            summarize_stage("split", "n_split", is_token, col("n_forms")),
            summarize_stage("lemmas", "n_split", is_token, lit(1)),
            summarize_stage("stop_words", "n_unstopped", is_non_stop_word, lit(1)),
            summarize_stage("length", "n_content", is_content, lit(1)),
        )
        return per_lemma.agg(stages.alias("stages")).select(inline("stages")).fillna(0)

    def _form_counts(self, posts: DataFrame) -> DataFrame:
        """Count occurrences and the posts remaining after each stage, grouped by raw token.

        Each post is counted under its first token, or under a null ``form`` if it has no tokens.
        """
        tokenized = tokenize_and_normalize(posts).withColumn("kept", col("tokens"))
        is_post_start = coalesce("position", lit(0)) == 0
        return (
            self._rewrites.rewrite(tokenized, "kept", _replaced)
            .withColumn("unstopped", exists("kept", lambda token: token != ""))
            .withColumn("content", exists("kept", text.is_content_token))
            .select(
                "unstopped",
                "content",
                posexplode_outer("tokens").alias("position", "form"),
            )
            .groupBy("form")
            .agg(
                count("form").alias("n"),
                count_if(is_post_start).alias("n_input"),
                count_if(col("position") == 0).alias("n_split"),
                count_if(is_post_start & col("unstopped")).alias("n_unstopped"),
                count_if(is_post_start & col("content")).alias("n_content"),
            )
        )

    @cached_property
    def _shortest_kept(self) -> int:
        """Minimum token length to look up; shorter tokens are dropped even after lemmatization."""
        content_forms = self._lexicon.where(
            text.is_content_token(col("lemma")) & (col("form") != "")
        )
        min_length = least(F.min(length("form")), lit(defaults.MIN_TOKEN_LENGTH))
        return content_forms.agg(min_length).first()[0]

    @cached_property
    def _forms(self) -> DataFrame:
        """``form, lemma, is_stop`` for every token that maps to another word or to a stop word."""
        stop_lemmas = self._stop_list.select(
            col("word").alias("lemma"), lit(True).alias("is_stop")
        )
        # A stop word maps to itself only if it has no lemma in the lexicon.
        fallback_forms = stop_lemmas.withColumnRenamed("lemma", "form")
        outcome = struct(
            coalesce("lemma", "form").alias("lemma"),
            isnotnull("is_stop").alias("is_stop"),
        )
        return (
            self._lexicon.join(stop_lemmas, "lemma", "left")
            .unionByName(fallback_forms, allowMissingColumns=True)
            .groupBy("form")
            .agg(min_by(outcome, lemma_sort_key(col("lemma"))).alias("outcome"))
            .select("form", "outcome.*")
            .where(col("is_stop") | (col("form") != col("lemma")))
        )

    @cached_property
    def _rewrites(self) -> WordLookup:
        """Lookup from a token to its lemma, or to an empty string if that lemma is a stop word."""
        replacement = when(col("is_stop"), "").otherwise(col("lemma"))
        return WordLookup(self._forms.select("form", replacement))
