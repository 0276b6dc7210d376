"""Queries for the individual text cleaning stages and the full pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, posexplode, size

from postgrove.functions import text
from postgrove.operators.cleaning import (
    Cleaner,
    build_corpus_lexicon,
    drop_empty,
    lemmatize,
    tokenize_and_normalize,
)
from postgrove.operators.lemmas import lemmatize_by_suffix
from postgrove.operators.vocabulary import term_counts
from postgrove.plans import inputs
from postgrove.runtime import new_scratch_path, ensure_parallelism
from postgrove.sources.tables import read_table, write_table


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase non-null post text and strip URLs, mentions and punctuation."""
    posts_df = inputs.posts(spark, data_dir).where(col("text").isNotNull())
    return posts_df.select("post_id", text.normalize(col("text")).alias("normalized"))


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each captured post into lowercased raw tokens with their positions."""
    tokens = posexplode(text.raw_tokens(col("text"))).alias("position", "token")
    return ensure_parallelism(inputs.captured_posts(spark, data_dir)).select(
        "post_id", tokens
    )


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each post, preserving word order, and count the tokens that changed."""
    tokenized_df = drop_empty(tokenize_and_normalize(inputs.posts(spark, data_dir)))
    lexicon_df = read_table(spark, data_dir, "lemma_lexicon")
    changed_lemmas = F.filter("lemmas", lambda lemma, i: lemma != col("tokens")[i])
    return lemmatize(
        tokenized_df.withColumn("lemmas", col("tokens")), lexicon_df, "lemmas"
    ).select(
        "post_id",
        array_join("lemmas", " ").alias("lemmas"),
        size("tokens").alias("n_tokens"),
        size(changed_lemmas).alias("n_changed"),
    )


def lemma_map_by_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct corpus token to its noun lemma using the lexicon and plural suffixes."""
    counts_df = term_counts(tokenize_and_normalize(inputs.posts(spark, data_dir))).toDF(
        "token", "n"
    )
    lemmas_df = lemmatize_by_suffix(
        counts_df, read_table(spark, data_dir, "lemma_lexicon")
    )
    return lemmas_df.select("token", "lemma", "known", "n")


def stop_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens removed by each English or Italian stop word to help prune the list."""
    return inputs.load_cleaner(spark, data_dir).stop_word_hits(
        inputs.posts(spark, data_dir)
    )


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full cleaning pipeline and return each post's remaining tokens and token count."""
    cleaned_df = inputs.load_cleaned_posts(spark, data_dir)
    return inputs.tokens_as_text(cleaned_df.withColumn("n_tokens", size("tokens")))


def clean_with_corpus_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lexicon built from the corpus vocabulary and use it to clean each post."""
    posts_df = inputs.posts(spark, data_dir)
    lexicon_df = write_table(
        build_corpus_lexicon(posts_df), new_scratch_path(spark, "lexicon")
    )
    cleaner = Cleaner(read_table(spark, data_dir, "stop_words"), lexicon_df)
    return inputs.tokens_as_text(cleaner.clean_counting_lemmas(posts_df))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts, tokens and distinct tokens remaining after each cleaning stage."""
    return inputs.load_cleaner(spark, data_dir).funnel(inputs.posts(spark, data_dir))


def stringify_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the feature table's token arrays as bracketed strings for flat-file export."""
    return read_table(spark, data_dir, "post_features").select(
        "row_id", "user_id", text.bracketed(col("tokens")).alias("token_string")
    )
