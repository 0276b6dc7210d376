"""Predefined queries, each applying one operator to a full Parquet table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    ifnull,
    length,
    lit,
    octet_length,
    to_json,
)

from postgrove.llm import (
    language,
    main_text,
    mixing,
    token_counts,
    toxicity,
    url_filter,
)
from postgrove.llm.decontamination import flag_leaks
from postgrove.llm.embedding_duplicates import find_embedding_duplicates
from postgrove.llm.near_duplicates import find_near_duplicates
from postgrove.llm.text_classifier import TextClassifier
from postgrove.operators.joins import broadcast_if_small
from postgrove.runtime import ensure_parallelism
from postgrove.sources.tables import create_local_table, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

# URL filter rules as (action, host, path).
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, expected to have at least ``SCHEMAS[name]``'s columns."""
    return spark.read.parquet(table_path(data_dir, name))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the 25% holdout set."""
    labelled = _read_labelled_documents(spark, data_dir)
    return toxicity.fit_toxicity(labelled.where(~_is_toxicity_holdout()))


def train_language_model(spark: SparkSession, data_dir: str) -> TextClassifier:
    """Train the language classifier on the documents, excluding the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    return language.fit_language_model(
        ensure_parallelism(docs).where(~_is_language_holdout())
    )


def train_domain_model(spark: SparkSession, data_dir: str) -> TextClassifier:
    """Train the mixture's domain classifier, using the labelled documents' languages as domains."""
    return mixing.fit_domain_classifier(
        _read_labelled_documents(spark, data_dir), "lang"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; ``held_out`` flags the holdout set."""
    docs = ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        col("toxicity").alias("score"),
        col("is_toxic").cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every page's main text using token scores fitted on pages with main-content markup."""
    pages = ensure_parallelism(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    extracted = main_text.extract_main_text(pages, main_text.fit_token_scores(pages))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination and list the matching item ids."""
    docs = ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    flagged = flag_leaks(docs, read_table(spark, data_dir, "benchmark"))
    item_ids = array_join(col("item_ids").cast("array<string>"), ",").alias("item_ids")
    return flagged.select("doc_id", "contaminated", "containment", item_ids)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count every document's bytes and tokens, and flag those that exceed the context window.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counter = token_counts.load_token_counter(path)
    token_counts.learn_frequent_pre_tokens(counter, docs)
    return token_counts.count_tokens(ensure_parallelism(docs), counter).select(
        "doc_id",
        ifnull(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at cosine similarity >= 0.9; ``kept`` flags the first of each cluster."""
    components = find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))
    return components.select("vec_id", "n_links", "component_id", "kept")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near duplicates into classes; ``kept`` flags the smallest id in each class."""
    docs = ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return find_near_duplicates(docs).select("doc_id", "class_id", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; ``held_out`` flags the holdout set."""
    docs = ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return language.identify_language(
        docs, train_language_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_language_holdout().alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sampling rates that weight each domain and source by the square root of its size."""
    docs = ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )
    mixture = mixing.fit_mixture(docs, train_domain_model(spark, data_dir))
    return (
        mixing.with_sampling_rates(docs, mixture)
        .drop("text")
        .withColumn("domains", to_json("domains"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page based on ``URL_RULES`` and the URL aliases that the pages declare."""
    pages = read_table(spark, data_dir, "pages")
    rules = create_local_table(spark, URL_RULES, url_filter.RULE_SCHEMA)
    aliases = url_filter.extract_url_aliases(pages)
    return url_filter.filter_urls(pages.select("page_id", "url"), rules, aliases).drop(
        "url"
    )


def _read_labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return docs.join(broadcast_if_small(labels), "doc_id")


def _is_toxicity_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _is_language_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
