"""Feature extraction job: convert a corpus of posts into a table of tokens and TF-IDF vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postgrove import defaults
from postgrove.functions.text import raw_tokens
from postgrove.jobs.corpus import corpus_posts
from postgrove.operators.cleaning import Cleaner
from postgrove.operators.sampling import sample_nested_slices
from postgrove.operators.tfidf import fit_tfidf
from postgrove.operators.vocabulary import term_counts
from postgrove.runtime import cached, map_concurrently
from postgrove.sources.folders import require_path_absent
from postgrove.sources.tables import write_table

COMPLETE = "complete"


def slice_name(size: int) -> str:
    """Return the name of the slice with ``size`` rows, also used as its directory name."""
    return f"slice_{size}"


def write_features(
    posts: DataFrame,
    output: str,
    cleaner: Cleaner,
    num_features: int = defaults.NUM_FEATURES,
    auto_size: bool = False,
) -> DataFrame:
    """Write ``posts`` as Parquet, replacing ``text`` with ``tokens`` and ``features``.

    If ``auto_size`` is set, ``num_features`` is ignored and the number of hash buckets equals the
    number of distinct tokens. Returns the written table.
    """
    if not auto_size and num_features < 1:
        raise ValueError("a vector needs at least one bucket")
    require_path_absent(posts.sparkSession, output)
    with cached(cleaner.for_corpus(posts).clean(posts)) as cleaned:
        if auto_size:
            num_features = max(term_counts(cleaned).count(), 1)
        return write_table(fit_tfidf(cleaned, num_features).transform(cleaned), output)


def write_sliced_features(
    posts: DataFrame,
    output: str,
    cleaner: Cleaner,
    num_features: int = defaults.NUM_FEATURES,
    auto_size: bool = False,
    sizes: Sequence[int] = defaults.SLICE_SIZES,
) -> dict[str, DataFrame]:
    """Write the ``complete`` feature table and nested random slices, and return them by name.

    Slices are sampled from the complete table, so their TF-IDF weights reflect the full corpus.
    """
    spark = posts.sparkSession
    require_path_absent(spark, output)
    complete = write_features(
        posts, f"{output}/{COMPLETE}", cleaner, num_features, auto_size
    )
    slices = {
        slice_name(size): df
        for size, df in sample_nested_slices(complete, sizes=sizes).items()
    }

    def write_slice(name: str) -> DataFrame:
        return write_table(slices[name], f"{output}/{name}")

    return {COMPLETE: complete} | dict(
        zip(slices, map_concurrently(spark, write_slice, slices))
    )


def run_feature_job(
    spark: SparkSession,
    corpus_path: str,
    output: str,
    cleaner: Cleaner,
    num_features: int = defaults.NUM_FEATURES,
    auto_size: bool = False,
) -> DataFrame:
    """Run ``write_features`` on headerless CSV files at ``corpus_path``; see ``corpus_posts``."""
    with corpus_posts(spark, corpus_path, output) as posts:
        return write_features(posts, output, cleaner, num_features, auto_size)


def quick_features(
    spark: SparkSession, corpus_path: str, output: str, header: bool = False
) -> DataFrame:
    """Write and return small TF-IDF vectors of uncleaned CSV posts for clustering experiments."""
    with corpus_posts(spark, corpus_path, output, header) as posts:
        tokens = raw_tokens(col("text")).alias("tokens")
        tokenized = posts.dropna(subset="text").select(
            col("post_id").cast("string"), tokens
        )
        tfidf_model = fit_tfidf(tokenized, defaults.SAMPLE_FEATURES, min_doc_freq=0)
        return write_table(
            tfidf_model.transform(tokenized).select("post_id", "features"), output
        )
