"""Input loaders and output formatting helpers shared across queries."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, lit

from postgrove import defaults
from postgrove.operators.cleaning import Cleaner
from postgrove.operators.keywords import Keywords
from postgrove.runtime import ensure_parallelism
from postgrove.sources.tables import read_table, with_author


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus, partitioned for parallel text processing."""
    return ensure_parallelism(read_table(spark, data_dir, "posts"))


def captured_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load captured posts with the author flattened into ``user_id`` and ``user_name``."""
    return with_author(read_table(spark, data_dir, "captured_posts"))


def load_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load posts that have feature vectors but no cluster assignments."""
    return read_table(spark, data_dir, "post_features")


def load_clustered_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the predictions table from a previous clustering run."""
    return read_table(spark, data_dir, "clustered_posts")


def load_cleaner(spark: SparkSession, data_dir: str) -> Cleaner:
    """Build a ``Cleaner`` from the stop words and lemma lexicon in ``data_dir``."""
    return Cleaner(
        read_table(spark, data_dir, "stop_words"),
        read_table(spark, data_dir, "lemma_lexicon"),
    )


def load_cleaned_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the corpus, replacing ``text`` with ``tokens``."""
    return load_cleaner(spark, data_dir).clean(posts(spark, data_dir))


def load_tracked_keywords(spark: SparkSession, data_dir: str) -> Keywords:
    """Load the user-defined tracking keywords."""
    return Keywords(read_table(spark, data_dir, "track_keywords"))


def load_language_keywords(spark: SparkSession, data_dir: str) -> Keywords:
    """Load stop words as keywords to match nearly any post in the capture language."""
    stop_words = read_table(spark, data_dir, "stop_words")
    return Keywords.from_stop_words(stop_words, [defaults.CAPTURE_LANGUAGE])


def tokens_as_text(df: DataFrame) -> DataFrame:
    """Convert the ``tokens`` array to a space-separated string."""
    return df.withColumn("tokens", array_join("tokens", " "))


def union_with_labels(
    dfs_by_label: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Union DataFrames with the same columns, storing each one's key in ``label_column``."""
    labelled_dfs = (
        df.withColumn(label_column, lit(label)) for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
