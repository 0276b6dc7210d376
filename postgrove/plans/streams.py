"""Streaming jobs that process all available input and then stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postgrove.clustering.classifier import Classifier
from postgrove.plans import inputs
from postgrove.runtime import new_scratch_path
from postgrove.sources.tables import stream_table
from postgrove.streaming import archive, enrich, trends


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "stream_messages")


def stream_clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned tokens for each post in the stream."""
    cleaned_df = enrich.clean_messages(
        _read_message_stream(spark, data_dir),
        new_scratch_path(spark, "cleaned"),
        inputs.load_cleaner(spark, data_dir),
    )
    return inputs.tokens_as_text(cleaned_df)


def stream_assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each post in the stream to a cluster using the centres from a previous run."""
    assigned_df = enrich.assign_messages(
        _read_message_stream(spark, data_dir),
        new_scratch_path(spark, "assigned"),
        inputs.load_cleaner(spark, data_dir),
        Classifier.from_clustered(inputs.load_clustered_posts(spark, data_dir)),
    )
    return assigned_df.select("message_id", "post_id", "prediction", "sq_distance")


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, distinct posts and late messages per hour and language."""
    return trends.track_hourly_volume(
        _read_message_stream(spark, data_dir), new_scratch_path(spark, "volume")
    )


def stream_daily_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent cleaned words in the stream for each day."""
    counts_df = trends.track_daily_words(
        _read_message_stream(spark, data_dir),
        new_scratch_path(spark, "words"),
        inputs.load_cleaner(spark, data_dir),
    )
    return trends.daily_top_words(counts_df)


def stream_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream into the archive of captured posts and return one row per post."""
    path = new_scratch_path(spark, "archive")
    archive.initialize_archive(inputs.captured_posts(spark, data_dir), path)
    return archive.archive_messages(_read_message_stream(spark, data_dir), path)
