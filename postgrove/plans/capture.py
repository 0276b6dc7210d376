"""Queries that capture posts from the live stream and analyse the captured data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postgrove import defaults
from postgrove.operators.keywords import coverage_by_language, filter_posts
from postgrove.plans import inputs
from postgrove.runtime import new_scratch_path, ensure_parallelism
from postgrove.sources.tables import stream_table
from postgrove.streaming.capture import capture
from postgrove.streaming.capture_files import CaptureFolder


def _run_capture(spark: SparkSession, data_dir: str, **options) -> CaptureFolder:
    messages = stream_table(spark, data_dir, "stream_messages")
    return capture(messages, new_scratch_path(spark, "capture"), **options)


def capture_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture Italian posts that contain an Italian stop word and return the stored posts."""
    keywords = inputs.load_language_keywords(spark, data_dir)
    folder = _run_capture(
        spark, data_dir, languages=[defaults.CAPTURE_LANGUAGE], keywords=keywords
    )
    return folder.posts().select("post_id", "user_id", "user_name", "text")


def capture_by_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture Italian and English posts that contain a user-defined keyword."""
    keywords = inputs.load_tracked_keywords(spark, data_dir)
    folder = _run_capture(spark, data_dir, languages=["it", "en"], keywords=keywords)
    return folder.posts().select("post_id", "lang", "text")


def capture_manifest(
    spark: SparkSession, data_dir: str, max_posts: int = 1000
) -> DataFrame:
    """Capture all posts, at most ``max_posts`` per file, and join them to the file manifest."""
    folder = _run_capture(spark, data_dir, max_posts_per_file=max_posts)
    joined = folder.posts().join(folder.manifest(), "file_name")
    return joined.select("post_id", "file_name", "n_posts", "n_bytes")


def capture_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture all posts and return the quarantined messages with their rejection reasons."""
    return _run_capture(spark, data_dir).quarantine.read()


def filter_captured_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return captured Italian posts that match tracked keywords, with the distinct match count."""
    return filter_posts(
        ensure_parallelism(inputs.captured_posts(spark, data_dir)),
        [defaults.CAPTURE_LANGUAGE],
        inputs.load_tracked_keywords(spark, data_dir),
    ).select("post_id", "user_id", "text", "n_keywords")


def track_coverage_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of captured posts that match an Italian stop word, per language."""
    posts = ensure_parallelism(inputs.captured_posts(spark, data_dir))
    return coverage_by_language(posts, inputs.load_language_keywords(spark, data_dir))
