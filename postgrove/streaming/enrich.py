"""Clean incoming posts and assign them to previously fitted clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame

from postgrove.clustering.classifier import Classifier
from postgrove.operators.cleaning import Cleaner
from postgrove.sources.incremental import BatchLog
from postgrove.sources.messages import extract_posts
from postgrove.streaming.batches import append_batches

CLEANED_SCHEMA = (
    "message_id bigint, post_id bigint, user_id bigint, tokens array<string>"
)
ASSIGNED_SCHEMA = "message_id bigint, post_id bigint, user_id bigint, prediction int, sq_distance double"


def _parse_and_clean(messages: DataFrame, cleaner: Cleaner) -> DataFrame:
    return cleaner.clean(
        extract_posts(messages).select("message_id", "post_id", "user_id", "text")
    )


def clean_messages(
    messages: DataFrame, output: str, cleaner: Cleaner, interval: str | None = None
) -> DataFrame:
    """Append the cleaned tokens of every incoming post to the table at ``output``."""
    log = BatchLog(messages.sparkSession, output, CLEANED_SCHEMA)
    return append_batches(
        messages, log, lambda batch: _parse_and_clean(batch, cleaner), interval
    )


def assign_messages(
    messages: DataFrame,
    output: str,
    cleaner: Cleaner,
    classifier: Classifier,
    interval: str | None = None,
) -> DataFrame:
    """Append cluster assignments for incoming posts with tokens to the table at ``output``."""

    def assign_clusters(batch: DataFrame) -> DataFrame:
        return classifier.transform(_parse_and_clean(batch, cleaner)).drop("tokens")

    log = BatchLog(messages.sparkSession, output, ASSIGNED_SCHEMA)
    return append_batches(messages, log, assign_clusters, interval)
