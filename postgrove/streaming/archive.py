"""Archive of captured posts, deduplicated to the latest version of each post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, lit

from postgrove.operators.ranking import top_n
from postgrove.sources.incremental import MergedTable, id_range_partition
from postgrove.sources.messages import extract_posts
from postgrove.streaming.batches import merge_batches

ARCHIVE_SCHEMA = "post_id bigint, lang string, text string, user_id bigint, user_name string, message_id bigint"
_POST_COLUMNS = ("post_id", "lang", "text", "user_id", "user_name")


def _select_latest_versions(rows: DataFrame) -> DataFrame:
    """Return the row with the highest ``message_id`` for each post.

    Null message ids rank last, and ties are broken by the content columns in ascending order.
    """
    tiebreakers = map(asc_nulls_last, ["text", "lang", "user_id", "user_name"])
    return top_n(
        rows, ["post_id"], [desc_nulls_last("message_id"), *tiebreakers], 1
    ).drop("rank")


def archive_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the archive table at ``path``. It can be read while the stream is running."""
    return MergedTable(
        spark,
        path,
        ARCHIVE_SCHEMA,
        id_range_partition("post_id"),
        _select_latest_versions,
    )


def initialize_archive(posts_df: DataFrame, path: str) -> None:
    """Seed a new archive with previously captured posts. Does nothing if the archive exists."""
    initial_df = posts_df.select(
        *_POST_COLUMNS, lit(None).cast("bigint").alias("message_id")
    )
    archive_table(posts_df.sparkSession, path).initialize(initial_df)


def archive_messages(
    messages: DataFrame, path: str, interval: str | None = None
) -> DataFrame:
    """Upsert incoming posts into the archive and return its current rows."""

    def extract_updates(batch_df: DataFrame) -> DataFrame:
        return extract_posts(batch_df).select(*_POST_COLUMNS, "message_id")

    return merge_batches(
        messages, archive_table(messages.sparkSession, path), extract_updates, interval
    )
