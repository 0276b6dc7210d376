"""Read and parse JSON posts from streaming message payloads and capture files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from postgrove import defaults
from postgrove.functions.arrays import evaluate_once
from postgrove.functions.text import is_blank
from postgrove.sources.folders import BATCH_PREFIX, list_batch_folders, list_file_sizes

# The post fields used by jobs. Fields whose JSON type must be validated are read as variants.
POST_SCHEMA = (
    "struct<id:variant, text:variant, lang:string, timestamp_ms:variant,"
    " user:struct<id:bigint, name:variant>>"
)


def _cast_if_type(value: Column, json_type: str) -> Column:
    """Cast a variant if its type matches exactly, else return null.

    A plain cast would coerce "7" to 7.
    """
    return when(schema_of_variant(value) == json_type, value.cast(json_type))


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Parse each ``payload``, adding the post columns and ``reason``.

    ``reason`` is null for a post: a JSON object with an integer ``id`` and a string ``text``.
    Otherwise it is ``blank``, ``unreadable`` (not a valid JSON object) or ``not_post``.
    """
    payload = col("payload")
    # Spark's JSON parsers ignore trailing content after the first value. To detect it, wrap the
    # payload in an array with its checksum as a sentinel, which must parse as the second element.
    checksum = xxhash64(payload)
    wrapped = concat(
        lit("["), payload, lit(',{"id":'), checksum.cast("string"), lit("}]")
    )
    items = try_variant_get(try_parse_json(wrapped), "$", f"array<{POST_SCHEMA}>")

    post = get("_items", 0)
    sentinel = get("_items", 1)
    is_object = post.isNotNull() & sentinel["id"].try_cast("bigint").eqNullSafe(
        checksum
    )
    reason = (
        when(is_blank(payload), "blank")
        .when(~is_object, "unreadable")
        .when(col("post_id").isNull() | col("text").isNull(), "not_post")
    )
    return (
        messages_df.withColumn("_items", evaluate_once(items))
        .withColumns(
            {
                "post_id": _cast_if_type(post["id"], "BIGINT"),
                "text": _cast_if_type(post["text"], "STRING"),
                "lang": post["lang"],
                "timestamp_ms": _cast_if_type(post["timestamp_ms"], "STRING"),
                "user_id": post["user"]["id"],
                "user_name": _cast_if_type(post["user"]["name"], "STRING"),
            }
        )
        .withColumn("reason", evaluate_once(reason))
        .drop("_items")
    )


def extract_posts(messages_df: DataFrame) -> DataFrame:
    """Parse messages and keep only the valid posts."""
    return parse_messages(messages_df).where(col("reason").isNull()).drop("reason")


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream the files arriving in a directory as one message per line.

    ``received_at`` is the file modification time, and ``message_id`` is null.
    """
    lines_df = spark.readStream.option(
        "maxBytesPerTrigger", defaults.STREAM_BATCH_BYTES
    ).text(path)
    return lines_df.select(
        lit(None).cast("bigint").alias("message_id"),
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("payload"),
    )


def read_captured_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of plain or gzipped JSON Lines files as a ``payload`` with its ``file_name``.

    Directories are searched recursively. For capture output, only committed files are read.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    paths = [path]
    for location in (path, f"{path}/posts"):
        if any(
            name.startswith(BATCH_PREFIX) for name in list_file_sizes(spark, location)
        ):
            reader = reader.option("pathGlobFilter", "*.gz")
            paths = list(list_batch_folders(spark, location).values())
    return reader.text(paths).select(
        col("value").alias("payload"), "_metadata.file_name"
    )


def read_captured(spark: SparkSession, path: str) -> DataFrame:
    """Parse posts from ``read_captured_lines``, skipping lines that aren't posts."""
    return extract_posts(read_captured_lines(spark, path))


def view_captured(spark: SparkSession, path: str) -> DataFrame:
    """Format captured posts that have an author name as ``name:: text`` in the ``shown`` column."""
    posts_df = read_captured(spark, path).where(col("user_name").isNotNull())
    return posts_df.select(
        "post_id", concat("user_name", lit(":: "), "text").alias("shown")
    )
