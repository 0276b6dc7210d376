"""Running counts over the live stream, by UTC hour and day regardless of the session time zone.

No watermark is set, so late messages are always counted in the hour or day they belong to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    timestamp_millis,
    unix_date,
    unix_micros,
    when,
)

from postgrove import defaults
from postgrove.functions.times import HOUR_MICROS, utc_date, utc_hour
from postgrove.operators.cleaning import Cleaner
from postgrove.operators.joins import broadcast_if_small
from postgrove.operators.ranking import top_n
from postgrove.runtime import materialize, ensure_parallelism
from postgrove.sources.incremental import MergedTable
from postgrove.sources.messages import extract_posts
from postgrove.streaming.batches import merge_batches, run_batches

VOLUME_SCHEMA = "hour_start timestamp, lang string, n_messages bigint, n_posts bigint, n_late bigint"
SEEN_SCHEMA = "hour_start timestamp, lang string, post_id bigint"
DAILY_WORDS_SCHEMA = "received_on date, token string, n bigint"

# Largest epoch millisecond value that a Spark timestamp can represent.
MAX_TIMESTAMP_MS = (2**63 - 1) // 1000


def _posted_at() -> Column:
    """Return the event time: ``timestamp_ms`` if all digits and in range, else ``received_at``."""
    raw_millis = col("timestamp_ms")
    millis = when(raw_millis.rlike(r"\A[0-9]+\z"), raw_millis.try_cast("bigint"))
    valid_millis = when(millis <= MAX_TIMESTAMP_MS, millis)
    return coalesce(timestamp_millis(valid_millis), "received_at")


def _day_partition() -> Column:
    return unix_date(utc_date(col("hour_start")))


def _merge_volume(rows: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_messages", "n_posts", "n_late"))
    return rows.groupBy("hour_start", "lang").agg(*sums)


def volume_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the output table of ``track_hourly_volume``, readable while the stream runs."""
    return MergedTable(
        spark, path, VOLUME_SCHEMA, _day_partition(), _merge_volume, max_pieces=1
    )


def track_hourly_volume(
    messages: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Count messages, distinct posts and messages over an hour late, per hour and language.

    Deduplication state is stored in a table partitioned by day rather than in executor memory.
    Each batch is deduplicated only against the hours that it contains.
    """
    spark = messages.sparkSession
    event_time = _posted_at()
    keys = ["hour_start", "lang", "post_id"]
    is_late = unix_micros("received_at") - HOUR_MICROS > unix_micros(event_time)
    volume = volume_table(spark, output)
    seen = MergedTable(
        spark, f"{output}/seen", SEEN_SCHEMA, _day_partition(), lambda df: df.distinct()
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        posts = materialize(
            extract_posts(ensure_parallelism(batch))
            .groupBy(utc_hour(event_time).alias("hour_start"), "lang", "post_id")
            .agg(count("*").alias("n_messages"), count_if(is_late).alias("n_late"))
        )
        hours = broadcast_if_small(posts.select("hour_start").distinct())
        seen_posts = seen.read(seen.partitions_of(posts)).join(
            hours, "hour_start", "left_semi"
        )
        new_posts = materialize(posts.select(*keys).subtract(seen_posts))
        counts = posts.withColumn("n_posts", lit(0)).unionByName(
            new_posts.withColumn("n_posts", lit(1)), allowMissingColumns=True
        )
        # Commit the counts first: a replay that finds them missing must treat these posts as new.
        volume.apply(batch_id, counts)
        seen.apply(batch_id, new_posts)

    run_batches(messages, output, process_batch, interval)
    return volume.read()


def _merge_daily_words(rows: DataFrame) -> DataFrame:
    return rows.groupBy("received_on", "token").agg(F.sum("n").alias("n"))


def daily_words_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the output table of ``track_daily_words``, readable while the stream runs."""
    day_partition = unix_date("received_on")
    return MergedTable(
        spark, path, DAILY_WORDS_SCHEMA, day_partition, _merge_daily_words
    )


def track_daily_words(
    messages: DataFrame, output: str, cleaner: Cleaner, interval: str | None = None
) -> DataFrame:
    """Maintain the occurrence count ``n`` of each cleaned ``token`` per arrival date."""
    received_on = utc_date(col("received_at")).alias("received_on")

    def explode_tokens(batch: DataFrame) -> DataFrame:
        cleaned = cleaner.clean(extract_posts(batch).select(received_on, "text"))
        tokens = cleaned.select("received_on", explode("tokens").alias("token"))
        return tokens.withColumn("n", lit(1))

    table = daily_words_table(messages.sparkSession, output)
    return merge_batches(messages, table, explode_tokens, interval)


def daily_top_words(counts: DataFrame, n: int = defaults.TOP_N) -> DataFrame:
    """Return each day's ``n`` most frequent tokens from the output of ``track_daily_words``."""
    return top_n(counts, ["received_on"], [desc("n"), "token"], n)
