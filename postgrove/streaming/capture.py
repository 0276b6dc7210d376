"""Capture the live stream to rolling gzip JSON Lines files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from postgrove import defaults
from postgrove.operators.keywords import Keywords, filter_posts
from postgrove.runtime import cached
from postgrove.sources import folders
from postgrove.sources.messages import parse_messages
from postgrove.sources.tables import SCHEMAS, create_local_table
from postgrove.streaming.batches import run_batches
from postgrove.streaming.capture_files import (
    WORKING_COPY,
    CaptureFolder,
    FileLimits,
    assign_files_by_task,
    assign_files_in_order,
)

logger = logging.getLogger(__name__)

# Message columns to retain, in sort key order.
MESSAGE_COLUMNS = ("message_id", "received_at", "payload")
PENDING_SCHEMA = f"{SCHEMAS['stream_messages']}, file bigint"


class _RollingFileWriter:
    """Writes one file at a time, persisting the open file as a working copy between batches.

    Micro-batch ``b`` is published with batch ID ``2b``. Odd IDs are reserved for the final flush
    when the capture ends.
    """

    def __init__(self, folder: CaptureFolder, limits: FileLimits) -> None:
        self._folder, self._limits = folder, limits
        self._own_copy: str | None = None

    def add(self, batch_id: int, posts: DataFrame) -> None:
        """Publish the files completed by this batch and buffer the remaining posts."""
        if 2 * batch_id in self._folder.batches():
            return
        unpublished = self._held().drop("file").unionByName(posts)
        assigned, open_file_id = assign_files_in_order(unpublished, self._limits)
        is_open = col("file") == open_file_id
        self._publish(2 * batch_id, assigned.where(~is_open), assigned.where(is_open))

    def close(self) -> None:
        """Publish the open file even if it is not full."""
        if not (pending := self._held()).isEmpty():
            self._publish(max(self._folder.batches()) + 1, pending, None)

    def _held(self) -> DataFrame:
        spark = self._folder.spark
        batches = self._folder.batches()
        if not batches or max(batches) % 2:
            return create_local_table(spark, [], PENDING_SCHEMA)
        copy_path = f"{batches[max(batches)]}/{WORKING_COPY}"
        return spark.read.schema(PENDING_SCHEMA).parquet(copy_path)

    def _publish(
        self, batch_id: int, completed: DataFrame, pending: DataFrame | None
    ) -> None:
        sorted_posts = completed.repartition("file").sortWithinPartitions(
            "file", *MESSAGE_COLUMNS
        )
        self._folder.publish(batch_id, sorted_posts, pending)
        if self._own_copy:
            folders.remove_folder(self._folder.spark, self._own_copy)
        copy_path = f"{self._folder.batches()[batch_id]}/{WORKING_COPY}"
        self._own_copy = None if pending is None else copy_path


def _log_progress(n_posts: int) -> None:
    logger.info("captured %d posts so far", n_posts)


def _ensure_same_mode(folder: CaptureFolder, fill_files: bool) -> None:
    """Raise if ``fill_files`` changed on resume, since the two modes number batches differently."""
    marker_path = f"{folder.path}/_fill_files"
    mode = str(fill_files)
    if not folders.exists(folder.spark, marker_path):
        folders.write_text(folder.spark, marker_path, mode)
    elif folders.read_text(folder.spark, marker_path) != mode:
        raise ValueError(f"{folder.path} was started with fill_files={not fill_files}")


def capture(
    messages: DataFrame,
    output: str,
    *,
    languages: Sequence[str] | None = None,
    keywords: Keywords | None = None,
    max_posts_per_file: int | None = None,
    file_bytes: int = defaults.CAPTURE_FILE_BYTES,
    fill_files: bool = False,
    final: bool = False,
    interval: str | None = None,
    report: Callable[[int], object] = _log_progress,
) -> CaptureFolder:
    """Write the raw payload of every post that matches ``languages`` and ``keywords``.

    Files roll over at ``file_bytes`` compressed bytes or ``max_posts_per_file`` posts. By default
    each task also closes its file at the end of a batch, which suits large backlogs. For low-volume
    streams, ``fill_files`` fills one file at a time, in message order, across batches and restarts;
    the last, partial file is then published only by a ``final`` run.

    Non-post messages are quarantined and never fail the capture. ``report`` is called after every
    batch with the running count of published posts.
    """
    limits = FileLimits(file_bytes, max_posts_per_file)
    folder = CaptureFolder(messages.sparkSession, output)
    writer = _RollingFileWriter(folder, limits)
    _ensure_same_mode(folder, fill_files)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_post = col("reason").isNull()
        with cached(batch):
            rejected = batch.where(~is_post).select("message_id", "reason", "payload")
            folder.quarantine.append(batch_id, rejected)
            posts = filter_posts(batch.where(is_post), languages, keywords).select(
                *MESSAGE_COLUMNS
            )
            if fill_files:
                writer.add(batch_id, posts)
            else:
                folder.publish(batch_id, assign_files_by_task(posts, limits))
        report(folder.n_posts())

    parsed = parse_messages(messages).select(*MESSAGE_COLUMNS, "reason", "lang", "text")
    run_batches(parsed, output, process_batch, interval)
    if fill_files and final:
        writer.close()
    return folder
