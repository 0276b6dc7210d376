"""Helpers for processing a stream in micro-batches with ``foreachBatch``.

Each micro-batch is a static DataFrame, so streaming jobs can reuse the batch operators, including
their fallback joins for lexicons or models that are too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from postgrove.runtime import ensure_parallelism
from postgrove.sources.incremental import BatchLog, MergedTable

# The streaming checkpoint is stored inside the output directory to keep the two in sync.
PROGRESS = "_progress"


def run_batches(
    stream_df: DataFrame,
    output_path: str,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` on each micro-batch, resuming from the checkpoint.

    Without ``interval``, process all available data and return. With a trigger interval such as
    ``"5 minutes"``, run until the query is stopped. After a failure the last batch is replayed
    with the same id, so ``process_batch`` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output_path}/{PROGRESS}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_batches(
    stream_df: DataFrame,
    batch_log: BatchLog,
    transform: Callable[[DataFrame], DataFrame],
    interval: str | None = None,
) -> DataFrame:
    """Append each transformed micro-batch to ``batch_log`` and return all rows in the log."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_log.append(batch_id, transform(ensure_parallelism(batch_df)))

    run_batches(stream_df, batch_log.path, append_batch, interval)
    return batch_log.read()


def merge_batches(
    stream_df: DataFrame,
    table: MergedTable,
    transform: Callable[[DataFrame], DataFrame],
    interval: str | None = None,
) -> DataFrame:
    """Merge each transformed micro-batch into ``table`` and return the table's current rows."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.apply(batch_id, transform(ensure_parallelism(batch_df)))

    run_batches(stream_df, table.path, merge_batch, interval)
    return table.read()
