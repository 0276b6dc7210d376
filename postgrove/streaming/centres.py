"""Streaming k-means: update cluster centres from a stream of feature vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from postgrove.clustering.centres import CENTRE_SCHEMA, Centres, column_sq_norms
from postgrove.clustering.kmeans import run_assignment_pass
from postgrove.clustering.passes import VectorCache
from postgrove.sources.incremental import INITIAL_BATCH, BatchLog
from postgrove.sources.tables import create_local_table
from postgrove.streaming.batches import run_batches

CHANGES_SCHEMA = (
    "prediction int, n_posts bigint, n_new bigint, wss double, sq_shift double"
)


def update_centres(centres: Centres, vectors: DataFrame, decay: float = 1.0) -> Centres:
    """Update each centre to the weighted mean of its previous and newly assigned vectors.

    Previous weights are first multiplied by ``decay``: 1 keeps all history and 0 discards it.
    """
    with VectorCache(vectors) as cache:
        (state,) = run_assignment_pass(cache, [centres])
    weights = centres.sizes * decay
    new = state.members
    rate = np.divide(
        new.sizes, weights + new.sizes, out=np.zeros(len(new)), where=new.sizes > 0
    )
    return Centres(
        ids=centres.ids,
        matrix=centres.matrix + (new.matrix - centres.matrix) * rate,
        sizes=np.rint(weights + new.sizes),
        wss=centres.wss * decay + new.wss + weights * rate * state.shifts,
    )


def track_centres(
    vectors: DataFrame,
    output: str,
    initial: Centres,
    decay: float = 1.0,
    interval: str | None = None,
) -> Centres:
    """Update ``initial`` with every batch of ``features`` rows, and return the latest centres.

    Centres are saved by batch ID and each batch starts from the previous batch's centres, so a
    replayed batch isn't applied twice.
    """
    if not 0 <= decay <= 1:
        raise ValueError("decay must lie between 0 and 1")
    spark = vectors.sparkSession
    history = BatchLog(spark, output, CENTRE_SCHEMA)
    latest: dict[int, Centres] = {}

    def save_centres(batch_id: int, centres: Centres) -> None:
        latest.clear()
        if history.append(batch_id, centres.to_frame(spark)):
            latest[batch_id] = centres

    def load_centres(batch_id: int) -> Centres:
        return latest.get(batch_id) or Centres.from_frame(history.read([batch_id]))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        save_centres(batch_id, update_centres(load_centres(batch_id - 1), batch, decay))

    save_centres(INITIAL_BATCH, initial)
    run_batches(vectors.select("features"), output, process_batch, interval)
    return load_centres(history.batch_ids()[-1])


def compute_centre_changes(
    spark: SparkSession, before: Centres, after: Centres
) -> DataFrame:
    """Return one row per cluster describing the change from ``before`` to ``after``.

    Columns include the total ``n_posts``, the increase ``n_new``, the within-cluster sum of squares
    ``wss``, and ``sq_shift``, the squared distance that the centre moved.
    """
    sq_shifts = column_sq_norms(after.matrix - before.matrix)
    rows = zip(after.ids, after.sizes, after.sizes - before.sizes, after.wss, sq_shifts)
    return create_local_table(spark, list(rows), CHANGES_SCHEMA)
