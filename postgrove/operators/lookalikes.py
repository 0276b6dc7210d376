"""Approximate nearest neighbour search over user cluster profiles, without an all-pairs join.

Users whose exact profile is common are matched with each other. For the rest, profiles are sorted
by several locality-sensitive keys, and each sort order is split into blocks that are searched
independently. Recall is measured against an exact search on a sample of users, and more sort
orders with larger blocks are added until it reaches the target.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from postgrove import defaults
from postgrove.functions.sparse import SparseRows
from postgrove.operators.joins import lookup_join
from postgrove.operators.ranking import SortedGroups, top_n
from postgrove.runtime import materialize

MATCH_SCHEMA = "user_id bigint, other_id bigint, cosine double"

ORDERS_PER_ATTEMPT = 4
MAX_ATTEMPTS = 16

# Initial users per block. A task holds a whole block in memory, so block growth is capped.
FIRST_STRETCH = 256
MAX_DOUBLINGS = 5
SEEKERS_AT_ONCE = 512

# Recall check: how many users to sample, and the share of their matches required within tolerance.
CHECKED_USERS = 400
REQUIRED_ACCURACY = 0.96


def find_lookalikes(
    profiles: DataFrame,
    n: int = 5,
    tolerance: float = 0.05,
    seed: int = defaults.SEED,
    first_stretch: int = FIRST_STRETCH,
) -> DataFrame:
    """Find ``n`` similar users for each ``user_id, features`` row, ranked by exact ``cosine``.

    Nearly all similarities are within ``tolerance`` of the best possible at that rank. Raises
    ``ValueError`` if the search can't reach that accuracy. ``first_stretch`` is the initial block
    size.
    """
    profiles = materialize(profiles.select("user_id", "features"))
    # Users with identical profiles are interchangeable as matches, so n + 1 per profile suffice.
    is_common = count("*").over(Window.partitionBy("features")) > n
    candidates = materialize(
        top_n(profiles, ["features"], ["user_id"], n + 1).select(
            "user_id", "features", (~is_common).alias("seeks")
        )
    )
    matches = _search_neighbours(
        candidates, n, tolerance, seed, max(first_stretch, n + 1)
    )
    return matches.unionByName(
        _match_identical_profiles(profiles, candidates, n)
    ).select("user_id", "rank", "other_id", "cosine")


def _match_identical_profiles(
    profiles: DataFrame, candidates: DataFrame, n: int
) -> DataFrame:
    """Match users who share their profile with at least ``n`` others."""
    common_profiles = (
        candidates.where(~col("seeks"))
        .groupBy("features")
        .agg(sort_array(collect_list("user_id")).alias("twins"))
    )
    other_ids = F.slice(array_remove("twins", col("user_id")), 1, n)
    return (
        lookup_join(profiles, common_profiles, "features")
        .select("user_id", posexplode(other_ids).alias("rank", "other_id"))
        .withColumns({"rank": col("rank") + 1, "cosine": lit(1.0)})
    )


def _search_neighbours(
    candidates: DataFrame, n: int, tolerance: float, seed: int, block_size: int
) -> DataFrame:
    """Find neighbours for candidates flagged ``seeks``, widening the search until recall is met."""
    n_candidates = candidates.count()
    exact_matches = materialize(_sample_exact_matches(candidates, n, seed))
    best_matches = None
    for attempt in range(MAX_ATTEMPTS):
        n_blocks = max(
            1, n_candidates // (block_size * 2 ** min(attempt, MAX_DOUBLINGS))
        )
        orders = range(attempt * ORDERS_PER_ATTEMPT, (attempt + 1) * ORDERS_PER_ATTEMPT)
        matches = _match_in_blocks(candidates, n_candidates, n_blocks, orders, n, seed)
        if best_matches is not None:
            matches = matches.unionByName(best_matches.drop("rank"))
        best_matches = materialize(_select_best_matches(matches, n))
        recall = _compute_recall(best_matches, exact_matches, tolerance)
        if recall >= REQUIRED_ACCURACY:
            return best_matches
    raise ValueError(
        f"only {recall:.0%} of the checked matches are within {tolerance}; widen the tolerance"
    )


def _select_best_matches(matches: DataFrame, n: int) -> DataFrame:
    deduplicated = matches.repartition("user_id").dropDuplicates(
        ["user_id", "other_id"]
    )
    return top_n(deduplicated, ["user_id"], [desc("cosine"), "other_id"], n)


def _minhash_sort_key(order: Column, seed: int) -> Column:
    """Build a locality-sensitive sort key from a weighted permutation of a profile's clusters.

    As in weighted MinHash, each cluster gets one exponential random value per sort order, shared
    by all users, which is divided by the square of the user's share of that cluster.
    """

    def build_entry(cluster: Column, share: Column) -> Column:
        uniform = (F.hash(lit(seed), order, cluster) + 0.5) / 2**32 + 0.5
        weighted_hash = -log(uniform) / (share * share)
        return struct(
            weighted_hash.alias("wait"), cluster.alias("cluster"), share.alias("share")
        )

    entries = sort_array(zip_with("features.indices", "features.weights", build_entry))
    return struct(
        entries["cluster"].alias("clusters"), entries["share"].alias("shares")
    )


def _match_in_blocks(
    candidates: DataFrame,
    n_candidates: int,
    n_blocks: int,
    orders: range,
    n: int,
    seed: int,
) -> DataFrame:
    """Split each sort order into equal-sized blocks and match the users within each block."""

    def match_block(block: pa.Table) -> pa.Table:
        return _find_top_matches(block.filter(block["seeks"]), block, n)

    keyed = candidates.withColumn("order", explode(lit(list(orders)))).withColumn(
        "key", _minhash_sort_key(col("order"), seed)
    )
    return (
        SortedGroups(keyed, ["order"], ["key", "user_id"])
        .ranked()
        .withColumn("stretch", floor((col("rank") - 0.5) / n_candidates * n_blocks))
        .drop("key", "rank")
        .groupBy("order", "stretch")
        .applyInArrow(match_block, MATCH_SCHEMA)
    )


def _sample_exact_matches(candidates: DataFrame, n: int, seed: int) -> DataFrame:
    """Find the exact top matches for a fixed-size random sample of query users, in one scan."""
    queries = candidates.where("seeks").orderBy(xxhash64(lit(seed), "user_id"))
    sample = queries.limit(CHECKED_USERS).toArrow()

    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_matches(sample, pa.table(batch), n).to_batches()

    return _select_best_matches(candidates.mapInArrow(match_partition, MATCH_SCHEMA), n)


def _compute_recall(
    approx_matches: DataFrame, exact_matches: DataFrame, tolerance: float
) -> float:
    """Compute the share of matches within ``tolerance`` of the exact match at the same rank."""
    true_cosines = exact_matches.select(
        "user_id", "rank", col("cosine").alias("true_cosine")
    )
    is_close = col("cosine") >= col("true_cosine") - tolerance
    # At most CHECKED_USERS times n rows are broadcast.
    compared = approx_matches.join(broadcast(true_cosines), ["user_id", "rank"])
    return compared.agg(coalesce(avg(is_close.cast("int")), lit(1.0))).first()[0]


def _find_top_matches(queries: pa.Table, candidates: pa.Table, n: int) -> pa.Table:
    """Find the ``n`` most similar candidates for each query user, excluding self-matches."""
    candidates = candidates.sort_by("user_id")
    candidate_ids = candidates["user_id"].to_numpy()
    candidate_vecs = SparseRows.from_arrow(candidates["features"].combine_chunks())
    schema = pa.schema(
        {"user_id": pa.int64(), "other_id": pa.int64(), "cosine": pa.float64()}
    )
    matches = []
    for batch in queries.to_batches(SEEKERS_AT_ONCE):
        if not batch.num_rows:
            continue
        query_ids = batch["user_id"].to_numpy()
        query_vecs = SparseRows.from_arrow(batch["features"])
        products = candidate_vecs.times(
            query_vecs.as_columns(batch["features"].field("dim")[0].as_py())
        ).T
        cosines = np.minimum(
            products / np.sqrt(np.outer(query_vecs.sq_norms, candidate_vecs.sq_norms)),
            1.0,
        )
        cosines[query_ids[:, None] == candidate_ids] = -np.inf
        top_idx = np.argpartition(-cosines, min(n, len(candidate_vecs)) - 1, axis=1)[
            :, :n
        ]
        columns = np.broadcast_arrays(
            query_ids[:, None],
            candidate_ids[top_idx],
            np.take_along_axis(cosines, top_idx, axis=1),
        )
        is_other_user = np.isfinite(columns[-1])
        matches.append(
            pa.record_batch(
                [column[is_other_user] for column in columns], schema=schema
            )
        )
    return pa.Table.from_batches(matches, schema)
