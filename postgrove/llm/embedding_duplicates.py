"""Near-duplicate embedding detection using cross-polytope LSH and exact cosine verification.

Identical vectors are deduplicated first. In each hash table, a vector is indexed in its primary
bucket (``is_host``) and is a query in every bucket it probes (``is_guest``). A task multiplies a
bucket's indexed vectors by its queries; hot buckets are split into bounded tiles that together
cover the same pairs. A pair is counted only at its first collision, so tasks return link counts and
a spanning forest rather than the pairs themselves. A dense cluster of near-duplicates is counted as
a clique, without pairwise verification.

Each vector is shuffled to a dozen or more buckets, quantized to one byte per dimension. This
resolves all pairs except those very near the threshold, for which the full vectors are joined in.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    floor,
    forall,
    greatest,
    ifnull,
    inline,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from postgrove.llm.cliques import (
    NO_CLIQUE,
    to_scaled_matrix,
    unit_vectors_by_dim,
    with_cliques,
)
from postgrove.llm.components import connected_components
from postgrove.llm.cross_polytope import CrossPolytopeHash, is_probed
from postgrove.llm.frames import join_results, prepare_lookup_table
from postgrove.llm.vector_codes import QuantizedVectors, encode
from postgrove.operators.joins import broadcast_if_small
from postgrove.runtime import materialize

MIN_WIDTH = 64
# Number of indexed vectors multiplied by a tile's queries per batch.
HOSTS_AT_ONCE = 128
# Columns of a vector's tile assignment. ``tag`` distinguishes different vectors with the same id.
SEAT = ["bucket", "tile", "table", "is_host", "is_guest", "first", "tag"]


@dataclass(frozen=True)
class EmbeddingSettings:
    """Pairs at ``threshold`` are found with probability ``recall``, which rises with similarity.

    The bucket count scales to give about ``bucket_size`` vectors per bucket, and hash tables are
    added to maintain recall. ``tile_size`` bounds task memory and doesn't affect the result.
    """

    threshold: float = 0.9
    recall: float = 0.999
    n_probes: int = 3
    bucket_size: int = 512
    tile_size: int = 4096
    seed: int = 0


def find_embedding_duplicates(
    df: DataFrame,
    settings: EmbeddingSettings = EmbeddingSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the minimum integer id in the component) and ``kept``.

    A candidate pair is linked if its double-precision cosine similarity is at least the threshold.
    Vectors that are null, empty or zero, contain a null or non-finite value, or differ in dimension
    are never linked. Identical valid vectors always are. Rows with the same id and vector count
    once. Rows with a null id have no links and a null component, and are kept. Existing columns
    with the output names are replaced. Empty input gives an empty result.
    """
    vectors = _filter_valid_vectors(
        df.select(col(id_column).cast("bigint"), vector_column)
    )
    groups = vectors.groupBy("vector").agg(F.min("id"), count_distinct("id"))
    distinct_df = materialize(groups.toDF("vector", "first", "copies"))
    first_bucket = _bucket_key(col("probes")[0])
    hashed_df = _with_lsh_hashes(distinct_df, settings)
    hashed_df = with_cliques(
        hashed_df, first_bucket, settings.tile_size, settings.threshold
    )
    links = _find_links(hashed_df, settings)

    duplicate_groups = prepare_lookup_table(distinct_df.where(col("copies") > 1))
    duplicates = materialize(
        vectors.join(duplicate_groups, "vector")
        .select("id", "first", "copies")
        .distinct()
    )
    edges = links.select("first", "root").union(duplicates.select("id", "first"))
    components = connected_components(edges).toDF(id_column, "component_id")

    canonical_counts = prepare_lookup_table(
        links.groupBy("first").agg(F.sum("n_links").alias("n_links"))
    )
    inherited_counts = duplicates.where(col("id") != col("first")).join(
        canonical_counts, "first"
    )
    duplicate_counts = duplicates.select("id", col("copies") - 1)
    counts = canonical_counts.union(inherited_counts.select("id", "n_links")).union(
        duplicate_counts
    )
    link_counts = prepare_lookup_table(
        counts.groupBy("first").sum("n_links").toDF(id_column, "n_links")
    )

    component_id = coalesce("component_id", id_column)
    joined_df = join_results(
        join_results(df, link_counts, id_column),
        broadcast_if_small(components),
        id_column,
    )
    return joined_df.withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col(id_column)),
        }
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("vector", lambda x: x != 0)
    return vectors.toDF("id", "vector").where(
        col("id").isNotNull() & is_finite & is_nonzero
    )


def _padded_width(dim: int) -> int:
    return max(MIN_WIDTH, 1 << (dim - 1).bit_length())


def _bucket_key(probe: Column) -> Column:
    return xxhash64(probe, size("vector"))


def _with_lsh_hashes(distinct_df: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    """Add the quantized ``code`` and ``probes``: each table's buckets, primary bucket first."""
    dim = greatest(size("vector"), lit(MIN_WIDTH))
    families = {}
    for log_width, n_vectors in (
        distinct_df.groupBy(length(F.bin(dim - 1))).count().collect()
    ):
        bits = max(log_width + 1, (n_vectors // settings.bucket_size).bit_length())
        family = CrossPolytopeHash(
            1 << log_width, bits, settings.n_probes, seed=settings.seed
        )
        families[family.width] = family.with_recall(settings.threshold, settings.recall)

    def hash_and_quantize(vectors: pa.Array) -> pa.Array:
        probes = [None] * len(vectors)
        codes = [None] * len(vectors)
        for positions, unit_vectors in unit_vectors_by_dim(vectors):
            buckets = (
                families[_padded_width(unit_vectors.shape[1])]
                .probes(unit_vectors)
                .reshape(len(unit_vectors), -1)
            )
            for position, row_probes, code in zip(
                positions.tolist(), buckets, encode(unit_vectors)
            ):
                probes[position], codes[position] = row_probes, code
        columns = [pa.array(probes, pa.list_(pa.int64())), pa.array(codes, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["probes", "code"])

    encoded = arrow_udf(hash_and_quantize, "struct<probes:array<bigint>,code:binary>")(
        "vector"
    )
    tag = F.hash("vector").alias("tag")
    return materialize(distinct_df.select("*", tag, inline(F.array(encoded))))


def _find_links(hashed_df: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    """Return rows of canonical id (``first``), partial ``n_links`` and a reachable ``root``."""
    quantized_results = materialize(
        _verify(_replicate_to_tiles(hashed_df, settings), settings)
    )
    borderline_df = prepare_lookup_table(
        quantized_results.where("is_doubtful").select(SEAT)
    )
    exact_results = _verify(hashed_df.join(borderline_df, ["first", "tag"]), settings)
    links = quantized_results.union(exact_results).where(col("n_links") > 0)
    return materialize(
        links.select("first", "n_links", "root").union(_find_clique_links(hashed_df))
    )


def _find_clique_links(hashed_df: DataFrame) -> DataFrame:
    """Return the ``_find_links`` rows for the pairs within each clique."""
    members = hashed_df.where(col("clique") != NO_CLIQUE).select(
        "first", "copies", "clique"
    )
    aggregates = F.sum("copies").alias("n"), F.min("first").alias("root")
    cliques = members.groupBy("clique").agg(*aggregates)
    # Safe to broadcast: there are at most MAX_CENTRES cliques.
    joined_df = members.join(broadcast(cliques), "clique")
    return joined_df.select("first", col("n") - col("copies"), "root")


def _plan_hot_bucket_grids(probes_df: DataFrame, tile_size: int) -> DataFrame:
    """Return each hot bucket's largest clique (``core``) and the block counts of its tile grid."""
    groups = probes_df.groupBy("bucket", "clique").agg(
        count("*").alias("guests"), count_if("is_home").alias("hosts")
    )
    core = F.max(when(col("clique") != NO_CLIQUE, struct("guests", "hosts", "clique")))
    block_counts = []
    for role in ("hosts", "guests"):
        core_size = ifnull(core[role], lit(0))
        block_counts.append(ceil(core_size / tile_size).alias(f"core_{role}"))
        block_counts.append(
            ceil((F.sum(role) - core_size) / tile_size).alias(f"other_{role}")
        )
    is_hot = (F.sum("guests") > tile_size).alias("is_crowded")
    grids = groups.groupBy("bucket").agg(
        core["clique"].alias("core"), is_hot, *block_counts
    )
    return prepare_lookup_table(grids.where("is_crowded"))


def _get_axis_blocks(role: str) -> tuple[Column, Column, Column]:
    """Return a vector's block index, number of blocks to compare and total blocks on a grid axis.

    The core clique's blocks come last, and its members skip them.
    """
    n_core = ifnull(f"core_{role}", lit(0))
    n_other = greatest(f"other_{role}", lit(1))
    in_core = col("clique") == col("core")
    salt = xxhash64("first", lit(role))
    core_block = n_other + pmod(salt, greatest(n_core, lit(1)))
    block = when(in_core, core_block).otherwise(pmod(salt, n_other))
    return block, when(in_core, n_other).otherwise(n_other + n_core), n_other + n_core


def _replicate_to_tiles(hashed_df: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    """Replicate indexed vectors across a row of the bucket's grid, and queries down a column."""
    probes_df = hashed_df.select(
        "*", posexplode("probes").alias("place", "probe")
    ).withColumns(
        {
            "bucket": _bucket_key(col("probe")),
            "is_home": col("place") % settings.n_probes == 0,
        }
    )
    (row, n_rows, _), (column, n_columns, width) = _get_axis_blocks(
        "hosts"
    ), _get_axis_blocks("guests")
    query_tiles = sequence(column, n_rows * width - 1, width)
    index_tiles = sequence(row * width, row * width + n_columns - 1)
    tiles = when(col("is_home"), array_union(query_tiles, index_tiles)).otherwise(
        query_tiles
    )
    joined_df = probes_df.join(
        _plan_hot_bucket_grids(probes_df, settings.tile_size), "bucket", "left"
    )
    return joined_df.withColumn("tile", explode(tiles)).select(
        *("bucket", "tile", "first", "tag", "copies", "clique", "code", "probes"),
        floor(col("place") / settings.n_probes).alias("table"),
        (col("is_home") & (floor(col("tile") / width) == row)).alias("is_host"),
        (col("tile") % width == column).alias("is_guest"),
    )


def _verify(tiles: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    """Return the linked or borderline tile assignments, with ``n_links`` and a reachable ``root``.

    With only quantized codes, count the definite links and flag borderline pairs with
    ``is_doubtful``. With a ``vector`` column, count only borderline pairs, using exact cosines.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        ids = tile["first"].to_numpy()
        copies = tile["copies"].to_numpy()
        vectors = (
            to_scaled_matrix(tile["vector"]) if "vector" in tile.column_names else None
        )
        n_links = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        is_borderline = np.zeros(len(ids), bool)
        for indexed, queries, is_link in _iter_candidate_pairs(tile, settings):
            if vectors is None:
                is_borderline[indexed[~is_link]] = is_borderline[queries[~is_link]] = (
                    True
                )
            else:
                is_link = ~is_link & (
                    _compute_pair_cosines(vectors, indexed, queries)
                    >= settings.threshold
                )
            indexed = indexed[is_link]
            queries = queries[is_link]
            np.add.at(n_links, indexed, copies[queries])
            np.add.at(n_links, queries, copies[indexed])
            roots = _union_roots(roots, indexed, queries)
        results = {"n_links": n_links, "root": ids[roots], "is_doubtful": is_borderline}
        assignments = pa.table({name: tile[name] for name in SEAT} | results)
        return assignments.filter(is_borderline | (n_links > 0))

    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in tiles.select(SEAT).dtypes)
    schema += ", n_links bigint, root bigint, is_doubtful boolean"
    return tiles.groupBy("bucket", "tile").applyInArrow(verify_tile, schema)


def _iter_candidate_pairs(
    tile: pa.Table, settings: EmbeddingSettings
) -> Iterator[list[np.ndarray]]:
    """Yield candidate (indexed, query) pairs that first collide here, with a definite-link mask."""
    ids = tile["first"].to_numpy()
    cliques = tile["clique"].to_numpy()
    codes = QuantizedVectors(tile["code"])
    probes = (
        pc.list_flatten(tile["probes"])
        .to_numpy()
        .reshape(len(ids), -1, settings.n_probes)
    )
    all_indexed, all_queries = (
        np.flatnonzero(tile[role]) for role in ("is_host", "is_guest")
    )
    *earlier_tables, current_table = probes.swapaxes(0, 1)[
        : tile["table"][0].as_py() + 1
    ]
    for start in range(0, len(all_indexed), HOSTS_AT_ONCE):
        indexed = all_indexed[start : start + HOSTS_AT_ONCE]
        indexed, queries, _ = pairs = codes.possible_pairs(
            indexed, all_queries, settings.threshold
        )
        same_clique = (cliques[indexed] == cliques[queries]) & (
            cliques[indexed] != NO_CLIQUE
        )
        indexed, queries, _ = pairs = [array[~same_clique] for array in pairs]
        for table in earlier_tables:
            collided = is_probed(table[indexed], table[queries]) | is_probed(
                table[queries], table[indexed]
            )
            indexed, queries, _ = pairs = [array[~collided] for array in pairs]
        is_first = (ids[indexed] < ids[queries]) | ~is_probed(
            current_table[queries], current_table[indexed]
        )
        yield [array[is_first] for array in pairs]


def _compute_pair_cosines(
    vectors: np.ndarray, indexed: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each pair, assuming few distinct indexed vectors."""
    distinct, inverse = np.unique(indexed, return_inverse=True)
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    return (vectors[distinct] @ vectors.T)[inverse, queries] / np.sqrt(
        sq_norms[indexed] * sq_norms[queries]
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of linked positions, with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
