"""Detect near-duplicate documents by the probability Jaccard similarity of word shingle counts.

1. One pass computes each document's digest and the LSH band keys of its ProbMinHash signature.
   Exact duplicates are linked to the copy with the smallest id, and only that copy proceeds.
2. The smallest id in an LSH bucket is its hub. All buckets with the same hub form a candidate
   group, so a text is shuffled to a few groups instead of once per band.
3. Candidate groups are split into blocks of bounded size. A task verifies one block exactly and
   returns only enough edges to connect its matches. Connected components merge the blocks' results.
4. A group with several blocks may still contain pairs that were never compared. Texts that provably
   cannot match are pruned, and the remaining texts outside the group's largest class are verified
   block by block against all other blocks.

The resulting classes are the same as those from verifying every pair in every bucket, but pairs are
never enumerated, and large duplicate clusters or widely shared passages take only linear work.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from postgrove.llm.components import connected_components
from postgrove.llm.frames import (
    with_computed_columns,
    join_results,
    prepare_lookup_table,
    sanitize_text,
)
from postgrove.llm.probminhash import (
    ROUNDING_TOLERANCE,
    compute_band_keys,
    merge_similar,
    compute_signatures,
)
from postgrove.llm.text import CsrMatrix, count_shingles, slices
from postgrove.operators.joins import broadcast_if_small
from postgrove.runtime import materialize

# A text's load is its shingle count plus this overhead, which also bounds the rows per block.
LOAD_PER_TEXT = 256


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity threshold, shingling and LSH settings for near-duplicate detection.

    With the default bands, the false negative rate for a pair at the threshold is 3e-6.
    ``block_shingles`` is the mean load of a block. It bounds task memory without affecting results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 5
    block_shingles: int = 1 << 18


def find_near_duplicates(
    docs: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``class_id``, the smallest integer id in each connected component, and flag it ``kept``.

    Texts are linked if they are identical or their similarity is at least ``threshold``. A text
    shorter than a shingle counts as one shingle. Null, empty and wordless texts match only identical
    ones, with null treated as empty. Rows that share an id are one document and get one class. Rows
    with a null id are skipped: they get a null class and are kept. Existing columns with the output
    names are overwritten. Long texts are not truncated, and an empty input gives an empty result.
    """
    texts = docs.select(
        col(id_column).cast("bigint").alias("id"), sanitize_text(text_column)
    )
    texts = texts.toDF("id", "text").where(col("id").isNotNull())
    classes = _find_duplicate_classes(texts, settings).toDF(id_column, "class_id")
    class_id = coalesce("class_id", id_column)
    return join_results(docs, broadcast_if_small(classes), id_column).withColumns(
        {"class_id": class_id, "kept": class_id.eqNullSafe(col(id_column))}
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate to one row per ``find_near_duplicates`` class, leaving all columns unchanged.

    If several rows share the kept id, the one whose text sorts first is kept. All rows with a null
    id are kept.
    """
    packed = docs.select(id_column, struct("*")).toDF("id", "row")
    representatives = find_near_duplicates(
        packed, settings, "id", f"row.{text_column}"
    ).where("kept")
    duplicate_ids = (
        packed.groupBy("id").count().where(col("count") > 1).select("id").dropna()
    )
    duplicate_lookup = prepare_lookup_table(duplicate_ids)
    if not duplicate_lookup.count():
        return representatives.select("row.*")
    first_row = min_by("row", sanitize_text(f"row.{text_column}")).alias("row")
    deduplicated = (
        representatives.join(duplicate_lookup, "id", "left_semi")
        .groupBy("id")
        .agg(first_row)
        .select("row.*")
    )
    return (
        representatives.join(duplicate_lookup, "id", "left_anti")
        .select("row.*")
        .union(deduplicated)
    )


def _find_duplicate_classes(
    texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the ``id`` and ``class_id`` of every text that has an exact or near duplicate."""
    signatures = materialize(_compute_signatures(texts, settings))
    canonical_ids = _min_id_per_shared_key(signatures, "digest", "first")
    exact_edges = signatures.join(canonical_ids, "digest").select("id", "first")
    is_canonical = col("first").isNull() | (col("first") == col("id"))
    candidates = _build_candidate_groups(
        signatures.join(canonical_ids, "digest", "left").where(is_canonical)
    )

    n_blocks = _n_blocks(F.sum("load"), settings).alias("n_blocks")
    large_groups = prepare_lookup_table(
        candidates.groupBy("hub").agg(n_blocks).where(col("n_blocks") > 1)
    )
    near_edges = _verify(_blocks(candidates, large_groups), texts, settings)
    classes = connected_components(exact_edges.union(near_edges)).toDF("id", "class_id")

    members = candidates.join(large_groups, "hub").join(
        broadcast_if_small(classes), "id", "left"
    )
    members = members.select(
        "hub", "id", "load", coalesce("class_id", "id").alias("class_id")
    )
    cross_block_edges = _find_cross_block_links(materialize(members), texts, settings)
    if cross_block_edges is None:
        return classes
    return connected_components(classes.union(cross_block_edges)).toDF("id", "class_id")


def _compute_signatures(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    def hash_texts(chunk: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        counts = count_shingles(chunk, settings.shingle_words)
        keys = compute_band_keys(
            compute_signatures(counts, settings.n_bands * settings.band_size),
            settings.n_bands,
        )
        sizes = np.diff(counts.offsets)
        return [
            row if size else None for row, size in zip(keys, sizes)
        ], sizes + LOAD_PER_TEXT

    hashed = with_computed_columns(
        texts, "text", hash_texts, "bands array<bigint>, load bigint"
    )
    return hashed.select(
        "id", unhex(sha2("text", 256)).alias("digest"), "bands", "load"
    )


def _min_id_per_shared_key(df: DataFrame, key: str, alias: str) -> DataFrame:
    """Return the smallest id for each key shared by multiple distinct ids."""
    id_ranges = df.groupBy(key).agg(
        F.min("id").alias(alias), F.max("id").alias("largest")
    )
    return prepare_lookup_table(
        id_ranges.where(col(alias) < col("largest")).drop("largest")
    )


def _build_candidate_groups(signatures: DataFrame) -> DataFrame:
    """Return ``hub``, ``id`` and ``load`` for every text in a hub's buckets, including the hub."""
    buckets = signatures.select("id", "load", explode("bands").alias("band"))
    hubs = _min_id_per_shared_key(buckets, "band", "hub")
    return materialize(
        buckets.join(hubs, "band").select("hub", "id", "load").distinct()
    )


def _n_blocks(load: Column, settings: NearDuplicateSettings) -> Column:
    return ceil(load / settings.block_shingles)


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("hub", "id"), n_blocks)


def _blocks(candidates: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Assign each text to one block per candidate group, replicating the hub to every block."""
    n_blocks = coalesce("n_blocks", lit(1))
    hub_blocks = when(col("id") == col("hub"), sequence(lit(0), n_blocks - 1))
    block_id = explode(hub_blocks.otherwise(array(_assign_block(n_blocks)))).alias(
        "table"
    )
    assignments = candidates.join(large_groups, "hub", "left").select(
        "hub", "id", block_id
    )
    return assignments.withColumn("class_id", col("id"))


def _verify(
    assignments: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return edges between the classes of similar texts that share a (``hub``, ``table``) key."""

    def find_edges(table: pa.Table) -> pa.Table:
        counts = (
            count_shingles(chunk, settings.shingle_words)
            for chunk in slices(table["text"])
        )
        classes, first_indices, groups = np.unique(
            table["class_id"].to_numpy(), True, True
        )
        merged = classes[
            merge_similar(CsrMatrix.stack(counts), groups, settings.threshold)[
                first_indices
            ]
        ]
        return pa.table(
            {"one": classes[merged < classes], "other": merged[merged < classes]}
        )

    assigned_texts = texts.join(prepare_lookup_table(assignments), "id")
    return assigned_texts.groupBy("hub", "table").applyInArrow(
        find_edges, "one bigint, other bigint"
    )


def _find_cross_block_links(
    members: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame | None:
    """Return the cross-block edges of multi-block candidate groups, or None if there are none."""
    if not (multi_class_groups := _find_multi_class_groups(members, settings)).count():
        return None
    members = members.join(multi_class_groups, "hub", "left_semi")
    ids = prepare_lookup_table(members.select("id").distinct())
    texts = materialize(texts.join(ids, "id", "left_semi"))
    members = members.join(
        prepare_lookup_table(_find_unmatchable_ids(texts, settings)), "id", "left_anti"
    )
    if not (multi_class_groups := _find_multi_class_groups(members, settings)).count():
        return None
    edges = materialize(
        _verify(
            _build_block_pairs(members.join(multi_class_groups, "hub")), texts, settings
        )
    )
    return edges if edges.count() else None


def _find_multi_class_groups(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the candidate groups that contain more than one class.

    ``main_class`` is the class with the largest load, ``n_main`` is the number of blocks it needs,
    and ``n_stray`` is the number of blocks needed by the remaining (minority) classes.
    """
    class_loads = members.groupBy("hub", "class_id").agg(F.sum("load").alias("load"))
    group_stats = class_loads.groupBy("hub").agg(
        F.max(struct("load", "class_id"))["class_id"].alias("main_class"),
        _n_blocks(F.max("load"), settings).alias("n_main"),
        _n_blocks(F.sum("load") - F.max("load"), settings).alias("n_stray"),
    )
    return prepare_lookup_table(group_stats.where(col("n_stray") > 0))


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Pair each minority block with every other block; main-class blocks are already connected."""
    n_main = col("n_main")
    n_minority = col("n_stray")
    is_minority = col("class_id") != col("main_class")
    own_block = when(is_minority, _assign_block(n_minority)).otherwise(
        n_minority + _assign_block(n_main)
    )
    other_blocks = sequence(
        lit(0), when(is_minority, n_minority + n_main).otherwise(n_minority) - 1
    )
    paired = members.select(
        "*", own_block.alias("own"), explode(other_blocks).alias("other")
    )
    pair_id = greatest("own", "other") * n_minority + least("own", "other")
    assignments = paired.where(col("own") != col("other"))
    return assignments.select("hub", "id", "class_id", pair_id.alias("table"))


def _find_unmatchable_ids(
    texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the ids with too much weight in unique shingles to match any other of ``texts``."""

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for chunk in slices(batch["text"]):
                counts = count_shingles(chunk, settings.shingle_words)
                normalized = counts.values / counts.per_entry(
                    counts.row_sums(counts.values)
                )
                doc_ids = counts.per_entry(ids[: len(chunk)])
                ids = ids[len(chunk) :]
                yield pa.record_batch(
                    {"id": doc_ids, "shingle": counts.columns, "share": normalized}
                )

    shingles = texts.mapInArrow(
        explode_shingles, "id bigint, shingle bigint, share double"
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("n"), F.min("id").alias("id"), F.sum("share").alias("share")
    )
    unique_deductions = shingle_stats.where(col("n") == 1).select("id", -col("share"))
    # Every text starts with a weight of 1, so pruning is conservative for ids with several texts.
    weights = texts.select("id", lit(1.0).alias("share")).union(unique_deductions)
    shared_weights = weights.groupBy("id").agg(F.sum("share").alias("share"))
    return shared_weights.where(
        col("share") < settings.threshold - ROUNDING_TOLERANCE
    ).select("id")
