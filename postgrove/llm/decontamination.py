"""Benchmark decontamination using size-partitioned MinHash search and exact verification.

Containment is the fraction of an item's distinct word shingles that occur anywhere in a document.
Plain MinHash can't detect it, since a short item has near-zero Jaccard similarity to a long
document. Items are therefore partitioned by size (Zhu et al., "LSH Ensemble", 2016), and for each
partition a document is split into windows no larger than that partition's items. For one hash
function, an item's minimum-hash shingle occurs in the document with probability equal to the
containment, and is then the minimum of its window at least half of the time. This bound holds
regardless of document length or where the shingles occur, and sets the number of hash functions.

Items generated from one template share MinHash values, as does every document that quotes it. These
hot buckets don't store their item lists. A document that hits one is checked against the rarest
shingles of those items instead (prefix filtering), which adds no false negatives and has a cost
independent of the bucket size.

The index is broadcast and candidates are verified map-side, so no document text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from postgrove.llm.frames import (
    with_computed_columns,
    join_results,
    prepare_lookup_table,
    sanitize_text,
)
from postgrove.llm.text import (
    GOLDEN_64,
    RaggedArray,
    mix64,
    concat_ranges,
    hash_shingles,
    slices,
)
from postgrove.runtime import broadcast_limit, broadcast_model, materialize

# Partition p uses windows of 2**p shingles; the last partition also holds all larger items.
LAST_PARTITION = 6
BLOCK_SIZE = 1 << LAST_PARTITION
BLOCKS_PER_BATCH = 128
PREFILTER_SLOTS_PER_KEY = 16
# A bucket with more than LISTED_ITEMS items is hot and stores only the ``CROWD`` sentinel.
LISTED_ITEMS, CROWD = 16, -1
# Upper bounds on index size: bytes per (item, hash function) pair, and per byte of item text.
BYTES_PER_KEY = 12 + 2 * PREFILTER_SLOTS_PER_KEY
BYTES_PER_TEXT_BYTE = 8


@dataclass(frozen=True)
class ContainmentSettings:
    """Items match at or above ``threshold``, with a false negative rate of up to ``miss_rate``."""

    threshold: float = 0.5
    shingle_words: int = 5
    miss_rate: float = 1e-6

    @property
    def n_hashes(self) -> int:
        return math.ceil(math.log(self.miss_rate) / math.log(1 - self.threshold / 2))


class _MinHashPartition:
    """Sorted MinHash values of similarly sized items, with a prefilter that rejects most misses."""

    def __init__(self, items: list[int], minhashes: np.ndarray) -> None:
        keys = (np.arange(minhashes.shape[1]) << 32 | minhashes).ravel()
        order = np.argsort(keys)
        keys = keys[order]
        key_items = np.array(items, np.int32)[order // minhashes.shape[1]]
        _, starts, sizes = np.unique(keys, return_index=True, return_counts=True)
        is_hot = np.repeat(sizes > LISTED_ITEMS, sizes)
        stored_idx = concat_ranges(starts, np.where(sizes > LISTED_ITEMS, 1, sizes))
        self.keys = keys[stored_idx]
        self.items = np.where(is_hot, CROWD, key_items)[stored_idx]
        self.unlisted = np.unique(key_items[is_hot])
        self.sieve = np.zeros(
            1 << (PREFILTER_SLOTS_PER_KEY * len(keys)).bit_length(), bool
        )
        self.sieve[minhashes & (len(self.sieve) - 1)] = True

    def search(self, minhashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return block and item indices of the collisions in ``minhashes[hash, window, block]``."""
        candidates = np.flatnonzero(
            self.sieve.take(minhashes.ravel() & (len(self.sieve) - 1))
        )
        keys = (candidates // minhashes[0].size) << 32 | minhashes.ravel()[candidates]
        starts = np.searchsorted(self.keys, keys)
        hits = np.flatnonzero(self.keys.take(starts, mode="clip") == keys)
        n_items = np.searchsorted(self.keys, keys[hits], "right") - starts[hits]
        blocks = np.repeat(candidates[hits] % minhashes.shape[2], n_items)
        return blocks, self.items[concat_ranges(starts[hits], n_items)]


class _PrefixFilterIndex:
    """Inverted index of the items in hot buckets, keyed by each item's rarest shingles.

    Each prefix has more shingles than a matching text can be missing, so every match contains one.
    """

    def __init__(self, shingles: dict[int, np.ndarray], threshold: float) -> None:
        distinct, frequencies = np.unique(
            np.concatenate([*shingles.values()]), return_counts=True
        )
        prefixes = []
        for hashes in shingles.values():
            order = np.argsort(
                frequencies[np.searchsorted(distinct, hashes)], kind="stable"
            )
            prefixes.append(
                hashes[order[: len(hashes) - math.floor(threshold * len(hashes)) + 1]]
            )
        keys = np.concatenate(prefixes).astype(np.uint32)
        items = np.repeat(
            np.array([*shingles], np.int32), [len(prefix) for prefix in prefixes]
        )
        order = np.argsort(keys)
        self.keys, self.items = keys[order], items[order]

    def search(self, shingles: np.ndarray) -> np.ndarray:
        """Return the candidate items for a text with the given shingles."""
        keys = np.unique(shingles.astype(np.uint32))
        starts, ends = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        return self.items[concat_ranges(starts, ends - starts)]


class ItemIndex:
    """Index of benchmark items, with their distinct shingles and size-partitioned MinHashes."""

    def __init__(self, texts: pa.ChunkedArray, settings: ContainmentSettings) -> None:
        self.settings = settings
        seeds = np.arange(1, settings.n_hashes + 1, dtype=np.uint64) * GOLDEN_64
        self.multipliers = mix64(seeds).astype(np.uint32) | 1
        chunks = (
            hash_shingles(chunk, settings.shingle_words) for chunk in slices(texts)
        )
        self.shingles = [
            np.unique(chunk.run(i)) for chunk in chunks for i in range(len(chunk.sizes))
        ]
        items_by_level: dict[int, list[int]] = {}
        for item, size in enumerate(map(len, self.shingles)):
            if size:
                items_by_level.setdefault(
                    min(size.bit_length() - 1, LAST_PARTITION), []
                ).append(item)
        self.partitions: dict[int, _MinHashPartition] = {}
        for level, items in items_by_level.items():
            minhashes = [self._hash(self.shingles[item]).min(axis=1) for item in items]
            self.partitions[level] = _MinHashPartition(items, np.array(minhashes))
        hot_items = {
            i: self.shingles[i]
            for part in self.partitions.values()
            for i in part.unlisted
        }
        self.crowd = (
            _PrefixFilterIndex(hot_items, settings.threshold) if hot_items else None
        )

    def matches(self, texts: list[str]) -> Iterator[tuple[int, int, float]]:
        """Yield (text index, item index, exact containment) for each verified candidate."""
        shingles = hash_shingles(texts, self.settings.shingle_words)
        text_indices, items = self._candidates(shingles)
        for text_idx in np.unique(text_indices):
            text_hashes = np.sort(shingles.run(text_idx))
            candidates = items[text_indices == text_idx]
            if CROWD in candidates:
                candidates = np.append(
                    candidates[candidates != CROWD], self.crowd.search(text_hashes)
                )
            for item_idx in np.unique(candidates):
                item_hashes = self.shingles[item_idx]
                containment = np.mean(
                    text_hashes.take(
                        np.searchsorted(text_hashes, item_hashes), mode="clip"
                    )
                    == item_hashes
                )
                if containment >= self.settings.threshold:
                    yield text_idx, item_idx, containment

    def _hash(self, shingles: np.ndarray) -> np.ndarray:
        return np.multiply.outer(self.multipliers, shingles.astype(np.uint32))

    def _candidates(self, shingles: RaggedArray) -> np.ndarray:
        """Return text and item indices that share a MinHash in a power-of-two window of a block."""
        n_blocks = -(-shingles.sizes // BLOCK_SIZE)
        block_to_text = np.repeat(np.arange(len(n_blocks)), n_blocks)
        starts = shingles.offsets[block_to_text] + BLOCK_SIZE * concat_ranges(
            np.zeros_like(n_blocks), n_blocks
        )
        pairs = [np.zeros((2, 0), np.intp)]
        for offset in range(0, len(block_to_text), BLOCKS_PER_BATCH):
            text_indices = block_to_text[offset : offset + BLOCKS_PER_BATCH]
            positions = (
                starts[offset : offset + BLOCKS_PER_BATCH]
                + np.arange(BLOCK_SIZE)[:, None]
            )
            last_positions = shingles.offsets[text_indices + 1] - 1
            minhashes = self._hash(
                shingles.values[np.minimum(positions, last_positions)]
            )
            for level in range(max(self.partitions, default=-1) + 1):
                if level:
                    minhashes = np.minimum(minhashes[:, 0::2], minhashes[:, 1::2])
                if level in self.partitions:
                    blocks, items = self.partitions[level].search(minhashes)
                    pairs.append(np.array([text_indices[blocks], items]))
        return np.concatenate(pairs, axis=1)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the document id, ``item_id`` and exact ``containment`` of each matching pair.

    ``items`` must have ``item_id`` and ``text`` columns. On either side, text that is null, empty
    or shorter than one shingle never matches. Rows with a duplicate id, including null, are
    searched separately and reported once with their maximum containment. Other columns are ignored.

    The benchmark is sharded if its index would exceed the broadcast limit. Long texts are not
    truncated. The result is empty if either input is empty.
    """
    texts = docs.select(id_column, sanitize_text(text_column)).toDF("id", "text")
    matches = (
        _search_shard(texts, shard, settings) for shard in _shard_items(items, settings)
    )
    pairs = (
        reduce(DataFrame.union, matches)
        .groupBy("id", "item_id")
        .agg(F.max("containment"))
    )
    return pairs.toDF(id_column, "item_id", "containment")


def flag_leaks(
    docs: DataFrame,
    items: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
    text_column: str = "text",
) -> DataFrame:
    """Annotate each row with the ``find_leaks`` matches for its text, regardless of its id.

    Adds the sorted ``item_ids``, their maximum ``containment`` (0 if there are no matches) and
    ``contaminated``. Existing columns with these names are replaced.

    With one shard, rows are flagged in a single scan without a shuffle. With multiple shards,
    matches are joined back on a digest of the text. Both paths give the same result.
    """
    if len(shards := _shard_items(items, settings)) == 1:
        return _flag_without_shuffle(docs, shards[0], settings, text_column)
    digest = unhex(sha2(sanitize_text(text_column), 256))
    base_df = docs.drop("item_ids", "containment", "contaminated")
    keyed_df = base_df.select(digest.alias("digest"), struct("*").alias("row"))
    leaks = find_leaks(keyed_df, items, settings, "digest", f"row.{text_column}")
    leaks_by_digest = leaks.groupBy("digest").agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        F.max("containment").alias("containment"),
    )
    return join_results(
        keyed_df, prepare_lookup_table(leaks_by_digest), "digest"
    ).select(
        "row.*",
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("containment", lit(0.0)).alias("containment"),
        col("containment").isNotNull().alias("contaminated"),
    )


def _shard_items(items: DataFrame, settings: ContainmentSettings) -> list[DataFrame]:
    """Deduplicate items and split them into the fewest shards whose indexes can be broadcast."""
    items = items.select("item_id", sanitize_text("text").alias("text")).distinct()
    item_bytes = settings.n_hashes * BYTES_PER_KEY + BYTES_PER_TEXT_BYTE * octet_length(
        "text"
    )
    n_bytes = items.agg(F.sum(item_bytes)).first()[0] or 1
    n_shards = math.ceil(n_bytes / broadcast_limit(items.sparkSession))
    shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
    return [items.where(shard_id == i) for i in range(n_shards)]


def _flag_without_shuffle(
    docs: DataFrame, items: DataFrame, settings: ContainmentSettings, text_column: str
) -> DataFrame:
    shard = items.toArrow()
    index = ItemIndex(shard["text"], settings)
    index_broadcast = broadcast_model(
        docs.sparkSession, (index, shard["item_id"].to_pylist())
    )

    def flag_batch(texts: list[str]) -> tuple[list[list], np.ndarray, np.ndarray]:
        item_index, item_ids = index_broadcast.value
        matched_ids = [set() for _ in texts]
        max_containment = np.zeros(len(texts))
        for text_idx, item, containment in item_index.matches(texts):
            matched_ids[text_idx].add(item_ids[item])
            max_containment[text_idx] = max(max_containment[text_idx], containment)
        return (
            [sorted(ids - {None}) for ids in matched_ids],
            max_containment,
            max_containment > 0,
        )

    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"item_ids array<{id_type}>, containment double, contaminated boolean"
    return with_computed_columns(docs, text_column, flag_batch, schema)


def _search_shard(
    texts: DataFrame, items: DataFrame, settings: ContainmentSettings
) -> DataFrame:
    """Search all texts for the benchmark items in one shard."""
    shard = items.toArrow()
    index = ItemIndex(shard["text"], settings)
    index_broadcast = broadcast_model(
        texts.sparkSession, (index, shard["item_id"].combine_chunks())
    )

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_index, item_ids = index_broadcast.value
        for batch in batches:
            matches, offset = [], 0
            for chunk in slices(batch["text"]):
                matches += [
                    (offset + i, *rest) for i, *rest in item_index.matches(chunk)
                ]
                offset += len(chunk)
            if matches:
                row_indices, item_indices, containments = map(np.array, zip(*matches))
                columns = [
                    batch["id"].take(row_indices),
                    item_ids.take(item_indices),
                    containments,
                ]
                yield pa.record_batch(columns, ["id", "item_id", "containment"])

    schema = texts.schema[:1].add(items.schema["item_id"]).add("containment", "double")
    leaks = materialize(texts.mapInArrow(search_batches, schema))
    index_broadcast.unpersist()
    return leaks
