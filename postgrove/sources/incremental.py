"""Parquet tables that are updated incrementally in batches."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, shiftright

from postgrove import defaults
from postgrove.runtime import materialize
from postgrove.sources import folders

# Batch id of a table's initial load; streaming batch ids start at 0.
INITIAL_BATCH = -1

# Partition ids are taken modulo this, so outlier dates or sparse ids can't create too many
# directories.
MAX_PARTITIONS = 1024
# Per-batch manifest that maps each partition to the batches containing its current rows.
CONTENTS_FILE = "_contents.json"


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one directory per batch."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, batch_id: int, df: DataFrame) -> bool:
        """Append a batch unless its id is already committed, and return whether it was written."""
        return folders.write_batch_once(
            self.spark, self.path, batch_id, df.write.parquet
        )

    def batch_ids(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        return folders.batch_ids(self.spark, self.path)

    def read(self, ids: list[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        batch_dirs = folders.list_batch_folders(self.spark, self.path)
        paths = [batch_dirs[i] for i in (batch_dirs if ids is None else ids)]
        return self.spark.read.schema(self.schema).parquet(*paths)


def id_range_partition(column: str, bits: int = defaults.ID_RANGE_BITS) -> Column:
    """Return a partition expression that buckets ids into ranges of size ``2**bits``."""
    return shiftright(column, bits)


class MergedTable:
    """A merge-on-read table with one current row per key, partitioned by day or key range.

    ``partition_expr`` maps each key to an integer. ``merge`` reduces rows to one per key, for
    example by summing counts, and must give the same result when applied incrementally.

    A batch appends a fragment only to the partitions that contain its keys. A partition that
    already has ``max_pieces`` fragments is compacted into one. Readers merge only partitions with
    multiple fragments. Superseded fragments are retained for in-flight readers until the
    partition's next compaction, and are then deleted if this instance wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_expr: Column,
        merge: Callable[[DataFrame], DataFrame],
        max_pieces: int = 8,
    ) -> None:
        self.spark = spark
        self.path = path
        self._changes = f"{path}/changes"
        self._schema = schema
        self._partition = (
            pmod(partition_expr, lit(MAX_PARTITIONS)).cast("int").alias("part")
        )
        self._merge, self._max_pieces = merge, max_pieces
        self._written: set[int] = set()
        self._superseded: dict[int, list[int]] = {}

    def initialize(self, df: DataFrame) -> None:
        """Load the initial rows. Does nothing if the table already has a committed batch."""
        if not folders.batch_ids(self.spark, self._changes):
            self.apply(INITIAL_BATCH, df)

    def apply(self, batch_id: int, df: DataFrame) -> None:
        """Merge a batch into the table. Batch ids must increase; replayed batches are skipped."""
        batch_dirs, manifest = self._state()
        if batch_id in batch_dirs:
            return
        if batch_dirs and batch_id < max(batch_dirs):
            raise ValueError(
                f"batch {batch_id} can't follow batch {max(batch_dirs)} in {self.path}"
            )
        changes_df = materialize(self._merge(df))
        affected = {
            part: manifest.get(part, []) for part in self.partitions_of(changes_df)
        }
        to_compact = {
            part: ids for part, ids in affected.items() if len(ids) >= self._max_pieces
        }
        if to_compact:
            changes_df = self._merge(
                changes_df.unionByName(self._pieces(batch_dirs, to_compact))
            )
        for part, ids in affected.items():
            manifest[part] = [batch_id] if part in to_compact else [*ids, batch_id]

        def write_batch(staging_dir: str) -> None:
            changes_df.select("*", self._partition).write.parquet(
                staging_dir, partitionBy="part"
            )
            folders.write_text(
                self.spark, f"{staging_dir}/{CONTENTS_FILE}", json.dumps(manifest)
            )

        folders.write_batch_once(self.spark, self._changes, batch_id, write_batch)
        self._written.add(batch_id)
        for part, ids in to_compact.items():
            for stale_id in self._written.intersection(self._superseded.get(part, [])):
                folders.remove_folder(self.spark, f"{batch_dirs[stale_id]}/part={part}")
            self._superseded[part] = ids

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct table partitions that the rows of ``df`` belong to."""
        return [part for (part,) in df.select(self._partition).distinct().collect()]

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default."""
        batch_dirs, manifest = self._state()
        if partitions is not None:
            manifest = {part: manifest[part] for part in partitions if part in manifest}
        compacted = {part: ids for part, ids in manifest.items() if len(ids) == 1}
        fragmented = {part: ids for part, ids in manifest.items() if len(ids) > 1}
        df = self._pieces(batch_dirs, compacted)
        return (
            df.unionByName(self._merge(self._pieces(batch_dirs, fragmented)))
            if fragmented
            else df
        )

    def _state(self) -> tuple[dict[int, str], dict[int, list[int]]]:
        """Return batch directories by id and the latest manifest of batch ids by partition."""
        if not (batch_dirs := folders.list_batch_folders(self.spark, self._changes)):
            return {}, {}
        manifest = json.loads(
            folders.read_text(
                self.spark, f"{batch_dirs[max(batch_dirs)]}/{CONTENTS_FILE}"
            )
        )
        return batch_dirs, {int(part): ids for part, ids in manifest.items()}

    def _pieces(
        self, batch_dirs: dict[int, str], manifest: dict[int, list[int]]
    ) -> DataFrame:
        paths = [
            f"{batch_dirs[i]}/part={part}"
            for part, ids in manifest.items()
            for i in ids
        ]
        return self.spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )
