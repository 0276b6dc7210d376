"""Plan file boundaries for captured posts, and write and read the capture files."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_seconds

from postgrove import defaults
from postgrove.runtime import materialize
from postgrove.sources import folders
from postgrove.sources.incremental import BatchLog
from postgrove.sources.messages import read_captured

# Besides data files, a batch folder contains a manifest, running totals and any pending posts.
MANIFEST = "manifest.csv"
TOTALS = "_totals"
WORKING_COPY = "open"
MANIFEST_SCHEMA = "file_name string, n_posts bigint, n_bytes bigint"
QUARANTINE_SCHEMA = "message_id bigint, reason string, payload string"

# Sizes are estimated by compressing payloads in chunks of 1/RUNS_PER_FILE of a file, up to 1 MiB.
RUNS_PER_FILE, MAX_RUN_BYTES = 8, 1 << 20
# Number of file IDs reserved for each task when tasks write files independently.
FILES_PER_TASK = 10**9


@dataclass(frozen=True)
class FileLimits:
    """Limits on compressed bytes and posts. A file closes after the post that reaches either."""

    max_bytes: int = defaults.CAPTURE_FILE_BYTES
    max_posts: int | None = None

    def __post_init__(self) -> None:
        if self.max_bytes < 1 or (self.max_posts is not None and self.max_posts < 1):
            raise ValueError("a file must be allowed at least one post and one byte")


@dataclass
class _OpenFile:
    """State of the file currently being filled."""

    number: int
    n_posts: int = 0
    n_bytes: float = 0.0

    def fill(self, sizes: np.ndarray, limits: FileLimits) -> np.ndarray:
        """Return a file ID for each post size, rolling over whenever a file is full."""
        file_ids = np.empty(len(sizes), np.int64)
        start = 0
        offsets = np.concatenate([[0], np.cumsum(sizes, dtype=float)])
        while start < len(sizes):
            end = np.searchsorted(
                offsets, offsets[start] + limits.max_bytes - self.n_bytes
            )
            if limits.max_posts:
                end = min(end, start + limits.max_posts - self.n_posts)
            file_ids[start:end] = self.number
            if end <= len(sizes):
                self.number, self.n_posts, self.n_bytes = self.number + 1, 0, 0.0
            else:
                self.n_posts += len(sizes) - start
                self.n_bytes += offsets[-1] - offsets[start]
            start = end
        return file_ids


def assign_files_by_task(posts: DataFrame, limits: FileLimits) -> DataFrame:
    """Add a ``file`` ID column. Each task assigns its own files, avoiding a shuffle."""

    def add_file_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = _OpenFile(TaskContext.get().partitionId() * FILES_PER_TASK)
        for batch in batches:
            yield batch.append_column(
                "file",
                pa.array(file.fill(_estimate_compressed_sizes(batch, limits), limits)),
            )

    # Materialize so that the manifest matches the written files, even after a task retry.
    return materialize(
        posts.mapInArrow(add_file_ids, _schema_with_field(posts, "file bigint"))
    )


def assign_files_in_order(
    posts: DataFrame, limits: FileLimits
) -> tuple[DataFrame, int]:
    """Add a ``file`` ID column, filling files sequentially with posts sorted by all columns.

    Also returns the ID of the file that is still open.
    """

    def add_sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column(
                "size", pa.array(_estimate_compressed_sizes(batch, limits))
            )
            for batch in batches
        )

    sorted_posts = posts.repartitionByRange(*posts.columns).sortWithinPartitions(
        *posts.columns
    )
    sized = materialize(
        sorted_posts.mapInArrow(add_sizes, _schema_with_field(posts, "size float"))
    )
    start_states, open_file_id = _plan_file_boundaries(sized, limits)

    def add_file_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = _OpenFile(*start_states.get(TaskContext.get().partitionId(), [0]))
        for batch in batches:
            yield batch.append_column(
                "file", pa.array(file.fill(batch["size"].to_numpy(), limits))
            )

    return (
        sized.mapInArrow(add_file_ids, _schema_with_field(sized, "file bigint")).drop(
            "size"
        ),
        open_file_id,
    )


def _schema_with_field(df: DataFrame, field: str) -> str:
    return f"{df.schema.toNullable().toDDL()}, {field}"


def _estimate_compressed_sizes(batch: pa.RecordBatch, limits: FileLimits) -> np.ndarray:
    """Estimate each payload's compressed size from the compression ratio of its chunk."""
    chunk_bytes = min(max(limits.max_bytes // RUNS_PER_FILE, 1), MAX_RUN_BYTES)
    payloads = batch["payload"].cast(pa.binary()).to_numpy(zero_copy_only=False)
    sizes = pc.binary_length(batch["payload"]).to_numpy() + 1.0
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // chunk_bytes)) + 1
    for chunk, chunk_sizes in zip(
        np.split(payloads, boundaries), np.split(sizes, boundaries)
    ):
        chunk_sizes *= len(zlib.compress(b"\n".join(chunk))) / chunk_sizes.sum()
    # Round up to multiples of 1/256 so that sums are exact regardless of batching.
    return (np.ceil(sizes * 256) / 256).astype(np.float32)


def _plan_file_boundaries(
    sized: DataFrame, limits: FileLimits
) -> tuple[dict[int, list], int]:
    """Return the open file's state at the start of each range partition, and the last file ID.

    Each file boundary depends on the previous one, so a single task scans the sizes in order. Only
    the sizes (four bytes per post) are shuffled, not the payloads.
    """

    def pack_sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(batches):
            sort_key = {
                "range": [TaskContext.get().partitionId()],
                "step": [batch_index],
            }
            yield pa.record_batch(
                sort_key | {"sizes": [batch["size"].to_numpy().tobytes()]}
            )

    def scan_sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, states = _OpenFile(0), []
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["step"] == 0:
                states.append({"range": row["range"]} | asdict(file))
            file.fill(np.frombuffer(row["sizes"], np.float32), limits)
        yield pa.RecordBatch.from_pylist([*states, {"range": -1} | asdict(file)])

    packed = sized.select("size").mapInArrow(
        pack_sizes, "range long, step long, sizes binary"
    )
    ordered = packed.repartition(1).sortWithinPartitions("range", "step")
    states = ordered.mapInArrow(
        scan_sizes, "range long, number long, n_posts long, n_bytes double"
    )
    start_states = {partition_id: state for partition_id, *state in states.collect()}
    return start_states, start_states.pop(-1, [0])[0]


def _write_files(
    assigned: DataFrame, folder: str, previous_totals: tuple[int, int]
) -> None:
    """Write posts to a new folder by ``file`` ID, continuing the running file and post totals."""
    spark, (n_files, n_posts) = assigned.sparkSession, previous_totals
    epoch_sec = unix_seconds("received_at")
    stats = (
        assigned.groupBy("file")
        .agg(count("*"), F.min(epoch_sec), F.max(epoch_sec))
        .collect()
    )
    staging_dir, manifest = f"{folder}/_unnamed", []
    writer = assigned.select("file", "payload").write.partitionBy("file")
    writer.options(compression="gzip", maxRecordsPerFile=0).text(staging_dir)
    for file_id, n_lines, *time_range in sorted(stats):
        n_files, n_posts = n_files + 1, n_posts + n_lines
        start, end = (datetime.fromtimestamp(seconds, UTC) for seconds in time_range)
        name = f"posts-{start:%Y%m%d-%H%M%S}-{end:%H%M%S}-{n_files}.json.gz"
        file_sizes = folders.list_file_sizes(
            spark, f"{staging_dir}/file={file_id}"
        ).items()
        ((part_file, n_bytes),) = (
            entry for entry in file_sizes if entry[0].startswith("part-")
        )
        folders.move(
            spark, f"{staging_dir}/file={file_id}/{part_file}", f"{folder}/{name}"
        )
        manifest.append(f"{name},{n_lines},{n_bytes}\n")
    folders.remove_folder(spark, staging_dir)
    folders.write_text(spark, f"{folder}/{MANIFEST}", "".join(manifest))
    folders.write_text(spark, f"{folder}/{TOTALS}", f"{n_files},{n_posts}")


@dataclass(frozen=True)
class CaptureFolder:
    """Capture output folder: ``posts`` with their manifests and ``quarantine``, stored by batch."""

    spark: SparkSession
    path: str

    def batches(self) -> dict[int, str]:
        """Return the folder of each fully published batch, keyed by batch ID."""
        return folders.list_batch_folders(self.spark, f"{self.path}/posts")

    def posts(self) -> DataFrame:
        """Read and parse the published posts, including their source ``file_name``."""
        return read_captured(self.spark, self.path)

    def manifest(self) -> DataFrame:
        """Return one row per file: ``file_name``, ``n_posts`` and the compressed ``n_bytes``."""
        paths = [f"{batch_dir}/{MANIFEST}" for batch_dir in self.batches().values()]
        return self.spark.read.schema(MANIFEST_SCHEMA).csv(paths)

    def n_posts(self) -> int:
        """Return the number of published posts."""
        return self._totals()[1]

    @property
    def quarantine(self) -> BatchLog:
        """The log of non-post messages and their rejection reasons."""
        return BatchLog(self.spark, f"{self.path}/quarantine", QUARANTINE_SCHEMA)

    def publish(
        self, batch_id: int, assigned: DataFrame, pending: DataFrame | None = None
    ) -> bool:
        """Publish a batch's files idempotently, and return whether this call wrote them.

        All rows of a ``file`` must be in one partition. It is named ``posts-START-END-N.json.gz``
        from its first and last ``received_at`` in UTC and its sequence number in the capture. The
        ``pending`` posts are saved as a working copy, which is committed together with the files.
        """

        def write_batch(folder: str) -> None:
            _write_files(assigned, folder, self._totals())
            if pending is not None:
                pending.write.parquet(f"{folder}/{WORKING_COPY}")

        return folders.write_batch_once(
            self.spark, f"{self.path}/posts", batch_id, write_batch
        )

    def _totals(self) -> tuple[int, int]:
        """Return the running counts of published files and posts."""
        if not (batches := self.batches()):
            return 0, 0
        totals = folders.read_text(self.spark, f"{batches[max(batches)]}/{TOTALS}")
        n_files, n_posts = map(int, totals.split(","))
        return n_files, n_posts
