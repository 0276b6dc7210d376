"""File system utilities for any storage Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from postgrove.runtime import new_scratch_path

BATCH_PREFIX = "batch="
# Directory of commit markers: one empty file per completed batch, named after its directory.
COMMITTED = "_committed"


def _resolve(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def require_path_absent(spark: SparkSession, location: str) -> None:
    """Raise if the output already exists, so a job fails fast instead of after hours of work."""
    if exists(spark, location):
        raise FileExistsError(f"output already exists: {location}")


def list_file_sizes(spark: SparkSession, location: str) -> dict[str, int]:
    """Return each entry's size in bytes by name, or an empty dict if the directory is missing."""
    fs, path = _resolve(spark, location)
    statuses = fs.listStatus(path) if fs.exists(path) else []
    return {status.getPath().getName(): status.getLen() for status in statuses}


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. On object stores this is a non-atomic copy."""
    fs, path = _resolve(spark, source)
    if not fs.rename(path, _resolve(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def remove_folder(spark: SparkSession, location: str) -> None:
    """Recursively delete a directory. Jobs only delete directories they created in the same run."""
    fs, path = _resolve(spark, location)
    fs.delete(path, True)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file without running a Spark job."""
    fs, path = _resolve(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file into a string."""
    fs, path = _resolve(spark, location)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a shared temporary directory for intermediate tables and delete it on exit."""
    location = new_scratch_path(spark, label)
    fs, path = _resolve(spark, location)
    fs.mkdirs(path)
    try:
        yield location
    finally:
        remove_folder(spark, location)


def list_batch_folders(spark: SparkSession, location: str) -> dict[int, str]:
    """Map each committed batch id under ``location`` to its directory, in ascending order."""
    names = [
        n
        for n in list_file_sizes(spark, f"{location}/{COMMITTED}")
        if n.startswith(BATCH_PREFIX)
    ]
    ids = (int(name.removeprefix(BATCH_PREFIX).partition(".")[0]) for name in names)
    return {
        batch_id: f"{location}/{name}" for batch_id, name in sorted(zip(ids, names))
    }


def batch_ids(spark: SparkSession, location: str) -> list[int]:
    """Return the committed batch ids under ``location`` in ascending order."""
    return list(list_batch_folders(spark, location))


def write_batch_once(
    spark: SparkSession, location: str, batch_id: int, write: Callable[[str], None]
) -> bool:
    """Write a batch idempotently. Return True if written, or False if already committed.

    ``write`` populates a hidden staging directory, which is then renamed to the batch directory.
    The commit marker is written last, so the rename doesn't need to be atomic: partial output from
    a failed attempt is never read, and the retry writes to a sibling directory.
    """
    if batch_id in batch_ids(spark, location):
        return False
    attempt_id = uuid.uuid4().hex
    name = f"{BATCH_PREFIX}{batch_id}"
    if exists(spark, f"{location}/{name}"):
        name = f"{name}.{attempt_id}"
    write(f"{location}/_attempt-{attempt_id}")
    move(spark, f"{location}/_attempt-{attempt_id}", f"{location}/{name}")
    write_text(spark, f"{location}/{COMMITTED}/{name}", "")
    return True
