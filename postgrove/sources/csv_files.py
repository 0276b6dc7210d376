"""Parallel CSV reader for posts, with support for multiline quoted text.

Lines end in LF or CRLF. A line that starts a well-formed record is joined with the rest of that
record. Any other line is rejected individually, so a malformed quote never consumes later posts.

Files are split by byte range. An open record can only end at the next line with an unpaired quote,
so the first such line after a split boundary determines whether a record could span that boundary.
The preceding split is scanned to confirm only in that case. Each task then assembles its own
records. Only the few records that span a boundary are shuffled, using a scan pruned to the splits
that contain them.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    encode,
    ifnull,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from postgrove.functions.text import trim_bytes
from postgrove.runtime import broadcast_model, materialize
from postgrove.sources.csv_posts import (
    COLUMNS,
    has_valid_ids,
    parse_records,
    select_valid_posts,
)
from postgrove.sources.tables import create_local_table

# Bit flags for a line's kind. A line like `1,2,"` closes a record if one is open, else opens one.
UNPAIRED, OPENS, CLOSES = 1, 2, 4
OPENS_OR_CLOSES = UNPAIRED + OPENS + CLOSES
_PAIRED_QUOTES = r'(?:[^"]++|"")*+'


class _Split(NamedTuple):
    """A split's location and the ids of any records that span its start and end boundaries."""

    file: str
    start: int
    entering: int | None
    leaving: int | None


class _SplitSummary(NamedTuple):
    """A split's location, input ``partition`` and quote statistics from ``_summarize_splits``."""

    file: str
    start: int
    partition: int
    split: int
    first: int | None = None
    last: int | None = None
    n_flips: int = 0


def read_records(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Read each record or rejected line as a ``csv_record`` with its source ``file``.

    Trailing line endings are stripped. Use ``parse_records`` to distinguish records from rejected
    lines. If ``header`` is set, the first line of each file is skipped.
    """
    scan = _LineScan(spark, path)
    summaries = _summarize_split_boundaries(scan)
    splits = _describe_splits(summaries)
    splits_bc = broadcast_model(spark, splits)

    def assemble_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, group in groupby(
            chain.from_iterable(map(_iter_splits, batches)), itemgetter(0)
        ):
            split = splits_bc.value[key]
            split_batches = map(itemgetter(1), group)
            if header and split.start == 0:
                split_batches = chain([next(split_batches).slice(1)], split_batches)
            for texts, record_id in _join_lines(split_batches, split):
                if n := len(texts):
                    file = pa.repeat(split.file, n)
                    start = pa.repeat(split.start, n)
                    columns = [
                        file,
                        start,
                        texts,
                        pa.repeat(pa.scalar(record_id, pa.int64()), n),
                    ]
                    yield pa.record_batch(columns, ["file", "start", "text", "number"])

    def assemble_records(lines: DataFrame) -> DataFrame:
        schema = "file string, start bigint, text string, number bigint"
        # Encoding replaces invalid UTF-8 bytes with U+FFFD.
        line = encode("line", "UTF-8").cast("string").alias("line")
        return lines.select("split", line, "kind").mapInArrow(
            assemble_partition, schema
        )

    records_df = (
        assemble_records(scan.lines()).where(isnull("number")).select("file", "text")
    )
    if spanned_keys := {
        key for key, s in splits.items() if (s.entering, s.leaving) != (None, None)
    }:
        lines = scan.lines(
            {row.partition for row in summaries if row.split in spanned_keys}
        )
        fragments_df = assemble_records(
            lines.where(col("split").isin(spanned_keys))
        ).dropna()
        joined = array_join(
            sort_array(collect_list(struct("start", "text")))["text"], "\n"
        )
        spanning_df = fragments_df.groupBy("file", "number").agg(joined).drop("number")
        records_df = records_df.union(materialize(spanning_df))
    text = col("text")
    record = when(text.endswith("\r"), trim_bytes(text, 0, 1)).otherwise(text)
    return records_df.select("file", record.alias("csv_record"))


def read_posts(
    spark: SparkSession, path: str, header: bool = False, as_strings: bool = False
) -> DataFrame:
    """Read well-formed posts from CSV files. An empty user id or text becomes null.

    Column names are the same with or without a header.
    """
    df = select_valid_posts(parse_records(read_records(spark, path, header)))
    return df.select(
        *(col(name).cast("string") if as_strings else name for name in COLUMNS)
    )


class _LineScan:
    """A line-based file scan that uses the same splits on every read."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        # Cast to binary to avoid decoding and re-encoding strings in the RDD round trip.
        file, line = (
            col(name).cast("binary") for name in ("_metadata.file_path", "value")
        )
        raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        df = raw_df.select(
            file.alias("file"), "_metadata.file_block_start", line.alias("line")
        )
        # Splits depend on the cores available at planning time, so all scans must share one plan.
        self._spark = spark
        self._rows = df._jdf.rdd()
        self._schema = df._jdf.schema()
        # Use Spark's ``_metadata.file_path`` extractor so paths match those of the scanned lines.
        file_format = spark._jvm.org.apache.spark.sql.execution.datasources.FileFormat
        path_extractor = file_format.BASE_METADATA_EXTRACTORS().apply("file_path")
        self._places = [
            (path_extractor.apply(split), split.start(), index)
            for index, partition in enumerate(self._rows.partitions())
            for split in partition.files()
        ]

    def splits(self) -> list[_SplitSummary]:
        """Return all splits in file order from the scan plan, without reading the files."""
        df = create_local_table(
            self._spark, self._places, "file string, start bigint, partition int"
        )
        return [
            _SplitSummary(*row)
            for row in sorted(df.select("*", _split_key()).collect())
        ]

    def leading_lines(self) -> DataFrame:
        """Return enough lines to include the first unpaired quote of each split after a boundary.

        A task stops reading at its first unpaired quote unless it has a later split to inspect.
        """
        to_scan = {index for _, start, index in self._places if start}
        full_scan = {
            b for (_, _, a), (_, start, b) in pairwise(self._places) if start and a == b
        }
        unpaired_df = self.lines(to_scan - full_scan).where(col("kind") != 0)
        return _first_per_partition(unpaired_df).union(self.lines(full_scan))

    def lines(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Return each ``line`` with its ``kind`` and ``split`` key, ordered within each split.

        If ``partitions`` is given, all other partitions are pruned.
        """
        spark, rdd = self._spark, self._rows
        if partitions is not None:
            partition_ids = spark._jvm.PythonUtils.toSeq(sorted(partitions)).toSet()
            rdd = spark._jvm.org.apache.spark.rdd.PartitionPruningRDD.create(
                rdd, partition_ids
            )
        jdf = spark._jsparkSession.createDataFrame(rdd, self._schema)
        return (
            DataFrame(jdf, spark)
            .toDF("file", "start", "line")
            .withColumns({name: col(name).cast("string") for name in ("file", "line")})
            .withColumns({"split": _split_key(), "kind": _classify_line(col("line"))})
        )


def _split_key() -> Column:
    return xxhash64("file", "start")


def _first_per_partition(df: DataFrame) -> DataFrame:
    """Return the first row of each partition, using the LocalLimit node of a ``limit(1)`` plan."""
    spark = df.sparkSession
    local_limit = df.limit(1)._jdf.queryExecution().analyzed().child()
    dataset_cls = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(dataset_cls.ofRows(spark._jsparkSession, local_limit), spark)


def _classify_line(line: Column) -> Column:
    opens = line.rlike(rf'\A[^,]*+,[^,]*+,"{_PAIRED_QUOTES}\z') & has_valid_ids(
        F.split(line, ",", 3)
    )
    closes = line.rlike(rf'\A{_PAIRED_QUOTES}"\r?\z')
    is_unpaired = line.contains('"') & ~line.rlike(rf"\A{_PAIRED_QUOTES}\z")
    kind = UNPAIRED + OPENS * opens.cast("int") + CLOSES * closes.cast("int")
    # Fast path for most quoted records: a line with one unescaped quote after a comma and another
    # at the end can neither open nor close a multiline record, so skip the regex matching.
    ends_with_unescaped_quote = (
        line.endswith('"') & ~line.endswith('""') & ~line.endswith(',"')
    )
    is_enclosed = (
        ends_with_unescaped_quote & line.contains(',"') & ~line.contains(',""')
    )
    return when(is_enclosed, UNPAIRED).when(is_unpaired, kind).otherwise(0)


def _summarize_split_boundaries(scan: _LineScan) -> list[_SplitSummary]:
    """Return all splits in file order, with only the statistics needed to resolve boundaries.

    A split's end state matters only if the next unpaired quote in its file can close a record.
    """
    splits = scan.splits()
    if not any(row.start for row in splits):
        return splits
    first_kinds = {
        row.split: row.first for row in _summarize_splits(scan.leading_lines())
    }
    splits = [row._replace(first=first_kinds.get(row.split)) for row in splits]
    candidates = [row for row in splits if row.start == 0 or row.first is not None]
    if to_scan := {
        a.partition for a, b in pairwise(candidates) if b.start and b.first & CLOSES
    }:
        stats = {
            row.split: row.asDict() for row in _summarize_splits(scan.lines(to_scan))
        }
        splits = [row._replace(**stats.get(row.split, {})) for row in splits]
    return splits


def _summarize_splits(lines: DataFrame) -> list[Row]:
    """Collect one row of quote statistics per ``split``.

    ``first`` is the first nonzero kind. ``last`` is the last kind that determines whether a record
    is open regardless of prior state. ``n_flips`` counts the ``OPENS_OR_CLOSES`` lines after it,
    each of which toggles that state.
    """
    # The mark column encodes a line's position, with its kind as the last decimal digit.
    kind, mark = col("kind"), col("mark")
    stats_df = (
        lines.withColumn("mark", monotonically_increasing_id() * 10 + kind)
        .groupBy("split")
        .agg(
            F.min(when(kind != 0, mark)).alias("first_mark"),
            F.max(when(~kind.isin(0, OPENS_OR_CLOSES), mark)).alias("last_mark"),
            collect_list(when(kind == OPENS_OR_CLOSES, mark)).alias("flips"),
        )
    )
    n_flips = size(F.filter("flips", lambda flip: flip > ifnull("last_mark", lit(-1))))
    first, last = ((col(f"{name}_mark") % 10).alias(name) for name in ("first", "last"))
    return stats_df.select("split", first, last, n_flips.alias("n_flips")).collect()


def _describe_splits(summaries: list[_SplitSummary]) -> dict[int, _Split]:
    """Map each split key to its location and the records that span its boundaries.

    A record spans a boundary if it is open there and the next unpaired quote closes it. Its id is
    the start offset of the split in which it opens.
    """
    splits = {}
    for file, group in groupby(summaries, attrgetter("file")):
        rows, open_ids = list(group), [None]
        for row in rows:
            was_open = (
                open_ids[-1] is not None if row.last is None else bool(row.last & OPENS)
            )
            new_open_id = row.start if was_open != row.n_flips % 2 else None
            open_ids.append(open_ids[-1] if row.first is None else new_open_id)
        will_close, leaving = False, None
        for row, open_id in zip(reversed(rows), reversed(open_ids[:-1])):
            will_close = will_close if row.first is None else row.first & CLOSES
            entering = open_id if will_close else None
            splits[row.split], leaving = (
                _Split(file, row.start, entering, leaving),
                entering,
            )
    return splits


def _iter_splits(lines: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    keys = lines["split"].to_numpy()
    for start, end in pairwise(
        [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
    ):
        yield int(keys[start]), lines.slice(start, end - start)


def _join_lines(
    batches: Iterable[pa.RecordBatch], split: _Split
) -> Iterator[tuple[pa.Array, int | None]]:
    """Yield a split's records and standalone lines as ``(texts, record_id)`` pairs.

    ``record_id`` is set only for fragments of records that span a split boundary.
    """
    record_id, pending = split.entering, []
    for batch in batches:
        lines = batch["line"]
        kinds = batch["kind"].to_numpy()
        if pending or record_id is not None:
            if not kinds.any():
                pending.append(lines)
                continue
            end = np.flatnonzero(kinds)[0] + 1
            if kinds[end - 1] & CLOSES:
                yield _concat_all_lines([*pending, lines[:end]]), record_id
                lines, kinds = lines[end:], kinds[end:]
            else:
                yield from ((chunk, None) for chunk in pending)
        bounds = _find_record_bounds(kinds)
        yield _concat_by_bounds(lines, bounds), None
        record_id, pending = None, (
            [lines[bounds[-1] :]] if bounds[-1] < len(lines) else []
        )
    if split.leaving is None:
        yield from ((chunk, None) for chunk in pending)
    else:
        yield _concat_all_lines(pending), split.leaving


def _find_record_bounds(kinds: np.ndarray) -> np.ndarray:
    """Return the start index of each record or standalone line.

    The last element is the start of the unterminated record, or ``len(kinds)`` if there is none.
    """
    unpaired = np.flatnonzero(kinds)
    # Append a sentinel line to close any unterminated record.
    positions = np.append(unpaired, len(kinds))
    flags = np.append(kinds[unpaired], CLOSES)
    pairs = np.flatnonzero((flags[:-1] & OPENS > 0) & (flags[1:] & CLOSES > 0))
    # A line that closes one record can't open the next, so keep every other pair in each run.
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pairs, prepend=-2) > 1, pairs, 0)
    )
    pairs = pairs[(pairs - run_starts) % 2 == 0]
    deltas = np.zeros(len(kinds) + 2, int)
    deltas[positions[pairs] + 1], deltas[positions[pairs + 1] + 1] = 1, -1
    return np.flatnonzero(np.cumsum(deltas[:-1]) == 0)


def _concat_by_bounds(lines: pa.Array, bounds: Iterable[int]) -> pa.Array:
    groups = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), lines)
    return pc.binary_join(groups, pa.scalar("\n", lines.type))


def _concat_all_lines(chunks: list[pa.Array]) -> pa.Array:
    lines = pa.concat_arrays(chunks)
    return _concat_by_bounds(lines, [0, len(lines)])
