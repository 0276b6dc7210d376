"""Corpus ingestion: import CSV files, validate raw dumps and append captured posts."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from postgrove.operators.ranking import top_n
from postgrove.runtime import cached, materialize, ensure_parallelism
from postgrove.sources import csv_files, csv_posts
from postgrove.sources.folders import require_path_absent
from postgrove.sources.tables import write_table

logger = logging.getLogger(__name__)

# Quarantine directory for malformed corpus lines; readers of the job's output skip it.
REJECTED_LINES = "_rejected/lines"


class IngestResult(NamedTuple):
    """The two tables written by ``validate_dumps`` and ``import_csv``."""

    posts: DataFrame
    quarantine: DataFrame


def validate_dumps(records: DataFrame, output: str) -> IngestResult:
    """Split raw ``csv_record`` rows into typed ``posts`` and a ``quarantine`` with reasons."""
    require_path_absent(records.sparkSession, output)
    is_valid = isnull("reason")
    with cached(csv_posts.parse_records(records)) as parsed_df:
        valid_df = parsed_df.where(is_valid).drop("csv_record", "reason")
        rejected_df = parsed_df.where(~is_valid).drop(*csv_posts.COLUMNS)
        return IngestResult(
            write_table(valid_df, f"{output}/posts"),
            write_table(rejected_df, f"{output}/quarantine"),
        )


def _is_malformed() -> Column:
    return col("reason") != "no_text"


def _parse_records(records: DataFrame, origin: Sequence[str] = ()) -> DataFrame:
    """Parse records, retaining ``csv_record`` and the ``origin`` values only for malformed rows."""
    raw_columns = {
        name: when(_is_malformed(), col(name)) for name in ("csv_record", *origin)
    }
    return csv_posts.parse_records(records).withColumns(raw_columns)


def _get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    malformed_df = parsed_df.where(_is_malformed())
    return malformed_df.drop(*csv_posts.COLUMNS).withColumnRenamed(
        "csv_record", "rejected_line"
    )


def import_csv(
    spark: SparkSession, input_path: str, output: str, header: bool = False
) -> IngestResult:
    """Import CSV files of any size into typed ``posts`` and a ``quarantine`` of malformed lines.

    Both tables record each row's source ``file``. Posts without text are kept, with null text.
    """
    require_path_absent(spark, output)
    with cached(
        _parse_records(csv_files.read_records(spark, input_path, header))
    ) as parsed_df:
        return IngestResult(
            write_table(csv_posts.select_valid_posts(parsed_df), f"{output}/posts"),
            write_table(_get_rejected_lines(parsed_df), f"{output}/quarantine"),
        )


def count_imported_rows(result: IngestResult) -> DataFrame:
    """Count accepted records (``n_accepted``) and rejected lines (``n_rejected``) per ``file``."""
    accepted_df = result.posts.select("file", lit(True).alias("is_good"))
    combined_df = accepted_df.union(result.quarantine.select("file", lit(False)))
    return combined_df.groupBy("file").agg(
        count_if("is_good").alias("n_accepted"),
        count_if(~col("is_good")).alias("n_rejected"),
    )


@contextmanager
def vetted_posts(
    records: DataFrame, output: str, origin: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Yield the valid posts parsed from ``csv_record`` rows, for a job that writes to ``output``.

    After the ``with`` block, malformed lines are quarantined under ``output`` and their count is
    logged. Only the quarantined rows keep the ``origin`` columns.
    """
    # Spark wastes time trying to compress cached id and text columns, but stores a struct as is.
    record = struct("*").dropFields("reason").alias("record")
    with cached(
        _parse_records(ensure_parallelism(records), origin).select(record, "reason")
    ) as packed_df:
        parsed_df = packed_df.select("record.*", "reason")
        yield csv_posts.select_valid_posts(parsed_df).drop(*origin)
        if n_rejected := _get_rejected_lines(parsed_df).count():
            _get_rejected_lines(parsed_df).write.parquet(
                path := f"{output}/{REJECTED_LINES}"
            )
            logger.warning("set %d malformed lines aside in %s", n_rejected, path)


@contextmanager
def corpus_posts(
    spark: SparkSession, corpus: str, output: str, header: bool = False
) -> Iterator[DataFrame]:
    """Yield the valid posts from the CSV files at ``corpus``; see ``vetted_posts``."""
    require_path_absent(spark, output)
    with vetted_posts(
        csv_files.read_records(spark, corpus, header), output, ["file"]
    ) as posts_df:
        yield posts_df


def append_new_captures(captured_df: DataFrame, corpus: str) -> DataFrame:
    """Append captured posts that are not yet in the CSV directory ``corpus``, and return them.

    Posts without text are skipped. The rest are deduplicated by ``post_id``, keeping the smallest
    user id and then the smallest text. The job is idempotent. Malformed corpus lines don't count
    as existing posts; they are left in place and their count is logged.
    """
    parsed_df = csv_posts.parse_records(
        csv_files.read_records(captured_df.sparkSession, corpus)
    )
    post_id = when(_is_malformed(), None).otherwise(col("post_id"))
    existing_ids_df = materialize(parsed_df.groupBy(post_id.alias("post_id")).count())
    if malformed := existing_ids_df.where(isnull("post_id")).first():
        logger.warning("ignored %d malformed lines in %s", malformed["count"], corpus)
    candidates_df = captured_df.where(col("text") != "").select(*csv_posts.COLUMNS)
    deduplicated_df = top_n(
        candidates_df, ["post_id"], [asc_nulls_last("user_id"), "text"], 1
    ).drop("rank")
    # Materialize first, because the append modifies the corpus that this result is derived from.
    new_posts_df = materialize(
        deduplicated_df.join(existing_ids_df, "post_id", "left_anti")
    )
    if not new_posts_df.isEmpty():
        csv_posts.write_posts(new_posts_df, corpus, append=True)
    return new_posts_df
