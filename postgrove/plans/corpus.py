"""Queries that read, validate and export the corpus as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postgrove.jobs.corpus import validate_dumps
from postgrove.plans import inputs
from postgrove.runtime import new_scratch_path, ensure_parallelism
from postgrove.sources.csv_files import read_posts
from postgrove.sources.csv_posts import parse_records, select_valid_posts, write_posts
from postgrove.sources.tables import read_table


def read_dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw dumps and return the well-formed records as typed posts."""
    return select_valid_posts(
        parse_records(ensure_parallelism(read_table(spark, data_dir, "dump_records")))
    )


def dump_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw dumps and return the quarantined records with their rejection reasons."""
    records = ensure_parallelism(read_table(spark, data_dir, "dump_records"))
    validated = validate_dumps(records, new_scratch_path(spark, "dumps"))
    return validated.quarantine.select("record_id", "dump_name", "reason", "csv_record")


def read_csv_with_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus as CSV files with a header and read it back as plain strings."""
    export_path = new_scratch_path(spark, "export")
    write_posts(inputs.posts(spark, data_dir), export_path, header=True)
    return read_posts(spark, export_path, header=True, as_strings=True)
