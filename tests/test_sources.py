"""Tests for reading and writing posts. All records, including malformed ones, are synthetic."""

import gzip

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from postgrove.sources import csv_files, csv_posts
from postgrove.sources.folders import batch_ids, write_batch_once
from postgrove.sources.incremental import BatchLog, MergedTable
from postgrove.sources.messages import parse_messages, view_captured
from postgrove.sources.tables import SCHEMAS, create_local_table, read_features
from tests.odd_rows import PAYLOADS, RECORDS, TEXTS
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("header", [False, True])
def test_csv_round_trip_preserves_every_character(spark, tmp_path, header):
    texts = [
        *TEXTS,
        "nul\0inside",
        "\ufeffmark",
        '\\"',
        "post_id,user_id,text",
        "\r",
        "ends\r",
    ]
    rows = [(i, i or None, text) for i, text in enumerate(texts)]
    path = str(tmp_path / "corpus")
    csv_posts.write_posts(
        create_local_table(spark, rows, SCHEMAS["posts"]), path, header
    )
    expected = [(post_id, user_id, text or None) for post_id, user_id, text in rows]
    assert_same_rows(collect_rows(csv_files.read_posts(spark, path, header)), expected)


def test_records_are_parsed_strictly(spark):
    parsed_df = csv_posts.parse_records(
        create_local_table(spark, list(zip(RECORDS)), "csv_record string")
    )
    outcomes = {
        r.csv_record: r.reason or (r.post_id, r.user_id, r.text)
        for r in parsed_df.collect()
    }
    assert outcomes == RECORDS


def test_message_parser_validates_json_types(spark):
    parsed_df = parse_messages(
        create_local_table(spark, list(zip(PAYLOADS)), "payload string")
    )
    assert dict(collect_rows(parsed_df.select("payload", "reason"))) == PAYLOADS


def test_viewer_reads_every_line_of_plain_and_gzip_files(spark, tmp_path):
    line_with_name = '{"id":1,"text":" a\\nb ","user":{"name":"Vr\\u00e8l"}}\n'
    lines = (
        line_with_name + "\n{broken\n" + '{"id":2,"text":"no name"}\n' + line_with_name
    )
    (tmp_path / "plain.json").write_text(lines)
    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(lines.encode()))
    assert (
        collect_rows(view_captured(spark, str(tmp_path))) == [(1, "Vrèl::  a\nb ")] * 4
    )


def test_feature_tables_with_mllib_vectors_are_converted(spark, tmp_path):
    stored = [(Vectors.sparse(3, [2], [0.5]),), (Vectors.dense([1.0, 0.0, 2.0]),)]
    spark.createDataFrame(stored, ["features"]).write.parquet(str(tmp_path / "table"))
    converted = collect_rows(
        read_features(spark, str(tmp_path / "table")).select("features.*")
    )
    assert sorted(converted) == [(3, [0, 1, 2], [1.0, 0.0, 2.0]), (3, [2], [0.5])]


def test_failed_batch_is_not_committed_and_can_be_retried(spark, tmp_path):
    def write_then_fail(path):
        spark.range(1).write.parquet(path)
        raise RuntimeError("lost")

    output_path = str(tmp_path)
    with pytest.raises(RuntimeError):
        write_batch_once(spark, output_path, 0, write_then_fail)
    assert batch_ids(spark, output_path) == []
    assert write_batch_once(spark, output_path, 0, spark.range(2).write.parquet)
    assert not write_batch_once(spark, output_path, 0, spark.range(3).write.parquet)
    assert spark.read.parquet(output_path).count() == 2


def test_uncommitted_batch_is_ignored_and_overwritten(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "batch=0"))
    log = BatchLog(spark, str(tmp_path), "id bigint")
    assert log.batch_ids() == collect_rows(log.read()) == []
    assert log.append(0, spark.range(3)) and not log.append(0, spark.range(9))
    assert sorted(collect_rows(log.read())) == [(0,), (1,), (2,)]


def counts_by_key(spark, path):
    """Return a MergedTable of counts partitioned by key length."""

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return MergedTable(
        spark, str(path), "key string, n bigint", length("key"), sum_by_key, 2
    )


def counts(spark, **key_counts):
    return create_local_table(spark, list(key_counts.items()), "key string, n bigint")


def test_merged_table_skips_replayed_batches_compacts_and_expires(spark, tmp_path):
    table = counts_by_key(spark, tmp_path)
    assert collect_rows(table.read()) == []
    counts_by_key(spark, tmp_path).initialize(counts(spark, a=1, untouched=4))
    table.initialize(counts(spark, a=100))
    for batch_id in (0, 0, 1, 0, 5, 6, 7):
        table.apply(batch_id, counts(spark, a=2, b=3))
    assert sorted(collect_rows(table.read())) == [
        ("a", 11),
        ("b", 15),
        ("untouched", 4),
    ]
    retained_batches = {
        partition_dir.parent.name for partition_dir in tmp_path.glob("changes/*/part=1")
    }
    assert retained_batches == {"batch=-1", "batch=1", "batch=5", "batch=6", "batch=7"}
    with pytest.raises(ValueError, match="can't follow"):
        table.apply(3, counts(spark, a=1))


def test_batch_neither_reads_nor_rewrites_other_partitions(spark, tmp_path):
    table = counts_by_key(spark, tmp_path)
    table.initialize(counts(spark, a=1, untouched=4))
    (other_partition_file,) = tmp_path.glob("changes/*/part=9/*.parquet")
    original_bytes = other_partition_file.read_bytes()
    other_partition_file.write_bytes(b"made unreadable for the test")
    for batch_id in range(3):
        table.apply(batch_id, counts(spark, a=1))
    assert list(tmp_path.glob("changes/*/part=9/*.parquet")) == [other_partition_file]
    other_partition_file.write_bytes(original_bytes)
    assert sorted(collect_rows(table.read())) == [("a", 4), ("untouched", 4)]
