"""Tests for joins, ranking and sampling on skewed data (one key holds a third of the rows)."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnull,
    lit,
    spark_partition_id,
    xxhash64,
)

from postgrove.operators import joins, sampling
from postgrove.operators.ranking import SortedGroups, top_n
from postgrove.plans.features import shuffle_features
from postgrove.runtime import BROADCAST_LIMIT_SETTING
from postgrove.sources.tables import create_local_table
from tests.support import assert_same_rows, collect_rows, read_stored_rows

SKEWED_ROWS = [(i, 0 if i % 3 == 0 else i % 40) for i in range(600)]


@pytest.fixture
def skewed(spark):
    return create_local_table(spark, SKEWED_ROWS, "id int, key int")


@pytest.mark.parametrize("first_key", [0, 1], ids=["hot key listed", "hot key missing"])
def test_large_lookup_table_broadcasts_only_hot_keys(
    spark, skewed, configure, monkeypatch, first_key
):
    configure(BROADCAST_LIMIT_SETTING, "100")
    monkeypatch.setattr(joins, "HOT_KEYS", 10)
    values = {key: -key for key in range(first_key, 30)}
    lookup_df = create_local_table(spark, list(values.items()), "key int, value int")
    joined_df = joins.lookup_join(skewed, lookup_df, "key").select("id", "key", "value")
    assert_same_rows(
        collect_rows(joined_df), [(i, key, values.get(key)) for i, key in SKEWED_ROWS]
    )


@pytest.mark.parametrize("inline_words", [1, 100])
def test_word_lookup_preserves_token_order_and_duplicate_rows(
    spark, monkeypatch, inline_words
):
    monkeypatch.setattr(joins, "INLINE_WORDS", inline_words)
    lookup = joins.WordLookup(
        create_local_table(spark, [("b", "B"), ('"\\', "Q")], "w string, v string")
    )
    tokens_df = create_local_table(
        spark, [(["b", "a", '"\\', "b"],)] * 2 + [([],)], "tokens array<string>"
    )
    rewritten_df = lookup.rewrite(
        tokens_df, "tokens", lambda token, value: coalesce(value, token)
    )
    assert sorted(collect_rows(rewritten_df)) == [([],)] + [(["B", "a", "Q", "B"],)] * 2


@pytest.mark.parametrize("n_known", [0, 30])
def test_lookup_elements_across_multiple_batches(
    spark, configure, monkeypatch, n_known
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr(joins, "ROWS_PER_LOOKUP", 50)
    values = {key: [key / 2] * (key % 3) if key % 7 else None for key in range(n_known)}
    key_lists = [[key, None, i % 35, key] for i, key in SKEWED_ROWS] + [
        [],
        None,
        [None],
        [1],
        [1],
    ]
    keys_df = create_local_table(
        spark, [(keys,) for keys in key_lists], "keys array<int>"
    )
    lookup_df = create_local_table(
        spark, list(values.items()), "key bigint, value array<double>"
    )
    result_df = joins.lookup_elements(keys_df, col("keys"), lookup_df, "values")
    expected = [(keys, [values.get(key) for key in keys or []]) for keys in key_lists]
    assert sorted(collect_rows(result_df), key=repr) == sorted(expected, key=repr)


def expected_ranks():
    rank_by_key = Counter()
    for i, key in reversed(SKEWED_ROWS):
        rank_by_key[key] += 1
        yield i, key, rank_by_key[key]


def test_top_n(skewed):
    ranked_df = top_n(skewed, ["key"], [desc("id")], 3)
    assert_same_rows(
        collect_rows(ranked_df), [row for row in expected_ranks() if row[2] <= 3]
    )


@pytest.mark.usefixtures("as_if_large")
def test_full_ranking_splits_large_group_across_partitions(skewed):
    groups = SortedGroups(skewed, ["key"], [desc("id")])
    assert_same_rows(collect_rows(groups.ranked()), list(expected_ranks()))
    rows = collect_rows(groups.rows().withColumn("task", spark_partition_id()))
    assert [row[:2] for row in rows] == sorted(
        SKEWED_ROWS, key=lambda row: (row[1], -row[0])
    )
    assert len({partition_id for _, key, partition_id in rows if key == 0}) > 1


def test_shuffle_is_a_permutation_uncorrelated_with_row_ids(spark, data_dir):
    rows = sorted(collect_rows(shuffle_features(spark, data_dir)))
    stored = sorted(
        (r["row_id"], r["user_id"]) for r in read_stored_rows(data_dir, "post_features")
    )
    positions = [position for _, _, position in rows]
    assert [row[:2] for row in rows] == stored
    assert sorted(positions) == list(range(1, len(rows) + 1))
    assert abs(np.corrcoef(positions, range(len(rows)))[0, 1]) < 5 / len(rows) ** 0.5


def test_sample_is_a_prefix_of_the_shuffle_under_any_partitioning(skewed, configure):
    prefix = [
        row for row in collect_rows(sampling.shuffle(skewed, ["id"])) if row[2] <= 50
    ]
    configure("spark.sql.shuffle.partitions", "3")
    assert_same_rows(
        collect_rows(sampling.sample_rows(skewed.repartition(5), ["id"], 50, 600)),
        prefix,
    )


def test_sampling_retries_when_initial_fraction_is_too_small(skewed):
    assert sampling.sample_rows(skewed, ["id"], 50, n_rows=3000).count() == 50


def test_slices_sample_duplicate_rows_independently(skewed, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_PIECE", 16)
    duplicates_df = skewed.select("key")
    slices = sampling.sample_nested_slices(duplicates_df, sizes=[30, 300, 600, 601])
    small, half, full = (
        Counter(collect_rows(slice_df)) for slice_df in slices.values()
    )
    assert list(slices) == [small.total(), half.total(), full.total()] == [30, 300, 600]
    assert small <= half <= full == Counter((key,) for _, key in SKEWED_ROWS)
    assert 80 < half[(0,)] < 130
    repartitioned_slices = sampling.sample_nested_slices(
        duplicates_df.repartition(4), sizes=[300]
    )
    assert Counter(collect_rows(repartitioned_slices[300])) == half


def test_slices_scan_input_once_to_sample_and_once_to_fetch(spark, skewed):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    slices = sampling.sample_nested_slices(
        skewed.mapInArrow(count_rows, skewed.schema), sizes=[30, 300]
    )
    assert [slice_df.count() for slice_df in slices.values()] == [30, 300]
    assert rows_read.value == 2 * len(SKEWED_ROWS)


@pytest.mark.parametrize("copies_per_piece", [4, 9, 10])
def test_slices_with_nulls_and_duplicates_follow_hash_order(
    spark, monkeypatch, copies_per_piece
):
    monkeypatch.setattr(sampling, "COPIES_PER_PIECE", copies_per_piece)
    counts = {(None, None): 10, (1, None): 3, (None, 1): 1, (1, 1): 2}
    indexed_rows = [
        (*row, copy_index) for row, n in counts.items() for copy_index in range(n)
    ]
    df = create_local_table(spark, indexed_rows, "a int, b int, copy bigint")
    sort_key = xxhash64(lit(1), xxhash64("a", "b", isnull("a"), isnull("b")), "copy")
    sorted_rows = collect_rows(df.orderBy(sort_key).drop("copy"))
    slices = sampling.sample_nested_slices(
        df.drop("copy"), sizes=[3, 9, 16, 17], seed=1
    )
    samples = {
        size: Counter(collect_rows(slice_df)) for size, slice_df in slices.items()
    }
    assert samples == {size: Counter(sorted_rows[:size]) for size in (3, 9, 16)}


@pytest.mark.parametrize("no_row", ["false", "rand() < 0 * id"])
def test_sampling_empty_input_returns_no_rows(skewed, no_row):
    empty_df = skewed.repartition(2).where(no_row)
    assert sampling.sample_nested_slices(empty_df, sizes=[1]) == {}
    assert collect_rows(sampling.sample_rows(empty_df, ["id"], 1, 0)) == []
    assert collect_rows(sampling.sample_rows_without_key(empty_df, 1, 0)) == []
