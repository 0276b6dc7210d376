"""Tests for query plan properties that affect performance at scale."""

import contextlib
import io
from types import SimpleNamespace

import pytest

from postgrove import runtime
from postgrove.plans import features, reports, users
from postgrove.sources.tables import read_table


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def test_cleaning_uses_no_python_udf_or_shuffle(spark, data_dir, cleaner):
    plan = get_query_plan(cleaner.clean(read_table(spark, data_dir, "posts")))
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count("Punct") == 1


def test_user_lookup_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_query_plan(users.classify_user(spark, data_dir, user_id=7))
    assert "EqualTo(user_id,7)" in plan
    assert "ReadSchema: struct<user_id:bigint,prediction:int>" in plan


def test_cluster_assignment_runs_once_without_shuffle(spark, data_dir):
    plan = get_query_plan(reports.nearest_centre(spark, data_dir))
    assert "Exchange" not in plan and "tokens" not in plan
    assert plan.count("nearest_centre(") == 1


@pytest.mark.parametrize("query", [users.user_top_words, users.cluster_top_users])
def test_top_n_applies_partial_limit_before_shuffle(spark, data_dir, query):
    assert "10, Partial" in get_query_plan(query(spark, data_dir))


def test_vocabulary_estimate_does_not_shuffle_terms(spark, data_dir):
    assert "hashpartitioning" not in get_query_plan(
        features.vocabulary_size_approx(spark, data_dir)
    )


def test_only_scans_with_too_few_partitions_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    multi_partition_df = spark.range(0, 100, 1, parallelism + 1)
    single_partition_df = spark.range(0, 100, 1, 1)
    assert runtime.ensure_parallelism(multi_partition_df) is multi_partition_df
    assert (
        runtime.ensure_parallelism(single_partition_df).rdd.getNumPartitions()
        == parallelism
    )


def test_intermediate_results_use_configured_shared_folder(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure(runtime.SHARED_FOLDER_SETTING, f"file://{tmp_path}/")
    assert runtime.materialize(spark.range(3)).count() == 3
    assert runtime.new_scratch_path(spark, "step").startswith(f"file:{tmp_path}/")
    assert len(list(tmp_path.iterdir())) == len(list(tmp_path.glob("*/rdd-*"))) == 1


def test_non_local_master_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=runtime.SHARED_FOLDER_SETTING):
        runtime.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
