"""End-to-end pipelines that chain the feature job and the clustering job."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from postgrove import defaults
from postgrove.jobs.clustering import run_clustering
from postgrove.jobs.corpus import vetted_posts
from postgrove.jobs.features import run_feature_job
from postgrove.operators.cleaning import Cleaner
from postgrove.operators.profiles import top_clusters
from postgrove.operators.tfidf import fit_tfidf
from postgrove.runtime import map_concurrently
from postgrove.sources.folders import require_path_absent, scratch_folder
from postgrove.sources.tables import write_table

FEATURES = "features"

# Each dump gets its own Spark jobs and model, which only scales to a modest number of dumps.
MAX_DUMPS = 10_000


def profile_users(
    spark: SparkSession, corpus: str, output: str, cleaner: Cleaner, k: int = defaults.K
) -> DataFrame:
    """Write ``features`` and ``predictions`` for a CSV corpus, and rank each user's clusters."""
    require_path_absent(spark, output)
    run_feature_job(spark, corpus, f"{output}/{FEATURES}", cleaner)
    return top_clusters(
        run_clustering(spark, "kmeans", f"{output}/{FEATURES}", output, k), k
    )


def cluster_dumps(
    records: DataFrame,
    output: str,
    cleaner: Cleaner,
    num_features: int = defaults.LARGE_FEATURES,
    k: int = defaults.K,
) -> dict[str, DataFrame]:
    """Clean and cluster the ``csv_record`` rows separately for each ``dump_name``.

    Each dump's ``features`` and ``predictions`` are written under ``dump=NAME``. Malformed records
    are quarantined as described in ``vetted_posts``. Returns the predictions keyed by dump name.
    """
    spark = records.sparkSession
    require_path_absent(spark, output)
    dump_names = sorted(
        name for (name,) in records.select("dump_name").distinct().take(MAX_DUMPS + 1)
    )
    if len(dump_names) > MAX_DUMPS:
        raise ValueError(f"more than {MAX_DUMPS} dumps; run them in several parts")

    def cluster_dump(name: str) -> DataFrame:
        dump_dir = f"{output}/dump={quote(name, safe='')}"
        in_dump = (col("dump_key") == xxhash64(lit(name))) & (col("dump_name") == name)
        dump_df = cleaned_df.where(in_dump).drop("dump_key")
        fit_tfidf(dump_df, num_features).transform(dump_df).write.parquet(
            f"{dump_dir}/{FEATURES}"
        )
        return run_clustering(spark, "kmeans", f"{dump_dir}/{FEATURES}", dump_dir, k)

    # Clean all dumps in one scan and partition by dump, so each run reads only its own partition.
    with scratch_folder(spark, "dumps") as scratch_dir:
        with vetted_posts(records, output) as posts_df:
            tokenized_df = cleaner.for_corpus(posts_df).clean(posts_df)
            keyed_df = tokenized_df.withColumn("dump_key", xxhash64("dump_name"))
            cleaned_df = write_table(
                keyed_df, f"{scratch_dir}/cleaned", partition_by="dump_key"
            )
        return dict(zip(dump_names, map_concurrently(spark, cluster_dump, dump_names)))
