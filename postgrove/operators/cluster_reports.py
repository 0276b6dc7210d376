"""Per-cluster reports on a predictions table: sizes, audiences and word statistics."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    hll_union_agg,
    inline,
    lit,
    log,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from postgrove import defaults
from postgrove.clustering.centres import zero_below
from postgrove.functions.sketches import (
    distinct_sketch,
    frequent_items,
    sketch_estimate,
)
from postgrove.functions.times import utc_date
from postgrove.operators.joins import broadcast_if_small
from postgrove.operators.ranking import top_n
from postgrove.operators.tfidf import with_bucket
from postgrove.runtime import materialize


def sizes(clustered: DataFrame) -> DataFrame:
    """Return each cluster's post count, distinct user count and ``share`` of all posts."""
    # The unpartitioned window only processes one row per cluster.
    return (
        clustered.groupBy("prediction")
        .agg(count("*").alias("n_posts"), count_distinct("user_id").alias("n_users"))
        .withColumn(
            "share", col("n_posts") / F.sum("n_posts").over(Window.partitionBy())
        )
    )


def compute_daily_shares(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's post count and ``share`` of posts per UTC day of ``created_at``.

    ``lift`` is the daily share divided by the cluster's share over the whole period, so a trending
    topic has a lift well above 1.
    """
    day = utc_date(col("created_at")).alias("day")
    counts = materialize(
        clustered.groupBy(day, "prediction").agg(count("*").alias("n_posts"))
    )
    share = col("n_posts") / F.sum("n_posts").over(Window.partitionBy("day"))
    cluster_total = F.sum("n_posts").over(Window.partitionBy("prediction"))
    baseline_share = cluster_total / counts.agg(F.sum("n_posts")).scalar()
    return counts.withColumns({"share": share, "lift": share / baseline_share})


def estimate_audiences(clustered: DataFrame) -> DataFrame:
    """Count posts and estimate distinct users and terms per cluster.

    The row with a null ``prediction`` holds the grand totals.
    """
    is_post_start = coalesce("position", lit(0)) == 0
    per_cluster = (
        clustered.select(
            "prediction",
            "user_id",
            posexplode_outer("tokens").alias("position", "token"),
        )
        .groupBy("prediction")
        .agg(
            count_if(is_post_start).alias("n_posts"),
            distinct_sketch("user_id").alias("users"),
            distinct_sketch("token").alias("terms"),
        )
    )
    totals = [
        coalesce(F.sum("n_posts"), lit(0)).alias("n_posts"),
        sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        sketch_estimate(hll_union_agg("terms")).alias("approx_terms"),
    ]
    estimates = per_cluster.groupBy("prediction").agg(*totals)
    return estimates.unionByName(per_cluster.agg(*totals), allowMissingColumns=True)


def count_words_by_cluster(clustered: DataFrame) -> DataFrame:
    """Count the occurrences ``n`` of each ``token`` per cluster."""
    tokens = clustered.select("prediction", explode("tokens").alias("token"))
    return tokens.groupBy("prediction", "token").agg(count("*").alias("n"))


def collect_top_words(clustered: DataFrame, n: int = defaults.TOP_N) -> DataFrame:
    """Collect each cluster's ``n`` most frequent tokens into the array ``top_words``.

    Ties are broken by code point.
    """
    ranked = top_n(
        count_words_by_cluster(clustered), ["prediction"], [desc("n"), "token"], n
    )
    sorted_tokens = sort_array(collect_list(struct("rank", "token")))["token"]
    return ranked.groupBy("prediction").agg(sorted_tokens.alias("top_words"))


def word_coherence(clustered: DataFrame, n: int = defaults.TOP_N) -> DataFrame:
    """Compute the topic coherence of each cluster's ``n`` most frequent tokens.

    ``coherence`` is the mean normalized pointwise mutual information (NPMI) of their ``n_pairs``
    pairs over all rows of the table, from -1 if they never co-occur to 1 if they always do.
    ``n_seen`` counts the pairs that co-occur at least once. A single-topic cluster scores well
    above a mixed one.
    """
    top_words = materialize(collect_top_words(clustered, n))
    # Self-pairs are included to get each word's document frequency.
    words = top_words.withColumn("word", explode("top_words"))
    pairs = words.select("prediction", "word", explode("top_words").alias("partner"))
    pairs = pairs.where(col("word") <= col("partner"))
    partners = materialize(
        pairs.groupBy("word").agg(collect_set("partner").alias("partners"))
    )
    joint_probs = materialize(
        clustered.select("tokens", explode(array_distinct("tokens")).alias("word"))
        .join(broadcast_if_small(partners), "word")
        .select("word", explode(array_intersect("tokens", "partners")).alias("partner"))
        .groupBy("word", "partner")
        .agg((count("*") / clustered.count()).alias("both"))
    )
    marginal_probs = joint_probs.where(col("word") == col("partner")).select(
        "word", "both"
    )

    joint_prob = col("both")
    npmi = log(joint_prob / (col("one") * col("other"))) / -log(joint_prob)
    score = when(joint_prob.isNull(), -1.0).when(joint_prob == 1, 1.0).otherwise(npmi)
    is_pair = col("word") != col("partner")
    return (
        pairs.join(joint_probs, ["word", "partner"], "left")
        .join(marginal_probs.toDF("word", "one"), "word")
        .join(marginal_probs.toDF("partner", "other"), "partner")
        .groupBy("prediction")
        .agg(
            count_if(is_pair).cast("int").alias("n_pairs"),
            count_if(is_pair & joint_prob.isNotNull()).cast("int").alias("n_seen"),
            zero_below(avg(when(is_pair, score))).alias("coherence"),
        )
    )


def with_token_totals(counts: DataFrame) -> DataFrame:
    """Add ``n_all``, the sum of ``n`` over all clusters, to counts per cluster and token."""
    return counts.withColumn("n_all", F.sum("n").over(Window.partitionBy("token")))


def _fraction_desc_sort_keys(numerator: str, denominator: str) -> list[Column]:
    """Build exact descending sort keys for fractions up to 1, by long division to 36 decimals."""
    scale = "1000000000000000000"
    scaled = f"cast({numerator} as decimal(19, 0)) * {scale}"
    return [
        expr(f"({scaled}) div {denominator}").desc(),
        expr(f"(({scaled}) % {denominator} * {scale}) div {denominator}").desc(),
    ]


def distinctive_words(
    clustered: DataFrame,
    n: int = defaults.TOP_N,
    min_posts: int = defaults.MIN_DOC_FREQ,
) -> DataFrame:
    """Return each cluster's top ``n`` tokens by ``lift`` (in-cluster rate / overall rate)."""
    doc_freqs = count_words_by_cluster(
        clustered.withColumn("tokens", array_distinct("tokens"))
    )
    frequent_tokens = with_token_totals(doc_freqs).where(col("n") >= min_posts)
    # Within a cluster, lift is a constant multiple of n / n_all.
    order = [*_fraction_desc_sort_keys("n", "n_all"), desc("n"), "token"]
    shares = sizes(clustered).select("prediction", "share")
    return (
        top_n(frequent_tokens, ["prediction"], order, n)
        .join(shares, "prediction")
        .select(
            "prediction",
            "token",
            col("n").alias("n_posts"),
            "n_all",
            (col("n") / col("n_all") / col("share")).alias("lift"),
            "rank",
        )
    )


def label_top_buckets(
    centres: DataFrame,
    clustered: DataFrame,
    num_features: int = defaults.NUM_FEATURES,
    n: int = defaults.TOP_N,
) -> DataFrame:
    """Label each centre's top ``n`` ``prediction, bucket, mean_weight`` rows, ranked by weight.

    The label ``term`` is the cluster's most frequent token in the bucket, or null if there is none.
    """
    order = [F.round("mean_weight", 9).desc(), "bucket"]
    top_buckets = materialize(top_n(centres, ["prediction"], order, n))
    terms = with_bucket(
        count_words_by_cluster(clustered).withColumnRenamed("token", "term"),
        num_features,
    )
    join_keys = ["prediction", "bucket"]
    candidates = terms.join(broadcast_if_small(top_buckets), join_keys, "left_semi")
    labels = top_n(candidates, join_keys, [desc("n"), "term"], 1).select(
        *join_keys, "term"
    )
    return top_buckets.join(labels, join_keys, "left")


def estimate_frequent_words(clustered: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Estimate each cluster's frequent tokens with a fixed-size sketch, avoiding a token shuffle.

    Reports every token that makes up at least ``min_share`` of its cluster, and none below half
    that share.
    """
    threshold = 0.75 * min_share
    return (
        clustered.select("prediction", explode("tokens").alias("token"))
        .groupBy("prediction")
        .agg(
            frequent_items("token", math.ceil(1 / threshold), min_share / 5).alias(
                "items"
            ),
            count("*").alias("n_tokens"),
        )
        .select("prediction", inline("items").alias("token", "approx_n"), "n_tokens")
        .where(col("approx_n") >= threshold * col("n_tokens"))
    )
