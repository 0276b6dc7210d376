"""User profile and community queries over clustering results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postgrove.clustering.centre_table import CentreTable
from postgrove.clustering.kmeans import fit_kmeans
from postgrove.jobs import users
from postgrove.operators import profiles
from postgrove.operators.lookalikes import find_lookalikes
from postgrove.plans import inputs
from postgrove.runtime import materialize, new_scratch_path
from postgrove.sources.tables import table_path

# Default user ID for the single-user queries.
FEATURED_USER = 700417


def classify_user(
    spark: SparkSession, data_dir: str, user_id: int = FEATURED_USER
) -> DataFrame:
    """Return the given user's top ten clusters by post count."""
    return users.classify_user(spark, table_path(data_dir, "clustered_posts"), user_id)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten clusters by post count."""
    return profiles.top_clusters(inputs.load_clustered_posts(spark, data_dir)).select(
        "user_id", "prediction", "n_posts", "share", "rank"
    )


def user_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten most frequent words."""
    return profiles.top_words(inputs.load_clustered_posts(spark, data_dir))


def user_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into communities by their dominant cluster."""
    return profiles.communities(inputs.load_clustered_posts(spark, data_dir))


def cluster_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's ten most active users to show where a few accounts dominate."""
    return profiles.top_users(inputs.load_clustered_posts(spark, data_dir))


def cluster_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared user count and Jaccard similarity for each overlapping cluster pair."""
    return profiles.audience_overlap(inputs.load_clustered_posts(spark, data_dir))


def similar_users(
    spark: SparkSession, data_dir: str, user_id: int = FEATURED_USER
) -> DataFrame:
    """Return the top 100 users by cosine similarity to the given user's cluster profile."""
    return profiles.find_similar_users(
        inputs.load_clustered_posts(spark, data_dir), user_id
    )


def lookalike_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each user by cluster profile."""
    return find_lookalikes(
        profiles.build_profile_vectors(inputs.load_clustered_posts(spark, data_dir))
    )


def cluster_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities by running k-means on users' post distributions across clusters."""
    vectors_df = materialize(
        profiles.build_profile_vectors(inputs.load_clustered_posts(spark, data_dir))
    )
    assigned_df = fit_kmeans(vectors_df).transform(vectors_df)
    return assigned_df.select(
        "user_id", "n_posts", col("prediction").alias("community"), "sq_distance"
    )


def user_interest_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cluster distributions of each user's historical and new posts."""
    historical_df = inputs.load_clustered_posts(spark, data_dir)
    new_df = CentreTable(historical_df).assign(
        inputs.load_feature_table(spark, data_dir)
    )
    return profiles.compute_interest_drift(historical_df, new_df)


def user_profiles_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store post counts per user and cluster, then merge in unclustered posts as a new batch."""
    clustered_df = inputs.load_clustered_posts(spark, data_dir)
    stored_counts = users.StoredCounts(spark, new_scratch_path(spark, "user-counts"))
    stored_counts.initialize(clustered_df)
    stored_counts.add(
        0, CentreTable(clustered_df).assign(inputs.load_feature_table(spark, data_dir))
    )
    return stored_counts.read_with_batch(0)
