"""DuckDB reference SQL for the cluster reports."""

from postgrove.plans.shared_sql import (
    CLUSTERED_TOKENS,
    bucket_counts_sql,
    centres,
    classification_ctes,
    cleaning_ctes,
    distance_ctes,
    vector_entries_sql,
    rank,
)

_CENTRES = centres(vector_entries_sql("clustered_posts"))

_OWN_DISTANCES = f"""
    {_CENTRES}, {distance_ctes("clustered_posts", vector_entries_sql("clustered_posts"))},
    own AS (FROM clustered_posts JOIN distances USING (row_id, prediction))"""

# A row's mean squared distance to a cluster's members equals its squared distance to the centre
# plus the members' mean squared distance to that centre.
_SILHOUETTES = f"""
    {_OWN_DISTANCES},
    spreads AS (SELECT prediction, count(*) AS n, avg(sq_distance) AS spread FROM own GROUP BY ALL),
    means AS (
        SELECT row_id, c.prediction, d.prediction AS other, n, sq_distance + spread AS mean
        FROM distances d JOIN spreads USING (prediction) JOIN clustered_posts c USING (row_id)
    ),
    neighbours AS (
        SELECT row_id, min(other) AS neighbour, min(mean) AS b
        FROM (
            FROM means WHERE other <> prediction
            QUALIFY mean <= min(mean) OVER (PARTITION BY row_id) + 1e-9
        )
        GROUP BY row_id
    ),
    silhouettes AS (
        SELECT row_id, prediction,
            CASE WHEN b IS NULL THEN NULL
                WHEN n = 1 OR abs(b - a) <= 1e-9 * greatest(a, b) THEN 0
                ELSE (b - a) / greatest(a, b) END AS silhouette,
            neighbour
        FROM (SELECT *, mean * n / nullif(n - 1, 0) AS a FROM means WHERE other = prediction)
        LEFT JOIN neighbours USING (row_id)
    )"""

CLUSTER_SIZES = """
SELECT prediction, count(*) AS n_posts, count(DISTINCT user_id) AS n_users,
    count(*) / (SELECT count(*) FROM clustered_posts) AS share
FROM clustered_posts GROUP BY prediction
"""

CLUSTER_CENTRES = f"WITH {_CENTRES} SELECT * FROM centres"

CLUSTER_CENTRE_DISTANCES = f"""
WITH {_CENTRES},
    norms AS (
        SELECT prediction, coalesce(sum(mean_weight ^ 2), 0) AS sq
        FROM sizes LEFT JOIN centres USING (prediction) GROUP BY prediction
    ),
    pairs AS (
        SELECT a.prediction AS cluster_a, b.prediction AS cluster_b, a.sq AS sq_a, b.sq AS sq_b, (
            SELECT coalesce(sum(x.mean_weight * y.mean_weight), 0)
            FROM centres x JOIN centres y USING (bucket)
            WHERE x.prediction = a.prediction AND y.prediction = b.prediction
        ) AS product
        FROM norms a JOIN norms b ON a.prediction < b.prediction
    )
SELECT cluster_a, cluster_b,
    CASE WHEN sq_a + sq_b - 2 * product < 1e-9 THEN 0 ELSE sq_a + sq_b - 2 * product END
        AS sq_distance,
    product / nullif(sqrt(sq_a * sq_b), 0) AS cosine
FROM pairs
"""

NEAREST_CENTRE = f"""
WITH {_CENTRES}, {distance_ctes("post_features", vector_entries_sql("post_features"))}
SELECT row_id, user_id, prediction, sq_distance FROM post_features JOIN nearest USING (row_id)
"""

CLUSTER_WSS = f"""
WITH {_OWN_DISTANCES}
SELECT *, sum(wss) OVER () AS total_wss FROM (
    SELECT prediction, count(*) AS n_posts,
        CASE WHEN sum(sq_distance) < 1e-6 THEN 0 ELSE sum(sq_distance) END AS wss
    FROM own GROUP BY prediction
)
"""

SILHOUETTE_SCORE = f"""
WITH {_SILHOUETTES}
SELECT count(*) AS n_posts, count(DISTINCT prediction)::INT AS n_clusters,
    avg(silhouette) AS silhouette
FROM silhouettes
"""

POST_SILHOUETTES = f"WITH {_SILHOUETTES} SELECT * FROM silhouettes"

CLUSTER_TYPICAL_POSTS = f"""
WITH {_OWN_DISTANCES}
SELECT prediction, {rank("round(sq_distance, 6), row_id", "prediction")}, row_id,
    array_to_string(tokens, ' ') AS tokens, sq_distance
FROM own QUALIFY rank <= 5
"""

CLUSTER_OUTLIERS = f"""
WITH {_OWN_DISTANCES}
SELECT row_id, user_id, prediction, sq_distance,
    (sq_distance - avg(sq_distance) OVER cluster) / stddev_pop(sq_distance) OVER cluster AS z_score
FROM own WINDOW cluster AS (PARTITION BY prediction)
QUALIFY stddev_pop(sq_distance) OVER cluster >= 1e-9 AND round(z_score, 9) > 3
"""

CLUSTER_REASSIGNMENTS = f"""
WITH {_OWN_DISTANCES}
SELECT c.prediction, n.prediction AS nearest, count(*) AS n_posts,
    count(*) / sum(count(*)) OVER (PARTITION BY c.prediction) AS share
FROM clustered_posts c JOIN nearest n USING (row_id) GROUP BY c.prediction, n.prediction
"""

CLUSTER_DAILY_TRENDS = f"""
WITH {cleaning_ctes("captured_posts")}, {classification_ctes("captured_posts_tokens")},
    counts AS (
        SELECT make_timestamp(epoch_us(created_at))::DATE AS day, prediction, count(*) AS n_posts
        FROM captured_posts_lists JOIN nearest USING (row_id) GROUP BY ALL
    )
SELECT *, n_posts / sum(n_posts) OVER (PARTITION BY day) AS share,
    share * sum(n_posts) OVER () / sum(n_posts) OVER (PARTITION BY prediction) AS lift
FROM counts
"""

CLUSTER_WORD_COUNTS = f"""
SELECT prediction, token, count(*) AS n, {rank("n DESC, token", "prediction")}
FROM {CLUSTERED_TOKENS} GROUP BY prediction, token
"""

CLUSTER_DISTINCTIVE_WORDS = f"""
WITH having_token AS (
    SELECT prediction, token, count(DISTINCT row_id) AS n_posts,
        (sum(n_posts) OVER (PARTITION BY token))::BIGINT AS n_all
    FROM {CLUSTERED_TOKENS} GROUP BY prediction, token
)
SELECT prediction, token, h.n_posts, n_all, h.n_posts / n_all / share AS lift,
    {rank("h.n_posts / n_all DESC, h.n_posts DESC, token", "prediction")}
FROM having_token h JOIN ({CLUSTER_SIZES}) USING (prediction)
WHERE h.n_posts >= 5 QUALIFY rank <= 10
"""

CLUSTER_CENTRE_TERMS = f"""
WITH {_CENTRES},
    heaviest AS (
        SELECT *, {rank("round(mean_weight, 9) DESC, bucket", "prediction")}
        FROM centres QUALIFY rank <= 10
    ),
    names AS (
        SELECT prediction, bucket, first(token ORDER BY n DESC, token) AS term
        FROM {bucket_counts_sql(CLUSTERED_TOKENS, 8192, "prediction, token")} GROUP BY ALL
    )
SELECT * FROM heaviest LEFT JOIN names USING (prediction, bucket)
"""

_TOP_WORDS = f"""(
    SELECT prediction, token, {rank("count(*) DESC, token", "prediction")}
    FROM {CLUSTERED_TOKENS} GROUP BY prediction, token QUALIFY rank <= 10
)"""

CLUSTER_WORD_COHERENCE = f"""
WITH top AS {_TOP_WORDS},
    holders AS (SELECT token, list(DISTINCT row_id) AS ids FROM {CLUSTERED_TOKENS} GROUP BY ALL),
    words AS (FROM top JOIN holders USING (token)),
    pairs AS (
        SELECT prediction, len(list_intersect(a.ids, b.ids)) / n AS p,
            CASE p WHEN 0 THEN -1 WHEN 1 THEN 1
                ELSE ln(p / (len(a.ids) / n * len(b.ids) / n)) / -ln(p) END AS score
        FROM words a JOIN words b USING (prediction), (SELECT count(*) AS n FROM clustered_posts)
        WHERE a.token < b.token
    )
SELECT prediction, count(p)::INT AS n_pairs, (count(*) FILTER (p > 0))::INT AS n_seen,
    CASE WHEN abs(avg(score)) < 1e-9 THEN 0 ELSE avg(score) END AS coherence
FROM (SELECT DISTINCT prediction FROM clustered_posts) LEFT JOIN pairs USING (prediction)
GROUP BY prediction
"""

CLUSTER_SUMMARY = f"""
SELECT prediction, n_posts, n_users, top_words, wss, silhouette
FROM ({CLUSTER_WSS})
JOIN (SELECT prediction, count(DISTINCT user_id) AS n_users FROM clustered_posts GROUP BY ALL)
    USING (prediction)
JOIN (
    SELECT prediction, string_agg(token, ' ' ORDER BY rank) AS top_words
    FROM {_TOP_WORDS} GROUP BY ALL
) USING (prediction)
JOIN (SELECT prediction, avg(silhouette) AS silhouette FROM ({POST_SILHOUETTES}) GROUP BY ALL)
    USING (prediction)
"""
