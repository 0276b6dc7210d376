"""DuckDB reference SQL for the feature queries."""

from postgrove.plans.shared_sql import (
    bucket_sql,
    bucket_counts_sql,
    bucket_idf_sql,
    cleaning_ctes,
    idf,
    rank,
    token_hashes_sql,
)

_STORED_TOKENS = "(SELECT row_id, unnest(tokens) AS token FROM post_features)"

FEATURES_FOR_NEW_POSTS = f"""
WITH {cleaning_ctes("posts")}, {cleaning_ctes("captured_posts")},
    corpus AS {bucket_counts_sql("posts_tokens", 8192)}
SELECT post_id, bucket, n * coalesce(idf, 0) AS weight
FROM {bucket_counts_sql("captured_posts_tokens", 8192, "row_id, post_id")}
LEFT JOIN {bucket_idf_sql("corpus")} USING (bucket)
"""

VOCABULARY_SIZE = f"""
WITH {cleaning_ctes("posts")},
    common AS (SELECT token FROM posts_tokens GROUP BY token HAVING count(DISTINCT row_id) >= 5)
SELECT count(DISTINCT row_id) AS n_posts, count(*) AS n_tokens, count(DISTINCT token) AS n_terms,
    (SELECT count(*) FROM common) AS n_common_terms
FROM posts_tokens
"""

INVERSE_DOCUMENT_FREQUENCY = f"""
WITH {cleaning_ctes("posts")}
SELECT token AS term, count(*) AS n, count(DISTINCT row_id) AS df,
    {idf("(SELECT count(DISTINCT row_id) FROM posts_tokens)", "df")} AS idf
FROM posts_tokens GROUP BY token
"""

BUCKET_COLLISIONS = f"""
WITH {cleaning_ctes("posts")},
    terms AS {token_hashes_sql("posts_tokens")},
    settings(setting, size) AS (
        VALUES ('sample', 20), ('default', 8192), ('large', 131072),
            ('auto', (SELECT count(*) FROM terms))
    )
SELECT setting, size::INT AS num_features, count(*) AS n_buckets,
    sum(CASE WHEN n > 1 THEN n ELSE 0 END)::BIGINT AS n_colliding, max(n) AS max_terms
FROM (
    SELECT setting, size, {bucket_sql("size")} AS bucket, count(*) AS n
    FROM terms CROSS JOIN settings GROUP BY ALL
)
GROUP BY setting, size
"""

TFIDF_TERMS = f"""
WITH counts AS (
    SELECT row_id, token AS term, count(*)::INT AS tf, count(*) OVER (PARTITION BY token) AS df
    FROM {_STORED_TOKENS} GROUP BY row_id, token
)
SELECT row_id, term, tf, tf * {idf("(SELECT count(*) FROM post_features)", "df")} AS weight
FROM counts
"""

HASHED_TERM_COUNTS = f"""
SELECT row_id, bucket, n::INT AS n FROM {bucket_counts_sql(_STORED_TOKENS, 131072)}
"""

VOCABULARY_FEATURES = f"""
WITH vocabulary AS (
    SELECT token, {rank("count(*) DESC, token")}
    FROM {_STORED_TOKENS} GROUP BY token QUALIFY rank <= 8192
)
SELECT row_id, rank - 1 AS term_index, token AS term, count(*)::INT AS n
FROM {_STORED_TOKENS} JOIN vocabulary USING (token) GROUP BY ALL
"""

DENSIFY_FEATURES = """
SELECT row_id, user_id, dim AS n_values,
    (dim - len(list_filter(weights, lambda weight: weight <> 0)))::INT AS n_zeros,
    coalesce(list_sum(weights), 0) AS total,
    CASE WHEN list_max(weights) > 0 THEN indices[list_position(weights, list_max(weights))]
        ELSE 0 END AS top_index
FROM (SELECT row_id, user_id, features.* FROM post_features)
"""
