"""DuckDB reference SQL for the user queries."""

from postgrove.plans.reports_sql import NEAREST_CENTRE
from postgrove.plans.shared_sql import CLUSTERED_TOKENS, rank
from postgrove.plans.users import FEATURED_USER

_COUNTS = """
    counts AS (
        SELECT user_id, prediction, count(*) AS n
        FROM clustered_posts WHERE user_id IS NOT NULL GROUP BY ALL
    )"""

_OLD_AND_NEW_COUNTS = f"""
    {_COUNTS},
    batch AS (
        SELECT user_id, prediction, count(*) AS n
        FROM ({NEAREST_CENTRE}) WHERE user_id IS NOT NULL GROUP BY ALL
    ),
    merged AS (
        SELECT user_id, prediction, coalesce(counts.n, 0) AS n_old, coalesce(batch.n, 0) AS n_new
        FROM counts FULL JOIN batch USING (user_id, prediction)
    )"""

CLASSIFY_USER = f"""
WITH {_COUNTS}
SELECT prediction, n AS n_posts, {rank("n DESC, prediction")}
FROM counts WHERE user_id = {FEATURED_USER} QUALIFY rank <= 10
"""

USER_PROFILES = f"""
WITH {_COUNTS}
SELECT user_id, prediction, n AS n_posts, n / sum(n) OVER (PARTITION BY user_id) AS share,
    {rank("n DESC, prediction", "user_id")}
FROM counts QUALIFY rank <= 10
"""

USER_TOP_WORDS = f"""
SELECT user_id, token, count(*) AS n, {rank("n DESC, token", "user_id")}
FROM {CLUSTERED_TOKENS} WHERE user_id IS NOT NULL GROUP BY user_id, token QUALIFY rank <= 10
"""

USER_COMMUNITIES = f"""
WITH {_COUNTS},
    members AS (
        SELECT first(prediction ORDER BY n DESC, prediction) AS community, sum(n) AS total,
            max(n) / sum(n) AS focus
        FROM counts GROUP BY user_id
    )
SELECT community, count(*) AS n_users, sum(total)::BIGINT AS n_posts, avg(focus) AS mean_focus
FROM members GROUP BY community
"""

CLUSTER_TOP_USERS = f"""
WITH {_COUNTS}
SELECT prediction, user_id, n AS n_posts, n / sum(n) OVER (PARTITION BY prediction) AS share,
    {rank("n DESC, user_id", "prediction")}
FROM counts QUALIFY rank <= 10
"""

CLUSTER_AUDIENCE_OVERLAP = f"""
WITH {_COUNTS},
    members AS (SELECT *, count(*) OVER (PARTITION BY prediction) AS audience FROM counts)
SELECT a.prediction AS cluster_a, b.prediction AS cluster_b, count(*) AS n_shared,
    n_shared / (a.audience + b.audience - n_shared) AS jaccard
FROM members a JOIN members b ON a.user_id = b.user_id AND a.prediction < b.prediction
GROUP BY a.prediction, b.prediction, a.audience, b.audience
"""

SIMILAR_USERS = f"""
WITH {_COUNTS},
    given AS (
        SELECT prediction, n / sqrt(sum(n ^ 2) OVER ()) AS unit
        FROM counts WHERE user_id = {FEATURED_USER}
    ),
    others AS (
        SELECT user_id, sum(n)::BIGINT AS n_posts, sum(n * unit) / sqrt(sum(n ^ 2)) AS cosine
        FROM counts LEFT JOIN given USING (prediction)
        WHERE user_id <> {FEATURED_USER} GROUP BY user_id
    )
SELECT *, {rank("round(cosine, 9) DESC, user_id")} FROM others WHERE cosine > 0 QUALIFY rank <= 100
"""

USER_INTEREST_DRIFT = f"""
WITH {_OLD_AND_NEW_COUNTS}
SELECT user_id, sum(n_old)::BIGINT AS n_before, sum(n_new)::BIGINT AS n_after,
    first(prediction ORDER BY n_old DESC, prediction) AS leading_before,
    first(prediction ORDER BY n_new DESC, prediction) AS leading_after,
    sum(n_old * n_new) / sqrt(sum(n_old ^ 2) * sum(n_new ^ 2)) AS cosine
FROM merged GROUP BY user_id HAVING n_before > 0 AND n_after > 0
"""

USER_PROFILES_MERGE = f"""
WITH {_OLD_AND_NEW_COUNTS}
SELECT user_id, prediction, n_old + n_new AS n_posts, n_new FROM merged
"""
