"""DuckDB reference SQL for the final results of the streaming queries."""

from postgrove.plans.shared_sql import (
    MESSAGES,
    classification_ctes,
    cleaning_ctes,
    rank,
)

STREAM_CLEAN_POSTS = f"""
WITH {MESSAGES}, {cleaning_ctes("live")}
SELECT message_id, post_id, user_id, string_agg(token, ' ' ORDER BY position) AS tokens
FROM live_tokens GROUP BY ALL
"""

STREAM_ASSIGN_CLUSTERS = f"""
WITH {MESSAGES}, {cleaning_ctes("live")}, {classification_ctes("live_tokens")}
SELECT message_id, post_id, prediction, sq_distance FROM live_lists JOIN nearest USING (row_id)
"""

STREAM_HOURLY_VOLUME = f"""
WITH {MESSAGES},
    timed AS (
        SELECT post_id, lang, epoch_us(received_at) AS received,
            try_cast(regexp_extract(timestamp_ms, '^[0-9]+$') AS BIGINT) AS stated,
            CASE WHEN stated <= {(2**63 - 1) // 1000} THEN stated * 1000
                ELSE received END AS posted
        FROM live
    )
SELECT date_trunc('hour', make_timestamp(posted)) AS hour_start, lang, count(*) AS n_messages,
    count(DISTINCT post_id) AS n_posts, count(*) FILTER (received - posted > 3600e6) AS n_late
FROM timed GROUP BY ALL
"""

STREAM_DAILY_TOP_WORDS = f"""
WITH {MESSAGES}, {cleaning_ctes("live")},
    counts AS (
        SELECT make_timestamp(epoch_us(received_at))::DATE AS received_on, token, count(*) AS n
        FROM live_tokens GROUP BY ALL
    )
SELECT *, {rank("n DESC, token", "received_on")} FROM counts QUALIFY rank <= 10
"""

STREAM_ARCHIVE_MERGE = f"""
WITH {MESSAGES},
    versions AS (
        SELECT post_id, lang, text, user_id, user_name, message_id FROM live
        UNION ALL SELECT post_id, lang, text, author.id, author.name, NULL FROM captured_posts
    )
SELECT * FROM versions
QUALIFY row_number() OVER (
    PARTITION BY post_id
    ORDER BY message_id DESC NULLS LAST, text NULLS LAST, lang NULLS LAST, user_id NULLS LAST,
        user_name NULLS LAST
) = 1
"""
