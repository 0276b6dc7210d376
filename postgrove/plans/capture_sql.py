"""DuckDB SQL reference implementations of the capture queries."""

from postgrove.plans.shared_sql import MESSAGES, is_blank_sql, keyword_count_sql

_STOP_WORD_MATCHES = keyword_count_sql(
    "text", "word", "stop_words s WHERE s.lang = 'it'"
)
_KEYWORD_MATCHES = keyword_count_sql("text", "keyword", "track_keywords")

CAPTURE_STREAM = f"""
WITH {MESSAGES}
SELECT post_id, user_id, user_name, text FROM live WHERE lang = 'it' AND {_STOP_WORD_MATCHES} > 0
"""

CAPTURE_BY_KEYWORDS = f"""
WITH {MESSAGES}
SELECT post_id, lang, text FROM live WHERE lang IN ('it', 'en') AND {_KEYWORD_MATCHES} > 0
"""

CAPTURE_QUARANTINE = f"""
WITH {MESSAGES}
SELECT message_id,
    CASE WHEN {is_blank_sql("payload")} THEN 'blank'
        WHEN kind = 'OBJECT' THEN 'not_post' ELSE 'unreadable' END AS reason,
    payload
FROM messages WHERE post_id IS NULL OR text IS NULL
"""

FILTER_CAPTURED_POSTS = f"""
SELECT * FROM (
    SELECT post_id, author.id AS user_id, text, {_KEYWORD_MATCHES}::INT AS n_keywords
    FROM captured_posts WHERE lang = 'it'
) WHERE n_keywords > 0
"""

TRACK_COVERAGE_BY_LANGUAGE = f"""
SELECT lang, count(*) AS n_posts, count(*) FILTER (matches > 0) AS n_matched,
    n_matched / n_posts AS share
FROM (SELECT lang, {_STOP_WORD_MATCHES} AS matches FROM captured_posts)
GROUP BY lang
"""
