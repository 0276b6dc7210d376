"""DuckDB reference SQL for the text queries."""

from postgrove.operators.lemmas import PLURAL_ENDINGS
from postgrove.plans.shared_sql import (
    STOP_LIST,
    cleaning_ctes,
    normalize_sql,
    raw_tokens_sql,
)

_ENDINGS = ", ".join(
    f"('{plural}', '{singular}')" for plural, singular in PLURAL_ENDINGS.items()
)

NORMALIZE_TEXT = f"""
SELECT post_id, {normalize_sql("text")} AS normalized FROM posts WHERE text IS NOT NULL
"""

TOKENIZE_POSTS = f"""
SELECT post_id, unnest(range(len(tokens)))::INT AS position, unnest(tokens) AS token
FROM (SELECT post_id, {raw_tokens_sql("text")} AS tokens FROM captured_posts)
"""

LEMMATIZE_TOKENS = f"""
WITH {cleaning_ctes("posts")}
SELECT post_id, string_agg(token, ' ' ORDER BY position) AS lemmas, count(*)::INT AS n_tokens,
    (count(*) FILTER (token <> form))::INT AS n_changed
FROM posts_lemmas GROUP BY row_id, post_id
"""

LEMMA_MAP_BY_ENDINGS = f"""
WITH {cleaning_ctes("posts")},
    endings(plural, singular) AS (VALUES ('', ''), {_ENDINGS}),
    candidates AS (
        SELECT token, n, left(token, length(token) - length(plural)) || singular AS form
        FROM (SELECT form AS token, count(*) AS n FROM posts_split GROUP BY form)
        JOIN endings ON ends_with(token, plural)
    )
SELECT token, coalesce(any_value(l.lemma ORDER BY length(l.lemma), l.lemma), token) AS lemma,
    count(l.lemma) > 0 AS known, n
FROM candidates LEFT JOIN lemma_lexicon l USING (form) GROUP BY token, n
"""

STOP_WORD_HITS = f"""
WITH {cleaning_ctes("posts")}
SELECT word, count(token) AS n_tokens, count(DISTINCT row_id) AS n_posts
FROM ({STOP_LIST}) LEFT JOIN posts_lemmas ON token = word GROUP BY word
"""

CLEAN_POSTS = f"""
WITH {cleaning_ctes("posts")}
SELECT post_id, user_id, string_agg(token, ' ' ORDER BY position) AS tokens,
    count(*)::INT AS n_tokens
FROM posts_tokens GROUP BY row_id, post_id, user_id
"""

CLEANING_FUNNEL = f"""
WITH {cleaning_ctes("posts")},
    stages(stage) AS (VALUES ('split'), ('lemmas'), ('stop_words'), ('length')),
    survivors AS (
        SELECT 'split' AS stage, row_id, form AS token FROM posts_split
        UNION ALL SELECT 'lemmas', row_id, token FROM posts_lemmas
        UNION ALL SELECT 'stop_words', row_id, token FROM posts_unstopped
        UNION ALL SELECT 'length', row_id, token FROM posts_tokens
    )
SELECT stage, (SELECT count(*) FROM posts) AS n_input, count(DISTINCT row_id) AS n_posts,
    count(token) AS n_tokens, count(DISTINCT token) AS n_terms
FROM stages LEFT JOIN survivors USING (stage) GROUP BY stage
"""

STRINGIFY_TOKENS = """
SELECT row_id, user_id, '[' || array_to_string(tokens, ',') || ']' AS token_string
FROM post_features
"""

_OWN_LEXICON = f"""(
    SELECT form, left(form, length(form) - length(plural)) || singular AS lemma
    FROM (SELECT DISTINCT form FROM posts_split), (VALUES ('', ''), {_ENDINGS}) e(plural, singular)
    WHERE ends_with(form, plural) AND lemma IN (SELECT form FROM posts_split)
)"""

CLEAN_WITH_CORPUS_LEXICON = f"""
WITH {cleaning_ctes("posts", _OWN_LEXICON)}
SELECT post_id, user_id, string_agg(token, ' ' ORDER BY position) AS tokens,
    (count(*) FILTER (token <> form))::INT AS n_changed
FROM posts_tokens GROUP BY row_id, post_id, user_id
"""
