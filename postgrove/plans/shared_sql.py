"""Shared DuckDB SQL fragments for building the reference queries.

The queries favour readability over performance because they validate results on small tables.
"""

_CASED = r"[\p{Lu}\p{Ll}\p{Lt}]"
_CASE_IGNORABLE = r"[\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·‘’]*"

ASCII_SPACE = r"[ \t\n\x0b\f\r]"


def lowercase_sql(text: str) -> str:
    """Build an expression for full Unicode lowercasing.

    DuckDB's ``lower`` does not apply the special casing rules for final sigma or dotted capital I.
    """
    # Regex matches can't overlap, so consecutive capital sigmas need two passes.
    for _ in range(2):
        text = rf"regexp_replace({text}, 'Σ({_CASE_IGNORABLE}{_CASED})', 'σ\1', 'g')"
    text = rf"regexp_replace({text}, '({_CASED}{_CASE_IGNORABLE})Σ', '\1ς', 'g')"
    return f"lower(replace({text}, 'İ', 'i' || chr(775)))"


def normalize_sql(text: str) -> str:
    """Build an expression that lowercases ``text`` and strips URLs, mentions and punctuation."""
    text = f"regexp_replace({text}, 'https*://[a-zA-Z0-9.]+/[a-zA-Z0-9]+', '', 'g')"
    text = rf"regexp_replace({text}, '[\t-\r\x85\p{{Z}}]@[\p{{L}}\p{{N}}_-]+', '', 'g')"
    return f"regexp_replace({lowercase_sql(text)}, '[[:punct:]]', '', 'g')"


def is_blank_sql(text: str) -> str:
    """Build a predicate that checks whether ``text`` is null, empty or only ASCII whitespace."""
    return f"regexp_full_match(coalesce({text}, ''), '{ASCII_SPACE}*')"


def raw_tokens_sql(text: str) -> str:
    """Build an expression that lowercases ``text`` and splits on each ASCII whitespace character.

    Trailing empty tokens are dropped.
    """
    trimmed = f"regexp_replace({lowercase_sql(text)}, '{ASCII_SPACE}+$', '')"
    return f"""CASE WHEN {text} <> '' AND {is_blank_sql(text)} THEN []
        ELSE regexp_split_to_array({trimmed}, '{ASCII_SPACE}') END"""


def keyword_count_sql(text: str, column: str, source: str) -> str:
    """Build an expression counting the distinct keywords found as whole words in ``text``.

    Keywords are read from ``column`` of ``source``.
    """
    words = rf"regexp_extract_all({lowercase_sql(text)}, '[\p{{L}}\p{{N}}_]+')"
    keywords = f"(SELECT coalesce(list({lowercase_sql(column)}), []) FROM {source})"
    return f"coalesce(len(list_intersect({words}, {keywords})), 0)"


def cleaning_ctes(source: str, lexicon: str = "lemma_lexicon") -> str:
    """Build a CTE for each cleaning stage, named ``source`` plus a suffix, with one row per token.

    ``_split`` has ``form``; ``_lemmas``, ``_unstopped`` and ``_tokens`` also have ``token``. All
    keep the columns of ``source`` except ``text``, and add ``row_id`` and the token's ``position``.
    """
    return rf"""
    {source}_lists AS MATERIALIZED (
        SELECT * EXCLUDE (text), row_number() OVER () AS row_id,
            regexp_split_to_array({normalize_sql("text")}, '{ASCII_SPACE}') AS forms
        FROM {source}
    ),
    {source}_split AS (
        SELECT * FROM (
            SELECT * EXCLUDE (forms), unnest(forms) AS form, unnest(range(len(forms))) AS position
            FROM {source}_lists
        ) WHERE form <> ''
    ),
    {source}_lemmas AS (
        SELECT s.*, coalesce(lemma, form) AS token
        FROM {source}_split s LEFT JOIN (
            SELECT form, first(lemma ORDER BY length(lemma), lemma) AS lemma
            FROM {lexicon} GROUP BY form
        ) USING (form)
    ),
    {source}_unstopped AS (SELECT * FROM {source}_lemmas WHERE token NOT IN ({STOP_LIST})),
    {source}_tokens AS (
        SELECT * FROM {source}_unstopped
        WHERE length(token) >= 5 AND NOT regexp_matches(token, '^\p{{Nd}}')
    )"""


def _multiply32(value: str, factor: int) -> str:
    return f"({value} * {factor} % 4294967296)"


def _rotate_left32(value: str, bits: int) -> str:
    return f"({_multiply32(value, 2**bits)} + {value} // {2 ** (32 - bits)})"


def token_hashes_sql(tokens_table: str) -> str:
    """Build a subquery of each distinct ``token`` and its 32-bit MurmurHash3 ``code`` (seed 42)."""
    byte = "('0x0' || substr(hex(token), 8 * block + 2 * i + 1, 2))::INT::HUGEINT"
    mixed_block = _multiply32(
        _rotate_left32(_multiply32("k", 0xCC9E2D51), 15), 0x1B873593
    )
    mixed_hash = f"({_rotate_left32('xor(h, k)', 13)} * 5 + {0xE6546B64}) % 4294967296"
    return f"""(
        SELECT token, CASE WHEN h4 < 2147483648 THEN h4 ELSE h4 - 4294967296 END AS code FROM (
            SELECT token,
                xor(xor(h0, blocks[-1]), strlen(token)::HUGEINT) AS h1,
                {_multiply32("xor(h1, h1 >> 16)", 0x85EBCA6B)} AS h2,
                {_multiply32("xor(h2, h2 >> 13)", 0xC2B2AE35)} AS h3,
                xor(h3, h3 >> 16) AS h4
            FROM (
                SELECT token, blocks,
                    list_reduce([42::HUGEINT] || blocks[:-2], lambda h, k: {mixed_hash}) AS h0
                FROM (
                    SELECT token, list_transform(
                        list_transform(range(strlen(token) // 4 + 1), lambda block:
                            list_sum(list_transform(range(4), lambda i: {byte} << (8 * i)))),
                        lambda k: {mixed_block}) AS blocks
                    FROM (SELECT DISTINCT token FROM {tokens_table})
                )
            )
        )
    )"""


def bucket_sql(num_buckets: int | str) -> str:
    """Build an expression mapping the hash ``code`` to a bucket in ``[0, num_buckets)``."""
    return f"((code % {num_buckets} + {num_buckets}) % {num_buckets})::INT"


def bucket_counts_sql(
    tokens_table: str, num_buckets: int | str, group_by: str = "row_id"
) -> str:
    """Build a subquery of token counts ``n``, grouped by ``group_by`` and ``bucket``."""
    return f"""(
        SELECT {group_by}, bucket, count(*) AS n
        FROM (
            SELECT *, {bucket_sql(num_buckets)} AS bucket
            FROM {tokens_table} JOIN {token_hashes_sql(tokens_table)} USING (token)
        )
        GROUP BY ALL
    )"""


def idf(n_docs: str, doc_freq: str, min_doc_freq: int = 5) -> str:
    """Build an expression for smoothed inverse document frequency, or 0 below ``min_doc_freq``."""
    weight = f"ln(({n_docs} + 1) / ({doc_freq} + 1))"
    return f"CASE WHEN {doc_freq} >= {min_doc_freq} THEN {weight} ELSE 0 END"


def bucket_idf_sql(counts_table: str) -> str:
    """Build a subquery of ``idf`` per ``bucket`` from a ``bucket_counts_sql`` result."""
    weight = idf(f"(SELECT count(DISTINCT row_id) FROM {counts_table})", "count(*)")
    return f"(SELECT bucket, {weight} AS idf FROM {counts_table} GROUP BY bucket)"


def vector_entries_sql(table: str) -> str:
    """Build a subquery exploding sparse vectors to one ``bucket, weight`` row per stored entry."""
    return f"""(
        SELECT * EXCLUDE (features, tokens),
            unnest(features.indices) AS bucket, unnest(features.weights) AS weight
        FROM {table}
    )"""


def centres(weights_table: str) -> str:
    """Build the ``sizes`` and ``centres`` CTEs from the clustered posts and their weights."""
    return f"""
    sizes AS (SELECT prediction, count(*) AS n_posts FROM clustered_posts GROUP BY prediction),
    centres AS (
        SELECT prediction, bucket, sum(weight) / n_posts AS mean_weight
        FROM {weights_table} JOIN sizes USING (prediction)
        GROUP BY prediction, bucket, n_posts HAVING sum(weight) <> 0
    )"""


def distance_ctes(source: str, weights_table: str) -> str:
    """Build the ``distances`` (each row to each centre) and ``nearest`` (closest centre) CTEs."""
    return f"""
    distances AS (
        SELECT row_id, prediction,
            coalesce(row_sq, 0) + coalesce(centre_sq, 0) - 2 * coalesce(product, 0) AS raw,
            CASE WHEN raw < 1e-9 THEN 0 ELSE raw END AS sq_distance
        FROM (SELECT DISTINCT row_id FROM {source}) CROSS JOIN sizes
        LEFT JOIN (SELECT row_id, sum(weight ^ 2) AS row_sq FROM {weights_table} GROUP BY ALL)
            USING (row_id)
        LEFT JOIN (SELECT prediction, sum(mean_weight ^ 2) AS centre_sq FROM centres GROUP BY ALL)
            USING (prediction)
        LEFT JOIN (
            SELECT row_id, c.prediction, sum(weight * mean_weight) AS product
            FROM {weights_table} JOIN centres c USING (bucket) GROUP BY ALL
        ) USING (row_id, prediction)
    ),
    nearest AS (
        SELECT row_id, min(prediction) AS prediction, min(sq_distance) AS sq_distance
        FROM (FROM distances QUALIFY raw <= min(raw) OVER (PARTITION BY row_id) + 1e-9)
        GROUP BY row_id
    )"""


def classification_ctes(tokens_table: str) -> str:
    """Build ``distances`` and ``nearest`` CTEs for new posts, using the clustered posts' IDF."""
    return f"""
    known_counts AS {bucket_counts_sql(CLUSTERED_TOKENS, 8192, "row_id, prediction")},
    known_idf AS {bucket_idf_sql("known_counts")},
    known_weights AS (SELECT *, n * idf AS weight FROM known_counts JOIN known_idf USING (bucket)),
    new_weights AS (
        SELECT *, n * idf AS weight FROM {bucket_counts_sql(tokens_table, 8192)} JOIN known_idf USING (bucket)
    ),
    {centres("known_weights")},
    {distance_ctes(tokens_table, "new_weights")}"""


def rank(order_by: str, partition_by: str | None = None) -> str:
    """Build a 1-based ``rank`` column using ``row_number()``."""
    partition_clause = f"PARTITION BY {partition_by} " if partition_by else ""
    return f"(row_number() OVER ({partition_clause}ORDER BY {order_by}))::INT AS rank"


STOP_LIST = f"""
    SELECT DISTINCT {lowercase_sql("word")} AS word FROM stop_words WHERE lang IN ('en', 'it')"""

CLUSTERED_TOKENS = """(
    SELECT row_id, user_id, prediction, unnest(tokens) AS token FROM clustered_posts
)"""

MESSAGES = """
    messages AS (
        SELECT message_id, received_at, payload, json_type(doc) AS kind,
            CASE WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.id' AS BIGINT) END AS post_id,
            CASE WHEN json_type(doc, '$.text') = 'VARCHAR' THEN doc ->> '$.text' END AS text,
            doc ->> '$.lang' AS lang,
            CASE WHEN json_type(doc, '$.timestamp_ms') = 'VARCHAR'
                THEN doc ->> '$.timestamp_ms' END AS timestamp_ms,
            try_cast(doc ->> '$.user.id' AS BIGINT) AS user_id,
            CASE WHEN json_type(doc, '$.user.name') = 'VARCHAR'
                THEN doc ->> '$.user.name' END AS user_name
        FROM (SELECT *, try_cast(payload AS JSON) AS doc FROM stream_messages)
    ),
    live AS (SELECT * FROM messages WHERE post_id IS NOT NULL AND text IS NOT NULL)"""
