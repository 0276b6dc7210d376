"""DuckDB SQL reference implementations of the corpus queries."""

from postgrove.plans.shared_sql import is_blank_sql

_FIELD = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_RECORD = f"^{_FIELD},{_FIELD},{_FIELD}$"

_JUDGED_RECORDS = f"""
    unquoted AS (
        SELECT *, regexp_matches(csv_record, '{_RECORD}') AS has_three,
            list_transform(
                [regexp_extract(csv_record, '{_RECORD}', 1),
                 regexp_extract(csv_record, '{_RECORD}', 2),
                 regexp_extract(csv_record, '{_RECORD}', 3)],
                lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
            ) AS fields
        FROM dump_records
    ),
    judged AS (
        SELECT record_id, dump_name, csv_record,
            try_cast(regexp_extract(fields[1], '^-?[0-9]+$') AS BIGINT) AS post_id,
            try_cast(regexp_extract(fields[2], '^-?[0-9]+$') AS BIGINT) AS user_id,
            nullif(fields[3], '') AS text,
            CASE WHEN {is_blank_sql("csv_record")} THEN 'blank'
                WHEN NOT has_three THEN 'fields'
                WHEN post_id IS NULL OR (user_id IS NULL AND fields[2] <> '') THEN 'ids'
                WHEN text IS NULL THEN 'no_text' END AS reason
        FROM unquoted
    )"""

READ_DUMP_RECORDS = f"""
WITH {_JUDGED_RECORDS}
SELECT record_id, dump_name, post_id, user_id, text
FROM judged WHERE reason IS NULL OR reason = 'no_text'
"""

DUMP_QUARANTINE = f"""
WITH {_JUDGED_RECORDS}
SELECT record_id, dump_name, reason, csv_record FROM judged WHERE reason IS NOT NULL
"""

READ_CSV_WITH_HEADER = """
SELECT post_id::VARCHAR AS post_id, user_id::VARCHAR AS user_id, nullif(text, '') AS text FROM posts
"""
