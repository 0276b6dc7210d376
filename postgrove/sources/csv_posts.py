"""CSV writer and strict per-record parser for posts (post id, user id and text)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get,
    isnull,
    lit,
    octet_length,
    replace,
    substring_index,
    when,
)

from postgrove.functions.arrays import evaluate_once
from postgrove.functions.text import is_blank, trim_bytes

COLUMNS = ("post_id", "user_id", "text")

# RFC 4180 quoting with no whitespace trimming. Set charToEscapeQuoteEscaping explicitly so that
# Spark doesn't use NUL for it.
DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Possessive quantifiers never backtrack, so text of any length is matched in one pass.
_FIELD = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_THREE_FIELDS = rf"\A(?:{_FIELD}),(?:{_FIELD}),(?:{_FIELD})\z"
_INTEGER = r'\A("?)-?[0-9]+\1\z'
_EMPTY_FIELDS = ["", '""']


def write_posts(
    posts_df: DataFrame, path: str, header: bool = False, append: bool = False
) -> None:
    """Write posts as CSV files that round-trip losslessly through ``csv_files.read_posts``."""
    writer = posts_df.select(*COLUMNS).write.mode(
        "append" if append else "errorifexists"
    )
    writer.options(header=header, **DIALECT).csv(path)


def _unquote(field: Column) -> Column:
    unquoted = replace(trim_bytes(field, 1, 1), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _parse_integer(field: Column) -> Column:
    return when(field.rlike(_INTEGER), replace(field, lit('"')).try_cast("bigint"))


def has_valid_ids(fields: Column) -> Column:
    """Whether the first of some raw fields is a 64-bit integer, and the second one too or empty."""
    post_id = get(fields, 0)
    user_id = get(fields, 1)
    is_valid_user_id = _parse_integer(user_id).isNotNull() | user_id.isin(_EMPTY_FIELDS)
    return _parse_integer(post_id).isNotNull() & is_valid_user_id


def parse_records(records_df: DataFrame) -> DataFrame:
    """Parse each ``csv_record`` strictly and independently, adding the post columns and ``reason``.

    ``reason`` is null for a valid post. Otherwise it is the first failed check: ``blank``,
    ``fields`` (not three well-formed fields), ``ids`` (not 64-bit integers; the user id may be
    empty) or ``no_text``. Spark's CSV parser isn't used because it silently repairs unclosed and
    stray quotes.
    """
    record = col("csv_record")
    # Valid ids contain no commas, so the first two commas delimit them.
    raw_ids = substring_index(record, ",", 2)
    raw_post_id, raw_user_id = (
        substring_index(raw_ids, ",", count) for count in (1, -1)
    )
    raw_text = trim_bytes(record, octet_length(raw_ids) + 1)
    fields = when(
        record.rlike(_THREE_FIELDS), array(raw_post_id, raw_user_id, raw_text)
    )
    post_id, user_id, text = (col("_fields")[i] for i in range(3))
    columns = {
        "post_id": _parse_integer(post_id),
        "user_id": _parse_integer(user_id),
        "text": when(~text.isin(_EMPTY_FIELDS), _unquote(text)),
    }
    reason = (
        when(isnull("_fields"), when(is_blank(record), "blank").otherwise("fields"))
        .when(
            isnull("post_id") | (isnull("user_id") & ~user_id.isin(_EMPTY_FIELDS)),
            "ids",
        )
        .when(isnull("text"), "no_text")
    )
    return (
        records_df.withColumn("_fields", evaluate_once(fields))
        .withColumns(columns)
        .withColumn("reason", evaluate_once(reason))
        .drop("_fields")
    )


def select_valid_posts(parsed_df: DataFrame) -> DataFrame:
    """Filter the output of ``parse_records`` to valid posts, including those with no text."""
    reason = col("reason")
    return parsed_df.where(reason.isNull() | (reason == "no_text")).drop(
        "csv_record", "reason"
    )
