"""Text processing as native column expressions, for both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    split,
    substring,
    when,
)

from postgrove import defaults

# Java regexes for parsing post text. \s and \p{Punct} match ASCII only.
LINK = r"https*://[a-zA-Z0-9.]+/[a-zA-Z0-9]+"
MENTION = r"\p{IsWhite_Space}@[\p{L}\p{N}_-]+"
PUNCTUATION = r"\p{Punct}"
WORD = r"[\p{L}\p{N}_]+"
LEADING_DIGIT = r"\A\p{Nd}"


def strip_links(text: Column) -> Column:
    """Remove URLs up to the end of their first path segment; URLs without a path are kept."""
    return regexp_replace(text, LINK, "")


def strip_mentions(text: Column) -> Column:
    """Remove @mentions and their preceding whitespace; a mention that starts the text is kept."""
    return regexp_replace(text, MENTION, "")


def strip_punctuation(text: Column) -> Column:
    """Remove the 32 ASCII punctuation characters without inserting a separator."""
    return regexp_replace(text, PUNCTUATION, "")


def normalize(text: Column) -> Column:
    """Strip links, strip mentions, lowercase and strip punctuation, in that order."""
    # A substring check is far cheaper than a regex, and most posts skip at least one of the two.
    without_links = when(text.contains("://"), strip_links(text)).otherwise(text)
    stripped = when(text.contains("@"), strip_mentions(without_links)).otherwise(
        without_links
    )
    return strip_punctuation(lower(stripped))


def split_tokens(text: Column, min_length: int = 1) -> Column:
    """Split text on ASCII whitespace, keeping tokens of at least ``min_length`` code points."""
    return regexp_extract_all(text, lit(rf"\S{{{min_length},}}"), 0)


def raw_tokens(text: Column) -> Column:
    """Lowercase raw text and split it on each ASCII whitespace character.

    Like MLlib's ``Tokenizer``, this keeps leading and inner empty tokens and drops trailing ones.
    """
    trimmed = rtrim(lower(text), lit(" \t\n\v\f\r"))
    is_whitespace_only = (text != "") & is_blank(text)
    return when(is_whitespace_only, array()).otherwise(split(trimmed, r"\s"))


def words(text: Column) -> Column:
    """Extract lowercased runs of letters, digits and underscores for keyword matching."""
    return regexp_extract_all(lower(text), lit(WORD), 0)


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or only ASCII whitespace."""
    return text.isNull() | ~text.rlike(r"\S")


def is_content_token(token: Column) -> Column:
    """Check whether a token meets the minimum length and doesn't start with a digit."""
    # There are no digits between the ASCII and Arabic-Indic ones, so most tokens skip the regex.
    no_leading_digit = ((token >= ":") & (token < "\u0660")) | ~token.rlike(
        LEADING_DIGIT
    )
    return (length(token) >= defaults.MIN_TOKEN_LENGTH) & no_leading_digit


def trim_bytes(text: Column, leading: Column | int, trailing: int = 0) -> Column:
    """Trim bytes from both ends without decoding; offsets must fall on character boundaries."""
    remaining_bytes = octet_length(text) - leading - trailing
    return substring(text.cast("binary"), leading + 1, remaining_bytes).cast("string")


def bracketed(tokens: Column) -> Column:
    """Format tokens as ``[a,b,c]`` for flat files; return null for an empty or null array."""
    return when(size(tokens) > 0, concat(lit("["), array_join(tokens, ","), lit("]")))
