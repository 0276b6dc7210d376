"""Column expressions to parse and resolve URLs and to extract canonical and redirect targets."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    concat,
    flatten,
    greatest,
    ifnull,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

_URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that track a visitor without changing the page.
_TRACKING_PARAM = r"^(utm_[a-z]*|fbclid|gclid|msclkid)(=|$)"
_INERT_HTML = r"(?is)<!--.*?(-->|\z)|<script\b.*?(</script|\z)"
_BASE_TAG = r"(?i)<base(?=[^<>]*\shref\s*=)\s[^<>]*"
_CANONICAL_TAG = (
    r"""(?i)<link(?=[^<>]*\srel\s*=\s*(["']([^"'<>]*\s)?)?canonical\b)\s[^<>]*"""
)
_REFRESH_TAG = r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)\s[^<>]*"""
_HREF = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s]*)"""
_REFRESH_URL = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s]*)"""


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, between the host and ``?`` or ``#``.

    Both host and path are empty if the URL is null or has no ``://``.
    """
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal; return null if it has no host.

    Drops the scheme, fragment and tracking parameters, and replaces an empty path with ``/``.
    """
    params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM),
    )
    path = coalesce(nullif(extract_path(url), lit("")), lit("/"))
    return concat(
        nullif(extract_host(url), lit("")), path, lit("?"), array_join(params, "&")
    )


def extract_alias_targets(html: Column) -> Column:
    """Extract a page's canonical link and meta refresh target as ``base, href`` structs.

    Each ``href`` is unresolved. ``base`` is the URL of the page's ``base`` element, or empty if
    there is none.
    """

    def extract_targets(clean_html: Column) -> Column:
        def extract_url(tag_pattern: str, url_pattern: str) -> Column:
            raw_url = regexp_extract(
                regexp_extract(clean_html, tag_pattern, 0), url_pattern, 1
            )
            return regexp_replace(raw_url, "&amp;", "&")

        hrefs = array(
            extract_url(_CANONICAL_TAG, _HREF), extract_url(_REFRESH_TAG, _REFRESH_URL)
        )
        base = extract_url(_BASE_TAG, _HREF).alias("base")
        return transform(
            array_remove(hrefs, ""), lambda url: struct(base, url.alias("href"))
        )

    targets = flatten(
        transform(array(regexp_replace(html, _INERT_HTML, "")), extract_targets)
    )
    return when(html.rlike(f"{_CANONICAL_TAG}|{_REFRESH_TAG}"), targets)


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base`` to an absolute URL."""
    origin, path = regexp_extract(base, r"^[^/?#]*://[^/?#]*", 0), extract_path(base)
    href_path = regexp_extract(href, r"^[^?#]*", 0)
    base_dir = left(path, length(path) - length(substring_index(path, "/", -1)))
    merged = concat(coalesce(nullif(base_dir, lit("")), lit("/")), href_path)
    resolved_path = _remove_dot_segments(
        when(href.startswith("/"), href_path).otherwise(merged)
    )
    return (
        when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), href)
        .when(href.startswith("//"), concat(substring_index(base, "//", 1), href))
        .when(href.startswith("#") | (href == ""), base)
        .when(href.startswith("?"), concat(origin, path, href))
        .otherwise(concat(origin, resolved_path, regexp_replace(href, r"^[^?#]*", "")))
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(ifnull(url, lit("")), _URL_PARTS, group_index)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        appended = when(segment == ".", acc).otherwise(array_append(acc, segment))
        return when(segment == "..", parent).otherwise(appended)

    segments = split(regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    normalized = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return when(path.contains("/."), normalized).otherwise(path)
