"""URL filtering with allow and block rules, propagating blocks to every alias of a blocked page.

URLs connected by redirects or canonical links, in either direction and over any number of hops,
are aliases of the same content. Only DataFrame operations are used; no Python runs on executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    inline,
    left,
    length,
    lit,
    size,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    when,
)

from postgrove.functions.arrays import evaluate_once
from postgrove.llm.components import connected_components
from postgrove.llm.frames import prepare_lookup_table
from postgrove.llm.urls import (
    normalize_url,
    extract_alias_targets,
    extract_host,
    extract_path,
    resolve_url,
)
from postgrove.operators.joins import broadcast_if_small
from postgrove.runtime import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "action string, host string, path string"
# Maximum rules per domain to inline as an array. Larger rule sets are joined, with the same result.
MAX_INLINE_RULES = 64


def extract_url_aliases(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return ``url`` and ``target`` for each canonical link and meta refresh in the pages' HTML.

    Relative targets are resolved against the page's ``base`` element, falling back to its URL. To
    include HTTP redirects, ``union`` the result with the crawler's redirect log.
    """
    links = pages.select(url_column, inline(extract_alias_targets(col(html_column))))
    base_url = evaluate_once(resolve_url(col("url"), col("base")))
    links_with_base = links.toDF("url", "base", "href").withColumn("base", base_url)
    return links_with_base.select(
        "url", resolve_url(col("base"), col("href")).alias("target")
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, aliases: DataFrame, url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` columns for each URL.

    ``rules`` follows ``RULE_SCHEMA``. A rule matches URLs on its host or any subdomain whose path
    starts with the rule's path. A null path matches every path, and rules without a host or a known
    action are ignored. The longest match wins; ties prefer allow rules, then the longer host.
    ``aliases`` has two URL columns.

    A direct match takes precedence, so an explicit allow overrides a block on any alias. A URL with
    no matching rule is blocked if a rule blocks any of its aliases, crawled or not, and is allowed
    otherwise. ``blocked_alias`` holds the first such alias in sort order. Null and malformed URLs
    are allowed and get an empty host and path. Duplicate rows get the same verdict, and existing
    columns with the output names are replaced. Long URLs are not truncated. Empty input returns an
    empty DataFrame.
    """
    rules = _rank_rules(rules)
    aliases = materialize(aliases.toDF("url", "target").dropna())
    edges = aliases.select(normalize_url(col("url")), normalize_url(col("target")))
    components = broadcast_if_small(
        connected_components(edges).toDF("address", "component")
    )

    def with_component(df: DataFrame) -> DataFrame:
        normalized = df.withColumn("address", normalize_url(col("url")))
        joined = normalized.join(components, "address", "left")
        return joined.withColumn("component", coalesce("component", "address"))

    input_df = pages.drop("host", "path", "rule", "verdict", "blocked_alias")
    packed = input_df.select(col(url_column).alias("url"), struct("*").alias("row"))
    urls = packed.select("url").union(aliases.select(explode(array("url", "target"))))
    index = _RuleIndex(urls, rules)
    blocked = index.with_rule(urls).where(col("best.action") == BLOCK)
    blocked_components = (
        with_component(blocked)
        .groupBy("component")
        .agg(F.min("url").alias("blocked_alias"))
    )

    pages_with_rule = with_component(index.with_rule(packed))
    annotated = pages_with_rule.join(
        prepare_lookup_table(blocked_components), "component", "left"
    )
    blocked_alias = when(col("best").isNull(), col("blocked_alias"))
    verdict = coalesce(
        "best.action", when(blocked_alias.isNull(), ALLOW).otherwise(BLOCK)
    )
    return annotated.select(
        *("row.*", "host", "path", "best.rule"),
        verdict.alias("verdict"),
        blocked_alias.alias("blocked_alias"),
    )


def _rank_rules(rules: DataFrame) -> DataFrame:
    """Return each valid rule's host ``suffix`` and a struct that compares higher by precedence."""
    host = extract_host(concat(lit("://"), col("host")))
    path = coalesce("path", lit(""))
    action = col("action")
    rule = struct(
        length(concat(host, path)).alias("length"),
        (action == ALLOW).alias("allows"),
        length(host).alias("host_length"),
        concat(host, path).alias("rule"),
        path.alias("path"),
        action,
    )
    valid_rules = rules.where(action.isin(ALLOW, BLOCK) & (host != ""))
    return valid_rules.select(host.alias("suffix"), rule.alias("rule"))


class _RuleIndex:
    """An index of candidate rules for a set of URLs that avoids large per-row rule arrays.

    Each distinct host gets an array of its own and its parent domains' rules. Domains with many
    rules, such as a hosting site with a million blocked pages, are excluded from these arrays.
    Their URLs are instead joined to the rules on path prefix, one per distinct rule path length.
    """

    def __init__(self, urls: DataFrame, rules: DataFrame) -> None:
        max_labels = rules.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1
        suffixes = array(
            *(substring_index("host", ".", -n) for n in range(1, max_labels + 1))
        )
        suffix = explode(array_distinct(suffixes)).alias("suffix")
        lengths = collect_set(length("rule.path")).alias("lengths")
        domain_stats = rules.groupBy("suffix").agg(count("*").alias("n"), lengths)
        large_domains = prepare_lookup_table(
            domain_stats.where(col("n") > MAX_INLINE_RULES).drop("n")
        )

        host_paths = _with_host_and_path(urls).select("host", "path")
        host_suffixes = host_paths.select("host").distinct().select("host", suffix)
        inline_rules = host_suffixes.join(
            broadcast_if_small(rules.join(large_domains, "suffix", "anti")), "suffix"
        )
        by_host = inline_rules.groupBy("host").agg(collect_set("rule").alias("rules"))
        self._by_host = prepare_lookup_table(by_host)
        self._by_path = (
            None
            if large_domains.isEmpty()
            else _match_best_rule_by_path(host_paths, suffix, rules, large_domains)
        )

    def with_rule(self, df: DataFrame) -> DataFrame:
        """Add ``host``, ``path`` and the ``best`` matching rule, which is null if none matches."""
        candidates = _with_host_and_path(df).join(self._by_host, "host", "left")
        best_rule = array_max(
            F.filter("rules", lambda rule: startswith("path", rule["path"]))
        )
        if self._by_path is None:
            return candidates.withColumn("best", best_rule)
        joined = candidates.join(self._by_path, ["host", "path"], "left")
        return joined.withColumn("best", greatest(best_rule, "joined_rule"))


def _with_host_and_path(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )


def _match_best_rule_by_path(
    host_paths: DataFrame, suffix: Column, rules: DataFrame, large_domains: DataFrame
) -> DataFrame:
    """Return the best ``large_domains`` rule for each matched host and path as ``joined_rule``."""
    domain_rules = rules.join(large_domains, "suffix", "semi").withColumn(
        "prefix", col("rule.path")
    )
    by_prefix = prepare_lookup_table(
        domain_rules.groupBy("suffix", "prefix").agg(F.max("rule").alias("rule"))
    )
    lengths = F.filter("lengths", lambda n: n <= length("path"))
    prefix = explode(transform(lengths, lambda n: left("path", n))).alias("prefix")
    candidates = host_paths.select("*", suffix).join(large_domains, "suffix")
    matches = candidates.select("host", "path", "suffix", prefix).join(
        by_prefix, ["suffix", "prefix"]
    )
    return prepare_lookup_table(
        matches.groupBy("host", "path").agg(F.max("rule").alias("joined_rule"))
    )
