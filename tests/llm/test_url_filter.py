"""Tests for URL rule matching and block propagation via synthetic redirects and canonical links."""

import random
from urllib.parse import urljoin, urlsplit

import pytest
from pyspark.sql.functions import col

from postgrove.llm import queries
from postgrove.llm.url_filter import RULE_SCHEMA, extract_url_aliases, filter_urls
from postgrove.llm.urls import resolve_url

ALIAS_SCHEMA = "url string, target string"


@pytest.fixture(scope="module")
def judge(table):
    def get_verdicts(urls, aliases=(), rules=queries.URL_RULES):
        pages_df = table([(url,) for url in urls], "url string")
        verdicts_df = filter_urls(
            pages_df, table(rules, RULE_SCHEMA), table(aliases, ALIAS_SCHEMA)
        )
        return {row.url: tuple(row)[1:] for row in verdicts_df.collect()}

    return get_verdicts


def test_url_parsing_and_longest_rule_match(judge):
    long_host = "a." * 20_000 + "com"
    expected = {
        "http://A.Example.ORG/es/X?a#b": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org?/es/": ("example.org", "", None, "allow"),
        "https://Ä.com/de/#/fr/": ("Ä.com", "/de/", "com/de/", "block"),
        "https://a.com/DE/": ("a.com", "/DE/", None, "allow"),
        "https://dotcom/de/": ("dotcom", "/de/", None, "allow"),
        "x?to=http://com/fr/://b": ("com", "/fr/://b", "com/fr/", "allow"),
        f"https://{long_host}/de/": (long_host, "/de/", "com/de/", "block"),
        **dict.fromkeys([None, "", "a.com/de/"], ("", "", None, "allow")),
    }
    assert judge(expected) == {url: (*fields, None) for url, fields in expected.items()}


def test_tie_breaking_and_edge_case_rules(judge):
    rules = [
        ("block", "A.net", "/x"),
        ("allow", "net", "/xyz"),
        ("block", "b.net", None),
    ]
    rules += [("block", None, "/"), (None, "net", "/xyzw"), ("block", "b.net", None)]
    verdicts = judge(
        ["http://a.net/xyzw", "http://a.net/xy", "http://b.net"], rules=rules
    )
    expected = [("net/xyz", "allow"), ("a.net/x", "block"), ("b.net", "block")]
    assert [verdict[2:4] for verdict in verdicts.values()] == expected


def test_domain_with_thousands_of_rules_matches_brute_force(judge, as_if_large):
    rng = random.Random(0)
    hosts = ["big.net", "a.big.net", "net", "other.net"]

    def make_random_path(max_length):
        return "/" + "".join(rng.choices("abé😀/", k=rng.randrange(max_length)))

    rules = [
        (rng.choice(["allow", "block"]), "big.net", make_random_path(9) + "a")
        for _ in range(3000)
    ]
    rules += [
        (rng.choice(["allow", "block"]), host, make_random_path(5) + "b")
        for host in hosts[1:] * 15
    ]
    host_path_pairs = {(rng.choice(hosts), make_random_path(12)) for _ in range(600)}
    verdicts = judge(
        [f"http://{host}{path}" for host, path in host_path_pairs], rules=rules
    )
    for host, path in host_path_pairs:
        matching_rules = [
            (
                len(domain + prefix),
                action == "allow",
                len(domain),
                domain + prefix,
                action,
            )
            for action, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        assert (
            verdicts[f"http://{host}{path}"][2:4]
            == max(matching_rules, default=(None, "allow"))[-2:]
        )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(judge, as_if_large):
    blocked_url = "https://uncrawled.com/de/1"
    allowed_url = "https://mirror.org/1"
    hops = [f"https://hop{i}.net/" for i in range(6)]
    aliases = [
        *zip(hops, [*hops[1:], blocked_url]),
        (blocked_url, allowed_url),
        (allowed_url, "http://far.net"),
    ]
    aliases += [
        ("http://fine.net/", "http://good.com/fr/"),
        ("junk", blocked_url),
        (None, blocked_url),
    ]
    aliased_urls = [*hops, "http://HOP0.net/?utm_source=feed#top", "https://far.net/"]
    clean_urls = [
        allowed_url,
        "http://fine.net/",
        "https://hop0.net/?page=2",
        "junk",
        None,
    ]
    verdicts = {
        url: verdict[3:]
        for url, verdict in judge(aliased_urls + clean_urls, aliases).items()
    }
    assert {verdicts[url] for url in aliased_urls} == {("block", blocked_url)}
    assert {verdicts[url] for url in clean_urls} == {("allow", None)}


def test_extracts_aliases_from_canonical_links_and_meta_refresh(table):
    expected_by_html = {
        '<LINK href="/a?x=1&amp;y=2" REL=canonical>': ["http://h.net/a?x=1&y=2"],
        "<link rel='canonical' href=//o.net/b><meta http-equiv=refresh content='0; URL=../c'>": [
            "http://o.net/b",
            "http://h.net/c",
        ],
        '<!-- <link rel="canonical" href="/no"> --><link rel="stylesheet" href="/no">': [],
        '<script>"<link rel=canonical href=/no>"</script><meta http-equiv=refresh content=5>': [],
        '<base href="//o.net/x/"><link rel="home canonical" href="y">': [
            "http://o.net/x/y"
        ],
        "<base target=_top><!-- <base href=/no/> --><link rel=canonical href=z>": [
            "http://h.net/dir/z"
        ],
        '<link rel="next" title="not canonical" href="/no">': [],
        None: [],
    }
    pages_df = table(
        [("http://h.net/dir/page", html) for html in expected_by_html],
        "url string, html string",
    )
    assert [row.target for row in extract_url_aliases(pages_df).collect()] == sum(
        expected_by_html.values(), []
    )


def test_relative_link_resolution_matches_urljoin(table):
    hrefs = (
        "g ./g g/ /g //g ?y g?y#s . .. ../g ../../../g g/../h /./g https://o/p".split()
    )
    pairs = [
        (base, href) for base in ("http://a/b/c/d?q", "https://a") for href in hrefs
    ]
    resolved_df = table(pairs, ALIAS_SCHEMA).select(
        resolve_url(col("url"), col("target"))
    )
    assert [url for (url,) in resolved_df.collect()] == [
        urljoin(*pair) for pair in pairs
    ]


def test_duplicate_rows_column_collisions_and_empty_tables(table, plan_of):
    empty_rules_df = table([], RULE_SCHEMA)
    empty_aliases_df = table([], ALIAS_SCHEMA)
    pages_df = table(
        [("http://a/", 1, 2, None)] * 2, "url string, host int, address int, row int"
    )
    verdicts_df = filter_urls(pages_df, empty_rules_df, empty_aliases_df)
    expected = ("http://a/", 2, None, "a", "/", None, "allow", None)
    assert list(map(tuple, verdicts_df.collect())) == [expected] * 2
    assert "Python" not in plan_of(verdicts_df) and "Arrow" not in plan_of(verdicts_df)
    assert (
        filter_urls(pages_df.limit(0), empty_rules_df, empty_aliases_df).collect() == []
    )


def test_sample_pages(spark, sample_dir):
    urls = dict(
        queries.read_table(spark, sample_dir, "pages")["page_id", "url"].collect()
    )
    rows = queries.url_verdicts(spark, sample_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(urls)
    for row in rows:
        _, host, path, *_ = urlsplit(urls[row.page_id])
        matching_rules = [
            (len(domain + prefix), domain + prefix, action)
            for action, domain, prefix in queries.URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        assert tuple(row)[1:5] == (
            host,
            path,
            *max(matching_rules, default=(0, None, "allow"))[1:],
        )
