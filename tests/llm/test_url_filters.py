"""Tests for URL filters against a brute-force rule search and hand-written alias chains. All sites are fictional."""

import random
import re

import pytest

from tallyhouse.llm.jobs import URL_RULES, url_verdicts
from tallyhouse.llm.url_filters import parse_alias_urls, filter_urls, create_rules_df
from tests.llm.support import create_df, create_pages_df, read_sample_rows
from tests.support import assert_same_rows

BLOCKED_URL = "https://shop.example.com/de/1"


def reference_url_filter(page_id, url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (h + p, verdict)
        for verdict, h, p in URL_RULES
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
        None,
    )


def make_canonical_link(target):
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_edge_case_urls_match_reference(spark, at_both_sizes):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "a://b://example.org/es/",
        "HTTP://M.Example.ORG/es/É?x#y",
        "x://org",
    ]
    urls += [
        "x://org/",
        "x://notexample.org/es/",
        "x://example.org/ES/",
        "x://example.org/en/10",
    ]
    urls += [
        "x://example.org:81/es/",
        "x://É.com/de/\n1",
        "x://a.com?/de/",
        "x://" + "a." * 50_000 + "com/fr/",
    ]
    rows = [*enumerate(urls + [BLOCKED_URL] * 40), (None, BLOCKED_URL), (1, "")]
    verdicts_df = filter_urls(
        create_pages_df(spark, rows),
        create_rules_df(spark, URL_RULES),
        keep=["page_id", "host"],
    )
    assert_same_rows(verdicts_df, [reference_url_filter(*row) for row in rows])


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, at_both_sizes):
    # An alias chain that starts with a cycle and ends at a blocked URL that was never fetched.
    chain = [
        (n, f"http://example.net/{n}", make_canonical_link(f"/{n + 1}"))
        for n in range(30)
    ]
    rows = [
        *chain,
        (
            30,
            "https://example.net/30?utm_source=feed#top",
            f"<meta http-equiv=Refresh content='0; URL={BLOCKED_URL}'>",
        ),
        (31, "http://example.net/31", make_canonical_link("0")),
        (40, "http://example.org/allowed", make_canonical_link(BLOCKED_URL)),
        (41, "http://short.example.net/x", None),
        (50, "http://example.net/free", make_canonical_link("http://example.org/free")),
        (
            51,
            "http://example.net/quoted",
            f"<!-- {make_canonical_link(BLOCKED_URL)} --><a href='{BLOCKED_URL}'>canonical</a>",
        ),
        (52, "http://example.net/30?page=2", None),
        (53, None, make_canonical_link(BLOCKED_URL)),
    ]
    redirects = [
        ("http://short.example.net/x", "http://example.net/7"),
        ("http://example.net/0", "http://example.net/31"),
    ]
    redirects_df = create_df(
        spark,
        "url string, target string",
        [*redirects, (None, BLOCKED_URL), ("http://example.net/free", None)],
    )
    verdicts_df = filter_urls(
        create_pages_df(spark, rows), create_rules_df(spark, URL_RULES), redirects_df
    )
    expected = [(n, "block", BLOCKED_URL) for n in (*range(32), 41)] + [
        (n, "allow", None) for n in (40, 50, 51, 52, 53)
    ]
    assert_same_rows(
        verdicts_df.select("page_id", "verdict", "blocked_alias"), expected
    )


def test_block_does_not_propagate_through_allowed_url(spark):
    canonical_link = make_canonical_link("http://example.org/ok")
    rows = [
        (1, BLOCKED_URL, canonical_link),
        (2, "http://example.net/mirror", canonical_link),
    ]
    verdicts_df = filter_urls(
        create_pages_df(spark, rows), create_rules_df(spark, URL_RULES)
    )
    assert_same_rows(
        verdicts_df.select("page_id", "verdict"), [(1, "block"), (2, "allow")]
    )


def test_random_alias_graph_matches_breadth_first_search(spark):
    rng = random.Random(0)
    sites = ["http://example.net/"] * 8 + [
        "http://example.org/",
        "http://example.com/de/",
    ]
    urls = [f"{rng.choice(sites)}{n}" for n in range(400)]
    targets = {url: rng.choice(urls) for url in urls[:300] if rng.random() < 0.8}
    edges = [*targets.items(), *((b, a) for a, b in targets.items())]
    rule_matches = {url: reference_url_filter(0, url)[3:5] for url in urls}

    def find_blocked_alias(url):
        visited = [] if rule_matches[url][0] else [url]
        for current in visited:
            visited += {
                b
                for a, b in edges
                if a == current
                and b not in visited
                and rule_matches[b] != ("org/", "allow")
            }
        return min(
            (alias for alias in visited if rule_matches[alias][1] == "block"),
            default=None,
        )

    rows = [
        (n, url, make_canonical_link(targets[url]) if url in targets else None)
        for n, url in enumerate(urls[:300])
    ]
    expected = [
        (
            n,
            "block" if find_blocked_alias(url) else rule_matches[url][1],
            find_blocked_alias(url),
        )
        for n, url, _ in rows
    ]
    assert sum(alias is not None for *_, alias in expected) > 30
    verdicts_df = filter_urls(
        create_pages_df(spark, rows), create_rules_df(spark, URL_RULES)
    )
    assert_same_rows(
        verdicts_df.select("page_id", "verdict", "blocked_alias"), expected
    )


def test_allow_rule_wins_ties_and_empty_inputs_are_handled(spark):
    rules_df = create_rules_df(
        spark,
        [
            ("block", "COM", "/de/"),
            ("allow", "com", "/de/"),
            (None, "example.com", "/de/"),
        ],
    )
    assert_same_rows(
        filter_urls(create_pages_df(spark, [(1, BLOCKED_URL)]), rules_df).select(
            "rule", "verdict"
        ),
        [("com/de/", "allow")],
    )
    assert (
        filter_urls(
            create_pages_df(spark, [(1, BLOCKED_URL)]), create_rules_df(spark, [])
        )
        .first()
        .verdict
        == "allow"
    )
    assert filter_urls(create_pages_df(spark, []), rules_df).collect() == []


@pytest.mark.parametrize(
    ("html", "targets"),
    [
        (
            "<LINK HREF='../c?x=1&amp;y=2' REL='Canonical nofollow'/>",
            ["http://example.net/c?x=1&y=2"],
        ),
        (
            '<base href="//cdn.example.net/p/"><link rel=canonical href=q>',
            ["http://cdn.example.net/p/q"],
        ),
        (
            "<meta content=\"5;url='/next'\" http-equiv=refresh>",
            ["http://example.net/next"],
        ),
        (
            '<meta http-equiv="refresh" content="30"><link rel="canonical"><link rel="icon" href="/i">',
            [],
        ),
        (
            f"<script>write('{make_canonical_link('/no')}')</script>{make_canonical_link('http://[broken')}",
            [],
        ),
        ("<link " * 50_000 + "<!--" * 50_000, []),
    ],
    ids=["canonical", "base", "refresh", "no target", "quoted or broken", "unclosed"],
)
def test_parse_alias_urls(html, targets):
    assert parse_alias_urls("http://example.net/a/b", html) == targets


def test_sample_data_matches_reference(spark, samples):
    expected = [
        reference_url_filter(*row)
        for row in read_sample_rows(samples, "pages", "page_id", "url")
    ]
    assert_same_rows(url_verdicts(spark, str(samples / "sf0.01")), expected)
