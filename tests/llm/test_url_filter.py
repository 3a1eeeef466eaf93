"""Tests for URL rules and host reputation, checked against string matching and power iteration. All hosts are fake."""

import random

import pytest

from stridelake.llm.queries import URL_RULES
from stridelake.llm.url_filter import (
    PropagationConfig,
    UrlRule,
    filter_urls,
    rank_hosts,
)
from tests.llm import brute_force
from tests.llm.corpora import assert_native_plan, assert_rows, documents

PAGES_SCHEMA = "page_id long, url string, html string"


def make_page(host, *linked_hosts):
    return (
        1,
        f"https://{host}/",
        "".join(
            f"<A class='x' HREF=\"http://{target.upper()}/page\">x</A>"
            for target in linked_hosts
        ),
    )


def test_longest_matching_rule_takes_precedence(small):
    hosts = [
        "net",
        "A.Example.NET",
        "myexample.net",
        "example.net:80",
        "planet",
        "example.com",
        "É.org",
        "net.org",
        "",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/1?x=/de/",
        "/EN/",
        "/de/#top",
        "/fr/a://b",
        "?/en/",
        "#/fr/",
        "/en/\nx",
    ]
    urls = [
        None,
        "",
        "example.net/en/",
        "://example.net/",
        *(f"http://{host}{path}" for host in hosts for path in paths),
    ]
    rows = [
        (None if url is None else i // 2, url, None) for i, url in enumerate(urls * 2)
    ]
    verdicts_df = filter_urls(documents(small, rows, PAGES_SCHEMA), URL_RULES)
    rule_matches_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict)"
    )
    assert_rows(
        rule_matches_df,
        [
            (page_id, *brute_force.match_url_rule(url, URL_RULES))
            for page_id, url, _ in rows
        ],
    )
    assert_rows(
        verdicts_df.where("host = ''").select("verdict").distinct(), [("allow",)]
    )
    assert_native_plan(verdicts_df)


def test_distrust_propagates_only_along_inbound_links(small):
    rows = [
        make_page("spam.test", "victim.test"),
        make_page("farm.test", "spam.test", "farm.test"),
        make_page("feeder.test", "farm.test"),
        make_page("victim.test"),
        make_page("good.test", "reporter.test"),
        make_page("reporter.test", "scam.test"),
        make_page("scam.test"),
        (
            1,
            "https://alone.test/",
            "<a href='/spam.test'>x</a> http://spam.test/ " + "<a " * 100_000,
        ),
    ]
    rules = [
        UrlRule("block", "spam.test"),
        UrlRule("block", "scam.test"),
        UrlRule("allow", "good.test"),
    ]
    blocked_df = (
        filter_urls(documents(small, rows, PAGES_SCHEMA), rules)
        .where("verdict = 'block'")
        .select("host")
    )
    assert_rows(
        blocked_df, [("spam.test",), ("scam.test",), ("farm.test",), ("feeder.test",)]
    )


def test_host_ranks_match_power_iteration_on_graph_with_hub(shuffling):
    rng = random.Random(0)
    links = [
        (f"h{rng.randrange(40)}", f"h{rng.choice([0, rng.randrange(45)])}")
        for _ in range(200)
    ]
    seeds = [("h1", 1.0, 0.0), ("h2", 0.5, 0.25), ("h0", 0.0, 1.0)]
    ranks = rank_hosts(
        documents(shuffling, links, "source string, target string"),
        documents(shuffling, seeds, "host string, trust double, distrust double"),
        PropagationConfig(damping=0.5, tolerance=1e-3),
    ).collect()
    trust = brute_force.page_rank(
        links, {host: weight for host, weight, _ in seeds}, 0.5
    )
    distrust = brute_force.page_rank(
        [link[::-1] for link in links], {host: weight for host, _, weight in seeds}, 0.5
    )
    assert {row.host for row in ranks} >= {
        host for host, score in (trust + distrust).items() if score > 0.002
    }
    for row in ranks:
        assert (row.trust, row.distrust) == pytest.approx(
            (trust[row.host], distrust[row.host]), abs=0.002
        )


def test_handles_empty_pages_and_rules(small):
    assert filter_urls(documents(small, [], PAGES_SCHEMA), []).isEmpty()
