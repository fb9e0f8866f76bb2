"""Tests for URL filtering. All hosts and pages are synthetic."""

import random

import numpy as np
import pytest

from domicile.llm.queries import url_verdicts
from domicile.llm.url_filter import extract_host_links, classify_pages
from tests.llm.corpora import save
from tests.support import to_multiset, make_df

PAGES_SCHEMA = "page_id long, url string, html string"
RULES_SCHEMA = "verdict string, host string, path string"


def web(spark, links):
    """Build a DataFrame with one page per host, linking to each of that host's targets."""
    rows = [
        (
            n,
            f"http://{host}/",
            "".join(f'<a href="https://{target}/x">link</a>' for target in targets),
        )
        for n, (host, targets) in enumerate(links.items())
    ]
    return make_df(spark, PAGES_SCHEMA, rows)


def test_parses_urls_and_applies_longest_matching_rule(any_spark, tmp_path):
    cases = [
        (
            "https://A.Example.COM/en/1?q",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("https://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/#/en/", "example.com", "/EN/", "com/", "allow"),
        ("https://example.com?/en/", "example.com", "", None, "allow"),
        ("https://a.net/es/?u=http://b.org/", "a.net", "/es/", "net/es/", "block"),
        ("https://a.net/es", "a.net", "/es", None, "allow"),
        ("https://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        ("https://É.org/\n", "É.org", "/\n", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages = make_df(any_spark, PAGES_SCHEMA, [(None, case[0], None) for case in cases])
    result = url_verdicts(any_spark, save(pages, tmp_path, "pages"))
    assert to_multiset(result.select("host", "path", "rule", "verdict")) == to_multiset(
        [c[1:] for c in cases]
    )


def test_extracts_only_anchor_links_to_other_hosts(spark):
    html = """<A class=x HREF='HTTP://B.test/'> <a href=//c.test> <a href="/local">
        <a href="http://a.test"> <a data-href="http://d.test"> <img src="http://e.test/i">
        <a href="https://b.test?x">"""
    pages = make_df(spark, PAGES_SCHEMA, [(1, "http://a.test/", html), (2, None, html)])
    assert to_multiset(extract_host_links(pages)) == to_multiset(
        [("a.test", "b.test"), ("a.test", "c.test")]
    )


def test_trust_propagates_forward_and_distrust_backward(spark):
    links = {
        "bad.test": ["victim.test"],
        "victim.test": [],
        "farm.test": ["bad.test"],
        "feeder.test": ["farm.test"],
        "good.test": ["vouched.test"],
        "vouched.test": ["uncrawled.test"],
    }
    rules = [("block", "bad.test", "/"), ("block", "uncrawled.test", None)]
    rules += [("allow", "good.test", "/")]
    result = classify_pages(web(spark, links), make_df(spark, RULES_SCHEMA, rules))
    assert {
        row.host: (row.trust, row.distrust, row.verdict) for row in result.collect()
    } == {
        "bad.test": (0, 1, "block"),
        "victim.test": (0, 0, "allow"),
        "farm.test": (0, 0.85, "block"),
        "feeder.test": (0, 0.7225, "block"),
        "good.test": (1, 0.7225, "allow"),
        "vouched.test": (0.85, 0.85, "allow"),
    }


def test_scores_match_exact_pagerank_on_graph_with_cycles_and_hub(skewed_spark):
    rng, size = random.Random(1), 40
    adjacency = np.zeros((size, size))
    for src in range(size):
        adjacency[src, [0, *rng.sample(range(size), src % 4)]] = 1
    links = {
        f"h{n}.test": [f"h{dst}.test" for dst in np.flatnonzero(adjacency[n])]
        for n in range(size)
    }
    np.fill_diagonal(adjacency, 0)
    rules = make_df(
        skewed_spark,
        RULES_SCHEMA,
        [("block", "h0.test", "/"), ("allow", "h7.test", "/")],
    )
    result = classify_pages(
        web(skewed_spark, links), rules, damping=0.4, tolerance=1e-4
    )
    rows = result.orderBy("page_id").collect()

    for name, edges, seed in (("trust", adjacency, 7), ("distrust", adjacency.T, 0)):
        transition = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(size) - 0.4 * transition.T, np.eye(size)[seed]
        )
        assert [row[name] for row in rows] == pytest.approx(expected, abs=5e-4)


def test_small_scores_still_propagate_after_high_fan_out(spark):
    farm_hosts, trusted_hosts = (
        [f"{kind}{n}.test" for n in range(1200)] for kind in ("farm", "friend")
    )
    links = {"hub.test": farm_hosts, "good.test": trusted_hosts, "liked.test": []}
    links |= dict.fromkeys(farm_hosts, ["bad.test"]) | dict.fromkeys(
        trusted_hosts, ["liked.test"]
    )
    rules = make_df(
        spark, RULES_SCHEMA, [("block", "bad.test", "/"), ("allow", "good.test", "/")]
    )
    result = {
        row.host: row for row in classify_pages(web(spark, links), rules).collect()
    }
    assert (result["hub.test"].distrust, result["hub.test"].verdict) == (
        0.7225,
        "block",
    )
    assert result["liked.test"].trust == 0.7225


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="verdict"):
        classify_pages(
            web(spark, {}), make_df(spark, RULES_SCHEMA, [("deny", "a.test", "/")])
        )
