"""Test URL rule matching and propagation to aliases. All URLs and pages are synthetic."""

import random
import re

import pytest

from starload.llm.queries import URL_RULES
from starload.llm.urls import classify_pages
from tests.llm.corpus import ascii_lower, with_conflicting_columns
from tests.support import make_df, values


@pytest.fixture
def judge(spark):
    def classify(pages: list, rules: list, redirects: list | None = None):
        return classify_pages(
            with_conflicting_columns(
                make_df(spark, pages, "page_id long, url string, html string")
            ),
            make_df(spark, rules, "action string, host string, path string"),
            redirects and make_df(spark, redirects, "url string, target string"),
        )

    return classify


def make_canonical_link_html(href: str) -> str:
    return f'<head><LINK href="{href}" rel=canonical></head>'


def reference_url_match(url: str | None) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), domain + prefix, action)
        for action, domain, prefix in URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (host, path, *max(matching_rules, default=(0, None, None))[1:])


def test_applies_longest_rule_matching_host_or_parent_domain(judge):
    rng = random.Random(0)
    hosts = ["org", "Example.ORG", "a.b.example.org", "notexample.org"]
    hosts += ["x.com", "x.com:80", "É.com"]
    paths = [
        "",
        "/",
        "/es",
        "/es/",
        "/ES/",
        "/en/1",
        "/en/19?x=/de/",
        "/en/2",
        "/de/\n",
        "/fr/#a",
    ]
    urls = [
        f"{rng.choice(['http', 'x'])}://{host}{path}"
        for host in hosts
        for path in paths
    ]
    urls += [
        None,
        "",
        "example.org/es/",
        "://",
        "a?u=http://x.com/de/1",
        "h://" + "a." * 9_000,
    ]
    actual = values(
        judge([(page_id, url, None) for page_id, url in enumerate(urls)], URL_RULES)
    )

    assert len(actual) == len(urls)
    for (_, host, path, rule, verdict, *_), url in zip(actual, urls):
        assert (host, path, rule, rule and verdict) == reference_url_match(url)


def test_block_propagates_to_all_aliases_unless_one_is_allowed(judge, no_broadcast):
    rules = [
        ("block", "Bad.test", None),
        ("allow", "good.test", "/"),
        ("other", "free.test", ""),
    ]
    rules += [
        ("block", "tie.test", "/"),
        ("allow", "tie.test", "/"),
        (None, None, None),
    ]
    meta_refresh = (
        "<meta http-equiv='Refresh' content='0; URL=//bad.test/?a=1&amp;b=2'>"
    )
    cases = [
        ("https://bad.test/story", None, "block"),
        (
            "http://mirror.test/a/b",
            make_canonical_link_html("http://BAD.test/story#top"),
            "block",
        ),
        ("http://mirror.test/c/d/e", make_canonical_link_html("../.././a/b"), "block"),
        ("https://www.mirror.test/a/b/?utm_source=x", "", "block"),
        ("http://short.test/0", None, "block"),
        ("http://doorway.test/", meta_refresh, "block"),
        (
            "http://free.test/1",
            f"<!-- {make_canonical_link_html('http://bad.test/story')} -->",
            "allow",
        ),
        (
            "http://free.test/2",
            '<a rel="canonical" href="http://bad.test/story">',
            "allow",
        ),
        (
            "http://bad.test/stolen",
            make_canonical_link_html("http://shared.test/"),
            "block",
        ),
        (
            "http://good.test/own",
            make_canonical_link_html("http://shared.test/"),
            "allow",
        ),
        ("http://shared.test/", None, "allow"),
        ("http://tie.test/x", None, "allow"),
        (None, make_canonical_link_html("http://bad.test/story"), "allow"),
    ]
    redirect_chain = [f"http://short.test/{hop}" for hop in range(6)] + [
        "http://bad.test/story"
    ]
    pages = [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    classified_df = judge(
        [*pages, pages[-1]],
        rules,
        [*zip(redirect_chain, redirect_chain[1:]), (None, None)],
    )

    actual = values(classified_df, "page_id", "verdict", "alias_rule", "alias_group")
    assert [row[1] for row in actual] == [verdict for *_, verdict in cases] + ["allow"]
    assert {row[2:] for row in actual[1:5]} == {("bad.test", "http://bad.test/story")}
    assert actual[10][2] == "good.test/"


def test_allows_all_pages_when_there_are_no_rules(judge):
    assert values(judge([(None, "http://a.test/", "<p>")], []), "verdict") == ["allow"]
